"""DataFrame operators: ordered scans, windows, watermarks, lateness, timers, routing and sharding."""
