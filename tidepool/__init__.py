"""tidepool: event-stream analytics as composable Spark DataFrame jobs.

Click, sensor and text events are processed with plain DataFrame operations:
running per-key aggregates over arrival order, event-time watermarks, tumbling,
sliding, session and count windows, late-data handling, timers, sharding, and
file, relational, key-value, document and wide-column outputs.  Order-sensitive
operators take the arrival order as columns, so the batch form is deterministic;
the Structured Streaming forms in :mod:`tidepool.streaming` reproduce it.
"""

__version__ = "0.1.0"
