"""Structured Streaming forms of the jobs: keyed state, shared watermarks, upserts and file ingest."""
