"""Readers: Parquet tables, text lines, message-queue records and a partitioned connector."""
