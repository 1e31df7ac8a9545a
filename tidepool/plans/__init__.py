"""Named jobs over the event tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result lazily.  Where a job's result
can be stated in plain SQL, the module beside it keeps that statement as a
constant ending in ``_SQL``; it runs in DuckDB over the same Parquet files
(registered as views named after the tables) and serves as an independent
check of the distributed plan.
"""
