"""Results written for several consumers: one folder for each named output or shard, written in one pass and read back.

Every result gets a new folder below the one that the session shares with its executors; nothing that exists is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def write_by(rows: DataFrame, path: str, by: str, gather: bool = False) -> None:
    """Write each value's rows of column ``by`` to ``<path>/<by>=<value>``; the folder must not exist yet.

    By default every task writes its own rows, with no shuffle.  ``gather`` brings a value's rows together first, for fewer and
    larger files; adaptive execution then spreads a value with very many rows over several tasks.
    """
    gathered = "SELECT /*+ REBALANCE(`{}`) */ * FROM {{rows}}".format(by)
    placed = rows.sparkSession.sql(gathered, rows=rows) if gather else rows
    placed.write.partitionBy(by).parquet(path)


def delivered(rows: DataFrame, name: str, by: str, gather: bool = False) -> DataFrame:
    """The same rows as consumers find them once :func:`write_by` has written them to a new folder."""
    spark = rows.sparkSession
    path = new_folder(spark, name)
    write_by(rows, path, by, gather)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def delivered_single(rows: DataFrame, name: str) -> DataFrame:
    """The rows as read back from exactly one file, for results that are small once aggregated."""
    spark = rows.sparkSession
    path = new_folder(spark, name)
    rows.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
