"""How the text operators cut their work: bucket counts from data size, and span tables joined back to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bucket_count(rows: DataFrame, column: str, bucket_bytes: int, least: int = 12) -> int:
    """Buckets that hold about bucket_bytes of the column each; one scan of that column."""
    total = rows.agg(F.sum(F.octet_length(F.col(column)))).first()[0] or 0
    return max(least, -(-total // bucket_bytes))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with the list of its spans (doc_id, start, stop); null where it has none."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.join(lists, "doc_id", "left")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for checkpoints; where a session names none, one in its warehouse, shared too."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
