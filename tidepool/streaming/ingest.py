"""File-landing ingest and replay-safe upserts as streaming queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks import latest
from tidepool.streaming.runner import load_state, run_versioned


def start_line_ingest(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append streamed lines to a Parquet table, exactly once across restarts.

    The file source logs which files each batch took and the file sink logs
    which batches it committed, so a restart neither skips nor repeats a file.
    """
    writer = (lines.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hash_upsert_step(user_col: str, value_col: str, order_by: Sequence[str], hash_name: str = "clicks"):
    """Each micro-batch overwrites, per user in it, the entry with the user's last value in the batch."""
    def step(batch: DataFrame, batch_id: int, prev: Mapping[str, DataFrame | None]):
        entries = latest.hash_entries(batch, user_col, value_col, order_by, hash_name)
        store = entries if prev["hash"] is None else latest.upsert(prev["hash"], entries, ["hash", "field"])
        return {"written": entries}, {"hash": store}
    return step


def start_hash_upsert(stream: DataFrame, root: str, user_col: str, value_col: str, order_by: Sequence[str]):
    return run_versioned(stream, root, hash_upsert_step(user_col, value_col, order_by), ("hash",))


def hash_contents(spark: SparkSession, root: str) -> DataFrame:
    """The hash as it stands after the last committed micro-batch."""
    store = load_state(spark, root, "hash")
    if store is None:
        return spark.createDataFrame([], "hash string, field string, value string")
    return store.select("hash", "field", "value")
