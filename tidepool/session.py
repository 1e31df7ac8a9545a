"""Spark session defaults for tidepool jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Settings every tidepool job is written for: UTC rendering, adaptive
#: execution with skew-join splitting, Arrow for pandas hand-offs, no web UI,
#: and checkpoint files removed once the DataFrame using them is gone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the tidepool defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for results and intermediate tables: the one for checkpoints or, where none is set, one in the warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return named or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, for steps that several others build on."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def default_blocks(spark: SparkSession) -> int:
    """Number of order-contiguous blocks used by the ordered scans.

    Two blocks per shuffle partition keep the hash placement of blocks even
    while each block stays a bounded slice of the input.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, 2 * parts)
