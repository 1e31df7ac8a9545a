"""Sensor-feed jobs: parsing with quarantine, filters, expansion and window reports.

A reading line is ``sensor_id,temperature``; both fields must be plain 32-bit
integers (optional sign, ASCII digits, nothing else).  Event time is the
source's stamp ``source_ts_ms``; readings arrive in ``(source_ts_ms, seq)``
order, so none is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_sensors, split_valid
from tidepool.functions.render import window_report
from tidepool.operators.windows import tumbling
from tidepool.sinks.outputs import new_folder
from tidepool.sources.tables import read_table

_VALID_SQL = r"""
WITH p AS (SELECT seq, value, source_ts_ms, string_split(value, ',') AS f FROM sensor_feed),
r AS (SELECT seq, value, source_ts_ms,
             CASE WHEN regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS sid,
             CASE WHEN regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS temp
      FROM p),
v AS (SELECT seq, sid AS sensor_id, temp AS temperature, source_ts_ms AS ts_ms FROM r
      WHERE sid IS NOT NULL AND temp IS NOT NULL)
"""


def parsed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_sensors(read_table(spark, folder, "sensor_feed"), keep=("seq", "source_ts_ms"))


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings: ``seq, sensor_id, temperature, ts_ms``."""
    good, _ = split_valid(parsed_readings(spark, folder))
    return good.select("seq", "sensor_id", "temperature", F.col("source_ts_ms").alias("ts_ms"))


def quarantined_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines with their ``seq``, unchanged."""
    _, bad = split_valid(parsed_readings(spark, folder))
    return bad.select("seq", "value")


def sensor_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings, written to a table of their own beside the quarantined lines."""
    path = new_folder(spark, "sensor-feed")
    write_sensor_feed(spark, folder, path)
    both = spark.read.schema("seq bigint, sensor_id int, temperature int, ts_ms bigint, kind string").parquet(path)
    return both.where("kind = 'readings'").drop("kind")


def write_sensor_feed(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write readings and quarantined lines in one pass, below ``kind=readings`` and ``kind=quarantine`` of a new folder."""
    kind = F.when(F.col("valid"), "readings").otherwise("quarantine").alias("kind")
    parsed_readings(spark, folder).select(
        kind, "seq", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("sensor_id", "temperature")],
        F.when(F.col("valid"), F.col("source_ts_ms")).alias("ts_ms"),
        F.when(~F.col("valid"), F.col("value")).alias("value")).write.partitionBy("kind").parquet(out_path)


SENSOR_FEED_INGEST_SQL = _VALID_SQL + "SELECT * FROM v"


def even_temperature_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings whose temperature is even (zero and negative even values included)."""
    return valid_readings(spark, folder).where(F.col("temperature") % 2 == 0)


EVEN_TEMPERATURE_FILTER_SQL = _VALID_SQL + "SELECT * FROM v WHERE temperature % 2 = 0"


def sensor_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor 1 becomes one row of 101, sensor 2 two rows of 2, every other sensor none."""
    sid = F.col("sensor_id")
    copies = (F.when(sid == 1, F.array(F.lit(101)))
              .when(sid == 2, F.array(F.lit(2), F.lit(2)))
              .otherwise(F.array().cast("array<int>")))
    return valid_readings(spark, folder).select("seq", F.explode(copies).alias("value"))


SENSOR_FLAT_MAP_SQL = _VALID_SQL + """
SELECT seq, CAST(101 AS INTEGER) AS value FROM v WHERE sensor_id = 1
UNION ALL SELECT seq, CAST(2 AS INTEGER) FROM v, range(2) WHERE sensor_id = 2
"""


def sensor_windows(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """Highest and lowest temperature per sensor and 5-second window of the source time."""
    w = tumbling(valid_readings(spark, folder), "ts_ms", size_ms)
    return w.groupBy("sensor_id", "window_start", "window_end").agg(
        F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp"))


def sensor_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor 5-second extremes with a one-line text report naming the window in UTC."""
    w = sensor_windows(spark, folder)
    return w.withColumn("report", window_report("sensor_id", "window_start", "window_end", "max_temp", "min_temp"))


SENSOR_WINDOWS_SQL = _VALID_SQL + """
SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end,
       max(temperature) AS max_temp, min(temperature) AS min_temp
FROM v GROUP BY ALL
"""

SENSOR_WINDOW_REPORT_SQL = _VALID_SQL.rstrip() + """,
w AS (SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
             ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end,
             max(temperature) AS max_temp, min(temperature) AS min_temp
      FROM v GROUP BY ALL)
SELECT *, 'window [' || regexp_replace(strftime(make_timestamp(window_start * 1000), '%Y-%m-%d %H:%M:%S.%g'),
                                       '0{1,2}$', '')
          || ', ' || regexp_replace(strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S.%g'),
                                    '0{1,2}$', '')
          || ') sensor ' || sensor_id || ': max ' || max_temp || ', min ' || min_temp AS report
FROM w
"""
