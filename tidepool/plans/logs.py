"""Jobs over raw click lines (``user,url,millis``) from text files and from a topic.

A click line is split at every comma with nothing trimmed.  It is valid when
field 3 is a plain 64-bit integer (optional sign, ASCII digits); fields after
the third are ignored, and user and URL are kept exactly, even when empty or
the text ``null``.  Invalid lines go, unchanged, to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_clicks, split_valid
from tidepool.functions.render import event_text
from tidepool.operators.windows import tumbling, window_counts
from tidepool.sinks.outputs import delivered, new_folder
from tidepool.sources.tables import read_table
from tidepool.sources.topics import decode_values

_CLICK_FIELDS_SQL = r"""
p AS (SELECT *, string_split(line, ',') AS f FROM src),
v AS (SELECT *, f[1] AS user_name, f[2] AS url,
             CASE WHEN regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ts_ms
      FROM p)
"""


def parse_click_lines(lines: DataFrame, line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid clicks ``user_name, url, ts_ms``, quarantined lines ``value``) from one parse."""
    good, bad = split_valid(parse_clicks(lines, line_col))
    return good.select("user_name", "url", "ts_ms"), bad.select(F.col(line_col).alias("value"))


def write_click_ingest(lines: DataFrame, out_path: str, line_col: str = "value") -> None:
    """Write valid clicks and quarantined lines in one pass, below ``kind=clicks`` and ``kind=quarantine``.

    The folder must not exist yet.  :func:`read_click_ingest` reads both back.
    """
    parsed = parse_clicks(lines, line_col)
    kind = F.when(F.col("valid"), "clicks").otherwise("quarantine").alias("kind")
    kept = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("user_name", "url", "ts_ms")]
    line = F.when(~F.col("valid"), F.col(line_col)).alias("value")
    parsed.select(kind, *kept, line).write.partitionBy("kind").parquet(out_path)


def read_click_ingest(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame]:
    """(valid clicks, quarantined lines) as written by :func:`write_click_ingest`."""
    both = spark.read.schema("user_name string, url string, ts_ms bigint, value string, kind string").parquet(out_path)
    return (both.where(F.col("kind") == "clicks").select("user_name", "url", "ts_ms"),
            both.where(F.col("kind") == "quarantine").select("value"))


def unique_click_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each click once, whichever of the text files and topic messages brought it, with its number of lines in both.

    One pass over both sources writes valid lines and, as their own bytes, quarantined ones; the clean table comes from the former.
    """
    path = new_folder(spark, "clean-clicks")
    write_click_lines(read_table(spark, folder, "click_log"), topic_records(spark, folder), f"{path}/lines")
    lines = spark.read.schema("user_name string, url string, ts_ms bigint, in_file int, kind string").parquet(f"{path}/lines")
    clean = lines.where("kind = 'clicks'").groupBy("user_name", "url", "ts_ms").agg(
        F.sum("in_file").alias("file_lines"), F.sum(1 - F.col("in_file")).alias("messages"))
    clean.write.parquet(f"{path}/clicks")
    return spark.read.schema(clean.schema).parquet(f"{path}/clicks")


def write_click_lines(log: DataFrame, topic: DataFrame, out_path: str) -> None:
    """Write the lines of text files and messages below ``kind=clicks`` and, unchanged, ``kind=quarantine`` of a new folder."""
    raw = log.select(F.col("value").cast("binary").alias("raw"), F.lit(1).alias("in_file")).union(topic.select("value", F.lit(0)))
    text = F.col("raw").cast("string")
    lines = raw.withColumn("line", F.when(F.is_valid_utf8(text), text))
    parsed = parse_clicks(lines, "line", keep=("raw", "in_file"))
    kind = F.when(F.col("valid"), "clicks").otherwise("quarantine").alias("kind")
    kept = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("user_name", "url", "ts_ms")]
    value = F.when(~F.col("valid"), F.col("raw")).alias("value")
    parsed.select(kind, "in_file", *kept, value).write.partitionBy("kind").parquet(out_path)


UNIQUE_CLICK_LOAD_SQL = """
WITH src AS (SELECT value AS line, 1 AS f FROM click_log UNION ALL SELECT decode(value), 0 FROM click_topic),
p AS (SELECT f AS in_file, string_split(line, ',') AS f FROM src),
v AS (SELECT in_file, f[1] AS user_name, f[2] AS url,
             CASE WHEN regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ts_ms
      FROM p)
SELECT user_name, url, ts_ms, CAST(sum(in_file) AS BIGINT) AS file_lines, CAST(sum(1 - in_file) AS BIGINT) AS messages
FROM v WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def click_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks of the click log, written to a table beside the quarantined lines; repeats are kept."""
    path = new_folder(spark, "click-log")
    write_click_ingest(read_table(spark, folder, "click_log"), path)
    return read_click_ingest(spark, path)[0]


CLICK_FILE_INGEST_SQL = "WITH src AS (SELECT value AS line FROM click_log)," + _CLICK_FIELDS_SQL + """
SELECT user_name, url, ts_ms FROM v WHERE ts_ms IS NOT NULL
"""


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_topic")


def kafka_click_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the stored topic as ``topic, partition, offset, value`` (read from the earliest offsets)."""
    return decode_values(topic_records(spark, folder))


KAFKA_CLICK_READ_SQL = "SELECT topic, partition, \"offset\", decode(value) AS value FROM click_topic"


def render_topic_clicks(records: DataFrame, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(published ``source_partition, source_offset, value`` Event texts with a null key, dead letters)."""
    decoded = records.select("partition", "offset", F.col("value").cast("string").alias("line"))
    parsed = parse_clicks(decoded, "line", keep=("partition", "offset"))
    good, bad = split_valid(parsed)
    published = good.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                            event_text("user_name", "url", "ts_ms", zone).alias("value"))
    dead = bad.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                      F.col("line").alias("value"))
    return published, dead


def kafka_click_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Click messages rendered as Event text, one for each valid input message; the others go to the output 'dead-letter'."""
    published, dead = (rows.withColumn("output", F.lit(name)) for rows, name in
                       zip(render_topic_clicks(topic_records(spark, folder)), ("published", "dead-letter")))
    return delivered(published.union(dead), "click-messages", "output").where("output = 'published'").drop("output")


KAFKA_CLICK_ETL_SQL = """WITH src AS (SELECT partition, "offset", decode(value) AS line FROM click_topic),""" + \
    _CLICK_FIELDS_SQL + r"""
SELECT partition AS source_partition, "offset" AS source_offset,
       'Event{user=''' || user_name || ''', url=''' || url || ''', timestamp=' ||
       regexp_replace(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS value
FROM v WHERE ts_ms IS NOT NULL
"""


def topic_time_windows(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """Valid click messages per user in 5-second windows of the broker timestamp.

    Broker time never falls within a partition, so with each partition's
    watermark at its own maximum and the shared one at the slowest partition,
    no message is late and every one counts.
    """
    decoded = topic_records(spark, folder).select(F.col("value").cast("string").alias("line"),
                                                  F.unix_millis("timestamp").alias("broker_ms"))
    good, _ = split_valid(parse_clicks(decoded, "line", keep=("broker_ms",)))
    return window_counts(tumbling(good, "broker_ms", size_ms), ["user_name"])


TOPIC_TIME_WINDOWS_SQL = """WITH src AS (SELECT decode(value) AS line, epoch_ms("timestamp") AS b FROM click_topic),""" + \
    _CLICK_FIELDS_SQL + """
SELECT user_name, b - ((b % 5000) + 5000) % 5000 AS window_start, b - ((b % 5000) + 5000) % 5000 + 5000 AS window_end,
       count(*) AS clicks
FROM v WHERE ts_ms IS NOT NULL GROUP BY ALL
"""
