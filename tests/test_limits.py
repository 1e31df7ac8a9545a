"""Lines, times and sums at the edges of their types, and two-way outputs read back."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

import simulate
from conftest import data_root
from oracle import assert_same
from tidepool.functions.time import format_millis
from tidepool.plans import clicks, custom, logs, sensors, stores


def test_any_64_bit_time_is_rendered(spark):
    times = {0: "1970-01-01 00:00:00.0", 253402300800000: "10000-01-01 00:00:00.0", 9223372036854775807: "292278994-08-17 07:12:55.807",
             -9223372036854775808: None, -1: "1969-12-31 23:59:59.999", 12622780800000 * 30 + 50: "13970-01-01 00:00:00.05"}
    got = {r.t: r.s for r in spark.createDataFrame([(t,) for t in times], "t long").select("t", format_millis("t").alias("s")).collect()}
    assert got[-9223372036854775808].endswith("16:47:04.192")
    assert {t: s for t, s in got.items() if times[t]} == {t: s for t, s in times.items() if s}


def test_busy_window_average_does_not_overflow(spark, scratch_dir):
    start = 1_772_409_600_000
    rows = spark.range(6_000_000).select(F.lit("u").alias("user_name"), (F.col("id") % 10_000 + start).alias("ts_ms"))
    rows.write.parquet(os.path.join(scratch_dir, "click_stream.parquet"))
    assert [r.avg_ts for r in clicks.tumbling_average(spark, scratch_dir).collect()] == [pytest.approx(start + 4999.5, abs=0.01)]
    mean, state = custom.MeanTimestamp(), (0, 0, 0)
    for _ in range(3):
        state = mean.merge(state, mean.add(mean.create(), (start + 1,)))
    assert mean.result(state) == (start + 1,)


def test_valid_and_quarantined_lines_are_written_in_one_pass(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/click_log.parquet")
    logs.write_click_ingest(lines, f"{scratch_dir}/clicks")
    good, bad = logs.read_click_ingest(spark, f"{scratch_dir}/clicks")
    assert_same(good, folder, logs.CLICK_FILE_INGEST_SQL)
    assert bad.count() > 0 and good.count() + bad.count() == lines.count()
    sensors.write_sensor_feed(spark, folder, f"{scratch_dir}/readings")
    both = spark.read.parquet(f"{scratch_dir}/readings")
    assert_same(both.where("kind = 'readings'").select("seq", "sensor_id", "temperature", "ts_ms"), folder, sensors.SENSOR_FEED_INGEST_SQL)
    assert both.count() == spark.read.parquet(f"{folder}/sensor_feed.parquet").count()


@pytest.mark.parametrize("job,sql", [(logs.unique_click_load, logs.UNIQUE_CLICK_LOAD_SQL), (stores.url_store_upsert, stores.URL_STORE_UPSERT_SQL)])
def test_loads_match_reference_sql(spark, job, sql):
    folder = os.path.join(data_root(), "sf0.01")
    assert assert_same(job(spark, folder), folder, sql) > 0
