"""Event-time rules checked on hand-built arrivals and against row-by-row simulations."""

import collections
import os

import duckdb
import pytest

import simulate
from conftest import data_root
from tidepool.operators.timers import event_time_followups
from tidepool.operators.watermarks import with_watermark
from tidepool.operators.windows import tumbling
from tidepool.plans import eventtime
from pyspark.sql import functions as F

ARRIVAL = ["arrival_ms", "seq"]
SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint, arrival_ms bigint"


def clicks(spark, times, users=None):
    users = users or ["a"] * len(times)
    return spark.createDataFrame([(i, u, "/x", t, 1000 + i) for i, (u, t) in enumerate(zip(users, times))], SCHEMA)


def windowed(spark, times, users=None, delay=0):
    return tumbling(with_watermark(clicks(spark, times, users), ARRIVAL, "ts_ms", delay), "ts_ms", 5000)


def test_watermark_trace_with_delay(spark):
    t = with_watermark(clicks(spark, [1000, 3000, 6000, 2000, 7000]), ARRIVAL, "ts_ms", 2000)
    rows = {r.seq: (r.wm_before, r.wm_after, r.late) for r in t.collect()}
    assert [rows[i][1] for i in range(5)] == [-1001, 999, 3999, 3999, 4999]
    assert rows[0][0] is None and not rows[0][2]


def test_timer_example(spark):
    t = with_watermark(clicks(spark, [1000, 11000, 11001]), ARRIVAL, "ts_ms", 0)
    got = sorted(tuple(r) for r in event_time_followups(t, ["user_name"], ARRIVAL, "ts_ms", 10000,
                                                        F.col("ts_ms"), 1).collect())
    assert got == [("a", 11000, 0, 2), ("a", 21000, 1, None), ("a", 21001, 2, None)]


def test_repeated_timer_is_absorbed_while_pending(spark):
    # The same click twice before its timer fires registers one timer; again after it fired, a second one.
    t = with_watermark(clicks(spark, [1000, 1000, 20000, 1000, 30000]), ARRIVAL, "ts_ms", 0)
    got = sorted(tuple(r) for r in event_time_followups(t, ["user_name"], ARRIVAL, "ts_ms", 10000,
                                                        F.col("ts_ms"), 1).collect())
    assert ("a", 11000, 0, 2) in got and ("a", 11000, 3, 4) in got
    assert not any(r[2] == 1 for r in got)


def _rows(folder):
    con = duckdb.connect()
    cols = ["seq", "user_name", "ts_ms", "arrival_ms"]
    return [dict(zip(cols, r)) for r in
            con.execute(f"select {', '.join(cols)} from '{folder}/click_stream.parquet'").fetchall()]


@pytest.mark.parametrize("name,sim", [("allowed_lateness_updates", simulate.allowed_lateness),
                                      ("early_firing_windows", simulate.early_firing),
                                      ("event_time_followups", simulate.event_time_followups)])
def test_matches_row_by_row_simulation(spark, name, sim):
    folder = os.path.join(data_root(), "sf0.001")
    expected = collections.Counter(sim(_rows(folder)))
    got = collections.Counter(tuple(r) for r in getattr(eventtime, name)(spark, folder).collect())
    assert expected == got
