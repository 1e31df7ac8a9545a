"""Properties on generated inputs: the parallel scan equals a sequential one for any block count,
watermarks never fall, and main plus late rows equal the input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.scan import BLOCK, Running, cut, ordered_scan
from tidepool.operators.watermarks import with_watermark

SCHEMA = "seq bigint, user_name string, ts_ms bigint, arrival_ms bigint"

rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, "hot", "hot", "hot", "a", "A", " a"]),
              st.one_of(st.none(), st.integers(-10_000, 50_000)),
              st.integers(0, 30)),
    min_size=1, max_size=60)


def _frame(spark, rows):
    return spark.createDataFrame([(i, u, t, a) for i, (u, t, a) in enumerate(rows)], SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, blocks=st.integers(1, 9))
def test_scan_equals_sequential_for_any_blocks(spark, rows, blocks):
    df = _frame(spark, rows)
    got = {r.seq: (r.n, r.m) for r in ordered_scan(
        df, ["arrival_ms", "seq"], [Running("n", "sum", F.lit(1)), Running("m", "max", F.col("ts_ms"))],
        ["user_name"], blocks=blocks).collect()}
    state = {}
    for seq, (user, ts, arr) in sorted(enumerate(rows), key=lambda x: (x[1][2], x[0])):
        n, m = state.get(user, (0, None))
        m = ts if m is None else (m if ts is None else max(m, ts))
        state[user] = (n + 1, m)
        assert got[seq] == (n + 1, m)


def test_rows_of_one_time_are_split_between_blocks(spark):
    df = _frame(spark, [("hot", 5, 7)] * 300)
    slices = cut(df, ["arrival_ms", "seq"], ["user_name"], blocks=6)
    sizes = [r["count"] for r in slices.place(df).groupBy(BLOCK).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 150
    scanned = ordered_scan(df, ["arrival_ms", "seq"], [Running("n", "sum", F.lit(1))], ["user_name"], blocks=6)
    assert all(r.n == r.seq + 1 for r in scanned.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, delay=st.sampled_from([0, 2000]))
def test_watermark_laws(spark, rows, delay):
    df = _frame(spark, rows).where("ts_ms is not null")
    traced = sorted(with_watermark(df, ["arrival_ms", "seq"], "ts_ms", delay).collect(),
                    key=lambda r: (r.arrival_ms, r.seq))
    marks = [r.wm_after for r in traced]
    assert marks == sorted(marks)
    assert all(a.wm_after == b.wm_before for a, b in zip(traced, traced[1:]))
    if traced:
        assert traced[0].wm_before is None and not traced[0].late
    late = sum(r.late for r in traced)
    assert late + sum(not r.late for r in traced) == df.count()
