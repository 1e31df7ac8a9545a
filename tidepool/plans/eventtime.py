"""Event-time jobs on the click stream: watermarks, late data, firing and timers.

One watermark is shared by all users and moves after every row in arrival
order ``(arrival_ms, seq)``: ``wm_after = max(ts_ms so far) - delay - 1`` and
``wm_before`` is the previous row's value, null before the first row.  Rows
with a null ``ts_ms`` are not considered.  Windows are 5-second tumbling
windows per user, compared exactly with null as its own user.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to
from tidepool.operators import lateness as lt
from tidepool.operators.routing import route
from tidepool.operators.scan import Running, ordered_scan
from tidepool.operators.timers import event_time_followups as _followups
from tidepool.operators.watermarks import with_watermark
from tidepool.operators.windows import tumbling, window_counts
from tidepool.plans.clicks import ARRIVAL, USER, timed_clicks
from tidepool.session import saved
from tidepool.sinks.outputs import delivered

SIZE = 5000

_TRACE_SQL = """
WITH t AS (
  SELECT seq, user_name, ts_ms, arrival_ms,
         max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) - {lag} AS wm_after,
         max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {lag}
           AS wm_before
  FROM click_stream WHERE ts_ms IS NOT NULL)
"""


def traced(spark: SparkSession, folder: str, delay_ms: int = 0,
           formula: Callable[[Column], Column] | None = None, advance: Column | None = None) -> DataFrame:
    """Considered clicks with ``wm_before``, ``wm_after`` and ``late``."""
    return with_watermark(timed_clicks(spark, folder), ARRIVAL, "ts_ms", delay_ms, formula, advance)


# --- watermark traces ---------------------------------------------------------------

def bounded_watermark_trace(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    """Each click with the shared watermark tolerating ``delay_ms`` of disorder, and its lateness."""
    return traced(spark, folder, delay_ms).select("seq", "ts_ms", "wm_before", "wm_after", "late")


BOUNDED_WATERMARK_TRACE_SQL = _TRACE_SQL.format(lag=2001) + """
SELECT seq, ts_ms, wm_before, wm_after, coalesce(ts_ms < wm_before, false) AS late FROM t
"""


def monotonic_watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the watermark for time-ordered input (no delay), and its lateness."""
    return bounded_watermark_trace(spark, folder, 0)


MONOTONIC_WATERMARK_TRACE_SQL = _TRACE_SQL.format(lag=1) + """
SELECT seq, ts_ms, wm_before, wm_after, coalesce(ts_ms < wm_before, false) AS late FROM t
"""


def periodic_formula(m: Column) -> Column:
    """The example user watermark: running maximum minus 2,000 minus 1."""
    return m - F.lit(2000) - F.lit(1)


def custom_periodic_watermark(spark: SparkSession, folder: str,
                              formula: Callable[[Column], Column] = periodic_formula) -> DataFrame:
    """Each click with a user watermark formula applied to the running maximum event time."""
    return traced(spark, folder, formula=formula).select("seq", "ts_ms", "wm_before", "wm_after", "late")


CUSTOM_PERIODIC_WATERMARK_SQL = BOUNDED_WATERMARK_TRACE_SQL

DELAYS_MS = (0, 2_000, 60_000, 3_600_000, 86_400_000)


def lateness_by_delay(spark: SparkSession, folder: str, delays_ms=DELAYS_MS) -> DataFrame:
    """How many clicks each candidate watermark delay would mark late; one scan serves all delays."""
    prev = ordered_scan(timed_clicks(spark, folder), ARRIVAL, [Running(None, "max", F.col("ts_ms"), before="__mb")])
    sums = [F.count(F.when(F.col("ts_ms") < F.col("__mb") - F.lit(d + 1), F.lit(1))).alias(f"d{i}")
            for i, d in enumerate(delays_ms)]
    totals = prev.agg(F.count(F.lit(1)).alias("rows"), *sums)
    per_delay = F.array(*[F.struct(F.lit(d).cast("bigint").alias("delay_ms"), F.col(f"d{i}").alias("late_rows"))
                          for i, d in enumerate(delays_ms)])
    return (totals.select("rows", F.explode(per_delay).alias("p"))
                  .select("p.delay_ms", "rows", "p.late_rows",
                          F.try_divide("p.late_rows", "rows").alias("late_fraction")))


LATENESS_BY_DELAY_SQL = """
WITH t AS (SELECT ts_ms, max(ts_ms) OVER (ORDER BY arrival_ms, seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
           FROM click_stream WHERE ts_ms IS NOT NULL),
     d AS (SELECT CAST(v AS BIGINT) AS delay_ms FROM (VALUES (0), (2000), (60000), (3600000), (86400000)) x(v))
SELECT delay_ms, count(*) AS rows, count(*) FILTER (WHERE ts_ms < mb - delay_ms - 1) AS late_rows,
       CAST(count(*) FILTER (WHERE ts_ms < mb - delay_ms - 1) AS DOUBLE) / count(*) AS late_fraction
FROM t, d GROUP BY delay_ms
"""


# --- late data ------------------------------------------------------------------------

def late_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each click written to the output 'late' when behind the shared watermark, else to 'main'."""
    t = traced(spark, folder)
    split = route(t, {"main": (~F.col("late"), ["seq", "ts_ms"]), "late": (F.col("late"), ["seq", "ts_ms"])})
    return delivered(split.select("seq", "ts_ms", "output"), "late-rows", "output")


LATE_ROW_SPLIT_SQL = _TRACE_SQL.format(lag=1) + """
SELECT seq, ts_ms, CASE WHEN coalesce(ts_ms < wm_before, false) THEN 'late' ELSE 'main' END AS output FROM t
"""

_WINDOWED_SQL = """,
w AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
              ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end FROM t),
adv AS (SELECT seq AS fseq, arrival_ms AS farr, coalesce(wm_before, CAST(-9000000000000000000 AS BIGINT)) AS lo,
               wm_after AS hi
        FROM t WHERE wm_before IS NULL OR wm_after > wm_before)
"""


def _windowed(spark: SparkSession, folder: str, delay_ms: int = 0, advance: Column | None = None,
              formula=None) -> DataFrame:
    return tumbling(traced(spark, folder, delay_ms, formula, advance), "ts_ms", SIZE)


def late_drop_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """5-second counts per user, leaving out rows whose window had closed before they arrived."""
    w = _windowed(spark, folder)
    return window_counts(w.where(~lt.closed_before(0)), USER)


LATE_DROP_WINDOW_COUNT_SQL = _TRACE_SQL.format(lag=1) + _WINDOWED_SQL + """
SELECT user_name, window_start, window_end, count(*) AS clicks FROM w
WHERE NOT coalesce(wm_before >= window_end - 1, false) GROUP BY ALL
"""


def window_count_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose live count, without late rows and with redeliveries, differs from their number of distinct clicks."""
    w = _windowed(spark, folder)
    key = ["user_name", "window_start", "window_end"]
    live = w.groupBy(*key).agg(F.count(F.when(~lt.closed_before(0), 1)).alias("live_clicks"), F.lit(0).cast("bigint").alias("true_clicks"))
    once = tumbling(timed_clicks(spark, folder), "ts_ms", SIZE).select(*key, "url", "ts_ms").distinct()
    true = once.groupBy(*key).agg(F.lit(0).cast("bigint").alias("live_clicks"), F.count(F.lit(1)).alias("true_clicks"))
    both = live.union(true).groupBy(*key).agg(F.sum("live_clicks").alias("live_clicks"), F.sum("true_clicks").alias("true_clicks"))
    return both.where(F.col("live_clicks") != F.col("true_clicks"))


WINDOW_COUNT_CORRECTIONS_SQL = _TRACE_SQL.format(lag=1) + _WINDOWED_SQL + """,
live AS (SELECT user_name, window_start, window_end,
                count(*) FILTER (WHERE NOT coalesce(wm_before >= window_end - 1, false)) AS live_clicks FROM w GROUP BY ALL),
once AS (SELECT DISTINCT user_name, url, ts_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start
         FROM click_stream WHERE ts_ms IS NOT NULL),
n AS (SELECT user_name, window_start, count(*) AS true_clicks FROM once GROUP BY ALL)
SELECT l.user_name, l.window_start, l.window_end, live_clicks, true_clicks FROM live l JOIN n
ON l.user_name IS NOT DISTINCT FROM n.user_name AND l.window_start = n.window_start WHERE live_clicks <> true_clicks
"""


def late_window_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts of the on-time rows, written to the output 'window', and every expired row on its own, to 'late'."""
    w = _windowed(spark, folder).withColumn("__late", lt.closed_before(0))
    counts = window_counts(w.where(~F.col("__late")), USER).select(
        F.lit("window").alias("output"), "user_name", "window_start", "window_end", "clicks",
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("ts_ms"))
    late = w.where(F.col("__late")).select(
        F.lit("late").alias("output"), "user_name", "window_start", "window_end",
        F.lit(None).cast("bigint").alias("clicks"), "seq", "ts_ms")
    return delivered(counts.unionByName(late), "window-outputs", "output")


LATE_WINDOW_SIDE_OUTPUT_SQL = _TRACE_SQL.format(lag=1) + _WINDOWED_SQL + """
SELECT 'window' AS output, user_name, window_start, window_end, count(*) AS clicks,
       CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS ts_ms
FROM w WHERE NOT coalesce(wm_before >= window_end - 1, false) GROUP BY ALL
UNION ALL
SELECT 'late', user_name, window_start, window_end, NULL, seq, ts_ms
FROM w WHERE coalesce(wm_before >= window_end - 1, false)
"""


#: What later steps need of a traced click.
_TRACED = [*USER, *ARRIVAL, "ts_ms", "wm_before", "wm_after"]


# --- firing ---------------------------------------------------------------------------

def _fired_counts(spark: SparkSession, folder: str, delay_ms: int, advance: Column, lag_ms: int,
                  formula=None, carry=("seq",)) -> DataFrame:
    w = _windowed(spark, folder, delay_ms, advance if advance is not None else None, formula)
    counts = saved(window_counts(w.where(~lt.closed_before(0)), USER))
    return lt.window_closings(timed_clicks(spark, folder), counts, ARRIVAL, list(carry), advance, lag_ms, SIZE)


def on_time_window_firing(spark: SparkSession, folder: str) -> DataFrame:
    """5-second counts per user, each emitted when the shared watermark reaches the window's last millisecond."""
    fired = _fired_counts(spark, folder, 0, F.col("ts_ms"), 1)
    return fired.select("user_name", "window_start", "window_end", "clicks", F.col("hit.seq").alias("fired_at_seq"))


ON_TIME_WINDOW_FIRING_SQL = _TRACE_SQL.format(lag=1) + _WINDOWED_SQL + """,
c AS (SELECT user_name, window_start, window_end, count(*) AS clicks FROM w
      WHERE NOT coalesce(wm_before >= window_end - 1, false) GROUP BY ALL)
SELECT user_name, window_start, window_end, clicks, fseq AS fired_at_seq
FROM c LEFT JOIN adv ON c.window_end - 1 > adv.lo AND c.window_end - 1 <= adv.hi
"""


def marker_advance(marker_user: str = "1") -> Column:
    """Only rows of the marker user move the punctuated watermark."""
    return F.when(F.col("user_name") == F.lit(marker_user), F.col("ts_ms"))


def punctuated_watermark_windows(spark: SparkSession, folder: str, marker_user: str = "1") -> DataFrame:
    """5-second counts per user under a watermark moved only by the marker user's rows, to their own time."""
    adv = marker_advance(marker_user)
    fired = _fired_counts(spark, folder, 0, adv, 0, formula=lambda m: m)
    return fired.select("user_name", "window_start", "window_end", "clicks", F.col("hit.seq").alias("fired_at_seq"))


PUNCTUATED_WATERMARK_WINDOWS_SQL = """
WITH t AS (
  SELECT seq, user_name, ts_ms, arrival_ms,
         max(CASE WHEN user_name = '1' THEN ts_ms END) OVER (ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING)
           AS wm_after,
         max(CASE WHEN user_name = '1' THEN ts_ms END) OVER (ORDER BY arrival_ms, seq
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS wm_before
  FROM click_stream WHERE ts_ms IS NOT NULL),
w AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
              ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end FROM t),
adv AS (SELECT seq AS fseq, coalesce(wm_before, CAST(-9000000000000000000 AS BIGINT)) AS lo, wm_after AS hi
        FROM t WHERE wm_after IS NOT NULL AND (wm_before IS NULL OR wm_after > wm_before)),
c AS (SELECT user_name, window_start, window_end, count(*) AS clicks FROM w
      WHERE NOT coalesce(wm_before >= window_end - 1, false) GROUP BY ALL)
SELECT user_name, window_start, window_end, clicks, fseq AS fired_at_seq
FROM c LEFT JOIN adv ON c.window_end - 1 > adv.lo AND c.window_end - 1 <= adv.hi
"""


def window_fire_delay(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    """Per hour of window start, how long after its end each 5-second window is emitted."""
    fired = _fired_counts(spark, folder, delay_ms, F.col("ts_ms"), delay_ms + 1, carry=("seq", "arrival_ms"))
    lag = F.col("hit.arrival_ms") - F.col("window_end")
    return (fired.withColumn("hour_start", floor_to("window_start", 3_600_000))
                 .groupBy("hour_start")
                 .agg(F.count(F.lit(1)).alias("windows"), F.count(F.when(F.col("hit").isNull(), 1)).alias("unfired"),
                      F.avg(lag).alias("avg_lag_ms"), F.max(lag).alias("max_lag_ms")))


WINDOW_FIRE_DELAY_SQL = _TRACE_SQL.format(lag=2001) + _WINDOWED_SQL + """,
c AS (SELECT user_name, window_start, window_end FROM w
      WHERE NOT coalesce(wm_before >= window_end - 1, false) GROUP BY ALL),
f AS (SELECT c.*, farr - window_end AS lag, fseq FROM c LEFT JOIN adv
      ON c.window_end - 1 > adv.lo AND c.window_end - 1 <= adv.hi)
SELECT window_start - ((window_start % 3600000) + 3600000) % 3600000 AS hour_start, count(*) AS windows,
       count(*) FILTER (WHERE fseq IS NULL) AS unfired, avg(lag) AS avg_lag_ms, max(lag) AS max_lag_ms
FROM f GROUP BY 1
"""


def allowed_lateness_updates(spark: SparkSession, folder: str, lateness_ms: int = 3000) -> DataFrame:
    """5-second counts fired on time, re-emitted in full for each late row within the allowed lateness."""
    w = saved(_windowed(spark, folder).select(*_TRACED, "window_start", "window_end"))
    return lt.allowed_lateness_emissions(w, USER, ARRIVAL, lateness_ms, SIZE, F.col("ts_ms"), 1)


def early_firing_windows(spark: SparkSession, folder: str, interval_ms: int = 1000) -> DataFrame:
    """5-second counts emitted each time the watermark passes a whole second, then once as final."""
    w = saved(_windowed(spark, folder).select(*_TRACED, "window_start", "window_end"))
    return lt.early_firing_emissions(w, USER, ARRIVAL, SIZE, interval_ms, F.col("ts_ms"), 1)


# --- timers -----------------------------------------------------------------------------

def event_time_followups(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """Per-user follow-ups ``delay_ms`` after each click in event time, with the row that fires each."""
    return _followups(saved(traced(spark, folder).select(*_TRACED)), USER, ARRIVAL, "ts_ms", delay_ms, F.col("ts_ms"), 1)
