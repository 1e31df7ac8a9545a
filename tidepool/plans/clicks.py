"""Click-stream jobs: mapping, routing, windows, running aggregates and shards.

The click stream's arrival order is ``(arrival_ms, seq)``.  User names are
compared exactly (case and spaces count) and a null user is a key of its own.
Jobs that use event time consider the rows with a non-null ``ts_ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to
from tidepool.operators import routing, sharding
from tidepool.operators.scan import Running, global_rank, ordered_scan
from tidepool.operators.windows import (assigned, count_sliding, count_tumbling, numbered, session_counts,
                                        sliding, tumbling, tumbling_assigner, window_counts)
from tidepool.sinks.outputs import delivered, delivered_single
from tidepool.sources.tables import read_table

ARRIVAL = ["arrival_ms", "seq"]
USER = ["user_name"]
#: Clicks that one task copies to all shards, or tells apart.
TASK_CLICKS = 500_000


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_stream")


def timed_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return clicks(spark, folder).where(F.col("ts_ms").isNotNull())


# --- windows -----------------------------------------------------------------

def tumbling_click_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 5-second epoch-aligned tumbling windows."""
    return window_counts(tumbling(timed_clicks(spark, folder), "ts_ms", 5000), USER)


TUMBLING_CLICK_COUNT_SQL = """
SELECT user_name, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end, count(*) AS clicks
FROM click_stream WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def tumbling_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event time per user and 10-second window: exact integer sum over the count.

    Offsets from the window's start are summed, which a busy window cannot overflow; the starts are added as decimals.
    """
    w = tumbling(timed_clicks(spark, folder), "ts_ms", 10000)
    sums = w.groupBy("user_name", "window_start", "window_end").agg(
        F.sum(F.col("ts_ms") - F.col("window_start")).alias("__offsets"), F.count(F.lit(1)).alias("__n"))
    starts = F.col("window_start").cast("decimal(19,0)") * F.col("__n").cast("decimal(18,0)")
    total = (starts + F.col("__offsets")).cast("double")
    return sums.select("user_name", "window_start", "window_end", (total / F.col("__n")).alias("avg_ts"))


TUMBLING_AVERAGE_SQL = """
SELECT user_name, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end,
       CAST(sum(ts_ms) AS DOUBLE) / count(*) AS avg_ts
FROM click_stream WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def sliding_click_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 1-hour windows starting every 15 minutes."""
    return window_counts(sliding(timed_clicks(spark, folder), "ts_ms", 3_600_000, 900_000), USER)


SLIDING_CLICK_COUNT_SQL = """
WITH c AS (SELECT user_name, ts_ms, ts_ms - ((ts_ms % 900000) + 900000) % 900000 AS last_start
           FROM click_stream WHERE ts_ms IS NOT NULL),
     k AS (SELECT * FROM range(4) t(k))
SELECT user_name, last_start - k * 900000 AS window_start, last_start - k * 900000 + 3600000 AS window_end,
       count(*) AS clicks
FROM c, k GROUP BY ALL
"""


def hot_urls(spark: SparkSession, folder: str, ranks: int = 10) -> DataFrame:
    """The most clicked URLs of every one-hour window, a new window starting every 15 minutes.

    Clicks are counted per quarter of an hour first, so only those counts are copied into the four windows that hold them.
    """
    quarter = floor_to("ts_ms", 900_000).alias("ts_ms")
    counts = timed_clicks(spark, folder).where(F.col("url").isNotNull()).groupBy(quarter, "url").count()
    windows = sliding(counts, "ts_ms", 3_600_000, 900_000).groupBy("window_start", "window_end", "url") \
        .agg(F.sum("count").alias("clicks"))
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("clicks"), "url")
    return (windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
                   .select("window_start", "window_end", "rank", "url", "clicks"))


HOT_URLS_SQL = """
WITH w AS (SELECT ts_ms - ((ts_ms % 900000) + 900000) % 900000 - k * 900000 AS window_start, url
           FROM click_stream, range(4) r(k) WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
     c AS (SELECT window_start, url, count(*) AS clicks FROM w GROUP BY ALL),
     n AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, url) AS rank FROM c)
SELECT window_start, window_start + 3600000 AS window_end, CAST(rank AS INTEGER) AS rank, url, clicks FROM n WHERE rank <= 10
"""


def session_click_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per user separated by more than one minute of event time, with their click counts."""
    return session_counts(timed_clicks(spark, folder), USER, "ts_ms", "seq", 60_000)


SESSION_CLICK_COUNT_SQL = """
WITH o AS (SELECT user_name, ts_ms, seq,
                  lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev
           FROM click_stream WHERE ts_ms IS NOT NULL),
     s AS (SELECT user_name, ts_ms,
                  sum(CASE WHEN prev IS NULL OR ts_ms - prev > 60000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
           FROM o)
SELECT user_name, min(ts_ms) AS session_start, max(ts_ms) + 60000 AS session_end, count(*) AS clicks
FROM s GROUP BY user_name, sid
"""


def custom_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in windows picked by a user rule; here 30-second tumbling windows."""
    return window_counts(assigned(timed_clicks(spark, folder), tumbling_assigner(30_000), "ts_ms"), USER)


CUSTOM_WINDOW_ASSIGN_SQL = """
SELECT user_name, ts_ms - ((ts_ms % 30000) + 30000) % 30000 AS window_start,
       ts_ms - ((ts_ms % 30000) + 30000) % 30000 + 30000 AS window_end, count(*) AS clicks
FROM click_stream WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def evicting_window_count(spark: SparkSession, folder: str, evicted: str = "guest") -> DataFrame:
    """5-second counts per user after evicting one user's rows; emptied windows report zero."""
    w = tumbling(timed_clicks(spark, folder), "ts_ms", 5000)
    return window_counts(w, USER, counted=~F.col("user_name").eqNullSafe(F.lit(evicted)))


EVICTING_WINDOW_COUNT_SQL = """
SELECT user_name, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end,
       count(*) FILTER (WHERE user_name IS DISTINCT FROM 'guest') AS clicks
FROM click_stream WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, one result per 100 consecutive clicks in arrival order."""
    return count_tumbling(clicks(spark, folder), USER, ARRIVAL, 100)


COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT user_name, seq,
                  row_number() OVER (PARTITION BY user_name ORDER BY arrival_ms, seq) AS rn FROM click_stream)
SELECT user_name, CAST((rn - 1) // 100 AS BIGINT) AS window_index,
       arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq, count(*) AS clicks
FROM n GROUP BY ALL HAVING count(*) = 100
"""


def count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, every 10 clicks, the span of that user's last 100 clicks."""
    return count_sliding(clicks(spark, folder), USER, ARRIVAL, 100, 10)


COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT user_name, seq,
                  row_number() OVER (PARTITION BY user_name ORDER BY arrival_ms, seq) AS rn,
                  first_value(seq) OVER (PARTITION BY user_name ORDER BY arrival_ms, seq
                                         ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS first_seq
           FROM click_stream)
SELECT user_name, CAST(rn // 10 AS BIGINT) AS fire_index, first_seq, seq AS last_seq,
       CAST(least(rn, 100) AS BIGINT) AS clicks
FROM n WHERE rn % 10 = 0
"""


def processing_time_followups(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """Follow-ups 10 s after each arrival by the recorded wall clock; one timer per user and time."""
    c = clicks(spark, folder)
    return c.groupBy("user_name", (F.col("arrival_ms") + F.lit(delay_ms)).alias("timer_ms")).agg(
        F.count(F.lit(1)).alias("arrivals"))


PROCESSING_TIME_FOLLOWUPS_SQL = """
SELECT user_name, arrival_ms + 10000 AS timer_ms, count(*) AS arrivals FROM click_stream GROUP BY ALL
"""


# --- mapping and routing -------------------------------------------------------

def click_to_user_one(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as the pair (user, 1)."""
    return clicks(spark, folder).select("seq", "user_name", F.lit(1).cast("int").alias("one"))


CLICK_TO_USER_ONE_SQL = "SELECT seq, user_name, CAST(1 AS INTEGER) AS one FROM click_stream"


def click_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every click written to the outputs 'main' and 'side-output', both keeping the click's fields."""
    cols = ["seq", "user_name", "url", "ts_ms"]
    routes = {
        "main": (F.lit(True), cols),
        "side-output": (F.lit(True), cols),
    }
    return delivered(routing.route(clicks(spark, folder), routes), "click-outputs", "output")


CLICK_SIDE_OUTPUTS_SQL = """
SELECT o.output, seq, user_name, url, ts_ms
FROM click_stream, (VALUES ('main'), ('side-output')) o(output)
"""


# --- running aggregates ----------------------------------------------------------

def running_visit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Visits so far per user at every click, in arrival order."""
    return numbered(clicks(spark, folder), USER, ARRIVAL, "visits").select("seq", "user_name", "visits")


RUNNING_VISIT_COUNT_SQL = """
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY arrival_ms, seq
                                      ROWS UNBOUNDED PRECEDING) AS visits
FROM click_stream
"""


def _running_extreme(spark: SparkSession, folder: str, op: str) -> DataFrame:
    first = F.struct(F.col("arrival_ms"), F.col("seq"), F.col("url"))
    scanned = ordered_scan(timed_clicks(spark, folder), ARRIVAL,
                           [Running("__ts", op, F.col("ts_ms")), Running("__first", "min", first)], USER)
    return scanned.select("seq", "user_name", F.col("__first.url").alias("url"), F.col("__ts").alias("ts_ms"))


def running_max_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum event time per user; url stays the user's first one."""
    return _running_extreme(spark, folder, "max")


def running_min_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum event time per user; url stays the user's first one."""
    return _running_extreme(spark, folder, "min")


_RUNNING_EXTREME_SQL = """
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) AS url,
       {op}(ts_ms) OVER (PARTITION BY user_name ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) AS ts_ms
FROM click_stream WHERE ts_ms IS NOT NULL
"""
RUNNING_MAX_TIMESTAMP_SQL = _RUNNING_EXTREME_SQL.format(op="max")
RUNNING_MIN_TIMESTAMP_SQL = _RUNNING_EXTREME_SQL.format(op="min")


def running_max_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """At every click, the user's row with the largest event time so far; the earlier arrival wins ties."""
    # Minimum of (NOT ts, arrival): the largest ts first, then the earliest arrival.
    best = F.struct(F.bitwise_not("ts_ms").alias("k"), "arrival_ms", "seq", "url", "ts_ms")
    scanned = ordered_scan(timed_clicks(spark, folder), ARRIVAL, [Running("__best", "min", best)], USER)
    return scanned.select("seq", "user_name", F.col("__best.seq").alias("best_seq"),
                          F.col("__best.url").alias("url"), F.col("__best.ts_ms").alias("ts_ms"))


RUNNING_MAX_BY_ROW_SQL = """
WITH b AS (SELECT seq, user_name,
                  min((-ts_ms, arrival_ms, seq)) OVER (PARTITION BY user_name ORDER BY arrival_ms, seq
                                                       ROWS UNBOUNDED PRECEDING) AS best
           FROM click_stream WHERE ts_ms IS NOT NULL)
SELECT b.seq, b.user_name, c.seq AS best_seq, c.url, c.ts_ms
FROM b JOIN click_stream c ON c.seq = b.best[3]
"""


def running_leader(spark: SparkSession, folder: str) -> DataFrame:
    """After every click, the user with the most visits so far; the newer row wins a tie."""
    visits = numbered(clicks(spark, folder), USER, ARRIVAL, "visits")
    top = F.struct("visits", "arrival_ms", "seq", "user_name")
    led = ordered_scan(visits, ARRIVAL, [Running("__top", "max", top)])
    return led.select("seq", F.col("__top.user_name").alias("leader"), F.col("__top.visits").alias("leader_visits"))


RUNNING_LEADER_SQL = """
WITH v AS (SELECT seq, arrival_ms, user_name,
                  count(*) OVER (PARTITION BY user_name ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) AS visits
           FROM click_stream),
     m AS (SELECT seq, max((visits, arrival_ms, seq)) OVER (ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) AS top
           FROM v)
SELECT m.seq, v.user_name AS leader, v.visits AS leader_visits FROM m JOIN v ON v.seq = m.top[3]
"""


# --- shards ----------------------------------------------------------------------

ALL_COLS = ["seq", "user_name", "url", "ts_ms", "arrival_ms"]


def _sharded(rows: DataFrame) -> DataFrame:
    """Written with one folder for each shard, and read back."""
    return delivered(rows, "click-shards", "shard", gather=True)


def shard_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Clicks laid out in ``n`` shards, every user wholly in one."""
    return _sharded(sharding.by_key(clicks(spark, folder), ["user_name"], n).select(*ALL_COLS, "shard"))


def shard_random(spark: SparkSession, folder: str, n: int = 8, seed: int = 7) -> DataFrame:
    """Clicks spread over ``n`` shards by a seeded hash of ``seq``, repeatably."""
    return _sharded(sharding.spread(clicks(spark, folder), "seq", n, seed).select(*ALL_COLS, "shard"))


def shard_round_robin(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Clicks dealt to ``n`` shards in turn in arrival order."""
    dealt = sharding.round_robin(clicks(spark, folder), ARRIVAL, n).select("seq", "shard")
    return delivered(dealt, "click-shards", "shard")


SHARD_ROUND_ROBIN_SQL = """
SELECT seq, CAST((row_number() OVER (ORDER BY arrival_ms, seq) - 1) % 4 AS INTEGER) AS shard FROM click_stream
"""


def shard_rescale(spark: SparkSession, folder: str, factor: int = 2) -> DataFrame:
    """Each of 2 source shards (``seq mod 2``) split in turn among its own ``factor`` targets."""
    c = clicks(spark, folder).withColumn("source_shard", F.pmod(F.col("seq"), F.lit(2)).cast("int"))
    split = sharding.rescale(c, "source_shard", ARRIVAL, factor).select("seq", "source_shard", "shard")
    return delivered(split, "click-shards", "shard")


SHARD_RESCALE_SQL = """
WITH s AS (SELECT seq, arrival_ms, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS source_shard FROM click_stream)
SELECT seq, source_shard,
       CAST(source_shard * 2 + (row_number() OVER (PARTITION BY source_shard ORDER BY arrival_ms, seq) - 1) % 2
            AS INTEGER) AS shard
FROM s
"""


def shard_replicate(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Every click copied to each of ``n`` shards, by tasks that each take a bounded number of clicks."""
    rows = clicks(spark, folder).select("seq", "user_name", "url", "ts_ms")
    shared_out = rows.repartition(rows.count() // TASK_CLICKS + 1, "seq")
    return delivered(sharding.replicate(shared_out, n), "click-shards", "shard")


SHARD_REPLICATE_SQL = """
SELECT seq, user_name, url, ts_ms, CAST(s AS INTEGER) AS shard FROM click_stream, range(4) t(s)
"""


def shard_single(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user, aggregated in parallel, then gathered in shard 0 and written as one file."""
    per_user = clicks(spark, folder).groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))
    return delivered_single(sharding.single(per_user), "clicks-per-user")


SHARD_SINGLE_SQL = """
SELECT user_name, count(*) AS clicks, CAST(0 AS INTEGER) AS shard FROM click_stream GROUP BY user_name
"""


def shard_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Shards chosen by a user rule: the user name's length in code points, modulo 4 (null: 0)."""
    rule = F.pmod(F.coalesce(F.length("user_name"), F.lit(0)), F.lit(4))
    return _sharded(sharding.by_rule(clicks(spark, folder), rule).select("seq", "user_name", "shard"))


SHARD_CUSTOM_SQL = """
SELECT seq, user_name, CAST(coalesce(length(user_name), 0) % 4 AS INTEGER) AS shard FROM click_stream
"""


# --- traffic ------------------------------------------------------------------------

def _page(url: str = "url"):
    return F.substring_index(url, "?", 1)


def page_traffic_report(spark: SparkSession, folder: str, size_ms: int = 3_600_000) -> DataFrame:
    """Clicks and distinct visitors of every hour, by page and (page null) for the whole site; redelivered clicks count once.

    Rows are first combined by hour, page and user, so a busy page or user reaches the last steps as few rows.
    """
    hour = floor_to("ts_ms", size_ms).alias("hour_start")
    rows = timed_clicks(spark, folder).where("url is not null").select(hour, _page().alias("page"), "user_name", "url", "ts_ms")
    tasks, own = rows.count() // TASK_CLICKS + 1, ["hour_start", "page", "user_name"]
    by_user = rows.repartition(tasks, *own).distinct().groupBy(*own).agg(F.count("*").alias("clicks"))
    levels = by_user.withColumn("page", F.explode(F.array("page", F.lit(None).cast("string"))))
    users = levels.repartition(tasks, *own).groupBy(*own).agg(F.sum("clicks").alias("clicks"))
    return users.groupBy("hour_start", "page").agg(F.sum("clicks").alias("clicks"), F.count("user_name").alias("visitors"))


PAGE_TRAFFIC_REPORT_SQL = """
WITH o AS (SELECT DISTINCT user_name, url, ts_ms FROM click_stream WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
     p AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start, split_part(url, '?', 1) AS page, user_name FROM o)
SELECT hour_start, page, count(*) AS clicks, count(DISTINCT user_name) AS visitors FROM p GROUP BY hour_start, page
UNION ALL
SELECT hour_start, NULL, count(*), count(DISTINCT user_name) FROM p GROUP BY hour_start
"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each page is followed by each other page in users' clicks by event time, and by how many users.

    The click before each one comes from an ordered scan, which also spreads users with very many clicks.
    """
    whole = timed_clicks(spark, folder).where("user_name is not null and url is not null")
    once = whole.groupBy("user_name", "url", "ts_ms").agg(F.min(F.struct(*ARRIVAL)).alias("first"))
    order = ["ts_ms", *ARRIVAL]
    moves = once.select("user_name", "ts_ms", "first.*", _page().alias("to_page"))
    before = ordered_scan(moves, order, [Running(None, "max", F.struct(*order, "to_page"), before="before")], USER)
    each = before.select("user_name", F.col("before.to_page").alias("from_page"), "to_page").where("from_page <> to_page")
    users = each.groupBy("from_page", "to_page", "user_name").agg(F.count("*").alias("moves"))
    return users.groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))


PAGE_TRANSITIONS_SQL = """
WITH o AS (SELECT user_name, url, ts_ms, min((arrival_ms, seq)) AS first FROM click_stream
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL),
     m AS (SELECT user_name, split_part(url, '?', 1) AS from_page,
                  lead(split_part(url, '?', 1)) OVER (PARTITION BY user_name ORDER BY ts_ms, first) AS to_page FROM o)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_name) AS users
FROM m WHERE from_page <> to_page GROUP BY ALL
"""
