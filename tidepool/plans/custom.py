"""Jobs driven by user-written functions, with the example functions they ship with.

Each job takes the user logic as a parameter; the defaults are the example
functions below, which restate built-in jobs so the two can be compared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import udfs
from tidepool.operators.windows import tumbling
from tidepool.plans.clicks import ARRIVAL, TUMBLING_AVERAGE_SQL, TUMBLING_CLICK_COUNT_SQL, USER, clicks, timed_clicks
from tidepool.plans.sensors import SENSOR_WINDOWS_SQL, valid_readings
from tidepool.plans.words import TOKENIZE_LINES_SQL, lines


# --- example user functions ---------------------------------------------------------

def _text(s: pd.Series) -> pd.Series:
    return s.astype(object).where(s.notna(), "null").astype(str)


def event_text_rows(batch: pd.DataFrame) -> pd.Series:
    """``Event{user='U', url='R', timestamp=T}`` for a batch of (user_name, url, ts_ms) rows, T in UTC."""
    ms = batch["ts_ms"].astype("int64")
    stamp = pd.to_datetime(ms, unit="ms", utc=True).dt.strftime("%Y-%m-%d %H:%M:%S")
    fraction = (ms % 1000).astype(str).str.zfill(3).str.replace(r"0{1,2}$", "", regex=True)
    return ("Event{user='" + _text(batch["user_name"]) + "', url='" + _text(batch["url"]) +
            "', timestamp=" + stamp + "." + fraction + "}")


def word_pairs(batch: pd.DataFrame) -> pd.DataFrame:
    """(word, 1) per token of each line: split at U+0020, trailing empty tokens dropped."""
    value = batch["value"]
    stripped = value.str.rstrip(" ")
    parts = stripped.str.split(" ", regex=False)
    parts = parts.where(stripped != "", pd.Series([[]] * len(batch), index=batch.index))
    parts = parts.where(value != "", pd.Series([[""]] * len(batch), index=batch.index))
    frame = pd.DataFrame({"seq": batch["seq"], "word": parts})
    frame = frame[frame["word"].map(len) > 0].explode("word")
    frame["position"] = frame.groupby(level=0).cumcount().astype("int32")
    frame["one"] = 1
    return frame[["seq", "position", "word", "one"]].astype({"one": "int32"}).reset_index(drop=True)


def add_counts(a: tuple, b: tuple) -> tuple:
    """The example reduce: keep the first user, add the counts."""
    return (a[0], a[1] + b[1])


def page_changes(a: tuple, b: tuple) -> tuple:
    """The example ordered reduce over (first url, last url, changes): joins two stretches of a user's clicks."""
    return (a[0], b[1], a[2] + b[2] + (a[1] != b[0]))


class MeanTimestamp:
    """The example accumulator: integer sum of event times and a count; the mean as a double.

    The sum is kept in a high and a low part, as millions of event times would overflow one 64-bit number.
    """

    state_schema = "high bigint, low bigint, n bigint"
    result_schema = "avg_ts double"

    def create(self) -> tuple:
        return (0, 0, 0)

    def add(self, acc: tuple, row: tuple) -> tuple:
        high, low = divmod(int(row[0]), 1 << 24)
        return (acc[0] + high, acc[1] + low, acc[2] + 1)

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0], a[1] + b[1], a[2] + b[2])

    def result(self, acc: tuple) -> tuple:
        return (((int(acc[0]) << 24) + int(acc[1])) / int(acc[2]),)


def high_low(key: tuple, rows: list[tuple]) -> list[tuple]:
    """The example whole-window function: one row with the window's highest and lowest temperature."""
    temperatures = [r.temperature for r in rows]
    return [(*key, max(temperatures), min(temperatures))]


# --- jobs -----------------------------------------------------------------------------

def custom_scalar_function(spark: SparkSession, folder: str, fn=event_text_rows) -> DataFrame:
    """A user row function applied to every click with an event time; by default its Event text."""
    c = timed_clicks(spark, folder)
    return udfs.apply_row_function(c, fn, ["user_name", "url", "ts_ms"], "string", "event_text") \
        .select("seq", "event_text")


CUSTOM_SCALAR_FUNCTION_SQL = r"""
SELECT seq, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') ||
       ''', timestamp=' || regexp_replace(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g'),
                                          '0{1,2}$', '') || '}' AS event_text
FROM click_stream WHERE ts_ms IS NOT NULL
"""


def custom_row_generator(spark: SparkSession, folder: str, generator=word_pairs) -> DataFrame:
    """A user generator over text lines; by default one (word, 1) row per token."""
    return udfs.flat_map(lines(spark, folder), generator, "seq bigint, position int, word string, one int")


CUSTOM_ROW_GENERATOR_SQL = TOKENIZE_LINES_SQL.replace("SELECT seq, position, word FROM tok",
                                                      "SELECT seq, position, word, CAST(1 AS INTEGER) AS one FROM tok")


def custom_reduce_window(spark: SparkSession, folder: str, reduce_fn=add_counts) -> DataFrame:
    """Per user and 5-second window, (user, 1) pairs folded with a user reduce function."""
    w = tumbling(timed_clicks(spark, folder), "ts_ms", 5000).select(
        "user_name", "window_start", "window_end", F.col("user_name").alias("first_user"),
        F.lit(1).cast("bigint").alias("clicks"))
    folded = udfs.reduce_groups(w, ["user_name", "window_start", "window_end"], ["first_user", "clicks"], reduce_fn)
    return folded.select("user_name", "window_start", "window_end", "clicks")


CUSTOM_REDUCE_WINDOW_SQL = TUMBLING_CLICK_COUNT_SQL


def custom_accumulator_window(spark: SparkSession, folder: str, accumulator=None) -> DataFrame:
    """Per user and 10-second window, a user accumulator's result; by default the mean event time."""
    w = tumbling(timed_clicks(spark, folder), "ts_ms", 10000)
    return udfs.aggregate_groups(w, ["user_name", "window_start", "window_end"], ["ts_ms"],
                                 accumulator or MeanTimestamp())


CUSTOM_ACCUMULATOR_WINDOW_SQL = TUMBLING_AVERAGE_SQL


def custom_whole_window(spark: SparkSession, folder: str, fn=high_low) -> DataFrame:
    """A user function over all readings of each sensor's 5-second window; by default its extremes."""
    w = tumbling(valid_readings(spark, folder), "ts_ms", 5000)
    return udfs.process_groups(w, ["sensor_id", "window_start", "window_end"], fn,
                               "sensor_id int, window_start bigint, window_end bigint, max_temp int, min_temp int")


CUSTOM_WHOLE_WINDOW_SQL = SENSOR_WINDOWS_SQL


def custom_ordered_reduce(spark: SparkSession, folder: str, reduce_fn=page_changes) -> DataFrame:
    """Each user's clicks folded in arrival order by a user function; by default how often the page changed."""
    own = clicks(spark, folder).select(*USER, *ARRIVAL, F.col("url").alias("first_url"), F.col("url").alias("last_url"),
                                       F.lit(0).cast("bigint").alias("changes"))
    return udfs.reduce_in_order(own, USER, ARRIVAL, ["first_url", "last_url", "changes"], reduce_fn)


CUSTOM_ORDERED_REDUCE_SQL = """
WITH o AS (SELECT user_name, url, row_number() OVER w AS n, lag(url) OVER w AS before
           FROM click_stream WINDOW w AS (PARTITION BY user_name ORDER BY arrival_ms, seq))
SELECT user_name, arg_min({'u': url}, n).u AS first_url, arg_max({'u': url}, n).u AS last_url,
       count(*) FILTER (n > 1 AND url IS DISTINCT FROM before) AS changes
FROM o GROUP BY user_name
"""
