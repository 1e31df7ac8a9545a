"""Per-key timers fired by the shared event-time watermark.

Each row asks for a timer at ``ts + delay`` for its key.  A timer fires at the
first row, from its registration on, that moves the watermark to at least the
timer's time.  A request for a (key, time) that is still pending is absorbed
by it.

Because the watermark only rises, the firing row of a request made at row r
is the first row whose ``wm_after`` reaches ``max(timer, wm_after(r) + 1)``:
if the watermark is still below the timer, that is the timer's crossing;
otherwise it is the next row that moves the watermark at all.  Requests that
share (key, time, firing row) are one timer, registered by the earliest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.watermarks import crossings, raising


def event_time_followups(traced: DataFrame, keys: Sequence[str], order_by: Sequence[str], ts_col: str,
                         delay_ms: int, advance: Column, lag_ms: int, id_col: str = "seq") -> DataFrame:
    """One row per effective timer: keys, ``timer_ms``, ``registered_seq`` and ``fired_at_seq``.

    ``traced`` carries ``wm_after = running max(advance) - lag_ms``.  A null
    ``fired_at_seq`` means the timer fires only when the input ends.
    """
    timer = F.col(ts_col) + F.lit(delay_ms)
    first = F.struct(*[F.col(c) for c in order_by], F.col(id_col).alias("__id"))
    requests = traced.select(*keys, timer.alias("timer_ms"), first.alias("__reg"),
                             F.greatest(timer, F.col("wm_after") + F.lit(1)).alias("__due"))
    fired = crossings(raising(traced), order_by, [id_col], advance, lag_ms, requests, F.col("__due"))
    # The earliest request in arrival order registers the shared timer.
    return (fired.groupBy(*keys, "timer_ms", F.col(f"hit.{id_col}").alias("fired_at_seq"))
                 .agg(F.min("__reg")["__id"].alias("registered_seq"))
                 .select(*keys, "timer_ms", "registered_seq", "fired_at_seq"))


def processing_time_followups(df: DataFrame, keys: Sequence[str], arrival_col: str, delay_ms: int) -> DataFrame:
    """Timers at ``arrival + delay`` per key; requests for the same key and time share one timer."""
    return df.groupBy(*keys, (F.col(arrival_col) + F.lit(delay_ms)).alias("timer_ms")).agg(
        F.count(F.lit(1)).alias("arrivals"))
