"""Keyed event-time and count windows over epoch-millisecond columns.

Time windows are computed with integer arithmetic on ``bigint`` milliseconds,
so a grouped window aggregate is one partial aggregation, one exchange on the
grouping key and one final aggregation; a hot user is absorbed by the partial
step.  Session and count windows depend on order, so they use the parallel
ordered scan instead of a window partitioned by the (possibly hot) key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to
from tidepool.operators.scan import BLOCK, Running, cut, ordered_scan


def tumbling(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window holding ``ts_col``."""
    start = floor_to(ts_col, size_ms)
    return df.withColumns({"window_start": start, "window_end": start + F.lit(size_ms)})


def sliding(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per window ``[start, start + size)`` holding the row; starts are multiples of ``slide_ms``."""
    copies = -(-size_ms // slide_ms)
    last = floor_to(ts_col, slide_ms)
    start = last - F.col("__k") * F.lit(slide_ms)
    return (df.withColumn("__k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
              .withColumn("window_start", start)
              .where(F.col("window_start") + F.lit(size_ms) > F.col(ts_col))
              .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
              .drop("__k"))


def assigned(df: DataFrame, assigner: Callable[[Column], Column], ts_col: str) -> DataFrame:
    """Windows chosen by a user rule.

    ``assigner`` maps the time column to an ``array<struct<start: bigint, end: bigint>>``
    expression; each row is copied into every window it returns.
    """
    return (df.withColumn("__w", F.explode(assigner(F.col(ts_col))))
              .withColumns({"window_start": F.col("__w.start"), "window_end": F.col("__w.end")})
              .drop("__w"))


def tumbling_assigner(size_ms: int) -> Callable[[Column], Column]:
    """A window rule giving the single epoch-aligned window of ``size_ms``."""
    def rule(ts: Column) -> Column:
        start = floor_to(ts, size_ms)
        return F.array(F.struct(start.alias("start"), (start + F.lit(size_ms)).alias("end")))
    return rule


def window_counts(windowed: DataFrame, keys: Sequence[str], name: str = "clicks",
                  counted: Column | None = None) -> DataFrame:
    """Rows per ``(keys, window)``; ``counted`` restricts what is counted but keeps emptied windows."""
    value = F.count(F.lit(1)) if counted is None else F.count(F.when(counted, F.lit(1)))
    return windowed.groupBy(*keys, "window_start", "window_end").agg(value.alias(name))


def sessions(df: DataFrame, keys: Sequence[str], ts_col: str, tie: str, gap_ms: int,
             blocks: int | None = None) -> DataFrame:
    """Gap sessions per key: rows at most ``gap_ms`` apart (in time order) share a session.

    ``tie`` breaks equal times so the time order is total.  Adds
    ``session_start``, the time of the row that opened the session.
    """
    order = [ts_col, tie]
    slices = cut(df, order, keys, blocks)
    prev = ordered_scan(slices.place(df), order, [Running(None, "max", F.col(ts_col), before="__prev")], keys,
                        slices=slices)
    opens = F.col("__prev").isNull() | (F.col(ts_col) - F.col("__prev") > F.lit(gap_ms))
    marked = prev.withColumn("__open", F.when(opens, F.col(ts_col)))
    started = ordered_scan(marked, order, [Running("session_start", "max", F.col("__open"))], keys, slices=slices)
    return started.drop("__prev", "__open", BLOCK)


def session_counts(df: DataFrame, keys: Sequence[str], ts_col: str, tie: str, gap_ms: int,
                   name: str = "clicks", blocks: int | None = None) -> DataFrame:
    """One row per session: its first time, last time plus the gap, and its row count."""
    s = sessions(df, keys, ts_col, tie, gap_ms, blocks)
    return s.groupBy(*keys, "session_start").agg(
        (F.max(ts_col) + F.lit(gap_ms)).alias("session_end"), F.count(F.lit(1)).alias(name))


def numbered(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "row_number",
             blocks: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order_by`` order."""
    return ordered_scan(df, order_by, [Running(name, "sum", F.lit(1).cast("bigint"))], keys, blocks)


def count_tumbling(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int,
                   id_col: str = "seq", blocks: int | None = None) -> DataFrame:
    """One row per full group of ``size`` consecutive rows of a key; an incomplete tail never fires."""
    first = F.struct(*[F.col(c) for c in order_by], F.col(id_col).alias("__id"))
    return (numbered(df, keys, order_by, "__rn", blocks)
            .withColumn("window_index", F.floor((F.col("__rn") - 1) / F.lit(size)).cast("bigint"))
            .groupBy(*keys, "window_index")
            .agg(F.min(first)["__id"].alias("first_seq"), F.max(first)["__id"].alias("last_seq"),
                 F.count(F.lit(1)).alias("clicks"))
            .where(F.col("clicks") == F.lit(size)))


def count_sliding(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int, slide: int,
                  id_col: str = "seq", blocks: int | None = None) -> DataFrame:
    """Every ``slide`` rows of a key, the last ``size`` rows of that key.

    The first covered row is found by an equi-join on ``(key, row number)``,
    which is unique, so a hot key does not concentrate the join.
    """
    rn = numbered(df, keys, order_by, "__rn", blocks).withColumn("__key", F.struct(*[F.col(k) for k in keys]))
    fires = (rn.where(F.col("__rn") % F.lit(slide) == 0)
               .select("__key", *keys, F.col("__rn"), F.col(id_col).alias("last_seq"),
                       F.greatest(F.col("__rn") - F.lit(size - 1), F.lit(1)).alias("__from")))
    opens = (F.col("__rn") == 1) | ((F.col("__rn") + F.lit(size - 1)) % F.lit(slide) == 0)  # rows that begin a firing
    starts = rn.where(opens).select("__key", F.col("__rn").alias("__from"), F.col(id_col).alias("first_seq"))
    return (fires.join(starts, on=["__key", "__from"], how="inner")
                 .select(*keys, (F.col("__rn") / F.lit(slide)).cast("bigint").alias("fire_index"),
                         "first_seq", "last_seq",
                         F.least(F.col("__rn"), F.lit(size)).cast("bigint").alias("clicks")))
