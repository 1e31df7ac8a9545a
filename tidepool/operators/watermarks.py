"""Event-time watermarks shared by all keys, as columns of every row.

A watermark generator is re-expressed as a job that adds, per row in arrival
order, ``wm_after`` (the watermark once the row is seen) and ``wm_before`` (the
previous row's ``wm_after``, null before the first row).  Both come from one
parallel ordered scan of the running maximum event time.  Late rows, window
closing and timers all follow from these columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import Running, first_reaching, ordered_scan


def bounded_formula(delay_ms: int) -> Callable[[Column], Column]:
    """Watermark for input out of order by at most ``delay_ms``: ``max - delay - 1``."""
    return lambda m: m - F.lit(delay_ms + 1)


def with_watermark(df: DataFrame, order_by: Sequence[str], ts_col: str = "ts_ms", delay_ms: int = 0,
                   formula: Callable[[Column], Column] | None = None,
                   advance: Column | None = None, blocks: int | None = None) -> DataFrame:
    """Add ``wm_before``, ``wm_after`` and ``late`` (``ts < wm_before``, strictly).

    ``advance`` is the value each row offers the watermark (its event time by
    default; null for rows that must not move it).  ``formula`` maps the running
    maximum of ``advance`` to the watermark, by default ``max - delay_ms - 1``.
    """
    f = formula or bounded_formula(delay_ms)
    value = F.col(ts_col) if advance is None else advance
    traced = ordered_scan(df, order_by, [Running("__m", "max", value, before="__mb")], blocks=blocks)
    return (traced.withColumns({"wm_before": f(F.col("__mb")), "wm_after": f(F.col("__m"))})
                  .withColumn("late", F.coalesce(F.col(ts_col) < F.col("wm_before"), F.lit(False)))
                  .drop("__m", "__mb"))


def raising(traced: DataFrame) -> DataFrame:
    """The rows that raise the watermark: only they can be the first to reach a time."""
    return traced.where(F.col("wm_before").isNull() | (F.col("wm_after") > F.col("wm_before")))


def crossings(rows: DataFrame, order_by: Sequence[str], carry: Sequence[str], advance: Column,
              lag_ms: int, probes: DataFrame, threshold: Column, grid: int = 1, offset: int = 0,
              blocks: int | None = None) -> DataFrame:
    """For each probe, the first row whose ``wm_after >= threshold``.

    With ``wm_after = running max(advance) - lag_ms``, that is the first row in
    arrival order whose own ``advance`` is at least ``threshold + lag_ms``.
    Adds the struct ``hit`` with the row's ``order_by`` and ``carry`` columns,
    null when the watermark never gets there before the input ends.
    """
    needed = threshold + F.lit(lag_ms) if lag_ms else threshold
    return first_reaching(rows, advance, order_by, carry, probes, needed, grid=grid,
                          offset=offset, blocks=blocks)
