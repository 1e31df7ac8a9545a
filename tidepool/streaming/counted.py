"""Running counts and count windows on streams, computed with built-in functions whatever a key's share of the rows.

State enters each micro-batch as rows that stand before all others, so the ordered scans continue where the last batch ended.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.scan import BLOCK, Running, cut, ordered_scan
from tidepool.streaming.runner import read_output, run_versioned
from tidepool.streaming.watermarked import last_time, max_state, seeded_trace

#: 0 for rows of state, 1 for rows of the micro-batch.
NEW = "__new"


def after_state(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    rows = rows.withColumn(NEW, F.lit(1))
    return rows if state is None else rows.unionByName(state.withColumn(NEW, F.lit(0)), allowMissingColumns=True)


# --- running counts that idle keys lose ----------------------------------------------------

def expiring_count_step(keys: Sequence[str], order_by: Sequence[str], ts_col: str, id_col: str, gap_ms: int):
    """Each row's running count in its key, which starts anew once the watermark is gap_ms past the key's latest time.

    A key whose count would start anew with whatever comes next leaves the state, whether or not it returns. Times from before
    a new start lie further back than any later one, so the largest of all the key's times decides alone.
    """
    order = [NEW, *order_by]

    def step(batch: DataFrame, batch_id: int, prev: Mapping[str, DataFrame | None]):
        seed = last_time(prev["watermark"])
        needed = batch.select(*dict.fromkeys([id_col, *keys, *order_by, ts_col]))
        slices = cut(after_state(needed, prev["counts"]), order, keys)
        traced = seeded_trace(needed, order_by, ts_col, 1, seed).drop("wm_after").withColumn("visits", F.lit(1).cast("long"))
        # Both scans, and the totals that each carries on, read these rows: they are traced and exchanged once.
        rows = slices.exchange(after_state(traced, prev["counts"])).persist()
        numbered = ordered_scan(rows, order, [Running(None, "max", F.col(ts_col), before="__last"),
                                              Running("__n", "sum", F.col("visits"))], keys, slices=slices)
        fresh = F.col("__last").isNull() | F.coalesce(F.col("wm_before") >= F.col("__last") + gap_ms, F.lit(False))
        marked = numbered.withColumn("__from", F.when(fresh & (F.col(NEW) == 1), F.col("__n") - 1))
        counted = ordered_scan(marked, order, [Running("__base", "max", F.col("__from"))], keys, slices=slices).drop(BLOCK)
        counted = counted.withColumn("visits", F.col("__n") - F.coalesce("__base", F.lit(0))).persist()
        newest = max_state(batch, ts_col, seed)
        reached = F.lit(newest.first()["max_ts"]).cast("long") - 1
        latest = counted.groupBy(*keys).agg(F.max(ts_col).alias(ts_col), F.max_by("visits", F.struct(*order)).alias("visits"))
        outputs = {"counts": counted.where(F.col(NEW) == 1).select(id_col, *keys, "visits")}
        return outputs, {"watermark": newest, "counts": latest.where(F.col(ts_col) + gap_ms > reached)}, [rows, counted]

    return step


def start_expiring_counts(stream: DataFrame, root: str, keys: Sequence[str], order_by: Sequence[str], ts_col: str = "ts_ms",
                          id_col: str = "seq", gap_ms: int = 86_400_000):
    return run_versioned(stream, root, expiring_count_step(keys, order_by, ts_col, id_col, gap_ms), ("watermark", "counts"))


def expiring_counts_result(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, root, "counts").drop("batch_id")


# --- the last n rows, every s rows ---------------------------------------------------------------

def sliding_totals_step(keys: Sequence[str], order_by: Sequence[str], value_col: str, id_col: str, size: int, slide: int):
    """Every ``slide`` rows of a key: count, sum and extremes of its last ``size`` values.

    Rows are first combined into groups small enough that each window consists of whole groups. The state holds a key's last
    groups, as many as its next window can reach.
    """
    width = gcd(size, slide)
    group_key = [*keys, "group"]

    def step(batch: DataFrame, batch_id: int, prev: Mapping[str, DataFrame | None]):
        groups = prev["groups"]
        had = None if groups is None else groups.groupBy(*keys).agg(F.max("until").alias("__one"))
        rows = after_state(batch.withColumn("__one", F.lit(1).cast("long")), had)
        numbered = ordered_scan(rows, [NEW, *order_by], [Running("__r", "sum", F.col("__one"))], keys).where(F.col(NEW) == 1)
        value = F.col(value_col)
        fresh = numbered.withColumn("group", F.expr(f"(__r - 1) div {width}")).groupBy(*group_key).agg(
            F.max("__r").alias("until"), F.max_by(id_col, "__r").alias("last"), F.sum(value.cast("long")).alias("total"),
            F.max(value).alias("most"), F.min(value).alias("least"), F.count("*").alias("n"))
        if groups is not None:
            fresh = fresh.unionByName(groups, allowMissingColumns=True)
        merged = fresh.groupBy(*group_key).agg(
            F.max("until").alias("until"), F.max_by("last", "until").alias("last"), F.sum("total").alias("total"),
            F.max("most").alias("most"), F.min("least").alias("least"), F.sum("n").alias("n")).persist()

        # Windows end at multiples of slide; each group is part of those that end from its own end to size rows from its start.
        first = F.expr(f"((group + 1) * {width} + {slide - 1}) div {slide} * {slide}")
        final = F.expr(f"(group * {width} + {size}) div {slide} * {slide}")
        parts = merged.withColumn("end", F.explode(F.sequence(first, final, F.lit(slide).cast("long"))))
        closing = F.when(F.col("until") == F.col("end"), F.col("last"))
        windows = parts.groupBy(*keys, "end").agg(
            F.max(closing).alias(f"last_{id_col}"), F.sum("n").alias("n"), F.sum("total").alias("total"),
            F.max("most").alias("most"), F.min("least").alias("least")).where(F.col(f"last_{id_col}").isNotNull())
        ends = merged.groupBy(F.struct(*keys).alias("__key")).agg(F.max("until").alias("__now"))
        kept = merged.withColumn("__key", F.struct(*keys)).join(ends, "__key").where(F.expr(f"(group + 1) * {width} > __now + 1 - {size}"))
        return {"windows": windows.drop("end")}, {"groups": kept.drop("__key", "__now", "last")}, [merged]

    return step


def start_sliding_totals(stream: DataFrame, root: str, keys: Sequence[str], order_by: Sequence[str], value_col: str,
                         id_col: str = "seq", size: int = 100, slide: int = 10):
    return run_versioned(stream, root, sliding_totals_step(keys, order_by, value_col, id_col, size, slide), ("groups",))


def sliding_totals_result(spark: SparkSession, root: str) -> DataFrame:
    """Keys, ``last_<id>``, ``n``, ``total``, ``most`` and ``least`` of every window so far."""
    return read_output(spark, root, "windows").drop("batch_id")
