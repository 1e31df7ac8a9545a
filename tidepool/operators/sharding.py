"""Laying out rows for parallel consumers.

Each function returns a deterministic ``shard`` column (an ``int`` from 0 to
n-1), so reruns and retried tasks give the same placement, and the result can
be written with :func:`tidepool.sinks.outputs.delivered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import global_rank, ordered_scan, Running


def by_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Equal keys share a shard (``xxhash64`` of the key modulo ``n``); nulls share one too."""
    return df.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int"))


def spread(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Pseudo-random shard from a seeded hash of a unique id: balanced whatever the key skew."""
    return df.withColumn("shard", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(n)).cast("int"))


def round_robin(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Rows dealt in turn in ``order_by`` order: shard = rank mod n; sizes differ by at most one."""
    ranked = global_rank(df, order_by, "__rank")
    return ranked.withColumn("shard", F.pmod(F.col("__rank"), F.lit(n)).cast("int")).drop("__rank")


def rescale(df: DataFrame, source_col: str, order_by: Sequence[str], factor: int) -> DataFrame:
    """Split each source shard among its own ``factor`` targets, in turn within the source shard."""
    numbered = ordered_scan(df, order_by, [Running("__r", "sum", F.lit(1).cast("bigint"))], [source_col])
    target = F.col(source_col) * F.lit(factor) + F.pmod(F.col("__r") - F.lit(1), F.lit(factor))
    return numbered.withColumn("shard", target.cast("int")).drop("__r")


def merge(df: DataFrame, source_col: str, factor: int) -> DataFrame:
    """Merge neighbouring shards: ``factor`` source shards become one target."""
    return df.withColumn("shard", F.floor(F.col(source_col) / F.lit(factor)).cast("int"))


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row copied into each of ``n`` shards."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def single(df: DataFrame) -> DataFrame:
    """All rows in shard 0; :func:`tidepool.sinks.outputs.delivered_single` writes them as one file."""
    return df.withColumn("shard", F.lit(0).cast("int"))


def by_rule(df: DataFrame, rule: Column) -> DataFrame:
    """Shard chosen by a user expression over the row."""
    return df.withColumn("shard", rule.cast("int"))
