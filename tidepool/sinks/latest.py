"""Last-row-per-key tables for stores that overwrite by key.

Key-value hashes, document indexes and wide-column tables all keep, for each
key, whatever arrived last.  The Spark job computes that table (one partial
aggregation per task, so a hot key costs one row per task before the shuffle)
and hands it to a writer; rewriting the same table changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_by_arrival(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row that is last in ``order_by`` order."""
    latest = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(v) for v in values])).alias("__last")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])


def hash_entries(df: DataFrame, user_col: str, value_col: str, order_by: Sequence[str],
                 hash_name: str = "clicks") -> DataFrame:
    """``hash, field, value`` rows: each user's last non-null value, as ``HSET hash field value`` would keep."""
    kept = df.where(F.col(user_col).isNotNull() & F.col(value_col).isNotNull())
    last = last_by_arrival(kept, [user_col], order_by, [value_col])
    return last.select(F.lit(hash_name).alias("hash"), F.col(user_col).alias("field"),
                       F.col(value_col).alias("value"))


def documents(df: DataFrame, id_col: str, fields: dict[str, str], order_by: Sequence[str],
              index: str = "clicks") -> DataFrame:
    """``index, id, document`` rows: each id's last row as a JSON object; null fields stay as null."""
    kept = df.where(F.col(id_col).isNotNull())
    values = [c for c in dict.fromkeys(fields.values()) if c != id_col]
    last = last_by_arrival(kept, [id_col], order_by, values)
    body = F.to_json(F.struct(*[F.col(src).alias(name) for name, src in fields.items()]),
                     {"ignoreNullFields": "false"})
    return last.select(F.lit(index).alias("index"), F.col(id_col).alias("id"), body.alias("document"))


def big_endian_long(c: Column) -> Column:
    """A ``bigint`` as 8 bytes, big-endian two's complement (``hex`` gives 16 digits for negatives)."""
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def cells(df: DataFrame, row_key_col: str, order_by: Sequence[str], family: str,
          qualifiers: dict[str, Column]) -> DataFrame:
    """``row_key, family, qualifier, value`` rows: each key's last row, one cell per qualifier.

    ``qualifiers`` maps a qualifier to a binary expression over the row's columns.
    """
    kept = df.where(F.col(row_key_col).isNotNull())
    needed = sorted(set(kept.columns) - set(order_by))
    last = last_by_arrival(kept, [row_key_col], order_by, [c for c in needed if c != row_key_col])
    stacked = F.array(*[F.struct(F.lit(q).alias("qualifier"), expr.alias("value")) for q, expr in qualifiers.items()])
    return last.select(utf8(F.col(row_key_col)).alias("row_key"), F.lit(family).alias("family"),
                       F.explode(stacked).alias("__c")).select("row_key", "family", "__c.qualifier", "__c.value")


def upsert(store: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The store after overwriting or inserting every ``updates`` row by ``keys``; other rows stay."""
    untouched = store.join(updates.select(*keys), on=list(keys), how="left_anti")
    return untouched.unionByName(updates.select(*store.columns))


def changed_entries(store: DataFrame, updates: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """The ``updates`` rows that are new or differ from the store: all a writer must send."""
    current = store.select(*keys, F.col(value_col).alias("__old"))
    joined = updates.join(current, on=list(keys), how="left")
    return joined.where(~F.col(value_col).eqNullSafe(F.col("__old"))).drop("__old")
