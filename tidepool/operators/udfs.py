"""Running user-written logic where built-in expressions cannot state it.

User functions run in Arrow batches (pandas), never one Python call per row
for the framework's own work.  Reductions and accumulators run in two phases:
a partial result per key within each batch of each task, then a merge per key
after the shuffle, so a hot key reaches the merge as a handful of partials,
never as all its rows.
"""

from __future__ import annotations

import functools
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tidepool.operators.scan import BLOCK, cut


def _schema(df: DataFrame, cols: Sequence[str]) -> StructType:
    return StructType([df.schema[c] for c in cols])


def _with_fields(base: StructType, extra: StructType | str) -> StructType:
    extra = StructType.fromDDL(extra) if isinstance(extra, str) else extra
    return StructType(list(base.fields) + list(extra.fields))


def apply_row_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], columns: Sequence[str],
                       return_type: DataType | str, name: str) -> DataFrame:
    """Add ``name`` = ``fn`` applied to the ``columns`` of every row.

    ``fn`` receives a batch of rows as a pandas DataFrame and returns one value
    per row, in order.
    """
    @F.pandas_udf(return_type)
    def run(batch: pd.DataFrame) -> pd.Series:
        return fn(batch)

    return df.withColumn(name, run(F.struct(*[F.col(c) for c in columns])))


def flat_map(df: DataFrame, generator: Callable[[pd.DataFrame], pd.DataFrame],
             schema: StructType | str) -> DataFrame:
    """Zero or more output rows per input row: ``generator`` maps a batch to its output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield generator(batch)

    return df.mapInPandas(run, schema)


def _clean(v):
    return None if (v is not None and not isinstance(v, str) and pd.isna(v)) else v


def _same_key(batch: pd.DataFrame, keys: Sequence[str], row: int) -> pd.Series:
    """Rows of ``batch`` whose keys equal those of ``row`` (nulls equal nulls)."""
    match = pd.Series(True, index=batch.index)
    for k in keys:
        v = batch[k].iloc[row]
        col = batch[k]
        match &= (col.isna() if _clean(v) is None else (col == v).fillna(False))
    return match


def by_sorted_keys(df: DataFrame, keys: Sequence[str], handle: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: StructType | str) -> DataFrame:
    """Hash-partition by ``keys``, sort, and hand ``handle`` batches holding whole key groups.

    Many small groups share one Arrow batch; only the group that runs across a
    batch edge is held back and joined to the next batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None and len(carry):
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            tail = _same_key(batch, keys, len(batch) - 1)
            carry, ready = batch[tail], batch[~tail]
            if len(ready):
                yield handle(ready)
        if carry is not None and len(carry):
            yield handle(carry)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _tuples(batch: pd.DataFrame, cols: Sequence[str]) -> list[tuple]:
    """Rows of ``cols`` as plain tuples, with missing values as None."""
    if not cols:
        return [()] * len(batch)
    columns = [[_clean(v) for v in batch[c].tolist()] for c in cols]
    return list(zip(*columns))


def _fold_by_key(keys: list[tuple], items: list[tuple], combine: Callable, start=None) -> dict:
    """Fold ``items`` per key in order: ``start(item)`` opens a key, ``combine(acc, item)`` extends it."""
    acc: dict = {}
    for k, v in zip(keys, items):
        if k in acc:
            acc[k] = combine(acc[k], v)
        else:
            acc[k] = start(v) if start else v
    return acc


def reduce_groups(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  reduce_fn: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Fold each key's ``values`` tuples with ``reduce_fn(a, b)``, whose input and output types match.

    ``reduce_fn`` must be associative: rows are folded per batch first, then
    the partial results are folded per key in any order.
    """
    cols = [*keys, *values]
    schema = _schema(df, cols)

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        folded = _fold_by_key(_tuples(rows, keys), _tuples(rows, values), lambda a, b: tuple(reduce_fn(a, b)))
        return pd.DataFrame([(*k, *v) for k, v in folded.items()], columns=cols)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fold(batch)

    partials = df.select(*cols).mapInPandas(partial, schema)
    return by_sorted_keys(partials, keys, fold, schema)


class Accumulator(Protocol):
    """A mergeable aggregate with its own input, state and result types."""

    state_schema: str  # DDL of the state fields, e.g. "total bigint, n bigint"
    result_schema: str  # DDL of the result fields

    def create(self) -> tuple: ...

    def add(self, acc: tuple, row: tuple) -> tuple: ...

    def merge(self, a: tuple, b: tuple) -> tuple: ...

    def result(self, acc: tuple) -> tuple: ...


def aggregate_groups(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], acc: Accumulator) -> DataFrame:
    """Per key, the accumulator's result: states built per batch, then merged per key."""
    key_schema = _schema(df, keys)
    state_schema = _with_fields(key_schema, acc.state_schema)
    result_schema = _with_fields(key_schema, acc.result_schema)
    state_cols = [f.name for f in state_schema.fields]
    result_cols = [f.name for f in result_schema.fields]
    n_keys = len(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            states = _fold_by_key(_tuples(batch, keys), _tuples(batch, inputs),
                                  lambda s, row: tuple(acc.add(s, row)),
                                  start=lambda row: tuple(acc.add(acc.create(), row)))
            yield pd.DataFrame([(*k, *v) for k, v in states.items()], columns=state_cols)

    def final(states: pd.DataFrame) -> pd.DataFrame:
        merged = _fold_by_key(_tuples(states, keys), _tuples(states, state_cols[n_keys:]),
                              lambda a, b: tuple(acc.merge(a, b)))
        return pd.DataFrame([(*k, *acc.result(v)) for k, v in merged.items()], columns=result_cols)

    partials = df.select(*keys, *inputs).mapInPandas(partial, state_schema)
    return by_sorted_keys(partials, keys, final, result_schema)


def process_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[tuple, list[tuple]], Iterable[tuple] | pd.DataFrame],
                   schema: StructType | str) -> DataFrame:
    """Run ``fn(key, rows)`` over all rows of each key (for example a key and its window bounds).

    ``rows`` is a list of named tuples, which costs little for the many small groups that windows make; ``fn`` returns output
    rows as tuples or as a pandas DataFrame.  It sees a whole group at once, so it suits bounded groups such as one sensor's
    5-second window; mergeable logic belongs in :func:`aggregate_groups`, which never gathers a group.
    """
    output = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(output)
    record = namedtuple("Record", df.columns, rename=True)
    at = [df.columns.index(k) for k in keys]

    def results(key: tuple, rows: list[tuple]) -> Iterable[tuple]:
        found = fn(key, rows)
        return found.itertuples(index=False, name=None) if isinstance(found, pd.DataFrame) else found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            done = []
            for row in map(record._make, zip(*[c.to_pylist() for c in batch.columns], strict=True)):
                own = tuple([row[i] for i in at])
                if own != group:
                    if held:
                        done.extend(results(group, held))
                    group, held = own, []
                held.append(row)
            yield _arrow_batch(done, arrow)
        yield _arrow_batch(list(results(group, held)) if held else [], arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, output)


def reduce_in_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str],
                    reduce_fn: Callable[[tuple, tuple], tuple], blocks: int | None = None) -> DataFrame:
    """Fold each key's ``values`` tuples with ``reduce_fn(a, b)`` in the order of ``order_by``; everything in a stands before b.

    ``reduce_fn`` must be associative, but swapping its arguments may change the result. The order is cut into blocks that are
    folded on their own, so a key with many rows keeps many tasks busy; what they leave is folded in the order of the blocks.
    A key with a single row gives that row's values.
    """
    slices = cut(df, order_by, keys, blocks)
    placed = slices.place(df).select(BLOCK, *keys, *order_by, *values)

    def fold(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
        schema = _schema(rows, [*groups, *values])
        arrow = to_arrow_schema(schema)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group, held = None, None
            for batch in batches:
                done = []
                for row in zip(*[batch[c].to_pylist() for c in (*groups, *values)], strict=True):
                    own, item = row[:len(groups)], row[len(groups):]
                    if own == group:
                        held = tuple(reduce_fn(held, item))
                        continue
                    if group is not None:
                        done.append((*group, *held))
                    group, held = own, item
                yield _arrow_batch(done, arrow)
            yield _arrow_batch([] if group is None else [(*group, *held)], arrow)

        return rows.repartition(*groups).sortWithinPartitions(*groups, *order).mapInArrow(run, schema)

    partials = fold(placed, [BLOCK, *keys], list(order_by))
    return fold(partials, list(keys), [BLOCK])


def _arrow_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(list(x), f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)
