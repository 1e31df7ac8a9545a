"""Per-key logic with state that lives across micro-batches and restarts.

The user supplies a processor: an initial state and a function that takes a
key, its state and one row, in arrival order, and returns the new state and
its output row.  Keys are dealt out to a fixed number of groups, and Spark
keeps one state for each group in the checkpointed state store.  So many keys
cost few calls, a restart continues where it stopped, and the rows that a task
holds at once are bounded by the size of a micro-batch.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

#: Groups that share out the keys. A stream's checkpoint depends on it.
GROUPS = 512
#: Rows turned into Python values at once.
CHUNK = 20_000


@dataclass(frozen=True)
class KeyedProcessor:
    """``step(key, state, row) -> (state, output row)``, where ``row`` is a dict and the output a tuple, or None for no output.

    The state can be any value that pickle can store. Whole numbers arrive as floats where the column misses some values.
    ``steps``, if given, does the same for many rows of many keys at once: it takes the states by key, which it brings up to date,
    and the rows in order, and returns the output.
    """

    output_schema: str
    initial: Callable[[], Any]
    step: Callable[[tuple, Any, dict[str, Any]], tuple[Any, tuple | None]]
    steps: Callable[[dict[tuple, Any], pd.DataFrame], pd.DataFrame] | None = None


def process_keyed(stream: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  processor: KeyedProcessor) -> DataFrame:
    """Run ``processor`` per key over a stream, with each key's rows of a micro-batch in order (append mode)."""
    output = StructType.fromDDL(processor.output_schema)

    def run(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(list(order_by), kind="stable")
        states = pickle.loads(state.get[0]) if state.exists else {}
        if processor.steps:
            yield processor.steps(states, rows)
        for at in range(0, 0 if processor.steps else len(rows), CHUNK):
            found = []
            for row in _dicts(rows.iloc[at:at + CHUNK]):
                key = tuple([row[k] for k in keys])
                current = states[key] if key in states else processor.initial()
                states[key], out = processor.step(key, current, row)
                if out is not None:
                    found.append(out)
            yield pd.DataFrame(found, columns=output.names)
        state.update((pickle.dumps(states),))

    grouped = stream.withColumn("__group", F.pmod(F.xxhash64(*keys), F.lit(GROUPS))).groupBy("__group")
    return grouped.applyInPandasWithState(run, output, "states binary", "append", GroupStateTimeout.NoTimeout)


def _dicts(rows: pd.DataFrame) -> Iterator[dict[str, Any]]:
    """Each row as a dict, with None for missing values."""
    columns = [rows[c].astype(object).where(rows[c].notna(), None).tolist() if rows[c].hasnans else rows[c].tolist() for c in rows]
    names = list(rows.columns)
    return (dict(zip(names, values)) for values in zip(*columns))


def _count_rows(key_col: str, columns: Sequence[str], name: str) -> Callable[[dict[tuple, int], pd.DataFrame], pd.DataFrame]:
    """Running counts per key for many rows at once."""
    def steps(counts: dict[tuple, int], rows: pd.DataFrame) -> pd.DataFrame:
        place, found = pd.factorize(rows[key_col], use_na_sentinel=False)
        keys = [(None if missing else key,) for key, missing in zip(found, pd.isna(found))]
        before = np.array([counts.get(key, 0) for key in keys], dtype=np.int64)
        running = before[place] + rows.groupby(place).cumcount().to_numpy() + 1
        counts.update(zip(keys, (before + np.bincount(place, minlength=len(keys))).tolist()))
        return rows[list(columns)].assign(**{name: running})

    return steps


def visit_counter() -> KeyedProcessor:
    """Visits so far per user at every click: ``seq, user_name, visits``."""
    def step(key: tuple, visits: int, row: dict[str, Any]) -> tuple[int, tuple]:
        return visits + 1, (row["seq"], key[0], visits + 1)

    return KeyedProcessor("seq bigint, user_name string, visits bigint", int, step, _count_rows("user_name", ["seq", "user_name"], "visits"))


def word_counter() -> KeyedProcessor:
    """Occurrences so far per word at every token: ``seq, position, word, count``."""
    def step(key: tuple, count: int, row: dict[str, Any]) -> tuple[int, tuple]:
        return count + 1, (row["seq"], row["position"], key[0], count + 1)

    return KeyedProcessor("seq bigint, position int, word string, count bigint", int, step, _count_rows("word", ["seq", "position", "word"], "count"))
