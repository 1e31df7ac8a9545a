"""User-written logic per key, with state and timers of event time, under one watermark shared by all keys.

The user supplies two functions: one for a key's rows and one for its timers. Both may read, change and clear the key's state,
emit rows, and set or delete timers. A timer fires at the first row of any key, from the one that set it on, that raises the
watermark to the timer's time or beyond.

When a key's next row comes, its timers that have fired by then are known from the watermark before that row alone. So each key
is folded over its own rows, and the rows at which timers fired are looked up afterwards. A key's rows of a micro-batch pass
through one task as a stream: memory holds its state, never its rows.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.operators.watermarks import crossings, raising
from tidepool.streaming.runner import load_state, read_output, run_versioned, write_final
from tidepool.streaming.watermarked import last_time, max_state, seeded_trace

#: Names of the fold's own columns.
_KIND, _BEFORE, _STATE, _WAKE, _DUE, _AT = "__kind", "__before", "__state", "__wake", "__due", "__at"
_NEVER = (1 << 63) - 1


@dataclass
class KeyContext:
    """What a key's functions can see and do besides changing its state.

    ``watermark`` is the one before the current row, None before the first row of all. It is not set for timers. ``ended`` is true
    for timers that fire because the input has ended.
    """

    watermark: int | None = None
    ended: bool = False
    timers: dict[int, int] = field(default_factory=dict)  # pending timers, and the watermark that each waits for
    _queue: list[tuple[int, int]] = field(default_factory=list)
    _emitted: list[tuple] = field(default_factory=list)

    def emit(self, *values: Any) -> None:
        """Adds an output row; the values follow the logic's output_schema."""
        self._emitted.append(values)

    def set_timer(self, at_ms: int) -> None:
        """Calls on_timer once the watermark reaches at_ms; a timer pending for the same time is kept as it is."""
        if at_ms not in self.timers:
            due = at_ms if self.watermark is None else max(at_ms, self.watermark + 1)
            self._put(at_ms, due)

    def delete_timer(self, at_ms: int) -> None:
        self.timers.pop(at_ms, None)

    def _put(self, at_ms: int, due: int) -> None:
        self.timers[at_ms] = due
        heapq.heappush(self._queue, (due, at_ms))

    def _next(self, reached: int | None) -> tuple[int, int] | None:
        """Takes the next timer out that the watermark has reached; None stands for the end of input, which reaches all."""
        while self._queue and (reached is None or self._queue[0][0] <= reached):
            due, at_ms = heapq.heappop(self._queue)
            if self.timers.get(at_ms) == due:
                del self.timers[at_ms]
                return due, at_ms
        return None


@dataclass(frozen=True)
class TimedLogic:
    """The functions of each key.

    ``on_row(state, row, context)`` gets each row as a dict, in arrival order; ``on_timer(state, at_ms, context)`` each timer that
    fires. Both return the new state: any JSON value, or None to clear it. A key starts with None.
    """

    output_schema: str
    on_row: Callable[[Any, dict[str, Any], KeyContext], Any]
    on_timer: Callable[[Any, int, KeyContext], Any]
    #: Equal rows that are emitted at the same row count as one.
    once: bool = False


def fold_keys(rows: DataFrame, states: DataFrame | None, keys: Sequence[str], order_by: Sequence[str], id_col: str,
              logic: TimedLogic, reached: int | None) -> DataFrame:
    """The keys' new states and what they emit, in one table.

    ``rows`` carry wm_before; ``reached`` is the watermark after all of them, None at the end of input. State rows have ``__state``
    set, and ``__wake``, the watermark that their next timer waits for. Emitted rows have the logic's columns, and either ``__at``, the id of the row that emitted them, or ``__due``, the
    watermark that their timer waited for.
    """
    names = [c for c in rows.columns if c not in ("wm_before", "wm_after")]
    events = rows.select(*names, F.col("wm_before").alias(_BEFORE), F.lit(1).alias(_KIND))
    if states is not None:
        events = events.unionByName(states.select(*keys, _STATE, _WAKE, F.lit(0).alias(_KIND)), allowMissingColumns=True)
    else:
        events = events.withColumns({_STATE: F.lit(None).cast("string"), _WAKE: F.lit(None).cast("long")})
    emitted = StructType.fromDDL(logic.output_schema)
    schema = StructType([*(rows.schema[k] for k in keys), StructField(_STATE, StringType()),
                         *(StructField(c, LongType()) for c in (_WAKE, _DUE, _AT)), *emitted.fields])
    for part in schema.fields:
        part.nullable = True
    run = _folder(list(keys), names, id_col, logic, reached, len(emitted), to_arrow_schema(schema))
    return events.repartition(*keys).sortWithinPartitions(*keys, _KIND, *order_by).mapInArrow(run, schema)


def _folder(keys: list[str], names: list[str], id_col: str, logic: TimedLogic, reached: int | None, width: int,
            schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        key, state, stored, next_due = None, None, None, None
        context = KeyContext()

        def take(due: int | None, at: int | None) -> None:
            found.extend((*key, None, None, due, at, *x) for x in context._emitted)
            context._emitted.clear()

        def fire(until: int | None) -> None:
            nonlocal state
            context.ended = until is None
            while (timer := context._next(until)) is not None:
                # A timer set while another fires can fire at the same row, not before it.
                context.watermark = timer[0] - 1
                state = logic.on_timer(state, timer[1], context)
                take(timer[0], None)

        def wake() -> None:
            """Reads the stored state, once something happens to the key."""
            nonlocal state, stored
            if stored is not None:
                saved = json.loads(stored)
                state, stored = saved["state"], None
                for at_ms, due in saved["timers"]:
                    context._put(at_ms, due)

        def close() -> None:
            nonlocal stored, next_due
            if key is None:
                return
            if stored is not None and (reached is None or next_due <= reached):
                wake()
            if stored is None:
                fire(reached)
                if reached is not None and (state is not None or context.timers):
                    stored = json.dumps({"state": state, "timers": list(context.timers.items())})
                    next_due = min(context.timers.values(), default=_NEVER)
            if stored is not None:
                found.append((*key, stored, next_due, None, None, *[None] * width))

        for batch in batches:
            columns = [batch[c].to_pylist() for c in (*keys, _KIND, _BEFORE, _STATE, _WAKE)]
            payload = zip(*[batch[c].to_pylist() for c in names], strict=True)
            *own, kinds, befores, states, dues = columns
            for at_key, kind, before, saved, due, values in zip(zip(*own), kinds, befores, states, dues, payload, strict=True):
                if key != at_key:
                    close()
                    key, state, stored, context = at_key, None, None, KeyContext()
                if kind == 0:
                    stored, next_due = saved, due
                    continue
                if stored is not None:
                    wake()
                if before is not None and context._queue and context._queue[0][0] <= before:
                    fire(before)
                context.watermark = before
                row = dict(zip(names, values))
                at = row[id_col]
                state = logic.on_row(state, row, context)
                if context._emitted:
                    take(None, at)
            if len(found) > 10_000:
                yield _batch(found, schema)
                found.clear()
        close()
        yield _batch(found, schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(list(x), f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


def timed_step(keys: Sequence[str], order_by: Sequence[str], ts_col: str, id_col: str, logic: TimedLogic,
               wanted: str | None = None):
    """A step for :func:`run_versioned` that applies the logic to every micro-batch.

    Output ``emitted`` has the keys, the logic's columns and ``fired_at_<id>``: the row that emitted it, or at which its timer
    fired. ``wanted`` is a condition on rows that reach the logic; the others still move the watermark.
    """
    def step(batch: DataFrame, batch_id: int, prev: Mapping[str, DataFrame | None]):
        seed = last_time(prev["watermark"])
        newest = max_state(batch, ts_col, seed)
        traced = seeded_trace(batch, order_by, ts_col, 1, seed).persist()  # for the fold and for the lookup of timers
        latest = newest.first()["max_ts"]
        rows = traced.where(wanted) if wanted else traced
        folded = fold_keys(rows, prev["keys"], keys, order_by, id_col, logic, -(1 << 63) if latest is None else latest - 1).persist()
        columns = [c for c in folded.columns if c not in (_STATE, _WAKE, _DUE, _AT)]
        emitted = folded.where(F.col(_STATE).isNull())
        fired = crossings(raising(traced), order_by, [id_col], F.col(ts_col), 1, emitted, F.col(_DUE))
        at = F.coalesce(_AT, f"hit.{id_col}").alias(f"fired_at_{id_col}")
        out = fired.select(*columns, at)
        states = folded.where(F.col(_STATE).isNotNull()).select(*keys, _STATE, _WAKE)
        return {"emitted": out.distinct() if logic.once else out}, {"watermark": newest, "keys": states}, [traced, folded]

    return step


def start_timed(stream: DataFrame, root: str, keys: Sequence[str], order_by: Sequence[str], ts_col: str, id_col: str,
                logic: TimedLogic, wanted: str | None = None):
    """Run the logic over a stream whose micro-batches hold ever later arrivals; its state and progress live under ``root``."""
    return run_versioned(stream, root, timed_step(keys, order_by, ts_col, id_col, logic, wanted), ("watermark", "keys"))


def finish_timed(spark: SparkSession, root: str, keys: Sequence[str], order_by: Sequence[str], id_col: str,
                 logic: TimedLogic, schema: str) -> None:
    """At the end of input every pending timer fires, with no row to fire it; ``schema`` is that of the stream's rows."""
    states = load_state(spark, root, "keys")
    if states is None:
        return
    none = spark.createDataFrame([], f"{schema}, wm_before long")
    folded = fold_keys(none, states, keys, order_by, id_col, logic, None)
    write_final(folded.drop(_STATE, _WAKE, _DUE, _AT).withColumn(f"fired_at_{id_col}", F.lit(None).cast("long")), root, "emitted")


def timed_result(spark: SparkSession, root: str) -> DataFrame:
    """All rows that the logic has emitted so far."""
    return read_output(spark, root, "emitted").drop("batch_id")
