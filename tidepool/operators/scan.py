"""Running aggregates over a total order, computed in parallel.

``Window.orderBy(...)`` without a partition key, or a window partitioned by a
hot key, sorts everything in one task.  The scans here stay parallel whatever
the skew:

1. Cut the order ``(keys, order columns)`` into balanced blocks at rows of a
   small sample.  The boundaries are constants of the plan, so a row's block is
   a fixed function of its own columns: no checkpoint is needed, and a lost
   executor cannot change it.  The order columns should be unique together;
   then even a run of equal timestamps is split between blocks.
2. Take the running value with a built-in window inside each ``(block, key)``.
   This is the only exchange of the rows.  A hot key is spread over many blocks.
3. Only a key that a boundary falls into continues in a later block.  There are
   at most as many such ``(block, key)`` pairs as boundaries; their totals are
   aggregated partially, carried forward, and joined back by broadcast.

Supported operations are those with an associative combine: ``max``, ``min`` and
``sum``.  ``first``, ``last`` and arg-max style results are maxima or minima of
structs whose leading fields decide the winner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidepool.session import default_blocks, saved

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}
#: Sampled rows per block; the sample held by the Spark driver is this times the number of blocks.
SAMPLES_PER_BLOCK = 32
#: Most rows in a block, roughly: what one task sorts. Larger inputs have more blocks, and a task for each.
BLOCK_ROWS = 1_000_000
LEAST_SAMPLE = 8192
BLOCK = "__s_blk"
#: Microseconds are kept when boundaries are written as text.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``name`` receives the value over all rows up to and including the current
    one; ``before`` (optional) the value over the rows strictly before it, null
    when there are none.  Set ``name`` to None to produce only ``before``.
    """

    name: str | None
    op: str
    expr: Column
    before: str | None = None

    def __post_init__(self):
        if self.op not in _AGG:
            raise ValueError(f"unsupported running operation {self.op!r}")


def _combine(op: str, prior: Column, local: Column) -> Column:
    if op == "max":
        return F.greatest(prior, local)
    if op == "min":
        return F.least(prior, local)
    return F.when(prior.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0)))


@dataclass(frozen=True)
class Slices:
    """Boundaries that cut ``(keys, order_by)`` into blocks."""

    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    bounds: Column
    count: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add the number of each row's block: how many boundaries are at or before the row."""
        if not self.count:
            return df.withColumn(BLOCK, F.lit(0))
        # A column for each step of the binary search: Spark compiles these, but not functions over arrays.
        found = df.withColumns({"__s_at": _position(self.keys, self.order_by), BLOCK: F.lit(0)})
        for i in reversed(range(self.count.bit_length())):
            beyond = F.get(self.bounds, F.col(BLOCK) + F.lit((1 << i) - 1)) <= F.col("__s_at")
            found = found.withColumn(BLOCK, F.col(BLOCK) + F.when(beyond, F.lit(1 << i)).otherwise(F.lit(0)))
        # Adds nothing, but keeps Spark from moving filters on the block below the search, which would repeat each step in the next.
        return found.withColumn(BLOCK, F.col(BLOCK) + F.spark_partition_id() * 0).drop("__s_at")

    def exchange(self, df: DataFrame) -> DataFrame:
        """Place the rows and gather each block in a task of its own."""
        return self.place(df).repartitionById(self.count + 1, F.col(BLOCK))

    def continues(self) -> Column:
        """True where the next block begins inside the row's own key."""
        following = F.get(self.bounds, F.col(BLOCK))
        same = following.isNotNull()
        for i, k in enumerate(self.keys):
            same = same & following[f"k{i}"].eqNullSafe(F.col(k))
        return same


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                    *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)])


def cut(df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = (), blocks: int | None = None) -> Slices:
    """Choose boundaries from a sample: the rows with the smallest hashes, found in one pass without a shuffle.

    The share of all hashes that the sample spans tells how many rows there are.
    """
    n = blocks or default_blocks(df.sparkSession)
    size = max(n * SAMPLES_PER_BLOCK, LEAST_SAMPLE)
    at = df.select(_position(keys, order_by).alias("at")).withColumn("hash", F.xxhash64("at"))
    sample = at.orderBy("hash").limit(size).distinct()
    rows = sample.orderBy("at").select(F.to_json("at", _TIMES).alias("at"), "hash").collect()
    found = [r.at for r in rows]
    if not blocks and rows:
        span = (max(r.hash for r in rows) + 2**63 + 1) / 2**64
        n = max(n, int(len(rows) / span / BLOCK_ROWS))
    chosen = found[::max(1, -(-len(found) // n))][1:]
    kind = ArrayType(at.schema["at"].dataType)
    return Slices(tuple(keys), tuple(order_by), F.from_json(F.lit(f"[{','.join(chosen)}]"), kind, _TIMES), len(chosen))


def ordered_scan(df: DataFrame, order_by: Sequence[str], specs: Sequence[Running], keys: Sequence[str] = (),
                 blocks: int | None = None, slices: Slices | None = None) -> DataFrame:
    """Add running aggregates over ``order_by`` (ascending), separately per ``keys``.

    Null key values form a key of their own.  The result holds every input row
    once, with the columns of ``specs`` added.  Scans that follow each other in
    the same order can share ``slices`` (see :func:`cut`): rows placed by them
    once keep their blocks, and are not exchanged again.
    """
    shared = slices is not None
    slices = slices or cut(df, order_by, keys, blocks)
    placed = (df if shared else slices.place(df)).withColumns({f"__sv_{i}": s.expr for i, s in enumerate(specs)})

    within = Window.partitionBy(BLOCK, *keys).orderBy(*order_by)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictly = within.rowsBetween(Window.unboundedPreceding, -1)
    local: dict[str, Column] = {}
    for i, s in enumerate(specs):
        if s.name:
            local[f"__sli_{i}"] = _AGG[s.op](F.col(f"__sv_{i}")).over(upto)
        if s.before:
            local[f"__sle_{i}"] = _AGG[s.op](F.col(f"__sv_{i}")).over(strictly)
    # Many blocks mean many rows: then each has a task of its own, however few partitions a shuffle has by default.
    own_tasks = not shared and slices.count >= default_blocks(df.sparkSession)
    scanned = (placed.repartitionById(slices.count + 1, F.col(BLOCK)) if own_tasks else placed).withColumns(local)

    if slices.count:
        totals = placed.where(slices.continues()).groupBy(BLOCK, *keys).agg(
            *[_AGG[s.op](F.col(f"__sv_{i}")).alias(f"__st_{i}") for i, s in enumerate(specs)])
        earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        prior = totals.select((F.col(BLOCK) + 1).alias("__sp_blk"),
                              *[F.col(k).alias(f"__sp_key_{i}") for i, k in enumerate(keys)],
                              *[_AGG[s.op](F.col(f"__st_{i}")).over(earlier).alias(f"__sp_{i}")
                                for i, s in enumerate(specs)])
        match = F.col(BLOCK) == F.col("__sp_blk")
        for i, k in enumerate(keys):
            match = match & F.col(k).eqNullSafe(F.col(f"__sp_key_{i}"))
        # At most one row for each boundary.
        scanned = scanned.join(F.broadcast(prior), match, "left")

    def whole(s: Running, i: int, part: str) -> Column:
        return _combine(s.op, F.col(f"__sp_{i}"), F.col(part)) if slices.count else F.col(part)

    out: dict[str, Column] = {}
    for i, s in enumerate(specs):
        if s.name:
            out[s.name] = whole(s, i, f"__sli_{i}")
        if s.before:
            out[s.before] = whole(s, i, f"__sle_{i}")
    internal = [c for c in scanned.columns if c.startswith(("__sv_", "__sli_", "__sle_", "__sp_"))]
    return scanned.withColumns(out).drop(*internal, *([] if shared else [BLOCK]))


def global_rank(df: DataFrame, order_by: Sequence[str], name: str = "rank",
                keys: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """0-based position of each row in ``order_by`` order (per ``keys`` when given)."""
    ranked = ordered_scan(df, order_by, [Running("__n", "sum", F.lit(1))], keys, blocks)
    return ranked.withColumn(name, F.col("__n") - F.lit(1)).drop("__n")


def first_reaching(events: DataFrame, value: Column, order_by: Sequence[str], carry: Sequence[str],
                   probes: DataFrame, probe: Column, grid: int = 1, offset: int = 0,
                   blocks: int | None = None) -> DataFrame:
    """For each probe ``u``, the earliest event (in ``order_by`` order) with ``value >= u``.

    Returns ``probes`` with a struct column ``hit`` holding the winning event's
    ``order_by`` and ``carry`` columns, or null when no event reaches ``u``.

    Events are first reduced to their earliest row per value cell.  With
    ``grid > 1`` every probe must lie on the grid, ``(u - offset) % grid == 0``,
    and a value's cell is the grid point at or below it; the answer is then
    exact, and the scan runs over the distinct cells, which the time span bounds.
    Without a grid the probes themselves are scanned, each exchanged once; they
    are read three times, so they should be cheap to read.
    """
    def cell(c: Column) -> Column:
        shifted = c - F.lit(offset) if offset else c
        return shifted if grid == 1 else shifted - F.pmod(shifted, F.lit(grid))

    fields = list(order_by) + [c for c in carry if c not in order_by]
    ev = (events.where(value.isNotNull())
          .select(cell(value).alias("__cell"), F.struct(*[F.col(c) for c in fields]).alias("__best"))
          .groupBy("__cell").agg(F.min("__best").alias("__best"))
          .withColumn("__kind", F.lit(0)))
    keyed = probes.withColumn("__cell", cell(probe))
    hit = [Running("hit", "min", F.col("__best"))]
    if grid == 1:
        # The hash spreads equal probes over several blocks.
        asked = keyed.withColumns({"__kind": F.lit(1), "__tie": F.xxhash64(*probes.columns)})
        both = asked.unionByName(saved(ev), allowMissingColumns=True).withColumn("__desc", F.bitwise_not(F.col("__cell")))
        scanned = ordered_scan(both, ["__desc", "__kind", "__tie"], hit, blocks=blocks)
        return scanned.where(F.col("__kind") == 1).select(*probes.columns, "hit")
    wanted = (keyed.where(F.col("__cell").isNotNull()).select("__cell").distinct()
              .withColumn("__best", F.lit(None).cast(ev.schema["__best"].dataType))
              .withColumn("__kind", F.lit(1)))
    # One row for each cell, which the scan reads three times.
    both = saved(ev.unionByName(wanted)).withColumn("__desc", F.bitwise_not(F.col("__cell")))
    answers = ordered_scan(both, ["__desc", "__kind"], hit, blocks=blocks).where(F.col("__kind") == 1).select("__cell", "hit")
    return keyed.join(answers, on="__cell", how="left").drop("__cell")
