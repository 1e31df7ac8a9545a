"""What text filters do to each other when they run one after another.

Each document gets a mask of the filters that it fails on its own. All orders of the filters follow from how often each mask
occurs, so no order is run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.textscan import as_bytes
from tidepool.llm.tries import first_copies

#: Filters by letter: too short, repetitive, shouting, markup, and copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_INNER = bytes(range(128, 192))  # bytes of a UTF-8 character after its first


def failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits from 1 to 8. Words end at spaces and at tab to carriage return."""
    words = text.split()
    length = len(text.translate(None, _INNER))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        + 2 * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
        + 4 * (100 * capitals > MOST_CAPITALS_PERCENT * length)
        + 8 * (len(text.translate(None, MARKUP)) < len(text))
    )


def filter_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask): each row's failed filters, as bits 1 to 16 for A to E; part is its language, empty if null.

    Takes doc_id long, text and lang. A null text counts as empty. A row fails E if an equal text has a smaller id; a row without
    an id never does, nor does it make others fail. Rows that repeat an id count one by one.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(_masks, "doc_id long, part string, text_key long, mask int")
    first = first_copies(docs).withColumn("first", F.lit(1))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    return own.join(first, ["doc_id", "text_key"], "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the five filters and step: what the step's filter removes, and what it would have.

    Columns: part, filter_order, step (from 1), and the document counts kept, removed, redundant (failing, but removed before),
    unique_fails (failing this filter only), good_lost and toxic_lost (removed here with that label), and shapley (removed by this
    filter, over all orders). Labels are doc_id with quality and toxic; of repeated ones, any that says 1 counts.
    """
    told = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    count = lambda condition: F.count(F.when(condition, 1)).alias
    masks = filter_masks(docs).join(told, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), count(F.col("good"))("good"), count(F.col("bad"))("bad"))
    steps = [(order, i + 1, 1 << FILTERS.index(x), sum(1 << FILTERS.index(y) for y in order[:i]))
             for order in map("".join, permutations(FILTERS)) for i, x in enumerate(order)]
    every = F.expr(f"inline(array({','.join(f'struct({order!r},{step},{own},{before})' for order, step, own, before in steps)}))")
    # At most 32 masks for each part.
    each = masks.select("*", every.alias("filter_order", "step", "own", "before"))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    # A row that fails m filters is removed by each of them in the m-th part of all orders.
    share = F.lit(len(steps) // len(FILTERS)) / F.bit_count("mask")
    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "bad").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"))


def _masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mask = pa.array([failures(x) for x in as_bytes(batch["text"])], pa.int32())
        yield pa.record_batch([batch["doc_id"], batch["part"], batch["text_key"], mask], names=["doc_id", "part", "text_key", "mask"])
