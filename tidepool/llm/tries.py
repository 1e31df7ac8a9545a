"""Duplicate texts found in compressed prefix trees.

Texts are dealt into ranges that begin at short prefixes. The prefixes adapt to the texts: between two neighbours of a sorted
sample stands the shortest prefix that tells them apart, so a common opening is cut further on. Equal texts always share a range.
Each range's task inserts its whole texts into one tree, whose terminals keep the smallest id of their text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.textscan import as_bytes

#: Bytes of text in a range, about; a tree holds each different text of its range once.
RANGE_BYTES = 64 << 20
#: Ranges of a small table.
LEAST_RANGES = 12
#: Sampled texts for each range; they decide how evenly ranges are filled, never the result.
SAMPLES = 16


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class TextTrie:
    """A compressed prefix tree of whole texts, each with the smallest id that it came with."""

    def __init__(self) -> None:
        # A node is [label, nodes below by their label's first byte, smallest id of the text that ends here, its key].
        self.root: list = [b"", {}, None, None]

    def insert(self, text: bytes, doc: int, key: int) -> None:
        node = self.root
        while text:
            below = node[1].get(text[0])
            if below is None:
                node[1][text[0]] = [text, {}, doc, key]
                return
            shared = shared_length(below[0], text)
            if shared < len(below[0]):
                upper = [below[0][:shared], {below[0][shared]: below}, None, None]
                below[0] = below[0][shared:]
                node[1][text[0]] = below = upper
            node, text = below, text[shared:]
        if node[2] is None or doc < node[2]:
            node[2:] = [doc, key]

    def terminals(self) -> Iterator[tuple[int, int]]:
        """The smallest id and the key of each different text."""
        left = [self.root]
        while left:
            node = left.pop()
            if node[2] is not None:
                yield node[2], node[3]
            left.extend(node[1].values())


def first_copies(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key): for each different text, the smallest id that it occurs with; text_key is the text's hash.

    Takes doc_id long and text string. A null text counts as empty. Rows with a null id take no part.
    """
    texts = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    starts = range_starts(texts)
    dealt = texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(_deal(starts), "range int, doc_id long, text_key long, text binary")
    return dealt.repartitionById(len(starts) + 1, "range").mapInArrow(_first_ids, "doc_id long, text_key long")


def range_starts(texts: DataFrame) -> list[bytes]:
    """Prefixes at which a new range begins, ascending: one for about RANGE_BYTES of text."""
    count, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = max(LEAST_RANGES, -(-(size or 0) // RANGE_BYTES))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(min(ranges * SAMPLES / max(count, 1), 1) * (1 << 30))
    sample = texts.where(chosen).select(F.encode("text", "utf-8").alias("text")).distinct().sort("text")
    prefixes = sorted({bytes(x.prefix) for x in sample.mapInPandas(_separators, "prefix binary").collect()})
    step = max(1, len(prefixes) // ranges)
    return prefixes[step::step]


def _separators(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text but the first, its shortest prefix that lies above the text before it."""
    before = None
    for batch in batches:
        found = []
        for text in map(bytes, batch["text"]):
            if before is not None:
                found.append(text[: shared_length(before, text) + 1])
            before = text
        yield pd.DataFrame({"prefix": found})


def _deal(starts: list[bytes]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies within a batch travel once, so a text that fills the table does not fill its range.
            first: dict[bytes, tuple[int, int]] = {}
            for text, *own in zip(as_bytes(batch["text"]), batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), strict=True):
                first[text] = min(first.get(text, tuple(own)), tuple(own))
            columns = [[bisect_right(starts, x) for x in first], [x for x, _ in first.values()], [x for _, x in first.values()]]
            kinds = [pa.int32(), pa.int64(), pa.int64()]
            yield pa.record_batch([*map(pa.array, columns, kinds), pa.array(list(first), pa.binary())],
                                  names=["range", "doc_id", "text_key", "text"])

    return run


def _first_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = TextTrie()
    for batch in batches:
        for text, doc, key in zip(batch["text"].to_pylist(), batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), strict=True):
            trie.insert(text, doc, key)
    found = list(trie.terminals())
    yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["doc_id", "text_key"])
