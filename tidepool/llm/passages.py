"""Removal of word passages that an earlier document already holds, exact over the whole corpus.

Every window of ``window`` consecutive words must meet its equals. Sending each window on its own would multiply the text
by the window size, so consecutive windows that share a minimiser (the smallest hash among their short word runs) travel
as one packed string to the minimiser's bucket. Equal windows have equal minimisers, so each bucket can sort its windows
and decide alone which of them started in a document with a smaller id.

Copies are combined before the shuffle: of equal strings in one task's slice only those of the smallest document travel,
and the others are already known to repeat. A passage that a third of all documents share thus sends one string a slice.
Word runs that are frequent in a sample are chosen as minimisers last. A window that holds a common phrase and anything else is
then filed under the rest of it, so a phrase does not draw all its different surroundings into one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.layout import bucket_count, with_spans
from tidepool.llm.textscan import as_bytes, covered, hash_runs, hash_spans, mix, same_spans, scan_words, slices, sliding_min

#: Text read at once by a task, and text whose windows meet in one bucket.
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
#: Words of the runs that a minimiser is chosen from. Runs of few bytes hold common words; they are chosen last.
RUN_WORDS = 3
RUN_BYTES = 16
#: Documents sampled for frequent runs, and how many of them must hold one. These decide where windows meet, never the result.
RUN_SAMPLE = 4000
FREQUENT = 20
#: Parts that a bucket's windows are compared in, one after another.
PARTS = 8

TRAVEL = "bucket int, docs binary, starts binary, counts binary, parts binary, text binary"
SPANS = "doc_id long, start int, stop int"


def repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word spans (doc_id, start, stop) covered by windows that also start in a document with a smaller id.

    Null texts and texts shorter than the window have no windows; rows with a null id take no part. Rows that share an id
    count as one document. Spans of one document may overlap.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = bucket_count(rows, "text", BUCKET_BYTES)
    rows = rows.where("doc_id is not null and text is not null")
    packed = rows.mapInArrow(_pack(window, buckets, frequent_runs(rows)), TRAVEL)
    return packed.groupBy("bucket").applyInArrow(_resolve(window), SPANS)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: doc_id, kept_text (kept words joined by one space), n_words, n_removed, then the carried columns.

    A null or empty text gives an empty kept_text and zero counts. The first holder of a passage, by id, keeps it.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.struct(F.lit(0).alias("0"), *carry).alias("carried"))
    joined = with_spans(rows, repeated_passages(rows, window))
    schema = StructType.fromDDL("doc_id long, kept_text string, n_words long, n_removed long").add(rows.schema["carried"])
    kept = joined.mapInArrow(_remove, schema)
    return kept.select("doc_id", "kept_text", "n_words", "n_removed", *(F.col(f"carried.`{c}`") for c in carry))


def frequent_runs(rows: DataFrame) -> np.ndarray:
    """Hashes of the word runs that many sampled documents hold, sorted; at most the sample's runs over FREQUENT."""
    sample = rows.select("text").where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows.count() // RUN_SAMPLE))) == 0)
    found = sample.mapInArrow(_own_runs, "run long").groupBy("run").count().where(F.col("count") >= FREQUENT).select("run").collect()
    return np.sort(np.array([x.run for x in found], dtype=np.int64).view(np.uint64))


def _own_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different word runs."""
    for batch in slices(batches, "text", SLICE_BYTES):
        words = scan_words(as_bytes(batch.column("text")))
        runs = _runs(words.hashes())
        pairs = np.unique(np.stack([words.text[: len(runs)].astype(np.uint64), runs]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64))], ["run"])


def _runs(hashes: np.ndarray) -> np.ndarray:
    return hash_runs(hashes, RUN_WORDS) >> np.uint64(1)


def _pack(window: int, buckets: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Strings of consecutive windows with one minimiser, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = scan_words(as_bytes(batch.column("text")))
            count = len(words.text) - window + 1
            if count <= 0:
                continue
            ids = batch.column("doc_id").to_numpy()
            hashes = words.hashes()
            runs = _runs(hashes)
            common = words.starts[RUN_WORDS:] - words.starts[:-RUN_WORDS] < RUN_BYTES
            if len(frequent):
                common |= frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs
            smallest = sliding_min(runs | (common.astype(np.uint64) << np.uint64(63)), window - RUN_WORDS + 1)
            whole = words.text[:count] == words.text[window - 1 :]
            opens = whole.copy()
            opens[1:] &= ~whole[:-1] | (smallest[1:] != smallest[:-1]) | (words.text[1:count] != words.text[: count - 1])
            at = np.flatnonzero(opens)
            ends = np.searchsorted(np.flatnonzero(~whole), at)
            stops = np.concatenate([np.flatnonzero(~whole), [count]])[ends]
            stops = np.minimum(stops, np.concatenate([at[1:], [count]]))
            at, size = _cut(at, stops - at, window)
            windows = hash_runs(hashes, window)
            start, length = words.starts[at], words.starts[at + size + window - 1] - words.starts[at]
            equal = mix(windows[at] + np.uint64(3) * windows[at + size - 1] + size.astype(np.uint64))
            doc = ids[words.text[at]]
            del runs, common, whole, opens, windows
            known = _known(words.data, start, length, equal, doc)
            word_at = (at - words.first[words.text[at]]).astype(np.int32)
            place = mix(smallest[at])
            bucket, part = (place % np.uint64(buckets)).astype(np.int32), place // np.uint64(buckets) % np.uint64(PARTS)
            bucket[known] = mix(doc[known].astype(np.uint64)) % np.uint64(buckets)
            yield _packed(words.data, start, length, bucket, part, known, doc, word_at, size.astype(np.int32))

    return run


def _cut(at: np.ndarray, size: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts long stretches of windows, so that the first and the last window of each cover all of its words."""
    parts = -(-size // most)
    begin = np.repeat(at, parts) + (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    return begin, np.minimum(np.repeat(at + size, parts) - begin, most)


def _known(data: np.ndarray, start: np.ndarray, length: np.ndarray, equal: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Strings that an earlier document of the same slice holds too."""
    order = np.lexsort((doc, equal))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = equal[order][1:] != equal[order][:-1]
    head = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    later = doc[order] > doc[head]
    later &= length[order] == length[head]
    order, head = order[later], head[later]
    known = np.zeros(len(equal), dtype=bool)
    known[order] = same_spans(data, start[order], start[head], length[order])
    return known


def _packed(data, start, length, bucket, part, known, doc, word_at, size) -> pa.RecordBatch:
    """One row for each bucket's strings, sorted by part, and one for those already known to repeat."""
    order = np.lexsort((part, known, bucket))
    key = bucket[order].astype(np.int64) * 2 + known[order]
    edges = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
    codec, out = pa.Codec("zstd"), []
    start, length, doc, word_at, size, part = (x[order] for x in (start, length, doc, word_at, size, part))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        text, parts = None, None
        if not key[a] % 2:
            stop = np.cumsum(length[a:b])
            first = np.searchsorted(part[a:b], np.arange(PARTS + 1))  # each part's first string, and its first byte
            parts = np.concatenate([first, np.concatenate([[0], stop])[first]]).astype(np.int32).tobytes()
            take = np.arange(stop[-1]) + np.repeat(start[a:b] - stop + length[a:b], length[a:b])
            text = int(stop[-1]).to_bytes(8, "little") + codec.compress(data[take], asbytes=True)
        out.append((key[a] // 2, doc[a:b].tobytes(), word_at[a:b].tobytes(), size[a:b].tobytes(), parts, text))
    kinds = (pa.int32(), *[pa.binary()] * 5)
    names = ("bucket", "docs", "starts", "counts", "parts", "text")
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _resolve(window: int) -> Callable[[pa.Table], pa.Table]:
    """Sorts a bucket's windows and returns the word spans of those that a smaller document holds too."""

    def run(table: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        known = table.filter(pc.is_null(table["text"]))
        table = table.filter(pc.is_valid(table["text"]))
        doc, start, size = _arrays(known)
        found = [(doc, start, start + size + window - 1)]
        texts = [codec.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in table["text"].to_pylist()]
        arrays = [_arrays(table.slice(i, 1)) for i in range(table.num_rows)]
        edges = [np.frombuffer(x, dtype=np.int32).reshape(2, -1) for x in table["parts"].to_pylist()]
        for part in range(PARTS if texts else 0):
            held = [[x[string[part] : string[part + 1]] for x in own] for own, (string, _) in zip(arrays, edges, strict=True)]
            own = b"".join([x[byte[part] : byte[part + 1]] for x, (_, byte) in zip(texts, edges, strict=True)])
            if own:
                found.append(_compare(window, own, *(np.concatenate(x) for x in zip(*held, strict=True))))
        columns = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({n: pa.array(x, t) for n, x, t in zip(("doc_id", "start", "stop"), columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)})

    return run


def _compare(window: int, text: bytes, doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word spans of the strings' windows that a smaller document holds too."""
    data = np.frombuffer(text + bytes(8), dtype=np.uint8)
    edges = np.concatenate([[0], np.flatnonzero(data[:-8] == 32) + 1])
    windows = hash_runs(hash_spans(data, edges[:-1], np.diff(edges) - 1), window)
    words = size + window - 1
    owner = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    at = (np.cumsum(words) - words)[owner] + within
    repeated = _repeated(data, edges[at], edges[at + window] - edges[at], windows[at], doc[owner])
    opens = repeated & ~np.concatenate([[False], repeated[:-1] & (owner[1:] == owner[:-1])])
    closes = repeated & ~np.concatenate([repeated[1:] & (owner[1:] == owner[:-1]), [False]])
    begin = start[owner] + within
    return doc[owner[opens]], begin[opens], begin[closes] + window


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names = (("docs", np.int64), ("starts", np.int32), ("counts", np.int32))
    return tuple(np.frombuffer(b"".join(table[n].to_pylist()), dtype=t) for n, t in names)


def _repeated(data: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window's bytes also stand in a smaller document; windows with equal hashes are compared byte by byte."""
    out = np.zeros(len(hashes), dtype=bool)
    left = np.arange(len(hashes))
    while len(left):
        order = left[np.argsort(hashes[left])]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = hashes[order][1:] != hashes[order][:-1]
        group, head = np.cumsum(fresh) - 1, order[np.flatnonzero(fresh)]
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        order, group = order[shared], group[shared]
        same = length[order] == length[head[group]]
        same[same] = same_spans(data, start[order[same]], start[head[group[same]]], length[order[same]])
        least = np.full(len(head), np.iinfo(np.int64).max)
        np.minimum.at(least, group[same], doc[order[same]])
        out[order[same]] = doc[order[same]] > least[group[same]]
        left = order[~same]  # other bytes under the same hash: looked at again among themselves
    return out


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        words = scan_words(as_bytes(batch.column("text")))
        gone = covered(batch.column("spans"), words.first)
        keep = np.concatenate([np.repeat(~gone, np.diff(words.starts)), np.zeros(8, dtype=bool)])
        kept = words.data[keep].tobytes()
        size = np.concatenate([[0], np.cumsum(np.where(gone, 0, np.diff(words.starts)))])[words.first]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        texts = [kept[a : max(b - 1, a)] for a, b in zip(size[:-1], size[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed), batch.column("carried")],
            ["doc_id", "kept_text", "n_words", "n_removed", "carried"],
        )
