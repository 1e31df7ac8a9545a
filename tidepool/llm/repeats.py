"""Removal of long byte strings that occur more than once in a corpus, at any offset, in one document or in many.

Strings that share their minimiser (the leftmost smallest hash among short byte runs) travel together to the minimiser's
bucket, as equal strings have equal minimisers. Where several different texts meet there, a suffix array gives their
Burrows-Wheeler transform, and backward extension finds the borders between suffixes whose common prefix has 0, 1, 2, ...
bytes, breadth first. It stops at the minimum length: suffixes that no border parts by then share at least that many bytes.

Exact copies are combined before the shuffle and again in the bucket, so any number of copies costs one text a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.layout import bucket_count, with_spans
from tidepool.llm.textscan import as_bytes, covered, hash_spans, loads, mix, same_spans, slices, sliding_min

#: Text read at once by a task, text whose strings meet in one bucket, and text put in one suffix array.
SLICE_BYTES = 6 << 20
BUCKET_BYTES = 8 << 20
ARRAY_BYTES = 1 << 20
#: Bytes of the runs that a minimiser is chosen from; a multiple of 8.
RUN_BYTES = 24

TRAVEL = "bucket int, docs binary, starts binary, sizes binary, keys binary, anchors binary, text binary"
SPANS = "doc_id long, start int, stop int"
_ARRAYS = (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32), ("keys", np.uint64), ("anchors", np.int32))


def repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte spans (doc_id, start, stop) covered by strings of ``length`` bytes that also start anywhere else.

    Null texts and texts shorter than ``length`` have none; rows with a null id take no part. Spans may overlap.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = bucket_count(rows, "text", BUCKET_BYTES)
    packed = rows.where(f"doc_id is not null and octet_length(text) >= {length}").mapInArrow(_pack(length, buckets), TRAVEL)
    return packed.groupBy("bucket").applyInArrow(_resolve(length), SPANS)


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, kept (binary, as a cut may part a character), n_bytes, n_removed, n_spans.

    A null or empty text gives empty bytes and zero counts. All holders of a repeated string lose it.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    joined = with_spans(rows, repeated_strings(rows, length))
    return joined.mapInArrow(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _pack(length: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Strings whose windows share one minimiser, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = as_bytes(batch.column("text"))
            ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
            data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
            eight, count = loads(data), len(data) - 8 - RUN_BYTES + 1
            runs = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
            for k in range(8, RUN_BYTES, 8):
                runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + eight[k : k + count]
            runs = mix(runs)
            placed = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
            smallest = sliding_min(placed, length - RUN_BYTES + 1)
            del placed
            opens = np.empty(len(smallest), dtype=bool)
            opens[0] = True
            np.not_equal(smallest[1:], smallest[:-1], out=opens[1:])
            begins = np.concatenate([[0], ends[:-1]])
            opens[begins[begins < len(opens)]] = True
            at = np.flatnonzero(opens)
            owner = np.searchsorted(ends, at, "right")
            size = np.minimum(np.concatenate([at[1:], [len(smallest)]]), ends[owner] - length + 1) - at
            at, owner, size = at[size > 0], owner[size > 0], size[size > 0]
            anchor = (smallest[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            keys, anchor = runs[anchor], (anchor - at).astype(np.int32)
            del runs, smallest, opens
            doc = batch.column("doc_id").to_numpy()[owner]
            start = (at - begins[owner]).astype(np.int32)
            yield _packed(data, at, size.astype(np.int32), length, doc, start, keys, anchor, buckets)

    return run


def _classes(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the equal byte strings, for each string; and how many are equal to it."""
    hashes = hash_spans(data, at, size)
    _, head, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    head, count = head[group], count[group]
    other = np.flatnonzero(head != np.arange(len(head)))
    same = size[other] == size[head[other]]
    same[same] = same_spans(data, at[other[same]], at[head[other[same]]], size[other[same]])
    if not same.all():  # two texts under one hash: compare the texts themselves
        texts: dict[bytes, int] = {}
        head = np.array([texts.setdefault(data[a : a + n].tobytes(), i) for i, (a, n) in enumerate(zip(at, size, strict=True))])
        count = np.bincount(head, minlength=len(head))[head]
    return head, count


def _packed(data, at, size, length, doc, start, keys, anchor, buckets) -> pa.RecordBatch:
    """One row a bucket with its texts, and one with the strings already known to repeat."""
    head, count = _classes(data, at, size.astype(np.int64) + length - 1)
    codec, out = pa.Codec("zstd"), []
    known, own = np.flatnonzero(count > 1), np.flatnonzero(head == np.arange(len(head)))
    places = ((mix(doc[known].astype(np.uint64)), known, False), (mix(keys[own]), own, True))
    for hashes, rows, travels in places:
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            part, text = rows[order[a:b]], None
            if travels:
                raw = b"".join([data[i : i + n + length - 1].tobytes() for i, n in zip(at[part], size[part], strict=True)])
                text = len(raw).to_bytes(8, "little") + codec.compress(raw, asbytes=True)
            out.append((int(bucket[order[a]]), *(x[part].tobytes() for x in (doc, start, size, keys, anchor)), text))
    kinds = (pa.int32(), *[pa.binary()] * 6)
    columns = list(zip(*out, strict=True)) or [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["bucket", *(n for n, _ in _ARRAYS), "text"])


def _resolve(length: int) -> Callable[[pa.Table], pa.Table]:
    """The byte spans of a bucket's repeated strings."""

    def run(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["text"]))
        table = table.filter(pc.is_valid(table["text"]))
        doc, start, size, *_ = _unpacked(known)
        found = [(doc, start, start + size + length - 1)]
        if table.num_rows:
            doc, start, size, keys, anchor = _unpacked(table)
            codec = pa.Codec("zstd")
            texts = [codec.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in table["text"].to_pylist()]
            data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
            del texts
            wide = size.astype(np.int64) + length - 1
            at = np.cumsum(wide) - wide
            head, count = _classes(data, at, wide)
            copied = np.flatnonzero(count > 1)
            found.append((doc[copied], start[copied], start[copied] + wide[copied]))
            own = np.flatnonzero(head == np.arange(len(head)))
            own = own[_near(data, at[own], wide[own], anchor[own], length)]
            for part in _lots(keys, own, wide):
                text, begin, last = repeats([data[a : a + n] for a, n in zip(at[part], wide[part], strict=True)], length)
                # a text's copies hold its repeats too, and are covered whole already
                found.append((doc[part[text]], start[part[text]] + begin, start[part[text]] + last + length))
        columns = (np.concatenate(x) for x in zip(*found, strict=True))
        kinds = (pa.int64(), pa.int32(), pa.int32())
        return pa.table({n: pa.array(x, t) for n, x, t in zip(("doc_id", "start", "stop"), columns, kinds, strict=True)})

    return run


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(b"".join(table[n].to_pylist()), dtype=t) for n, t in _ARRAYS)


def _near(data: np.ndarray, at: np.ndarray, wide: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Texts that may share a long string with another one.

    A string that two texts share holds the minimiser and, on its left or its right, half of the other bytes at least.
    """
    half = (length - RUN_BYTES + 1) // 2
    near = np.zeros(len(at), dtype=bool)
    for begin, inside in ((anchor - half, anchor >= half), (anchor, anchor + RUN_BYTES + half <= wide)):
        rows = np.flatnonzero(inside)
        hashes = hash_spans(data, at[rows] + begin[rows], np.full(len(rows), half + RUN_BYTES))
        _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
        near[rows[count[group] > 1]] = True
    return np.flatnonzero(near)


def _lots(keys: np.ndarray, own: np.ndarray, wide: np.ndarray) -> Iterator[np.ndarray]:
    """The texts in lots of about ARRAY_BYTES, those of one minimiser together."""
    own = own[np.argsort(keys[own], kind="stable")]
    total = np.cumsum(wide[own])
    last = np.flatnonzero(np.diff(keys[own], append=~keys[own[-1:]]))
    edges = [0, *(last[np.flatnonzero(np.diff(total[last] // ARRAY_BYTES))] + 1), len(own)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield own[a:b]


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a byte string in order, the empty one included, and each suffix's place in it."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    first = loads(padded).byteswap()
    count, bits = len(first), np.uint64(len(first).bit_length())
    order = np.argsort(first)
    place = np.empty(count, dtype=np.uint64)
    place[order] = np.cumsum(np.diff(first[order], prepend=first[order[0]]) != 0)
    place[count - 1] = 0  # the empty suffix comes first
    place[: count - 1] += np.uint64(1)
    width, index = 8, np.arange(count, dtype=np.uint64)
    while True:
        after = np.zeros(count, dtype=np.uint64)
        after[: max(count - width, 0)] = place[width:] + np.uint64(1)
        if 3 * int(bits) <= 64:  # both places and the index fit one number: sort it directly
            key = np.sort((((place << bits) | after) << bits) | index)
            order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            fresh = np.diff(key >> bits, prepend=key[0] >> bits) != 0
        else:
            order = np.lexsort((after, place))
            fresh = np.zeros(count, dtype=bool)
            fresh[1:] = (place[order][1:] != place[order][:-1]) | (after[order][1:] != after[order][:-1])
        rank = np.cumsum(fresh)
        place[order] = rank
        if rank[-1] == count - 1:
            return order, place.astype(np.int64)
        width *= 2


def repeats(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of positions (text, first, last) where strings of ``length`` bytes start that also start elsewhere.

    Texts are UTF-8, so byte 255 can part them. Row k of the suffix order is a border at value v if its suffix shares v
    bytes with the one before. Extending two neighbouring rows backward by one byte makes their images share one more, so
    each generation of borders yields the next one.
    """
    stop = np.array([255], dtype=np.uint8)
    text = np.concatenate([x for t in texts for x in (t, stop)])
    order, place = suffix_order(text)
    rows = len(order)
    before = np.where(order > 0, text[order - 1].astype(np.uint16) + 1, 0).astype(np.uint16)  # the transform
    image = place[order - 1]  # the row of the suffix that is one byte longer
    source = np.argsort(before, kind="stable")
    head = np.concatenate([[True], before[source][1:] != before[source][:-1]])
    border = head.copy()
    wide = np.flatnonzero(~head & (np.diff(source, prepend=-1) > 1))  # rows whose sources have others between them
    low, high = source[wide - 1], source[wide]
    joined = np.concatenate([[False], before[1:] == before[:-1]])
    reached = np.flatnonzero(head)
    for _ in range(length - 1):
        if not len(reached):
            break
        found = image[reached[joined[reached]]]
        if len(wide):
            if len(wide) * 16 > rows:
                count = np.zeros(rows, dtype=np.int32)
                count[reached] = 1
                count = np.cumsum(count)
                hit = count[high] > count[low]
            else:
                reached = np.sort(reached)
                hit = np.searchsorted(reached, high, "right") > np.searchsorted(reached, low, "right")
            found = np.concatenate([found, wide[hit]])
            wide, low, high = wide[~hit], low[~hit], high[~hit]
        border[found] = True
        reached = found
    shared = ~border
    shared[:-1] |= ~border[1:]
    starts = np.zeros(rows, dtype=bool)
    starts[order[shared]] = True
    at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edge = at[1:] - 1  # suffixes of fewer than length bytes begin no string of that length
    for a, b in zip(np.maximum(edge - length + 1, at[:-1]), edge, strict=True):
        starts[a : b + 1] = False
    change = np.diff(starts.astype(np.int8), prepend=0)
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    owner = np.searchsorted(at, first, "right") - 1
    return owner, first - at[owner], last - at[owner]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        texts = as_bytes(batch.column("text"))
        first = np.cumsum([0, *(len(x) for x in texts)])
        gone = covered(batch.column("spans"), first)
        opens = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
        inner = first[:-1][first[:-1] < len(gone)]
        opens[inner] = gone[inner]
        kept = np.frombuffer(b"".join(texts), dtype=np.uint8)[~gone].tobytes()
        removed, runs = (np.concatenate([[0], np.cumsum(x)])[first] for x in (gone, opens))
        edges = first - removed
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([kept[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()), *(pa.array(np.diff(x)) for x in (first, removed, runs))],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
        )
