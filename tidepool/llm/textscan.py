"""Vectorised word and byte scanning of text columns inside Arrow tasks.

Texts are joined into one byte buffer, so words, hashes and comparisons are whole-array numpy steps.
A word is a run of bytes other than space and tab to carriage return, which never cuts a UTF-8 character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Keeps the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
#: Words longer than this are hashed one by one.
_LONG_WORD = 128


@dataclass
class Words:
    """Words of several texts, normalised so that exactly one space follows each word."""

    data: np.ndarray  # uint8: the words' bytes and single spaces, then 8 spare bytes
    starts: np.ndarray  # int64, one more than there are words; the last is the end of the data
    first: np.ndarray  # int64: index of each text's first word, one more than there are texts
    text: np.ndarray  # int64: the text that each word belongs to

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts[:-1], self.lengths)

    def join(self, start: int, stop: int) -> bytes:
        """Words start to stop, joined by one space."""
        return self.data[self.starts[start] : max(self.starts[stop] - 1, self.starts[start])].tobytes()


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def scan_words(texts: list[bytes], lower: bool = False) -> Words:
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    if lower:
        raw = LOWER[raw]
    ends = np.cumsum([len(x) + 1 for x in texts], dtype=np.int64) if texts else np.zeros(0, np.int64)
    gap = SPACE[raw]
    closes = np.empty(len(raw), dtype=bool)  # a gap byte right after a word
    closes[0] = False
    np.greater(gap[1:], gap[:-1], out=closes[1:])
    data = raw[~gap | closes]
    close_at = np.flatnonzero(closes)
    stops = np.flatnonzero(SPACE[data]) + 1
    data[stops - 1] = 32
    first = np.concatenate([[0], np.searchsorted(close_at, ends, "left")]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(np.concatenate([data, np.zeros(8, np.uint8)]), np.concatenate([[0], stops]), first, text)


def loads(data: np.ndarray) -> np.ndarray:
    """Overlapping 8-byte little-endian loads at every byte; data has 8 spare bytes at its end."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same in every process."""
    eight = loads(data)
    out = mix((eight[starts] & _KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    more = np.flatnonzero(lengths > 8)
    long = more[lengths[more] > _LONG_WORD]
    more, at = more[lengths[more] <= _LONG_WORD], 8
    while len(more):
        part = eight[starts[more] + at] & _KEEP[np.minimum(lengths[more] - at, 8)]
        out[more] = mix(out[more] * np.uint64(31) + part)
        at += 8
        more = more[lengths[more] > at]
    for i in long:
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : starts[i] + lengths[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def hash_runs(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; there are size - 1 fewer runs than values."""
    count = max(len(values) - size + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += values[k : k + count]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans at a and b, of the given common lengths, hold equal bytes."""
    eight = loads(data)
    same = np.ones(len(a), dtype=bool)
    left, at = np.flatnonzero(lengths > 0), 0
    while len(left):
        keep = _KEEP[np.minimum(lengths[left] - at, 8)]
        equal = (eight[a[left] + at] & keep) == (eight[b[left] + at] & keep)
        same[left[~equal]] = False
        at += 8
        left = left[equal & (lengths[left] > at)]
    return same


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of about most_bytes of text or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, stop in zip(edges, edges[1:], strict=False):
            if stop > start:
                yield batch.slice(start, stop - start)


def covered(spans: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Marks the units that spans cover; first has each text's first unit and, at its end, the number of units."""
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    level = np.zeros(first[-1] + 1, dtype=np.int32)
    for name, step in (("start", 1), ("stop", -1)):
        at = np.minimum(first[owner] + flat.field(name).to_numpy(zero_copy_only=False), first[owner + 1])
        np.add.at(level, at, step)
    return np.cumsum(level[:-1]) > 0
