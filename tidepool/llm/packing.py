"""Packing of documents into training sequences, with documents of alike words next to each other.

A document's distinct words are hashed to a few coordinates, which a Hilbert curve turns into one sort key. Neighbours on the
curve are near in every coordinate. Spark sorts the documents by that key; each range is then cut into full sequences. What
is left at the end of a range is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from math import erf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.layout import saved
from tidepool.llm.textscan import LOWER, Words, as_bytes, mix, scan_words, slices

#: Coordinates and bits of each one in the sort key.
AXES = 4
AXIS_BITS = 12
SLICE_BYTES = 4 << 20
#: Words whose ids a worker remembers between slices.
KNOWN_WORDS = 1 << 21

_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) != "|"]] = True  # a bar may close a special token
#: Words of letters that no normalising changes.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it begins there, its length, and its place in a sequence.

    A document is its text's token ids and then ``end_id``; a null or empty text is that id alone. Every id lies in one piece.
    Sequences hold ``size`` ids, or a smaller power of two at the end of a sorted range. Rows with a null id are packed too.
    The tokenizer must drop white space and treat words apart, as word-level byte BPE with word ends does.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    kind = id_type(tokenizer, end_id)
    placed = saved(rows.mapInArrow(_tokenize(tokenizer, end_id, kind), "doc_id long, place long, ids binary"))
    ordered = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(_cut(size, kind), PIECES)


def id_type(tokenizer: str, end_id: int) -> str:
    """The smallest type that holds every id; texts are stored and sent in it."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values()
    return "<u2" if max([end_id, *ids]) < 1 << 16 else "<u4"


def different_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted different hashes, where each stands, and which of them each word has."""
    order = np.argsort(hashes)
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = hashes[order][1:] != hashes[order][:-1]
    which = np.empty(len(order), dtype=np.int64)
    which[order] = np.cumsum(fresh) - 1
    return hashes[order][fresh], order[fresh], which


def coordinates(different: np.ndarray, which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each document's distinct words as AXES whole numbers below 2 ** AXIS_BITS, evenly spread for unlike documents.

    Takes the hashes of all different words, which of them each word is, and each document's first word.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.sort(owner * max(len(different), 1) + which)
    owner, which = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(different), 1))
    words = different[which]
    count = np.maximum(np.bincount(owner, minlength=len(first) - 1), 1)
    out = []
    for axis in range(AXES):
        side = ((words >> np.uint64(axis)) & np.uint64(1)).astype(float) * 2 - 1
        total = np.bincount(owner, weights=side, minlength=len(first) - 1) / np.sqrt(2 * count)
        out.append([int((1 + erf(x)) / 2 * ((1 << AXIS_BITS) - 1)) for x in total])
    return np.array(out, dtype=np.int64).T.reshape(-1, AXES)


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points (n, axes), after J. Skilling, Programming the Hilbert curve (2004)."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(axes):
            turned = (x[axis] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            place = (place << 1) | (((x[axis] ^ flip) >> level) & 1)
    return place


def part_marks(words: Words) -> Words:
    """The words with punctuation after a letter as a word of its own, and in lower case where that is safe.

    Word-level tokenizers part them anyway, and far fewer different words are left to look up. Letters that combining marks
    or special tokens may follow keep their case, as the tokenizer composes characters first.
    """
    data = words.data
    bound = np.flatnonzero(_LETTER[data[:-9]] & _MARK[data[1:-8]]) + 1
    first = words.first + np.searchsorted(bound, words.starts[words.first])
    data = np.insert(data, bound, 32)
    if not ((data == 0xCC) | (data == 0xCD) | (data == ord("|"))).any():
        data = LOWER[data]
    starts = np.concatenate([[0], np.flatnonzero(data[:-8] == 32) + 1])
    return Words(data, starts, first, np.repeat(np.arange(len(first) - 1), np.diff(first)))


def word_texts(words: Words, at: np.ndarray) -> list[str]:
    """The words at some places, as text; a space follows each in the data."""
    size = words.starts[at + 1] - words.starts[at]
    take = np.arange(size.sum()) + np.repeat(words.starts[at] - np.cumsum(size) + size, size)
    return words.data[take].tobytes().decode().split(" ")[:-1]


class WordIds:
    """Token ids of words, remembered by the words' hashes."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer)
        self.plain = Tokenizer(self.whole.model)
        bytes_only = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_only])
        tokens = self.whole.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.closes[[i for x, i in tokens.items() if x.endswith(self.whole.model.end_of_word_suffix)]] = True
        self.forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and where each word's begin there and how many they are.

        Words of plain letters are encoded as one text, without the steps that leave them as they are; each ends with its only id
        that closes a word.
        """
        plain = np.array([_PLAIN.fullmatch(x) is not None for x in texts], dtype=bool)
        text = " ".join(x for x, own in zip(texts, plain, strict=True) if own)
        ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        others = [x for x, own in zip(texts, plain, strict=True) if not own]
        found = [x.ids for x in self.whole.encode_batch_fast(others, add_special_tokens=False)]
        size, first = np.empty(len(texts), dtype=np.int32), np.empty(len(texts), dtype=np.int64)
        size[plain] = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        size[~plain] = [len(x) for x in found]
        first[plain] = np.cumsum(size[plain]) - size[plain]
        first[~plain] = len(ids) + np.cumsum(size[~plain]) - size[~plain]
        return np.concatenate([ids, np.array([i for x in found for i in x], dtype=np.uint32)]), first, size

    def forget(self) -> None:
        self.hashes, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def look_up(self, words, own: np.ndarray, at: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        Takes the sorted hashes of the different words, where each first stands, and which of them each word is.
        """
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, own)
        new = np.ones(len(own), dtype=bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != own[inside]
        if new.any():
            ids, first, size = self.encode(word_texts(words, at[new]))
            self.first = np.insert(self.first, place[new], len(self.ids) + first)
            self.size = np.insert(self.size, place[new], size)
            self.hashes = np.insert(self.hashes, place[new], own[new])
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.hashes, own)
        first, size = self.first[place][back], self.size[place][back].astype(np.int64)
        take = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        return self.ids[take], size


_KNOWN: dict[int, WordIds] = {}


def _tokenize(tokenizer: str, end_id: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(tokenizer.encode())
        if key not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[key] = WordIds(tokenizer)
        for batch in slices(batches, "text", SLICE_BYTES):
            words = part_marks(scan_words(as_bytes(batch.column("text"))))
            different, at, which = different_words(words.hashes())
            place = hilbert_place(coordinates(mix(different), which, words.first), AXIS_BITS)
            ids, size = _KNOWN[key].look_up(words, different, at, which)
            edges = np.concatenate([[0], np.cumsum(size)])[words.first]
            end, ids = np.array([end_id], dtype=kind).tobytes(), ids.astype(kind)
            raw = [ids[a:b].tobytes() + end for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(place), pa.array(raw, pa.binary())], ["doc_id", "place", "ids"])

    return run


def _cut(size: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(kind).itemsize
        number, filled = TaskContext.get().partitionId() << 36, 0
        held: list[tuple[int | None, int, bytes, int]] = []  # pieces of the open sequence
        for batch in batches:
            out = []
            for doc, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                total, start = len(raw) // width, 0
                while start < total:
                    length = min(total - start, size - filled)
                    held.append((doc, start, raw[width * start : width * (start + length)], total))
                    start, filled = start + length, filled + length
                    if filled == size:
                        out += _placed(held, number, kind)
                        held, number, filled = [], number + 1, 0
            yield _pieces(out)
        while held:  # the largest power of two that is left, again and again
            length = 1 << (filled.bit_length() - 1)
            now, rest, have = [], [], 0
            for doc, start, raw, total in held:
                part = min(len(raw) // width, length - have)
                now += [(doc, start, raw[: width * part], total)] * (part > 0)
                rest += [(doc, start + part, raw[width * part :], total)] * (width * part < len(raw))
                have += part
            yield _pieces(_placed(now, number, kind))
            held, number, filled = rest, number + 1, filled - length

    return run


def _placed(pieces: list[tuple[int | None, int, bytes, int]], number: int, kind: str) -> list[tuple]:
    out, offset = [], 0
    for doc, start, raw, total in pieces:
        ids = np.frombuffer(raw, dtype=kind).astype("<u4")
        out.append((doc, start, len(ids), zlib.crc32(ids), total, number, offset))
        offset += len(ids)
    return out


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split(" ")[0] for x in PIECES.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)
