"""SentencePiece byte-pair encoding and decoding of whole texts, as a join of their words to the piece table.

Texts are cut before spaces and after line ends, where no piece reaches across. Each different word of a slice of texts is joined
once: its substrings that are pieces are its possible merges. They are folded in the order of their ranks, and a merge happens
if its two halves stand side by side by then. Encoded words go back to their places in the texts within the same task, so
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.textscan import as_bytes, slices

#: Text whose different words are encoded together.
SLICE_BYTES = 4 << 20
#: The vocabulary's sign for a space.
SPACE_SIGN = "▁"
SPACE, LINE_END = 32, 10


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): each text's whole id sequence and what these ids spell, white space included.

    A null text has null ids; an empty one has none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_encode(PieceTable(model_file)), "doc_id long, ids array<int>, decoded string")


class PieceTable:
    """A byte-pair vocabulary as a tree of characters; its size is fixed by the file, so it goes along with every task."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        own = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        spelled = {i: model.id_to_piece(i).replace(SPACE_SIGN, " ") for i in own}
        self.first_byte = model.piece_to_id("<0x00>")
        raw = {self.first_byte + b: bytes([b]) for b in range(256)} | {i: piece.encode() for i, piece in spelled.items()}
        self.bytes = pa.array([raw.get(i, b"") for i in every], pa.binary())
        nodes = {"": 0}
        for piece in spelled.values():
            for size in range(1, len(piece) + 1):
                nodes.setdefault(piece[:size], len(nodes))
        steps = np.array([nodes[part[:-1]] << 21 | ord(part[-1]) for part in nodes if part])
        order = np.argsort(steps)
        self.steps, self.next = steps[order], order + 1
        self.id, self.rank = np.full(len(nodes), -1), np.zeros(len(nodes), dtype=np.int64)
        ends = [nodes[piece] for piece in spelled.values()]
        self.id[ends] = own
        self.rank[ends] = np.unique([-model.get_score(i) for i in own], return_inverse=True)[1]
        # one pass in rank order is right if every piece arises from better-ranked ones, as in a trained vocabulary
        if self.encode(pa.array([piece.encode() for piece in spelled.values()], pa.binary())).to_pylist() != [[i] for i in own]:
            raise ValueError(f"{model_file} has pieces that no merges of better-ranked pieces lead to")
        if any(" " in piece.lstrip(" ") or "\n" in piece[:-1] for piece in spelled.values()):
            raise ValueError(f"{model_file} has pieces that reach across words")

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """The ids of each word. Characters that no piece holds become one id for each of their UTF-8 bytes."""
        edges, raw = _content(words)
        text = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype="<u4").astype(np.int64)
        head = np.flatnonzero((raw & 0xC0) != 0x80)  # each character's first byte
        first = np.searchsorted(head, edges)
        symbol, width = self._merged(text, first)
        kept = np.flatnonzero(width)
        ids, size = symbol[kept], np.diff(np.append(head, len(raw)))[kept]
        size[ids >= 0] = 1
        stop = np.concatenate([[0], np.cumsum(size)])
        out = np.repeat(ids, size)
        byte = np.repeat(head[kept] - stop[:-1], size) + np.arange(len(out))
        unknown = out < 0
        out[unknown] = raw[byte[unknown]] + np.int64(self.first_byte)
        return pa.ListArray.from_arrays(pa.array(stop[np.searchsorted(kept, first)], pa.int32()), pa.array(out, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids spells."""
        edges, raw = _content(self.bytes.take(ids.values))
        return _binary(edges[ids.offsets.to_numpy()], raw)

    def _merges(self, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of single characters, or -1; begins, sizes and tree nodes of all longer pieces within words.

        These are in order of their ends and then sizes: among equal ranks, as runs of spaces have, the leftmost merge comes first.
        """
        border = np.zeros(len(text) + 1, dtype=bool)
        border[first] = True
        symbol, at, node, size = np.full(len(text), -1), np.arange(len(text)), np.zeros(len(text), dtype=np.int64), 0
        found = [np.zeros((3, 0), dtype=np.int64)]
        while len(at):
            step = node << 21 | text[at + size]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, node, size = at[known], self.next[place[known]], size + 1
            piece = self.id[node] >= 0
            if size == 1:
                symbol[at[piece]] = self.id[node[piece]]
            else:
                found.append(np.stack([at[piece], np.full(piece.sum(), size), node[piece]]))
            inside = ~border[at + size]
            at, node = at[inside], node[inside]
        begin, sizes, node = np.concatenate(found, axis=1)
        order = np.argsort(begin + sizes, kind="stable")
        return symbol, begin[order], sizes[order], node[order]

    def _merged(self, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id and width of the piece that begins at each character; width 0 where none begins."""
        symbol, begin, size, node = self._merges(text, first)
        width = np.ones(len(text) + 1, dtype=np.int64)
        width[-1] = 0
        # stretches that no merge reaches across are independent, so their merges are folded side by side
        across = np.cumsum(np.bincount(begin + 1, minlength=len(width)) - np.bincount(begin + size, minlength=len(width)))
        stretch = np.cumsum(across == 0)[begin]
        order = np.argsort(stretch * len(self.id) + self.rank[node], kind="stable")
        begin, size, piece = begin[order], size[order], self.id[node[order]]
        start, count = np.unique(stretch, return_index=True, return_counts=True)[1:]
        longest = np.argsort(-count, kind="stable")
        start, count = start[longest], -count[longest]
        for turn in range(-count[0] if len(count) else 0):
            now = start[: np.searchsorted(count, -turn)] + turn
            left, whole = begin[now], size[now]
            half = width[left]
            fits = (half < whole) & (width[left + half] == whole - half)
            left, half, now = left[fits], half[fits], now[fits]
            width[left + half] = 0
            width[left] = size[now]
            symbol[left] = piece[now]
        return symbol, width[:-1]


def _content(array: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from 0, one more than there are values, and the bytes of all values."""
    if not len(array):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    edges = np.frombuffer(array.buffers()[1], dtype=np.int32)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    raw = np.frombuffer(array.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    return edges - edges[0], raw


def _binary(edges: np.ndarray, raw: np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(raw)])


def _encode(table: PieceTable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            # a space opens every text that is not empty
            texts = [b" " + text.replace(SPACE_SIGN.encode(), b" ") if text else b"" for text in as_bytes(rows.column("text"))]
            raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
            stops = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
            border = np.ones(len(raw) + 1, dtype=bool)
            border[1:-1] = (raw[1:] == SPACE) & (raw[:-1] != SPACE) | (raw[:-1] == LINE_END)
            border[stops] = True
            edges = np.flatnonzero(border)
            words = _binary(edges, raw).dictionary_encode()
            ids = table.encode(words.dictionary)
            spelled, ids = table.decode(ids).take(words.indices), ids.take(words.indices)
            bounds, null = np.searchsorted(edges, stops), rows.column("text").is_null()
            places = pa.array(ids.offsets.to_numpy()[bounds], pa.int32())
            ends, raw = _content(spelled)
            ends, raw = ends[bounds], raw.tobytes()
            decoded = [None if gone else raw[a + 1 : b] for a, b, gone in zip(ends, ends[1:], null.to_pylist(), strict=False)]
            columns = [rows.column("doc_id"), pa.ListArray.from_arrays(places, ids.values, mask=null), pa.array(decoded, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return run
