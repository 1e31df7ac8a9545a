"""Document quality from line labels: a linear-chain conditional random field marks each line good or bad.

A line is described by what kinds of bytes it holds, how long it is and whether it repeats, and by the same facts of its two
neighbours. The field adds how labels follow each other. A document's score is the mean probability of its lines being
good, weighted by their length.

Only documents are labelled. Lines of good documents are good. Lines of bad documents start as bad, and those that a first
model takes for lines of good documents are then marked good, as bad documents often hold clean lines too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.textscan import as_bytes, hash_spans, slices

SLICE_BYTES = 4 << 20
#: Labelled documents to learn from, at most; those with the smallest hashes. Their lines are described in tasks.
SAMPLE_DOCS = 6000
#: Steps of gradient ascent, and lines of one training sequence; longer documents give several.
STEPS = 120
CHAIN = 32

_KINDS = np.full(256, 5, dtype=np.uint8)  # other signs
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), [32, *range(9, 14)], b".,", (), range(128, 256))):
    _KINDS[list(_bytes)] = _kind
FEATURES = 13


@dataclass(frozen=True)
class LineModel:
    """Weights of good against bad for a line's features, and the log weights of label pairs [before, after]."""

    weights: np.ndarray
    pairs: np.ndarray


def describe(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each text's first line (and the number of lines), and line lengths.

    Every text has at least one line, so an empty text is one empty line.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n" + bytes(8), dtype=np.uint8)
    stop = np.flatnonzero(data[:-8] == 10)
    start = np.concatenate([[0], stop[:-1] + 1])
    length = stop - start
    text_end = np.cumsum([len(x) + 1 for x in texts])
    first = np.concatenate([[0], np.searchsorted(stop, text_end - 1) + 1])
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    kinds = _KINDS[data[:-8]]
    count = np.stack([np.diff(np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int64)])[np.append(start, len(kinds))]) for k in range(7)], axis=1)
    count[:, 3] -= 1  # the line end itself
    share = np.sqrt(count / np.maximum(length, 1)[:, None])
    _, head = np.unique(hash_spans(data, start, length) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True)
    order = np.argsort(head, kind="stable")
    again = np.zeros(len(start))
    again[order[1:]] = head[order[1:]] == head[order[:-1]]
    own = np.column_stack([share, again, _word_shares(data, kinds, start), np.log1p(length) / 8, length == 0, np.ones(len(start))])
    inner = np.ones(len(start), dtype=bool)
    inner[first[:-1]] = False
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * inner[1:, None]
    after[:-1] = own[1:] * inner[1:, None]
    return np.hstack([own, before, after]), first, length


def _word_shares(data: np.ndarray, kinds: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each line, the share of words that equal the word before them, and of words without letters or digits."""
    gap = np.concatenate([[True], kinds == 3])
    begin, end = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    hashes = hash_spans(data, begin, end - begin)
    signs = np.concatenate([[0], np.cumsum((kinds == 4) | (kinds == 5))])
    line = np.searchsorted(start, begin, "right") - 1
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    bare = signs[end] - signs[begin] == end - begin
    words = np.maximum(np.bincount(line, minlength=len(start)), 1)
    return np.stack([np.sqrt(np.bincount(line[x], minlength=len(start)) / words) for x in (same, bare)], axis=1)


def marginals(model: LineModel, lines: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and of each pair of labels at a line and the one before it.

    Forward and backward passes take one step for all documents at once, as long as they have lines left.
    """
    lean = np.clip(lines @ model.weights, -30, 30)
    emit = np.stack([1 / (1 + np.exp(lean)), 1 / (1 + np.exp(-lean))], axis=1)
    pairs, size = np.exp(model.pairs), np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, active = first[:-1][order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    forward, backward = emit.copy(), np.ones_like(emit)
    for step in range(1, len(active)):
        at = begin[: active[step]] + step
        now = (forward[at - 1] @ pairs) * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for step in range(len(active) - 1, 0, -1):
        at = begin[: active[step]] + step
        now = (backward[at] * emit[at]) @ pairs.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(lines), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    joint = forward[at - 1][:, :, None] * pairs * (emit[at] * backward[at])[:, None, :]
    return both[:, 1] / both.sum(axis=1), joint / joint.sum(axis=(1, 2), keepdims=True)


def fit(lines: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineModel:
    """Learns from described lines and their documents' labels by maximum likelihood."""
    owner = np.repeat(np.arange(len(good)), np.diff(first))
    label = good[owner].astype(float)
    model = LineModel(np.zeros(lines.shape[1]), np.zeros((2, 2)))
    alone = np.arange(len(lines) + 1)
    model = _ascend(model, lines, alone, label)
    label[(label == 0) & (marginals(model, lines, alone)[0] > 0.7)] = 1
    within = np.arange(len(lines)) - first[owner]
    return _ascend(model, lines, np.append(np.flatnonzero(within % CHAIN == 0), len(lines)), label)


def _ascend(model: LineModel, lines: np.ndarray, first: np.ndarray, label: np.ndarray) -> LineModel:
    """Adam steps on the mean log likelihood, with a small pull to zero."""
    inner = np.ones(len(lines), dtype=bool)
    inner[first[:-1]] = False
    at, count = np.flatnonzero(inner), max(len(lines), 1)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[at - 1].astype(int), label[at].astype(int)), 1)
    value, mean, square = np.concatenate([model.weights, model.pairs.ravel()]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        now = LineModel(value[:-4], value[-4:].reshape(2, 2))
        good, joint = marginals(now, lines, first)
        slope = np.concatenate([lines.T @ (label - good), (seen - joint.sum(axis=0)).ravel()]) / count - 1e-4 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(value[:-4], value[-4:].reshape(2, 2))


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> LineModel:
    """A line model from documents (doc_id, text) whose labels (doc_id, quality) are 0 or 1.

    ``learn`` picks the documents to learn from. Rows without an id, text or label are left out. Without any labelled
    document the model knows nothing and scores every text 0.5.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if learn is not None:
        marked = marked.where(learn)
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            lines, first, _ = describe(as_bytes(batch.column("text")))
            packed = [lines[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(packed, pa.binary())], ["doc_id", "quality", "lines"])

    found = sorted(rows.mapInArrow(run, "doc_id long, quality int, lines binary").collect())
    lines = [np.frombuffer(r.lines, dtype=np.float32).reshape(-1, 3 * FEATURES) for r in found]
    if not lines:
        return LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    return fit(np.concatenate(lines).astype(float), np.cumsum([0, *map(len, lines)]), np.array([r.quality for r in found]))


def score_quality(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The rows with ``quality_score``, from 0 to 1; null and empty texts are scored as one empty line."""
    score = F.pandas_udf(_scorer(model), "double")
    return docs.withColumn("quality_score", score(F.coalesce(F.col(text_col), F.lit(""))))


def _scorer(model: LineModel) -> Callable:
    import pandas as pd

    def run(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        out = []
        for part in slices([batch], "text", SLICE_BYTES):
            lines, first, length = describe(as_bytes(part.column("text")))
            good, _ = marginals(model, lines, first)
            weight = length + 1.0
            out.append(np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return run
