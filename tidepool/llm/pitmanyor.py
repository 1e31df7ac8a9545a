"""A hierarchical Pitman-Yor language model, learned and applied where the words are.

Every context has a restaurant whose customers are the words seen after it; its tables are customers of one shared parent, which
falls back on a uniform word. Words are contexts of their own if they make up a fixed share of the training texts, whose amount does
not matter. Rarer words share contexts by their last byte.

Texts lie in chunks. A chunk asks for each different pair of word and context once, with its count in training texts. Pairs
meet by word, so a word's parent and all its contexts are seated in one task. Gibbs sweeps unseat a pair's customers and seat them
anew; between sweeps only the number of tables in each context is exchanged. Answers go back to the chunks, which add them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.layout import bucket_count, saved
from tidepool.llm.textscan import as_bytes, mix, scan_words, slices

#: Text in one chunk.
CHUNK_BYTES = 12 << 20
#: A word is a context of its own from this share of all training tokens on, so there are at most 100,000, however long the texts are.
OFTEN = 1e-5
SHARED_CONTEXTS = 16
#: Sweeps, and how many of the last ones are averaged. Discounts and strengths of contexts and of the parent.
SWEEPS, AVERAGED = 4, 2
DISCOUNT, STRENGTH = 0.8, 1.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.7, 1.0
END = np.uint64(0)

SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
#: Keys of the totals: parent tables, known words, all training tokens. Then follow the tables and the customers of each context.
PARENT, KNOWN, TOKENS, TABLES = range(4)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each document.

    Tokens are words, A-Z in lower case, and an end. ``learn`` picks the documents to learn from. base_score is the log10
    probability under smoothed word counts, score that of this model. A null or empty text is an end alone.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = bucket_count(rows, "text", CHUNK_BYTES)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks)).cast("int"))
    own = _frequent(rows.where("learn"))
    contexts = SHARED_CONTEXTS + len(own)
    asked = rows.groupBy("chunk").applyInArrow(_ask(own, chunks), "part int, chunk int, words binary, pairs binary")
    asked = saved(asked.repartition(chunks, "part"))  # each part stays whole in its partition, so sweeps need no shuffle
    totals: list[np.ndarray] = []
    for _ in range(SWEEPS):
        counted = asked.mapInArrow(_by_part(_sweep(totals, contexts)), "key int, value double").groupBy("key").agg(F.sum("value").alias("value")).toArrow()
        now = np.zeros(TABLES + contexts * 2)
        now[counted["key"].to_numpy()] = counted["value"].to_numpy()
        totals.append(now)
    answers = asked.mapInArrow(_by_part(_answer(totals, contexts)), "chunk int, part int, counts binary, scores binary")
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_add_up(own, chunks, totals[-1]), SCORES)
    tokens = F.lit(int(totals[-1][TOKENS])).cast("long").alias("train_tokens")
    return scored.select("doc_id", "n_tokens", "n_known", tokens, "base_score", "score")


def _by_part(run: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies a function to each whole part in a partition."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            table = pa.Table.from_batches(rows)
            for part in pa.compute.unique(table["part"]):
                yield from run(table.filter(pa.compute.equal(table["part"], part))).to_batches()

    return each


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words with an end after each text, each text's first token, and words' last bytes."""
    words = scan_words(texts, lower=True)
    ends = words.first[1:]
    hashes = np.insert(words.hashes(), ends, END)
    last = np.insert(words.data[words.starts[1:] - 2] if len(words.text) else np.zeros(0, np.uint8), ends, 0)
    return hashes, words.first + np.arange(len(words.first)), last


def _frequent(rows: DataFrame) -> np.ndarray:
    """Hashes of the words that make up a large enough share of all these texts, in order."""
    counts = saved(rows.select("text").mapInArrow(_count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")))
    tokens = counts.agg(F.sum("count")).first()[0] or 0
    return np.sort(counts.where(F.col("count") >= OFTEN * tokens).select("word").toArrow()["word"].to_numpy().view(np.uint64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", CHUNK_BYTES):
        words, count = np.unique(_tokens(as_bytes(batch.column("text")))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(count)], names=["word", "count"])


def _pairs(table: pa.Table, own: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """Tokens' places among the chunk's different pairs; the pairs' words and contexts, by part and word; first tokens."""
    hashes, first, last = _tokens(as_bytes(table["text"].combine_chunks()))
    place = np.minimum(np.searchsorted(own, hashes), max(len(own) - 1, 0))
    frequent = own[place] == hashes if len(own) else np.zeros(len(hashes), dtype=bool)
    kind = np.where(frequent, SHARED_CONTEXTS + place, last.astype(np.int64) % SHARED_CONTEXTS)
    context = np.concatenate([[0], kind[:-1]])
    context[first[:-1]] = 0  # a text's beginning
    words, number = np.unique(hashes, return_inverse=True)
    order = np.lexsort((words, mix(words) % np.uint64(parts)))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    contexts = SHARED_CONTEXTS + len(own)
    pairs, at = np.unique(rank[number] * contexts + context, return_inverse=True)
    return at, words[order], pairs // contexts, pairs % contexts, first


def _ask(own: np.ndarray, parts: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        at, words, word, context, first = _pairs(table, own, parts)
        learn = np.repeat(table["learn"].to_numpy(), np.diff(first))
        count = np.bincount(at[learn], minlength=len(word))
        part = (mix(words) % np.uint64(parts)).astype(np.int64)
        codec, out = pa.Codec("zstd"), []
        for p in np.unique(part):
            a, b = np.searchsorted(part, [p, p + 1])
            c, d = np.searchsorted(word, [a, b])
            own_pairs = np.concatenate([np.diff(word[c:d], prepend=a), context[c:d], count[c:d]]).astype("<u4")
            raw = own_pairs.reshape(3, -1).view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1).tobytes()  # like bytes together
            out.append((int(p), table["chunk"][0].as_py(), words[a:b].tobytes(), len(raw).to_bytes(8, "little") + codec.compress(raw, asbytes=True)))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["part", "chunk", "words", "pairs"])

    return run


class _Seating:
    """All pairs of one part, with tables as drawn in the sweeps so far; the same draws whenever it is built again."""

    def __init__(self, table: pa.Table, contexts: int):
        self.contexts = contexts
        codec, words, context, count, start = pa.Codec("zstd"), [], [], [], 0
        self.sizes = []
        for own, raw in zip(table["words"].to_pylist(), table["pairs"].to_pylist(), strict=True):
            raw = np.frombuffer(codec.decompress(raw[8:], int.from_bytes(raw[:8], "little"), asbytes=True), dtype=np.uint8)
            step, kind, seen = np.ascontiguousarray(raw.reshape(3, 4, -1).transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)
            names = np.frombuffer(own, dtype=np.uint64)
            self.sizes.append((len(names), len(step)))
            words.append(names)
            context.append(kind)
            count.append(seen)
            step = np.cumsum(step) + start
            self.word = np.concatenate([self.word, step]) if start else step
            start += len(names)
        names, number = np.unique(np.concatenate(words), return_inverse=True)
        self.own_words = number
        keys, self.pair = np.unique(number[self.word] * contexts + np.concatenate(context), return_inverse=True)
        self.word, self.context = keys // contexts, keys % contexts
        self.count = np.bincount(self.pair, weights=np.concatenate(count), minlength=len(keys)).astype(np.int64)
        self.seen = np.bincount(self.word, weights=self.count, minlength=len(names)).astype(np.int64)
        self.tables = (self.count > 0).astype(np.int64)
        self.parent = np.bincount(self.word, weights=self.tables, minlength=len(names)).astype(np.int64)
        self.parent_tables = (self.parent > 0).astype(np.int64)
        self.random = np.random.default_rng([7, table["part"][0].as_py()])

    def fallback(self, totals: np.ndarray) -> np.ndarray:
        """The parent's probability of each word."""
        guests = totals[TABLES : TABLES + self.contexts].sum()
        spread = (PARENT_STRENGTH + PARENT_DISCOUNT * totals[PARENT]) / (totals[KNOWN] + 1)
        return (self.parent - PARENT_DISCOUNT * self.parent_tables + spread) / (PARENT_STRENGTH + guests)

    def sweep(self, totals: np.ndarray) -> None:
        pull = (STRENGTH + DISCOUNT * totals[TABLES + self.context]) * self.fallback(totals)[self.word]
        self.tables = self.seat(self.count, pull, DISCOUNT)
        self.parent = np.bincount(self.word, weights=self.tables, minlength=len(self.parent)).astype(np.int64)
        new = (PARENT_STRENGTH + PARENT_DISCOUNT * totals[PARENT]) / (totals[KNOWN] + 1)
        self.parent_tables = self.seat(self.parent, np.full(len(self.parent), new), PARENT_DISCOUNT)

    def seat(self, count: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
        """Tables after seating each pair's customers one by one; from the 65th on, in groups that double."""
        order = np.argsort(-count, kind="stable")
        size, pull, tables = count[order], pull[order], (count[order] > 0).astype(float)
        done = 1
        while (left := np.searchsorted(-size, -done, "left")) > 0:  # those with more customers than are seated
            now, group = tables[:left], 1 if done < 64 else done
            chance = pull[:left] / (pull[:left] + done - discount * now)
            if group == 1:
                now += self.random.random(left) < chance
            else:
                now += self.random.binomial(np.minimum(size[:left] - done, group), np.clip(chance, 0, 1))
            done += group
        out = np.empty(len(count), dtype=np.int64)
        out[order] = tables
        return out

    def counts(self) -> np.ndarray:
        out = np.zeros(TABLES + self.contexts * 2)
        out[TABLES : TABLES + self.contexts] = np.bincount(self.context, weights=self.tables, minlength=self.contexts)
        out[PARENT], out[KNOWN], out[TOKENS] = self.parent_tables.sum(), (self.seen > 0).sum(), self.count.sum()
        out[TABLES + self.contexts :] = np.bincount(self.context, weights=self.count, minlength=self.contexts)
        return out

    def chances(self, totals: np.ndarray) -> np.ndarray:
        guests, tables = totals[TABLES + self.contexts + self.context], totals[TABLES + self.context]
        own = self.count - DISCOUNT * self.tables
        return (own + (STRENGTH + DISCOUNT * tables) * self.fallback(totals)[self.word]) / (STRENGTH + guests)


def _sweep(totals: list[np.ndarray], contexts: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        seating = _Seating(table, contexts)
        for now in totals:
            seating.sweep(now)
        counts = seating.counts()
        keys = np.flatnonzero(counts)
        return pa.table({"key": pa.array(keys, pa.int32()), "value": counts[keys]})

    return run


def _answer(totals: list[np.ndarray], contexts: int) -> Callable[[pa.Table], pa.Table]:
    """Word counts and averaged log10 probabilities, in the order in which each chunk asked."""

    def run(table: pa.Table) -> pa.Table:
        seating, chance = _Seating(table, contexts), 0.0
        for number, now in enumerate(totals):
            if number >= SWEEPS - AVERAGED:  # these totals belong to the tables as they stand
                chance = chance + seating.chances(now) / AVERAGED
            if number + 1 < SWEEPS:
                seating.sweep(now)
        scores, seen, out, a, b = np.log10(chance)[seating.pair].astype("<f4"), seating.seen[seating.own_words], [], 0, 0
        for chunk, (words, pairs) in zip(table["chunk"].to_pylist(), seating.sizes, strict=True):
            out.append((chunk, table["part"][0].as_py(), seen[a : a + words].tobytes(), scores[b : b + pairs].tobytes()))
            a, b = a + words, b + pairs
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["chunk", "part", "counts", "scores"])

    return run


def _add_up(own: np.ndarray, parts: int, totals: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        at, _, word, _, first = _pairs(table, own, parts)
        answers = answers.sort_by("part")
        seen = np.frombuffer(b"".join(answers["counts"].to_pylist()), dtype=np.int64)[word[at]]
        score = np.frombuffer(b"".join(answers["scores"].to_pylist()), dtype="<f4").astype(float)[at]
        base = np.log10((seen + 0.5) / (totals[TOKENS] + 0.5 * (totals[KNOWN] + 1)))
        add = lambda x: np.add.reduceat(x, first[:-1])
        columns = [table["doc_id"], np.diff(first), add((seen > 0).astype(np.int64)), add(base), add(score)]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run
