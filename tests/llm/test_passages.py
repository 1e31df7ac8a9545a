"""Passage removal against a plain dictionary of windows."""

from __future__ import annotations

import random
import re

from tidepool.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[str, int, int]]:
    first: dict[tuple[str, ...], int] = {}
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i : i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        out[doc] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    return out


def made_up_documents() -> list[tuple[int, str | None]]:
    """Invented texts: shared passages, copies, one repeated word, odd white space, empty and null texts."""
    rng = random.Random(7)
    words = ["a", "of", "the", "é", "straße", " x", "long" * 40, "long" * 39 + "lonk", *(f"w{i}" for i in range(60))]
    passage = " ".join(rng.choices(words, k=40))
    texts: list[str | None] = [None, "", "   \n\t", "one", passage, passage.replace(" ", "\n\x0b"), "x " * 400, "x " * 37]
    for _ in range(60):
        own = rng.choices(words, k=rng.randrange(0, 90))
        cut = rng.randrange(0, len(own) + 1)
        part = passage.split(" ")[rng.randrange(0, 20) : rng.randrange(20, 41)]
        texts.append(" ".join(own[:cut] + part + own[cut:]) + rng.choice(["", " ", "\n"]))
    texts += texts[8:20]
    ids = rng.sample(range(-50, 10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_matches_plain_removal(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window in (13, 5):
        got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs, window).collect()}
        assert got == plain_removal(rows, window)


def test_empty_table_null_ids_and_other_columns(spark):
    schema = "doc_id long, text string, spans string, start int"
    assert passages.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text, "a", 1), (3, text, None, 2), (3, text, None, 2), (4, text, "b", None)], schema)
    got = sorted((r.doc_id or -1, r.n_removed) for r in passages.remove_repeated_passages(docs).collect())
    assert got == [(-1, 0), (3, 0), (3, 0), (4, 20)]


def test_a_phrase_with_many_surroundings_is_spread(spark):
    """Invented texts that share 14 words and nothing else: their windows do not meet in one bucket."""
    phrase = " ".join(f"common{i}" for i in range(14))
    texts = [(i, " ".join(f"own{i}-{j}" for j in range(12)) + f" {phrase} " + " ".join(f"last{i}-{j}" for j in range(12))) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    frequent = passages.frequent_runs(docs)
    assert len(frequent) == 12
    for runs, most in ((frequent, 0.1), (frequent[:0], 1)):
        packed = docs.mapInArrow(passages._pack(13, 40, runs), passages.TRAVEL).toPandas()
        count = packed[packed.text.notna()].groupby("bucket").counts.apply(lambda x: sum(map(len, x)))
        assert count.max() / count.sum() < most
    found = {(x.doc_id, x.start, x.stop) for x in passages.repeated_passages(docs).collect()}
    assert found >= {(i, 12, 26) for i in range(1, 3000)} or {x[0] for x in found} == set(range(1, 3000))
