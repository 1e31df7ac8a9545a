"""Repeated byte strings against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tidepool.llm import repeats


def plain_removal(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[bytes, int, int, int]]:
    texts = {doc: (text or "").encode() for doc, text in rows}
    count = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(bool(x) and not (i and gone[i - 1]) for i, x in enumerate(gone))
        out[doc] = (bytes(b for b, x in zip(text, gone, strict=True) if not x), len(text), sum(gone), spans)
    return out


def made_up_documents() -> list[tuple[int, str | None]]:
    """Invented texts: copies, edited copies, periodic texts, shared parts, empty and null texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé€ \x00", k=rng.randrange(1, 9)))
    long = " ".join(word() for _ in range(400))
    texts: list[str | None] = [None, "", "a", "a" * 900, "ab" * 300, "b" + "ab" * 300, long, long, long[:700] + "!" + long[700:]]
    for _ in range(40):
        a, b = sorted(rng.sample(range(len(long)), 2))
        texts.append(" ".join(word() for _ in range(rng.randrange(60))) + long[a:b] + " ".join(word() for _ in range(rng.randrange(60))))
    for _ in range(12):
        edited = list(long)
        edited[rng.randrange(len(long))] = "?"
        texts.append("".join(edited))
    return list(enumerate(texts))


def test_matches_plain_counting(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for length in (400, 60):
        got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeated_strings(docs, length).collect()}
        assert got == plain_removal(rows, length)


def test_suffix_order_is_the_sorted_one():
    rng = random.Random(1)
    for size in (1, 2, 9, 300):
        text = bytes(rng.choices(b"\x00ab", k=size)) + b"\xff"
        order, place = repeats.suffix_order(np.frombuffer(text, dtype=np.uint8))
        assert order.tolist() == sorted(range(size + 2), key=lambda i: text[i:])
        assert place[order].tolist() == list(range(size + 2))


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, stop int"
    assert repeats.remove_repeated_strings(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "x" * 500, 1), (1, "y" * 300 + "z" * 300, 2), (2, None, None)], schema)
    got = sorted((r.doc_id or -1, r.n_removed) for r in repeats.remove_repeated_strings(docs).collect())
    assert got == [(-1, 0), (1, 0), (2, 0)]
