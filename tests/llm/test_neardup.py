"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

from tidepool.llm import neardup


def plain_groups(rows: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {doc: (len(s), group[doc], group[doc] == doc) for doc, s in sets.items()}


def made_up_documents() -> list[tuple[int, str | None]]:
    """Invented texts: copies, copies in another case, lightly and heavily edited ones, short and empty ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "two\twords"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(60, 300))
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)] * rng.choice([1, 1, 2])
    return list(zip(rng.sample(range(9999), len(texts)), texts, strict=True))


def test_matches_all_pairs(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    wanted = plain_groups(rows, 85)
    assert len({g for _, g, _ in wanted.values()}) < len(rows) - 20
    for block in (4096, 3):  # blocks smaller than the groups give the same links
        monkeypatch.setattr(neardup, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
        assert got == wanted


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string, node long, band long"
    assert neardup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, 1, 1), (2, text, None, 1), (2, text, None, 1), (1, text, 1, 1), (3, None, 1, 1)], schema)
    got = sorted((r.doc_id or -1, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect())
    assert got[1:] == [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True)]
    assert got[0][2]
