"""Filter interactions against filters that really run one after another, and tries against a dictionary."""

from __future__ import annotations

import random
import re
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from tidepool.llm import filters, tries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, mask int"
LABELS = "doc_id long, quality int, toxic int"


@given(st.lists(st.tuples(st.text("ab", max_size=9), st.integers(0, 50))))
def test_trie_keeps_the_smallest_id_of_each_text(rows):
    trie, plain = tries.TextTrie(), {}
    for text, doc in rows:
        trie.insert(text.encode(), doc, hash(text))
        plain[text] = min(doc, plain.get(text, doc))
    assert sorted(trie.terminals()) == sorted((doc, hash(text)) for text, doc in plain.items())


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, long shared openings, capitals, markup, odd white space, empty and null ones."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    opening = " ".join(words[:150])
    texts = [" ".join(draw.sample(words, draw.choice((5, 99, 100, 180)))) for _ in range(60)]
    texts += [f"{opening} {x}" for x in range(40)] + ["WORD " * 120, "é" * 89 + "A" * 10, "é" * 90 + "A" * 10, None, "", "  \x0b"]
    texts += [x + " 5% off" for x in texts[:9]] + [" ".join(words[:80] * 2), " ".join(words[:80] + words[:20])]
    return [(i, x, draw.choice(("en", "de", "", None)), 0) for i, x in enumerate(texts + draw.choices(texts, k=90) + [opening] * 50)]


def plain_failures(docs: list[tuple]) -> dict[int, set[str]]:
    first: dict[str, int] = {}
    out = {}
    for doc, text, _, _ in sorted(docs):
        text = text or ""
        words = WORD.findall(text)
        rules = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first.setdefault(text, doc) < doc,
        }
        out[doc] = {name for name, fails in rules.items() if fails}
    return out


def test_equals_filters_run_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(tries, "RANGE_BYTES", 5000)
    docs = made_up_documents()
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 250, 2)}
    told = [(i, int(good), int(bad)) for i, (good, bad) in labels.items()] + [(1, None, None), (9999, 1, 1)]
    found = filters.filter_interactions(spark.createDataFrame(docs, DOCS).repartition(7), spark.createDataFrame(told, LABELS))
    failed = plain_failures(docs)
    expected = {}
    for part in ("en", "de", ""):
        own = [doc for doc, _, lang, _ in docs if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in failed[x]]
                left = [x for x in left if name not in failed[x]]
                removed_by[name] += len(gone)
                lost = [sum(labels.get(x, (0, 0))[i] for x in gone) for i in (0, 1)]
                fails = [x for x in own if name in failed[x]]
                expected[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(failed[x] == {name} for x in own), *lost]
        for (other, order, step), row in expected.items():
            if other == part:
                row.append(removed_by[order[step - 1]])
    assert {tuple(x)[:3]: list(x)[3:] for x in found.collect()} == expected


def test_missing_ids_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a", "en", 0), (None, "a", "en", 0), (5, "a", "en", 0), (5, "a", "en", 0), (5, "b", "en", 0), (3, "b", "en", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted((x.doc_id or 0, x.mask & 16) for x in filters.filter_masks(docs).collect())
    assert found == [(0, 0), (0, 0), (3, 0), (5, 0), (5, 0), (5, 16)]
    labels = spark.createDataFrame([], LABELS)
    assert filters.filter_interactions(docs.limit(0), labels).count() == 0
    assert filters.filter_interactions(docs, labels).count() == 600
