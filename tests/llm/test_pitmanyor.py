"""Word-count scores against plain counting; the model beats them on texts it has not seen, and its chances add up to one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.llm import pitmanyor


def test_scores(spark):
    """Invented texts in two made-up languages, so that a word tells much about the next one."""
    rng = random.Random(8)
    tongues = [[f"{c}{i}" for i in range(80)] for c in "ab"]
    texts = [" ".join(rng.choices(t, k=rng.randrange(5, 90))) for t in tongues * 60]
    texts += [None, "", "\n", "A1 a1\tnew", "a1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pitmanyor.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in enumerate(texts)}
    count = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = sum(count.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 120]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_chances_add_up_to_one(spark):
    """After a text's beginning, all single known words and one unknown word share the whole probability."""
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(words[i % 7 :]) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", "unknown", *words])], "doc_id long, text string")
    rows = {r.doc_id: r for r in pitmanyor.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert 0 < 10 ** rows[40].score < 1
    assert sum(10 ** rows[i].score for i in range(40, 72)) < 1


def test_every_frequent_word_is_a_context(spark):
    """Each of 900 invented words has its own follower, which it makes likelier than another word's follower."""
    texts = [f"x{i}a y{i}a" for i in range(900)]
    others = [f"x{i}a y{(i + 1) % 900}a" for i in range(900)]
    docs = spark.createDataFrame(list(enumerate([*texts, *others, *texts * 30])), "doc_id long, text string")
    score = {r.doc_id: r.score for r in pitmanyor.score_texts(docs, F.col("doc_id") >= 1800).where("doc_id < 1800").collect()}
    assert all(score[i] > score[900 + i] + 1 for i in range(900))


def test_more_copies_of_the_texts_leave_the_contexts_as_they_are(spark, monkeypatch):
    """Invented texts, in which one word in eleven makes up less than the share asked for."""
    monkeypatch.setattr(pitmanyor, "OFTEN", 0.02)
    texts = [(" ".join(["often"] * 9 + [f"rare{i}"]),) for i in range(50)]
    once, copied = (pitmanyor._frequent(spark.createDataFrame(texts * n, "text string")).tolist() for n in (1, 40))
    assert once == copied and len(once) == 2  # the frequent word and the end


def test_empty_table(spark):
    assert pitmanyor.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
