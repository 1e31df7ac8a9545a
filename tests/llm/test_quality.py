"""Line labels: exact chances on short chains, held-out accuracy on made-up documents, and defined scores for odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tidepool.llm import quality


def _chances(model: quality.LineModel, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both kinds of marginals by going through every labelling of one chain."""
    good, joint, total = np.zeros(len(lines)), np.zeros((len(lines) - 1, 2, 2)), 0.0
    for labels in itertools.product((0, 1), repeat=len(lines)):
        score = sum(line @ model.weights for line, label in zip(lines, labels) if label)
        weight = np.exp(score + sum(model.pairs[pair] for pair in itertools.pairwise(labels)))
        total += weight
        good += weight * np.array(labels)
        for at, pair in enumerate(itertools.pairwise(labels)):
            joint[at][pair] += weight
    return good / total, joint / total


def test_marginals_equal_those_over_all_labellings():
    rng = np.random.default_rng(3)
    model = quality.LineModel(rng.normal(size=4), rng.normal(size=(2, 2)))
    sizes = [1, 6, 2, 9, 1]
    first = np.cumsum([0, *sizes])
    lines = rng.normal(size=(first[-1], 4))
    good, joint = quality.marginals(model, lines, first)
    expected = [_chances(model, lines[a:b]) for a, b in itertools.pairwise(first)]
    assert np.allclose(good, np.concatenate([x[0] for x in expected]))
    assert np.allclose(joint, np.concatenate([x[1] for x in expected]))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, int]]:
    """Made-up documents: prose, or prose with lines of menus and signs."""
    pick = random.Random(5)
    words = "river stone walked under the a quiet morning light and people said that water runs".split()
    prose = lambda: " ".join(pick.choices(words, k=12)).capitalize() + "."
    junk = lambda: pick.choice(["Home | Login | Cart | $$$", ">>> CLICK HERE <<< 100% FREE!!!", "buy buy buy buy buy", "#### 0 0 0 ####"])
    found = []
    for doc in range(200):
        good = doc % 2
        lines = [prose() if good or pick.random() < 0.3 else junk() for _ in range(pick.randint(2, 12))]
        found.append((doc, "\n".join(lines), good))
    return found


def test_held_out_documents_are_told_apart(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in texts], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels, labels.doc_id < 120)
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).collect()}
    held_out = [(scores[i], good) for i, _, good in texts if i >= 120]
    pairs = [a > b for a, x in held_out for b, y in held_out if x > y]
    assert sum(pairs) > 0.95 * len(pairs)


def test_odd_rows_are_scored(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in texts] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x\n" * 50_000), (3, "\n\n"), (3, "\n\n")], "doc_id long, text string")
    scores = [r.quality_score for r in quality.score_quality(odd, model).collect()]
    assert all(0 <= x <= 1 for x in scores) and scores[0] == scores[1] and scores[3] == scores[4]
    assert quality.score_quality(odd.limit(0), model).collect() == []
    unlearned = quality.learn_quality(docs, labels.limit(0))
    assert {r.quality_score for r in quality.score_quality(docs, unlearned).collect()} == {0.5}
