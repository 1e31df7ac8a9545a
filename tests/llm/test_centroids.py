"""Exact clustering against plain integer k-means."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidepool.llm import centroids

SCHEMA = "vec_id long, vector array<long>, cluster string"


def plain_clusters(rows: list[tuple[int, list[int]]], clusters: int, rounds: int, seed: int) -> dict[int, tuple]:
    order = sorted(rows, key=lambda x: hashlib.sha256(f"{seed}:{x[0]}".encode()).hexdigest())
    places = [x[1] for x in order[:clusters]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(places)) for _, v in rows]

    for _ in range(rounds):
        groups: dict[int, list[list[int]]] = {}
        for (_, v), (_, number) in zip(rows, assign(), strict=True):
            groups.setdefault(number, []).append(v)
        for number, own in groups.items():
            places[number] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    total = sum(d for d, _ in found)
    return {doc: (n, d, sum(e for e, m in found if m == n), total, places[n]) for (doc, _), (d, n) in zip(rows, found, strict=True)}


def test_equals_plain_integer_clustering(spark):
    """Invented vectors: a tight cloud, copies, ties on a grid, far points, and rows that take no part."""
    draw = random.Random(5)
    rows = [[draw.randint(-9, 9) for _ in range(20)] for _ in range(300)] + [[0] * 20] * 40
    rows += [[x % 2 * 2 for x in range(i, i + 20)] for i in range(30)] + [[draw.choice((-1, 1)) * 10**6 for _ in range(20)] for _ in range(9)]
    good = list(enumerate(rows))
    odd = [(1000, None), (1001, [1] * 19), (1002, [1] * 19 + [None]), (1003, [])]
    table = spark.createDataFrame([(*x, "name clash") for x in good + odd], SCHEMA).repartition(5)
    found = centroids.cluster_vectors(table, width=20, clusters=12, rounds=4, seed=2).collect()
    assert {x.vec_id: tuple(x)[1:] for x in found} == plain_clusters(good, 12, 4, 2)


def test_few_vectors_repeated_ids_and_none(spark):
    few = spark.createDataFrame([(1, [3, 4], ""), (1, [0, 0], ""), (None, [0, 0], "")], SCHEMA)
    found = centroids.cluster_vectors(few, width=2, clusters=5, rounds=2, seed=2).collect()
    assert sorted((x.vec_id or 0, x.cluster, x.distance, x.inertia) for x in found) == [(0, 0, 0, 0), (1, 0, 0, 0), (1, 1, 0, 0)]
    assert centroids.cluster_vectors(few.limit(0), width=2, clusters=5, rounds=2, seed=2).count() == 0


def test_too_large_components_raise(spark):
    with pytest.raises(Exception, match="component"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1 << 25], "")], SCHEMA), 1, 1, 1, 2)
