"""Inner-product search against all products."""

from __future__ import annotations

import numpy as np

from tidepool.llm import innerproduct


def test_matches_all_products(spark, monkeypatch):
    rng = np.random.default_rng(4)
    matrix = np.rint(rng.normal(size=(700, 40)) * rng.gamma(1, 40, size=(700, 1))).astype(int)
    matrix[100:130] = matrix[7]  # ties
    matrix[200] = 0
    ids = rng.permutation(5000)[:700]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, matrix, strict=True)]
    odd = [(None, [1] * 40), (9001, None), (9002, [None] * 40)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    wanted = {}
    for i, v in rows:
        if i % 5 == 0:
            scores = sorted((-int(np.dot(v, w)), j) for j, w in rows if j != i)[:5]
            wanted[i] = [(rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    for name, size in (("QUERY_BLOCK", 50), ("VECTOR_BLOCK", 200), ("STEP", 32)):
        monkeypatch.setattr(innerproduct, name, size)
        got: dict[int, list] = {}
        for r in sorted(innerproduct.top_inner_products(vectors, vectors.where("vec_id % 5 = 0")).collect()):
            got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        assert got == wanted


def test_few_and_no_rows(spark):
    schema = "vec_id long, vector array<long>"
    none = spark.createDataFrame([], schema)
    assert innerproduct.top_inner_products(none, none).count() == 0
    two = spark.createDataFrame([(1, [1, 2]), (2, [3])], schema)
    assert [tuple(r) for r in innerproduct.top_inner_products(two, two).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
