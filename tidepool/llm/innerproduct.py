"""Exact search for the largest inner products.

Queries and vectors meet in blocks. In each meeting, vectors are looked at by descending length, so a query is done once its
length times the next vector's cannot reach its k-th best score. Before a full product is taken, a rotation puts most of each
vector's length into its first coordinates. Their partial sum, plus the product of the remaining lengths (Cauchy-Schwarz),
bounds the score from above.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors of one meeting, vectors looked at per step, and leading coordinates of the partial sums.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 16384
STEP = 512
LEADING = 16
#: Vectors that the rotation is fitted on; it decides how much is pruned, never the result.
ROTATION_SAMPLE = 2000


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products with other rows, ties to smaller ids.

    Both tables have vec_id long and vector array<long>, with absolute values that keep products below 2 ** 53. Rows with a
    null id, a null vector or a null component take no part. Shorter vectors count as ending in zeros. A query never meets
    the row with its own id.
    """
    valid = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = (x.select("vec_id", "vector").where(valid) for x in (vectors, queries))
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    vector_blocks = -(-count // VECTOR_BLOCK) or 1
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROTATION_SAMPLE).select("vector").collect()
    matrix = np.zeros((len(sample), width or 1))
    for row, found in zip(matrix, sample, strict=True):
        row[: len(found.vector)] = found.vector
    rotation = np.linalg.svd(matrix.T @ matrix)[0]
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.withColumn("a", block(query_blocks)).withColumn("b", every(vector_blocks))
    held = vectors.withColumn("b", block(vector_blocks)).withColumn("a", every(query_blocks))
    best = asked.groupBy("a", "b").cogroup(held.groupBy("a", "b")).applyInArrow(_search(rotation, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    column = table["vector"].combine_chunks()
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


def _search(rotation: np.ndarray, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        if not len(query_ids) or not len(ids):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        queries, vectors = _matrix(asked, len(rotation)), _matrix(held, len(rotation))
        length = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-length, kind="stable")
        ids, vectors, length = ids[order], vectors[order], length[order]
        query_length = np.linalg.norm(queries, axis=1)
        turned, query_turned = vectors @ rotation, queries @ rotation
        rest, query_rest = (np.linalg.norm(x[:, LEADING:], axis=1) for x in (turned, query_turned))
        best = np.full((len(queries), k), -np.inf)
        best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
        slack = 1e-9 * query_length.max() * length[0] + 1e-6  # for rounding in the turned coordinates
        for start in range(0, len(ids), STEP):
            part = slice(start, start + STEP)
            open_ = np.flatnonzero(query_length * length[start] + slack >= best[:, -1])
            if not len(open_):
                break
            bound = query_turned[open_, :LEADING] @ turned[part, :LEADING].T + np.outer(query_rest[open_], rest[part])
            hope = bound + slack >= best[open_, -1:]
            some, columns = np.flatnonzero(hope.any(axis=1)), np.flatnonzero(hope.any(axis=0))
            if not len(some):
                continue
            rows, own = open_[some], ids[part][columns]
            score = queries[rows] @ vectors[part][columns].T
            score[own[None, :] == query_ids[rows, None]] = -np.inf
            scores = np.hstack([best[rows], score])
            names = np.hstack([best_id[rows], np.broadcast_to(own, score.shape)])
            take = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows], best_id[rows] = np.take_along_axis(scores, take, 1), np.take_along_axis(names, take, 1)
        found = np.isfinite(best)
        return pa.table({"query_id": np.repeat(query_ids, k)[found.ravel()], "vec_id": best_id[found], "score": best[found].astype(np.int64)})

    return run
