"""Exact k-means in whole numbers, with most centroids ruled out before a full distance is taken.

A rotation found by principal components puts most of each vector's spread into its first coordinates. Those are stored with
the length of what is left. The squared distance of the leading coordinates, plus the squared difference of the left-over
lengths, never exceeds the full squared distance. Centroids whose bound lies above a distance already reached are skipped, and
the others are compared in integers, so rounding never decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.layout import saved

#: Leading rotated coordinates that are stored.
LEADING = 16
#: Vectors that the rotation is fitted on; it decides how many centroids are skipped, never the result.
ROTATION_SAMPLE = 4000
#: Components stay below this, so that squared distances of up to 1,024 components fit in 64 bits.
LARGEST = 1 << 25
_STORED = "vec_id long, vector binary, lead binary, rest double"
_ASSIGNED = "vec_id long, cluster int, distance long"


def cluster_vectors(vectors: DataFrame, width: int, clusters: int, rounds: int, seed: int) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid): each vector's nearest centroid after some rounds.

    Takes vec_id long and vector array<long>. Rows whose vector is null, holds a null or does not have width components take no
    part; a component of 2 ** 25 or more raises an error. Centroids 0, 1, ... start as the vectors with the smallest SHA-256 of
    ``seed:vec_id``, null ids last and equal ids by their vectors; there are fewer if there are fewer vectors. Each round moves
    every centroid to the floor of its vectors' mean, and leaves one without vectors in its place. Distances are squared, ties
    go to the smaller number, and each row counts, repeated ones too. Other columns are ignored. No vectors give no rows.
    """
    valid = f"vector is not null and size(vector) = {width} and not exists(vector, x -> x is null)"
    vectors = vectors.select("vec_id", "vector").where(valid)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(name.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([x.vector for x in starts], dtype=np.int64).reshape(-1, width)
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(ROTATION_SAMPLE).select("vector").collect()
    turn = principal_axes(np.array([x.vector for x in sample], dtype=float).reshape(-1, width))
    stored = saved(vectors.mapInArrow(_store(turn), _STORED))
    for _ in range(rounds):
        sums = stored.mapInArrow(_sums(centroids, turn), "cluster int, size long, total array<long>")
        flat = sums.select("cluster", "size", F.posexplode("total").alias("at", "part"))
        # One row for each component of each centroid.
        found = flat.groupBy("cluster", "at").agg(F.sum("size").alias("size"), F.sum("part").alias("part")).collect()
        centroids = centroids.copy()
        for row in found:
            centroids[row.cluster, row.at] = row.part // row.size
    assigned = saved(stored.mapInArrow(_assign(centroids, turn), _ASSIGNED))
    inertia = {x.cluster: x.inertia for x in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)]
    told = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # At most as many rows as clusters.
    return assigned.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose columns are the sample's principal axes, widest spread first."""
    centred = sample - sample.mean(axis=0) if len(sample) else sample
    return np.linalg.svd(centred.T @ centred)[0]


def _project(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    turned = vectors @ turn
    return np.ascontiguousarray(turned[:, :LEADING]), np.linalg.norm(turned[:, LEADING:], axis=1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _store(turn: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(turn))
            if whole.size and (whole.max() >= LARGEST or whole.min() <= -LARGEST):
                raise ValueError(f"a vector has a component of {LARGEST} or more")
            lead, rest = _project(whole.astype(float), turn)
            yield pa.record_batch([batch["vec_id"], _packed(whole.astype(np.int32)), _packed(lead), pa.array(rest)],
                                  names=["vec_id", "vector", "lead", "rest"])

    return run


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each integer vector's nearest centroid, and its squared distance."""
    centre, centre_rest = _project(centroids.astype(float), turn)
    bound = (rest[:, None] - centre_rest) ** 2 + (lead**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1) - 2 * lead @ centre.T
    length = (lead**2).sum(axis=1) + rest**2
    slack = 1e-9 * (1 + length[:, None] + (centroids.astype(float) ** 2).sum(axis=1))  # for rounding in the turned coordinates
    reached = ((vectors - centroids[bound.argmin(axis=1)]) ** 2).sum(axis=1)
    open_ = bound - slack <= reached[:, None]
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        exact[rows, number] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def _read(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(batch["vector"].to_pylist()), dtype=np.int32).reshape(-1, width).astype(np.int64)
    lead = np.frombuffer(b"".join(batch["lead"].to_pylist())).reshape(len(vectors), -1)
    return vectors, lead, batch["rest"].to_numpy()


def _sums(centroids: np.ndarray, turn: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task and centroid, how many vectors are nearest to it, and their sum."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in filter(len, batches):
            vectors, lead, rest = _read(batch, len(turn))
            cluster, _ = nearest(vectors, lead, rest, centroids, turn)
            order = np.argsort(cluster, kind="stable")
            used, first = np.unique(cluster[order], return_index=True)
            size[used] += np.diff(first, append=len(order))
            total[used] += np.add.reduceat(vectors[order], first, axis=0)
        used = np.flatnonzero(size)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(size[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                              names=["cluster", "size", "total"])

    return run


def _assign(centroids: np.ndarray, turn: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, distance = nearest(*_read(batch, len(turn)), centroids, turn)
            yield pa.record_batch([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run
