"""Near-duplicate documents: those whose sets of word shingles are alike, and all that such links connect.

A document's signature holds the minima of many hash functions over its shingles. Documents that agree on all minima of a
band are candidates. Of each minimum only the low bits are kept in the packed signature. Equal low bits are partly chance,
so the share of equal ones is corrected for it before it estimates the similarity. Candidates that pass are gathered in
loose groups, and there the full shingle sets decide every link.

Equal texts are one document from the start. Groups of any size are cut in blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.layout import saved
from tidepool.llm.textscan import as_bytes, hash_runs, mix, scan_words, slices

#: A pair with 85 % of its shingles in common is missed by all bands once in a million.
BANDS = 24
BAND_ROWS = 5
LOW_BITS = 2
#: The estimate from 120 minima is off by 0.19 or more about once in three million pairs.
SLACK = 0.19
SLICE_BYTES = 4 << 20
#: Documents in a block of a loose group; candidates of one band beyond which its members count as near without estimates.
BLOCK = 4096
SIGNATURE = "doc_id long, n_shingles long, text_key binary, low binary, bands array<long>"


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Two documents are linked if the shingles in common are at least ``percent`` % of all their shingles. A-Z count as lower
    case. A text with fewer words than a shingle is one shingle. A null or empty text has none and is linked with nothing.
    component_id is the smallest id that links reach; that document is kept. Rows with a null id stay alone and are kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(rows.mapInArrow(_sign(shingle), SIGNATURE))
    known = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = known.groupBy("text_key").agg(F.min_by(F.struct("doc_id", "low", "bands"), "doc_id").alias("f")).select("text_key", "f.*")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = firsts.select("doc_id", "low", F.explode("bands").alias("band")).withColumn("part", F.expr(f"pmod(band, {parts})"))
    near = banded.groupBy("part").applyInArrow(_estimate(percent / 100 - SLACK), "a long, b long")
    loose = saved(components(near))
    links = _confirmed(rows, loose, percent, shingle, parts)
    joined = components(links)
    first = firsts.join(joined, F.col("doc_id") == F.col("node"), "left").select("text_key", F.coalesce("component", "doc_id").alias("component_id"))
    found = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce(found, "doc_id")).alias("component_id")
    groups = signed.join(first, "text_key", "left").select("doc_id", "n_shingles", found)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _shingles(texts: list[bytes], size: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text's lower-case words as a key, and its distinct shingle hashes in order."""
    words = scan_words(texts, lower=True)
    hashes = words.hashes()
    runs = hash_runs(hashes, size)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        key = hashlib.md5(words.join(a, b), usedforsecurity=False).digest()
        short = np.array([int.from_bytes(key[:8], "little")] * int(b > a), dtype=np.uint64)
        yield key, np.unique(runs[a : b - size + 1]) if b - a >= size else short


def _sign(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    count = BANDS * BAND_ROWS
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            keys, sets = zip(*_shingles(as_bytes(batch.column("text")), shingle), strict=True)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            some = np.flatnonzero(sizes)
            least = np.zeros((len(sets), count), dtype=np.uint64)
            if len(some):
                all_hashes = np.concatenate(sets)
                begins = (np.cumsum(sizes) - sizes)[some]
                for k, factor in enumerate(factors):
                    least[some, k] = np.minimum.reduceat(all_hashes * factor, begins)
            bits = mix(least)
            low = np.packbits(((bits[:, :, None] >> np.arange(LOW_BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8).reshape(len(sets), -1), axis=1)
            band = np.zeros((len(sets), BANDS), dtype=np.uint64)
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + bits[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
            bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, band.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array([x.tobytes() for x in low], pa.binary()), bands],
                ["doc_id", "n_shingles", "text_key", "low", "bands"],
            )

    return run


def _estimate(least: float) -> Callable[[pa.Table], pa.Table]:
    """Pairs of a band's candidates whose estimated similarity is ``least`` or more, or as many as connect the same ones."""

    def alike(low: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        differ = low[a] ^ low[b]
        pairs = np.zeros_like(differ)
        for k in range(LOW_BITS):
            pairs |= differ >> np.uint64(k)
        mask = np.uint64(sum(1 << i for i in range(0, 64, LOW_BITS)))
        equal = 1 - np.bitwise_count(pairs & mask).sum(axis=-1) / (BANDS * BAND_ROWS)
        chance = 0.5**LOW_BITS
        return (equal - chance) / (1 - chance) >= least

    def run(table: pa.Table) -> pa.Table:
        band, doc = table["band"].to_numpy(), table["doc_id"].to_numpy()
        raw = np.frombuffer(b"".join(table["low"].to_pylist()), dtype=np.uint8).reshape(len(doc), -1)
        low = np.pad(raw, ((0, 0), (0, -raw.shape[1] % 8))).view(np.uint64)
        order = np.lexsort((doc, band))
        edges = np.flatnonzero(np.diff(band[order], prepend=~band[order[:1]], append=~band[order[-1:]]))
        begin, size = edges[:-1], np.diff(edges)
        found = []
        for n in np.unique(size[(size > 1) & (size <= 16)]):
            groups = begin[size == n]
            for i in range(n):
                for j in range(i + 1, n):
                    a, b = order[groups + i], order[groups + j]
                    keep = alike(low, a, b)
                    found.append((doc[a[keep]], doc[b[keep]]))
        for start, n in zip(begin[size > 16], size[size > 16], strict=True):
            group = order[start : start + n]
            if n > BLOCK:  # a loose group may be too wide, never too narrow
                found.append((np.full(n - 1, doc[group[0]]), doc[group[1:]]))
            else:
                a, b = _spread(n, lambda i, rest, g=group: alike(low, g[i], g[rest]))
                found.append((doc[group[a]], doc[group[b]]))
        pairs = np.unique(np.array([np.concatenate(x) for x in zip(*found, strict=True)]), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return run


def _spread(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect all that is connected: each node is compared only with those not yet reached."""
    rest, a, b = np.arange(count), [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            hit = linked(node, rest)
            a += [node] * int(hit.sum())
            b += rest[hit].tolist()
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return a, b


def _confirmed(rows: DataFrame, loose: DataFrame, percent: int, shingle: int, parts: int) -> DataFrame:
    """Links (a, b) between documents of one loose group, by their full shingle sets."""
    blocks = loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = loose.join(blocks, "component").withColumn("own", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    texts = rows.join(placed, F.col("doc_id") == F.col("node")).dropDuplicates(["doc_id"])
    meeting = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.xxhash64("component", F.least("own", x), F.greatest("own", x)))
    sent = texts.mapInArrow(_sets(shingle), "doc_id long, component long, blocks int, own int, shingles binary")
    sent = sent.select("doc_id", "shingles", F.explode(meeting).alias("task")).withColumn("part", F.expr(f"pmod(task, {4 * parts})"))
    return sent.groupBy("part").applyInArrow(_link(percent), "a long, b long")


def _sets(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = pa.array([s.tobytes() for _, s in _shingles(as_bytes(batch.column("text")), shingle)], pa.binary())
            names = ["doc_id", "component", "blocks", "own"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), sets], [*names, "shingles"])

    return run


def _link(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        task, doc, sets = table["task"].to_numpy(), table["doc_id"].to_numpy(), table["shingles"]
        order = np.argsort(task, kind="stable")
        edges = np.flatnonzero(np.diff(task[order], prepend=~task[order[:1]], append=~task[order[-1:]]))
        found: tuple[list[int], list[int]] = ([], [])
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            group = order[begin:end]
            own = [np.frombuffer(sets[int(i)].as_py(), dtype=np.uint64) for i in group]
            size = np.array([len(s) for s in own])
            # number the shingles, then list who holds each
            _, number = np.unique(np.concatenate(own), return_inverse=True)
            holder = np.repeat(np.arange(len(own)), size)[np.argsort(number, kind="stable")]
            lists = np.concatenate([[0], np.cumsum(np.bincount(number))])
            first = np.cumsum(size) - size

            def linked(i, rest, number=number, holder=holder, lists=lists, first=first, size=size):
                mine = number[first[i] : first[i] + size[i]]
                width = lists[mine + 1] - lists[mine]
                at = np.repeat(lists[mine] - np.cumsum(width) + width, width) + np.arange(width.sum())
                both = np.bincount(holder[at], minlength=len(size))[rest]
                return 100 * both >= percent * (size[i] + size[rest] - both)

            for side, part in zip(found, _spread(len(own), linked), strict=True):
                side += doc[group[part]].tolist() if part else []
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return run
