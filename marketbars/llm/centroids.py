"""Centroid clustering over blocks of vectors that lie close together.

Vectors are put in the order of a Hilbert curve and cut into blocks.  Each block
keeps the least and greatest value of every component, its box.  The distance from
a box bounds that of all its vectors, so most centroids are ruled out for a whole
block at once; the others are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import saved, table

#: Vectors in a block, and steps that the Hilbert curve divides each component into (as a power of two).
BLOCK, CURVE_BITS = 256, 2
#: Scaled components must be smaller than this to be held in 64 bits.
MOST = 1 << 62
BLOCK_SCHEMA = "ids array<long>, vectors binary, low array<long>, high array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers below 2**``bits`` on a Hilbert curve, as big-endian bytes.

    Each level of the curve turns and mirrors the cube below it; the loops undo
    that for all rows at once, from the largest cubes to the smallest.
    """
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            mirrored = axis >> np.uint32(level) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(mirrored, below, swap)
            if axis is not x[0]:
                axis ^= swap
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint32(level) & 1 == 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    return np.packbits((x[None] >> levels[:, None, None] & 1).reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays as floats if sums of their squares are still exact so, else as Python's integers."""
    small = all(a.size == 0 or max(abs(int(a.min())), abs(int(a.max()))) < 1 << 22 for a in arrays)
    return [a.astype(float if small else object) for a in arrays]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per vector and one column per centroid."""
    v, c = exact(vectors, centroids)
    return (v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)


def possible(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some vector of a box.

    A centroid is out if even the box's closest point is farther from it than the
    box's farthest point is from another centroid.
    """
    a, b, c = exact(low, high, centroids)
    least = (np.maximum(np.maximum(a - c, c - b), 0) ** 2).sum(1)
    most = (np.maximum(abs(c - a), abs(b - c)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def scaled(column: pa.Array, size: int, factor: int) -> np.ndarray:
    """An Arrow column of equally long vectors as whole numbers."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * factor).astype(np.int64).reshape(-1, size)


def starting_centroids(kept: DataFrame, size: int, factor: int, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in that order; ids are chosen before any vector is read."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    lowest = kept.where("vec_id IS NOT NULL").select("vec_id", order.alias("hash")).orderBy("hash").limit(count)
    ids = {r.vec_id: r.hash for r in lowest.collect()}
    rows = kept.where(F.col("vec_id").isin(list(ids))).groupBy("vec_id").agg(F.min("vector").alias("vector")).collect()
    rows.sort(key=lambda r: ids[r.vec_id])
    return np.floor(np.array([r.vector for r in rows], float).reshape(-1, size) * factor).astype(np.int64)


def curve_blocks(kept: DataFrame, size: int, factor: int, start: np.ndarray) -> DataFrame:
    """Blocks of vectors in curve order, with their boxes.

    The curve divides each component's range among the starting centroids, the
    widest first; that decides only which vectors share a block.  Equal vectors are
    spread by a hash of their ids, so no place on the curve is too much for a task.
    """
    wide = np.argsort(-start.std(0), kind="stable")
    low, step = start.min(0), np.maximum(np.ptp(start, 0), 1) / (1 << CURVE_BITS)

    def place(batches):
        for batch in batches:
            cells = ((scaled(batch.column(1), size, factor) - low) / step).clip(0, (1 << CURVE_BITS) - 1)[:, wide]
            keys = [k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "vector", "place"])

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))])

    def cut(batches):
        for batch in batches:
            ids, vectors = batch.column(0).to_pylist(), scaled(batch.column(1), size, factor)
            parts = [slice(a, a + BLOCK) for a in range(0, len(ids), BLOCK)]
            yield table({"ids": [ids[p] for p in parts], "vectors": [vectors[p].tobytes() for p in parts],
                         "low": [vectors[p].min(0) for p in parts], "high": [vectors[p].max(0) for p in parts]}, schema)

    placed = kept.mapInArrow(place, "vec_id long, vector array<double>, place binary")
    spread = F.xxhash64("vec_id")
    ordered = placed.repartitionByRange("place", spread).sortWithinPartitions("place", spread)
    return saved(ordered.select("vec_id", "vector").mapInArrow(cut, BLOCK_SCHEMA), "vector_blocks")


def nearest(batch: pa.RecordBatch, centroids: np.ndarray):
    """For each block of a batch: its ids, vectors, each one's nearest centroid and the squared distance."""
    for ids, vectors, low, high in zip(*(batch.column(k) for k in range(4))):
        vectors = np.frombuffer(vectors.as_py(), np.int64).reshape(-1, centroids.shape[1])
        near = possible(np.array(low.as_py()), np.array(high.as_py()), centroids)
        distances = squared_distances(vectors, centroids[near])
        best = distances.argmin(1)
        yield ids.as_py(), vectors, near[best], distances[np.arange(len(best)), best]


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the rounded-down mean of its vectors; one without vectors stays.

    Tasks send one sum per centroid and component, in two halves, so that sums of any
    size are exact; the last sum of each centroid counts its vectors.
    """
    count, size = centroids.shape

    def add(batches):
        total = np.zeros((count, size + 1), object)
        for batch in batches:
            for _, vectors, cluster, _ in nearest(batch, centroids):
                for k in np.unique(cluster):
                    own, = exact(vectors[cluster == k])
                    total[k] += [*map(int, own.sum(0)), len(own)]
        used = np.repeat(total[:, -1] > 0, size + 1)
        halves = [pa.array(half.ravel()[used].tolist(), pa.int64()) for half in (total >> 32, total & 0xFFFFFFFF)]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used)), *halves], ["slot", "upper", "lower"])

    sums = [F.sum(F.col(half).cast("decimal(20,0)")).alias(half) for half in ("upper", "lower")]
    out, total = centroids.copy(), np.zeros(count * (size + 1), object)
    for slot, upper, lower in blocks.mapInArrow(add, "slot long, upper long, lower long").groupBy("slot").agg(*sums).collect():
        total[slot] = (int(upper) << 32) + int(lower)
    total = total.reshape(count, size + 1)
    held = total[:, -1] > 0
    out[held] = total[held, :-1] // total[held, -1:]
    return out


def cluster_vectors(vectors: DataFrame, size: int = 64, count: int = 40, rounds: int = 5, factor: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector to the nearest of ``count`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components are scaled by ``factor``
    and rounded down; all later arithmetic is exact.  Vectors that are null, of another
    size, or hold a null, non-finite or too large component take no part.  Ties go to the
    centroid with the smaller number.  Repeated rows each count; an id held by several
    vectors can start one centroid only, and rows without an id start none.  With fewer
    ids than ``count`` there are fewer centroids, with none no rows.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``; numbers beyond 64 bits are null.
    """
    spark = vectors.sparkSession
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) * factor < float(MOST), F.lit(False)))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.size("vector") == size).where(whole)
    centroids = starting_centroids(kept, size, factor, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = curve_blocks(kept, size, factor, centroids)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)
    schema = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])
    fits = lambda n: n if n < 1 << 63 else None

    def assign(batches):
        for batch in batches:
            for ids, _, cluster, distance in nearest(batch, centroids):
                yield table({"vec_id": ids, "cluster": cluster, "distance": [fits(int(d)) for d in distance]}, schema)

    assigned = saved(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    whole_sum = F.when(F.count("distance") == F.count("cluster"), F.sum(F.col("distance").cast("decimal(20,0)")))
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(whole_sum.alias("total")).collect()}
    total = None if None in sums.values() else fits(int(sum(sums.values())))
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(k, own if own is None else fits(int(own)), digest[k]) for k, own in sums.items()], "cluster int, cluster_inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
