"""Exact top-k search by inner product, with pivots to rule candidates out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.common import saved, table

#: Components are limited to this size, so that no inner product overflows.
LARGEST = 1 << 28
HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def farthest_first(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows, each as far as possible from those before it."""
    chosen, gap = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(gap.argmax()))
    return vectors[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(squares.clip(0))


def best_of(query: np.ndarray, to_pivots: np.ndarray, vectors: np.ndarray, table_: np.ndarray, squares: np.ndarray,
            ids: np.ndarray, own: int, k: int, step: int = 128) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) among ``vectors``, exactly.

    The pivots bound each candidate's distance to the query from below, and so
    its inner product from above.  Candidates are scored from the highest bound
    down, until the next bound is under the k-th best score.
    """
    gap = np.abs(table_ - to_pivots).max(1)
    size = float((query.astype(float) ** 2).sum())
    bound = (size + squares - (gap * (1 - 1e-9) - 1e-3).clip(0) ** 2) / 2 * (1 + 1e-12) + 1
    bound[ids == own] = -np.inf
    best_score, best_id, worst = np.zeros(0, np.int64), np.zeros(0, np.int64), -np.inf
    left = np.arange(len(ids))
    while len(left):
        if len(left) > step:
            split = np.argpartition(-bound[left], step)
            now, left = left[split[:step]], left[split[step:]]
        else:
            now, left = left, left[:0]
        now = now[(bound[now] >= worst) & (ids[now] != own)]
        best_score = np.concatenate([best_score, vectors[now] @ query])
        best_id = np.concatenate([best_id, ids[now]])
        order = np.lexsort((best_id, -best_score))[:k]
        best_score, best_id = best_score[order], best_id[order]
        if len(order) == k:
            worst = best_score[-1]
            left = left[bound[left] >= worst]
        step *= 2
    return list(zip(best_score.tolist(), best_id.tolist()))


def top_inner_products(vectors: DataFrame, is_query: Column | str, k: int = 10, scale: int = 1024, n_pivots: int = 32, block: int = 8192) -> DataFrame:
    """The ``k`` best matches among all other rows for every row that is a query.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become
    ``floor(scale * x)``; the score is their integer inner product, and ties go to
    the smaller id.  Vectors that are null, empty, or hold a null or non-finite
    component take no part, nor do those of another length than most.  A query
    never finds rows of its own id; repeated rows count each.

    Each vector's distances to the pivots are computed once and stored.  Queries
    go out in blocks of ``block`` rows, so a task holds no more of them however
    many there are, and only each task's ``k`` best per query are shuffled.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(~F.coalesce(bad, F.lit(True)))
    whole = F.transform(x, lambda v: F.least(F.greatest(F.floor(v.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("long"))
    rows = sound.select("vec_id", whole.alias("vector"))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.where(F.size("vector") == size.n)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(2000).collect()
    pivots = farthest_first(np.array([r.vector for r in sample], float), n_pivots)
    stored = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64())), ("to_pivots", pa.list_(pa.float64()))])

    def matrix(column: pa.Array, dtype) -> np.ndarray:
        return np.asarray(column.flatten(), dtype).reshape(len(column), -1)

    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                far = distances(matrix(batch.column(1), float), pivots)
                yield table({"vec_id": batch.column(0), "vector": batch.column(1), "to_pivots": list(far)}, stored)

    pivot_table = saved(rows.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>"), "pivot_table")
    asked = saved(pivot_table.join(sound.where(is_query).select("vec_id").distinct(), "vec_id", "left_semi"), "queries")
    blocks = max(1, -(-asked.count() // block))
    found = None
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast([(r.vec_id, np.array(r.vector), np.array(r.to_pivots)) for r in own])

        def search(batches, shared=shared):
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids, v, far = np.asarray(batch.column(0)), matrix(batch.column(1), np.int64), matrix(batch.column(2), float)
                exact = v.astype(float) if np.abs(v).max(initial=0) < 1 << 22 else v
                squares = (v.astype(float) ** 2).sum(1)
                out = []
                for query_id, q, to_pivots in shared.value:
                    small = exact.dtype == float and np.abs(q).max(initial=0) < 1 << 22
                    hits = best_of(q.astype(float) if small else q, to_pivots, exact if small else v, far, squares, ids, query_id, k)
                    out += [(query_id, i, int(s)) for s, i in hits]
                yield table(dict(zip(HITS.names, map(list, zip(*out)))) if out else {n: [] for n in HITS.names}, HITS)

        part = pivot_table.mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
