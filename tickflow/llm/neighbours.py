"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions by Gaussian (2-stable) weights, so
that projected distances follow a chi-square law around the true ones.  A
kd-tree over the projections hands out candidates from near to far, which are
verified on the original vectors, until the law says that a nearer vector has
hardly been missed.
"""

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; even, which gives the chi-square law a closed form.
_DIMENSIONS = 8
_LEAF = 64


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``_DIMENSIONS`` degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / factorial(i) for i in range(_DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree, split at medians of the widest
    dimension."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= _LEAF:
            done.append(rows)
            continue
        widest = int(np.ptp(points[rows], axis=0).argmax())
        rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        open_ += [rows[: len(rows) // 2], rows[len(rows) // 2:]]
    return done


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, sure: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and inner products of about the ``k`` best vectors for each query,
    best first, ties by id.

    With one more component that evens out their lengths, the vectors of
    largest inner product are the nearest ones.  A search ends when a vector
    nearer than the ``k``-th found would lie within the part of the tree
    already seen with probability ``sure``.
    """
    longest = np.sqrt((vectors ** 2).sum(1).max())
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    weights = np.random.default_rng(17).normal(size=(vectors.shape[1] + 1, _DIMENSIONS))
    points = np.column_stack([vectors, rest]) @ weights
    leaves = kd_leaves(points)
    low, high = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    found = []
    for own, query in zip(query_ids, queries, strict=True):
        length = np.sqrt(query @ query)
        at = (query * (longest / length)) @ weights[:-1]
        bound = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(1)
        order = np.argsort(bound, kind="stable")
        best, score, seen, more = np.zeros(0, np.int64), np.zeros(0), 0, 4
        rounding = 1e-12 * longest * length
        while seen < len(order):
            rows = np.concatenate([leaves[i] for i in order[seen:seen + more]])
            rows = rows[ids[rows] != own]
            if len(best) == k:
                rows = rows[vectors[rows] @ query >= score[-1] - rounding]
            # Summed in one order for every row, so that equal vectors tie.
            best, score = np.append(best, rows), np.append(score, (vectors[rows] * query).sum(axis=1))
            top = np.lexsort((ids[best], -score))[:k]
            best, score = best[top], score[top]
            seen, more = seen + more, more * 2
            if seen < len(order) and len(best) == k:
                distance = 2 * longest ** 2 - 2 * score[-1] * longest / length
                # Vectors equal to the last one found lie no further off than it.
                reached = ((points[best[-1]] - at) ** 2).sum() * (1 + 1e-9)
                if bound[order[seen]] > reached and chi_square(bound[order[seen]] / max(distance, 1e-300)) >= sure:
                    break
        found.append((ids[best], score))
    return found


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, sure: float = 0.95, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query.

    ``vectors`` has ``vec_id, embedding``; queries are the rows whose id
    ``every`` divides, candidates all rows but the query's own.  Returns
    ``query_id, rank, vec_id, score``.  Rows without an id, and vectors that
    are null, zero, of another length than most, or hold null or non-finite
    components take no part; rows that repeat an id count once.

    Rows are dealt into shards and queries into blocks of bounded size; each
    shard's index answers each block, and the best answers are merged.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (lengths[0] if lengths else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    count = lengths[1] if lengths else 0
    shards, blocks = -(-count // shard_rows) or 1, -(-count // (every * block_rows)) or 1

    key = F.xxhash64("vec_id")
    held = rows.select("*", F.pmod(key, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("query"))
    asked = rows.where(F.col("vec_id") % every == 0)
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(key, F.lit(blocks)).alias("block"), F.lit(True).alias("query"))

    def answered(table: pa.Table) -> pa.Table:
        ids, query = table.column("vec_id").to_numpy(), table.column("query").to_numpy()
        matrix = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if query.all():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": matrix[:0, 0]})
        found = search(ids[~query], matrix[~query], ids[query], matrix[query], k, sure)
        sizes = [len(best) for best, _ in found]
        best, score = (np.concatenate([empty, *(f[i] for f in found)]) for i, empty in enumerate((ids[:0], matrix[:0, 0])))
        return pa.table({"query_id": np.repeat(ids[query], sizes), "vec_id": best, "score": score})

    found = held.union(asked).groupBy("shard", "block").applyInArrow(answered, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
