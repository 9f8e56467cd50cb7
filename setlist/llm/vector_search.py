"""Exact top-k inner products by reading sorted lists, without random access to the vectors.

Each block of vectors keeps one list per dimension, sorted by that component.
A query reads all lists from its favourable end, a stretch at a time.  What it
has read of a vector bounds the vector's score from below and above.  It stops
when no vector outside the best k can still reach them, and only then are the
scores of the remaining vectors resolved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 8192  # vectors whose lists a task holds
QUERIES = 2048  # queries that a task answers
SCALE = 1024
EXACT = 2.0**53  # doubles hold all whole numbers up to this
LONGEST = 2**63 - 1


class SortedLists:
    """One block's lists; ``vectors`` holds whole numbers as doubles, a row each."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")  # place x dimension -> vector
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the vectors that may be among its k best, ties included; all others are proven to score less.

        Queries share the reading: positive components read a list from its
        top and negative ones from its bottom, so that each entry is read once
        in each direction.  Unread components count with the list's worst
        value in the lower bound and with the last value read in the upper.
        """
        n, size = self.vectors.shape
        if n <= k:
            return [np.arange(n)] * len(queries)
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).T
        low = np.hstack([np.tile(self.values[0], (n, 1)), np.tile(self.values[-1], (n, 1))])
        unread, columns = np.ones((n, 2 * size), bool), np.arange(size)
        out: list[np.ndarray] = [np.arange(n)] * len(queries)
        asking, read = np.arange(len(queries)), 0
        for end in sorted({n // 16, n // 4, n // 2, n * 3 // 4, n * 7 // 8, n}):
            top, bottom = slice(n - end, n - read), slice(read, end)
            for places, column in ((top, columns), (bottom, columns + size)):
                low[self.order[places], column] = self.values[places]
                unread[self.order[places], column] = False
            read = end
            if read:
                last = np.concatenate([self.values[n - read], self.values[read - 1]])
                least = low @ signed[:, asking]
                most = np.where(unread, last, low) @ signed[:, asking]
                reach = most >= np.partition(least, n - k, axis=0)[n - k]
                done = (reach.sum(axis=0) <= max(4 * k, n // 16)) | (read == n)
                for at in np.flatnonzero(done):
                    out[asking[at]] = np.flatnonzero(reach[:, at])
                asking = asking[~done]
                if not len(asking):
                    break
        return out


def _whole(x: float) -> int:
    return int(x) * SCALE if abs(x) >= EXACT / SCALE else int(x * SCALE)


def _large_scores(vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
    """The vectors that may be among the ``k`` best, and their scores, where doubles cannot hold the sums exactly."""
    small, asked = vectors / (np.abs(vectors).max() or 1), query / (np.abs(query).max() or 1)
    about, error = small @ asked, (np.abs(small) @ np.abs(asked)) * len(query) * 2.0**-50 + 1e-300
    least = np.sort(about - error)[-min(k, len(about))]
    reach = np.flatnonzero(about + error >= least)
    whole = [_whole(x) for x in query.tolist()]
    return reach, [sum(_whole(x) * y for x, y in zip(v, whole, strict=True)) for v in vectors[reach].tolist()]


def _best_in_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    ids, plain = vectors["vec_id"].to_numpy(), np.stack(vectors["v"]).astype(np.float64)
    asked, own = np.stack(queries["v"]).astype(np.float64), int(vectors["vec_id"].value_counts().max())
    names, out = queries["vec_id"].to_numpy(), []
    exact = np.abs(asked).max(axis=1) < EXACT / SCALE**2 / plain.shape[1] / max(np.abs(plain).max(), 1 / SCALE)
    if exact.any():
        lists = SortedLists(plain * SCALE)
        for start in range(0, int(exact.sum()), 256):
            part = asked[exact][start : start + 256] * SCALE
            for query_id, query, reach in zip(names[exact][start:], part, lists.candidates(part, k + own), strict=False):
                reach = reach[ids[reach] != query_id]
                scores = (lists.vectors[reach] @ query).astype(np.int64)
                first = np.lexsort((ids[reach], -scores))[:k]
                out.append((np.full(len(first), query_id), ids[reach][first], scores[first], np.full(len(first), "", object)))
    for query_id, query in zip(names[~exact], asked[~exact], strict=True):
        reach, scores = _large_scores(plain, query, k + own)
        best = sorted((-s, i) for s, i in zip(scores, ids[reach].tolist(), strict=True) if i != query_id)[:k]
        held = np.array([max(-LONGEST, min(LONGEST, -s)) for s, _ in best], np.int64)
        # Sums beyond a long are told apart by their digits, all of one length.
        beyond = np.array([str(10**640 - s).zfill(641) if abs(s) >= LONGEST else "" for s, _ in best], object)
        out.append((np.full(len(best), query_id), np.array([i for _, i in best], np.int64), held, beyond))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score", "beyond"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query; ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; components count as
    ``floor(1024 * x)``, so scores are exact whole numbers.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  A query never
    finds its own id.  Rows that are null, empty, or hold a null or non-finite
    component take no part, and vectors are compared with queries of their own
    length only.  A score beyond the range of a long is given as the nearest one
    but ranked by its true value.  Equal rows count once.  Both tables are dealt into blocks, and
    a task holds one block of each.
    """

    def whole(table: DataFrame) -> DataFrame:
        def number(x: Column) -> Column:
            x = x.cast("double")  # large ones have no fraction
            return F.when(F.abs(x) < EXACT / SCALE, F.floor(x * SCALE) / F.lit(float(SCALE))).otherwise(x)

        numbers = F.transform("embedding", number)
        fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        good = table.where("vec_id is not null and size(embedding) > 0").where(fit)
        return good.select(F.col("vec_id").cast("long"), F.size("embedding").alias("length"), numbers.alias("v")).distinct()

    base, asked = whole(vectors), whole(queries)
    blocks, groups = base.count() // BLOCK + 1, asked.count() // QUERIES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = base.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(groups))
    right = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))

    def answer(of_vectors: pd.DataFrame, of_queries: pd.DataFrame) -> pd.DataFrame:
        if not len(of_vectors) or not len(of_queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "beyond": []})
        return _best_in_block(of_vectors, of_queries, k)

    keys = ["length", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(answer, "query_id long, vec_id long, score long, beyond string")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("beyond"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among ``embeddings`` for every hundredth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
