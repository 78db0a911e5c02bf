"""Approximate nearest neighbours by counting collisions in single projections.

Every vector is projected on random lines, and the projections on each line are kept
sorted.  A query looks at a window around its own projection on every line.  Widening
the windows is the same as hashing anew with wider buckets, but reads only the new ends.
A vector that has fallen into enough windows is verified by its exact cosine; the search
ends once enough verified vectors lie within the radius that the windows stand for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
COLLISIONS = 34   # of LINES; a vector at the radius itself has 44 on average, and 34 or more in 99 of 100 cases
FIRST_RADIUS, GROWTH = 0.1, 1.25
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 14, 1 << 11
_APART = 64.0     # keeps the lines apart in one sorted array; projections of unit vectors are far smaller


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


class SortedLines:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.lines = ids[order], vectors[order], lines
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        places = (self.vectors / self.norms[:, None]) @ lines
        self.order = np.argsort(places, axis=0).T.reshape(-1)
        self.sorted = (np.sort(places, axis=0) + np.arange(lines.shape[1]) * _APART).T.reshape(-1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest ``k`` found, the query's own id left out."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.lines + np.arange(self.lines.shape[1]) * _APART
        left = right = np.searchsorted(self.sorted, centre)
        hits = np.zeros(len(self.ids), np.int64)
        cosine = np.full(len(self.ids), -np.inf)
        seen = self.ids == query_id
        radius = FIRST_RADIUS
        while True:
            everything = radius >= 2  # no two unit vectors are further apart
            new_left, new_right = np.searchsorted(self.sorted, [centre - radius, centre + radius])
            ends = [*zip(new_left.tolist(), left.tolist()), *zip(right.tolist(), new_right.tolist())]
            hits += np.bincount(np.concatenate([self.order[a:b] for a, b in ends]), minlength=len(hits))
            left, right = new_left, new_right
            found = np.flatnonzero(~seen & ((hits >= COLLISIONS) | everything))
            seen[found] = True
            cosine[found] = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * norm)
            if everything or np.count_nonzero(cosine >= 1 - radius * radius / 2) >= k:
                best = np.lexsort((self.ids, -cosine))[:k]
                best = best[cosine[best] > -np.inf]
                return self.ids[best], cosine[best]
            radius *= GROWTH


def search(vectors: DataFrame, queries: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """For each query its ``k`` nearest vectors found: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``, all of one length; ``score`` is the
    cosine, and equal scores go by the smaller vec_id.  A query never finds its own id.
    Rows with a null id or an unusable vector take no part.  Each block of vectors, with
    its sorted lines, meets each block of queries once.
    """
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, queries = clean(vectors), clean(queries)
    parts = vectors.count() // BLOCK_VECTORS + 1
    groups = queries.count() // BLOCK_QUERIES + 1
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(spread(parts).alias("part"), every(groups).alias("set"), "vec_id", "embedding")
    right = queries.select(every(parts).alias("part"), spread(groups).alias("set"), "vec_id", "embedding")

    def meet(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            matrix = np.array(found["embedding"].tolist(), np.float64)
            lines = np.random.default_rng(seed).standard_normal((matrix.shape[1], LINES))
            block = SortedLines(found["vec_id"].to_numpy(), matrix, lines)
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                ids, scores = block.search(query_id, np.asarray(query, np.float64), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = left.groupBy("part", "set").cogroup(right.groupBy("part", "set")).applyInPandas(
        meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
