"""Approximate search for the vectors with the largest inner products, by counting collisions.

Every vector is projected on many random lines, and each line keeps its vectors in sorted order. Around a query's own
projections, windows of one width are opened and widened step by step. A vector collides with the query on each line whose
window holds it. Those that collide on enough lines are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors, and queries, that one task searches on average.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 1_024


class CollisionIndex:
    """Sorted projections of a block of vectors.

    The vectors are first scaled into the unit ball and given one more component that brings them to its surface. A
    larger inner product with a query then means a smaller distance.
    """

    def __init__(self, vectors: np.ndarray, lines: int, seed: int = 7) -> None:
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        unit = vectors / norms.max()
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        projections = np.column_stack([unit, rest]) @ self.lines
        order = projections.argsort(axis=0).T
        self.sorted = np.take_along_axis(projections.T, order, axis=1)
        # Place of each vector in the order of each line, in the smallest type, so that windows are compared fast.
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=self.ranks.dtype)[None], axis=1)

    def candidates(
        self, queries: np.ndarray, threshold: float, enough: int, width: float = 0.4, growth: float = 1.15
    ) -> Iterator[np.ndarray]:
        """For each query, the vectors that collide with it on the share ``threshold`` of the lines.

        The windows stop widening when there are at least ``enough`` of them. In the end the windows hold everything, so no
        vector is out of reach. The search for that width begins at the one that the query before needed.
        """
        at = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.lines[:-1]
        needed = math.ceil(threshold * at.shape[1])
        enough = min(enough, len(self.vectors))
        edges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        offsets, inside = np.empty_like(self.ranks), np.empty(self.ranks.shape, bool)
        counts = np.min_scalar_type(at.shape[1])

        def windows(at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
            reach = width * growth**step
            left, right = self.places(at, -reach, "left"), self.places(at, reach, "right")
            return left.astype(self.ranks.dtype), (right - left).astype(self.ranks.dtype)

        def within(left: np.ndarray, size: np.ndarray) -> np.ndarray:
            # Places left of the window wrap round to large numbers.
            np.subtract(self.ranks, left[:, None], out=offsets)
            np.less(offsets, size[:, None], out=inside)
            return np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=counts) >= needed)

        def colliding(q: int, step: int) -> np.ndarray:
            if step not in edges:
                edges[step] = windows(at, step)
            left, size = edges[step]
            return within(left[q], size[q])

        def first_query(step: int) -> np.ndarray:
            (left,), (size,) = windows(at[:1], step)
            return within(left, size)

        step = 0
        # Only the first query's search begins with the narrowest windows, so they are not opened for the others.
        while len(at) and len(first_query(step)) < enough:
            step += 1
        for q in range(len(queries)):
            found = colliding(q, step)
            if len(found) >= enough:
                while step and len(fewer := colliding(q, step - 1)) >= enough:
                    found, step = fewer, step - 1
            while len(found) < enough:
                step += 1
                found = colliding(q, step)
            yield found

    def places(self, at: np.ndarray, shift: float, side: str) -> np.ndarray:
        """Where the projections of each query, moved by ``shift``, stand in the order of each line."""
        return np.array([own.searchsorted(x + shift, side) for own, x in zip(self.sorted, at.T, strict=True)]).T


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite, and not all of them 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    df: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    lines: int = 160, threshold: float = 0.6, share: float = 0.25,
) -> DataFrame:
    """The ``k`` vectors of ``df`` with the largest inner product for each row of ``queries``, nearest first.

    Both tables have ``key`` (whole numbers, distinct) and ``vector``. Columns: ``query_id``, ``rank`` (from 1), ``key`` and
    ``score``, the inner product of the original vectors in double precision; ties go to the smaller key. A query never finds the
    row with its own key. Vectors that are null, empty, zero or hold a null or non-finite component take no part, and a
    query finds only vectors of its own length.

    ``lines`` is the number of projections, ``threshold`` the share of them on which a candidate must collide, and
    ``share`` the part of a block that must do so before the windows stop widening. More lines or a larger share find more of
    the true neighbours and take longer.
    """
    row = [F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    rows, asked = (t.select(*row).where(usable(F.col("vector"))).withColumn("length", F.size("vector")) for t in (df, queries))
    parts = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    query_parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    rows = rows.withColumn("part", one_of(parts)).withColumn("query_part", every(query_parts))
    asked = asked.withColumn("query_part", one_of(query_parts)).withColumn("part", every(parts))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            ids, vectors = block["id"].to_numpy(), np.stack(block["vector"].to_numpy())
            index = CollisionIndex(vectors, lines)
            queries = np.stack(asked["vector"].to_numpy())
            candidates = index.candidates(queries, threshold, k + 1 + math.ceil(share * len(ids)))
            for query_id, query, near in zip(asked["id"], queries, candidates, strict=True):
                near = near[ids[near] != query_id]
                scores = vectors[near] @ query
                if len(near) > k:  # the order of those behind the k-th score doesn't matter
                    ahead = ~(-scores > np.partition(-scores, k - 1)[k - 1])
                    near, scores = near[ahead], scores[ahead]
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    keys = ["length", "query_part", "part"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
