"""Approximate nearest neighbours by inner product, with a hash-prefix forest.

Every tree gives a vector a string of ``BITS`` bits, one per random hyperplane,
and keeps the strings sorted. A query descends each tree to the vectors that
share the longest prefix with its own string, then ascends all trees in step:
one bit less in every tree at a time, which widens the range of each. From the
scores found so far follows how many bits a vector that belongs in the result
would share; the ascent ends where the chance that all trees have missed such a
vector is at most ``MOST_MISSED``. Close neighbours end it early, and only
queries without any look at a large part of the index.

To order by inner product and not by angle, vectors get one more component that
makes them equally long. The index is cut into shards of bounded size and the
queries into blocks; each pair of them is one task, and the best results of all
shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landreg.llm.vectors import codes, matrix, usable
from landreg.tables import written

TREES, BITS = 32, 32
MOST_MISSED = 0.06
SHARD_ROWS = 32_768
BLOCK_QUERIES = 512
SEED = 2


class Forest:
    """Sorted hash strings of the rows of ``points``, all of which have a length of at most ``longest``."""

    def __init__(self, points: np.ndarray, longest: float):
        self.points, self.longest = points, longest
        self.quick = points.astype(np.float32)
        missing = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1) / longest**2))
        strings = codes(np.column_stack([points / longest, missing]), TREES, BITS, SEED).T
        self.rows = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.rows, axis=1)

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """Per prefix length from 0, query and tree: where the strings with the query's prefix begin and end."""
        strings = codes(np.column_stack([queries, np.zeros(len(queries))]), TREES, BITS, SEED)
        found = np.empty((BITS + 1, len(queries), TREES, 2), np.int32)
        for length in range(BITS + 1):
            rest = np.uint64(BITS - length)
            low = strings >> rest << rest
            high = low + (np.uint64(1) << rest)
            for tree in range(TREES):
                found[length, :, tree, 0] = np.searchsorted(self.strings[tree], low[:, tree])
                found[length, :, tree, 1] = np.searchsorted(self.strings[tree], high[:, tree])
        return found

    def _candidates(self, ranges: np.ndarray) -> np.ndarray:
        seen = np.zeros(len(self.points), bool)
        for tree, (low, high) in enumerate(ranges):
            seen[self.rows[tree, low:high]] = True
        return np.flatnonzero(seen)

    def search(self, query: np.ndarray, ranges: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of at least the ``k`` best candidates, all if fewer."""
        wide = (ranges[..., 1] - ranges[..., 0]).sum(axis=1)
        length = max(0, int((wide >= 4 * k).sum()) - 1)
        size = float(np.linalg.norm(query))
        while True:
            rows = self._candidates(ranges[length])
            scores = self.quick[rows] @ query.astype(np.float32)
            if not length:
                break
            least = np.partition(scores, -k)[-k] if len(rows) >= k else -size * self.longest
            same_side = 1 - np.arccos(np.clip(least / (size * self.longest), -1, 0.9999)) / np.pi
            enough = int(np.log(1 - MOST_MISSED ** (1 / TREES)) / np.log(max(same_side, 1e-9)))
            if enough >= length:
                break
            length = max(enough, length - 3)
        if len(rows) > k:
            # Single precision only narrows the choice; a margin keeps what double precision might prefer.
            rows = rows[scores >= np.partition(scores, -k)[-k] - 1e-5 * size * self.longest]
        return rows, self.points[rows] @ query


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, never the query's own id.

    Returns query_id, rank from 1, vec_id and score in double precision, ties to
    the smaller id. Both tables have vec_id and embedding; null, empty and
    all-zero vectors and those with a null or non-finite component take no
    part. Queries meet vectors of their own length only. Repeated rows count once, and
    of several vectors under one id the nearest counts.
    """
    vectors, queries = (written(usable(t).withColumn("vec_id", F.col("vec_id").cast("long")).distinct(), "nearest-rows") for t in (vectors, queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows, longest = vectors.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    n_shards, n_blocks = (max(1, -(-n // most)) for n, most in ((rows, SHARD_ROWS), (queries.count(), BLOCK_QUERIES)))

    def draw(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size = F.size("embedding").alias("size")
    index = vectors.select(size, draw(n_shards).alias("shard"), every(n_blocks).alias("block"), "vec_id", "embedding")
    asked = queries.select(size, draw(n_blocks).alias("block"), every(n_shards).alias("shard"), "vec_id", "embedding")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if shard.num_rows and block.num_rows:
            ids, forest = shard.column("vec_id").to_numpy(), Forest(matrix(shard.column("embedding")), longest)
            points = matrix(block.column("embedding"))
            # An id that has several vectors has all of them in this shard.
            most = (k + 1) * int(np.unique(ids, return_counts=True)[1].max())
            ranges = forest.ranges(points)
            for i, own in enumerate(block.column("vec_id").to_numpy()):
                near, scores = forest.search(points[i], ranges[:, i], most)
                near, scores = ids[near], scores
                best = np.lexsort((near, -scores))
                best = best[np.sort(np.unique(near[best], return_index=True)[1])]
                best = best[near[best] != own][:k]
                found.append((np.full(len(best), own), near[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    cell = ["size", "shard", "block"]
    found = index.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = written(found, "nearest-found").select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
