"""Approximate nearest neighbours with a forest of sorted hash strings.

A tree holds a long string of hash bits for every vector: on which side of each of
its random hyperplanes the vector lies. The strings are kept as a sorted array, in
which vectors that share a prefix with a query form one range. A search descends to
the longest prefix that the query matches in any tree, then ascends in all trees at
once, a bit at a time, until the ranges hold ``min_share`` of the distinct vectors,
and enough for a full result. All of those are compared with the query exactly.
Equal vectors are one point, so that many copies of one do not end the searches for
others early.

Vectors are dealt into blocks of bounded size. Each is shuffled once and gets a forest of
its own, which the queries then pass in batches. The best of all blocks are merged.
Embeddings without clusters, whose nearest neighbours are hardly nearer than the
rest, set the default share: it keeps recall above 0.9 for them.

Vectors that are null, zero or hold null or non-finite components take no part, nor
do rows without an id. Only vectors of equal length are compared. A query never
finds rows with its own id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.storage import written
from payscope.llm.vectors import by_length, unit, usable

NEIGHBOURS = 5
TREES = 48
BITS = 16
MIN_SHARE = 0.4
BLOCK_VECTORS = 8192
SEED = 23


class Forest:
    """Sorted hash strings of one block of unit vectors."""

    def __init__(self, points: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        self.trees, self.bits = trees, bits
        self.planes = np.random.default_rng(seed).normal(size=(points.shape[1], trees * bits))
        strings = self.strings(points)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(strings.T, self.order, 1)

    def strings(self, points: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one column per tree."""
        sides = (points @ self.planes > 0).reshape(len(points), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits - 1, -1, -1))

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """[query, prefix length, tree, 2]: where vectors with the query's prefix lie."""
        strings = self.strings(queries)
        rest = self.bits - np.arange(self.bits + 1)
        first = strings[:, None, :] >> rest[None, :, None] << rest[None, :, None]
        out = np.empty((*first.shape, 2), np.int64)
        for tree in range(self.trees):
            out[:, :, tree, 0] = np.searchsorted(self.sorted[tree], first[:, :, tree])
            out[:, :, tree, 1] = np.searchsorted(self.sorted[tree], first[:, :, tree] + (1 << rest))
        return out

    def candidates(self, ranges: np.ndarray, at_least: int) -> np.ndarray:
        """Positions found for one query's ranges, ascending until there are enough."""
        sizes = (ranges[:, :, 1] - ranges[:, :, 0]).sum(1)
        found = np.zeros(self.order.shape[1], bool)
        for length in range(self.bits, -1, -1):
            if sizes[length] < at_least:
                continue
            for tree, (a, b) in enumerate(ranges[length].tolist()):
                found[self.order[tree, a:b]] = True
            if np.count_nonzero(found) >= at_least:
                break
        return np.flatnonzero(found)


def equal_rows(matrix: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """One row number of each distinct row, and the numbers of all rows equal to it."""
    whole = np.ascontiguousarray(matrix + 0.0).view(np.dtype((np.void, matrix.shape[1] * matrix.itemsize))).ravel()
    _, first, group = np.unique(whole, return_index=True, return_inverse=True)
    return first, np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])


class Block:
    """The vectors of one block, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        first, self.copies = equal_rows(vectors)
        self.points = unit(vectors[first])
        self.forest = Forest(self.points)
        self.norms = np.sqrt((vectors * vectors).sum(1))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int = NEIGHBOURS,
               min_share: float = MIN_SHARE) -> list[tuple[int, int, float]]:
        """(query, neighbour, cosine) of each query's k best in the block, ties to smaller ids."""
        ids, points, share, out = self.ids, self.points, math.ceil(min_share * len(self.points)), []
        for at in range(0, len(queries), 128):
            some = unit(queries[at : at + 128])
            for query_id, query, direction, ranges in zip(
                    query_ids[at : at + 128].tolist(), queries[at : at + 128], some, self.forest.ranges(some)):
                enough = k + np.count_nonzero(ids == query_id)  # points that hold nothing but the query's id drop out
                found = self.forest.candidates(ranges, min(len(points), max(share, enough)))
                near = points[found] @ direction
                if len(found) > enough:  # rounding may part equal directions: keep all that could be among the best
                    found = found[near >= np.partition(near, -enough)[-enough] - 1e-9]
                found = np.concatenate([self.copies[i] for i in found.tolist()])
                found = found[ids[found] != query_id]
                exact = (self.vectors[found] * query).sum(1) / (self.norms[found] * np.sqrt((query * query).sum()))
                for i in np.lexsort((ids[found], -exact))[:k].tolist():
                    out.append((query_id, int(ids[found[i]]), float(exact[i])))
        return out


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int = NEIGHBOURS, min_share: float = MIN_SHARE) -> list[tuple[int, int, float]]:
    """Build a block and search it."""
    return Block(ids, vectors).search(query_ids, queries, k, min_share)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int, bool], np.ndarray, np.ndarray]]:
    """(size, block, asks), ids and vectors of each stretch of a sorted batch."""
    keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "block", "asks")], 1)
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1 if len(keys) else []
    for a, b in zip([0, *cuts], [*cuts, len(keys)]):
        if b > a:
            part = batch.slice(a, b - a)
            yield tuple(keys[a].tolist()), part.column("id").to_numpy(), by_length(part.column("vector"))[0][1]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, min_share: float = MIN_SHARE) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest found for each query row.

    ``is_query`` selects the queries among ``vectors`` (vec_id, embedding).
    """
    known = written(vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"),
        F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks")), "search-vectors")
    n = known.count()
    blocks = max(1, math.ceil(n / BLOCK_VECTORS))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    index = known.select("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = known.where("asks").select("size", every.alias("block"), "asks", "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, at = [], None, None  # a block's vectors come first, then its queries
        for batch in batches:
            for (size, number, asks), ids, vectors in _runs(batch):
                if (size, number) != at:
                    held, block, at = [], None, (size, number)
                if not asks:
                    held.append((ids, vectors))
                elif held or block:
                    block = block or Block(*map(np.concatenate, zip(*held)))
                    held = []
                    columns = zip(*block.search(ids, vectors, k, min_share))
                    found = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))]
                    if found:
                        yield pa.RecordBatch.from_arrays(found, ["query_id", "vec_id", "score"])

    met = index.union(asked).repartition("size", "block").sortWithinPartitions("size", "block", "asks")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
