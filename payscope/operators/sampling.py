"""Seeded, exact-size, repeatable splits, samples and folds.

Rows are ranked by a seeded 64-bit hash of their key, so the assignment does
not depend on partitioning or row order, and a different seed (or salt) gives
a different one. Exact sizes come from a histogram of hash buckets: only the
few buckets that straddle a cut are ranked inside, by a window over one
bucket's keys. Identical copies of a key are collapsed into one weighted key
first and expanded again at the end, in bounded chunks, so even a key with a
very large number of copies is neither ranked nor expanded by a single task.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys per hash bucket the histogram aims for.
KEYS_PER_BUCKET = 2_000
MIN_BUCKET_BITS, MAX_BUCKET_BITS = 6, 20

# Copies of one key expanded by a single task.
EXPANSION_CHUNK = 100_000


def seeded_hash(keys: list[str], seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])


def collapse_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key with ``_copies``; other columns from any copy (copies are equal)."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.count("*").alias("_copies"), *[F.first(c).alias(c) for c in others])


def _bucket_bits(total: int) -> int:
    # Every key weighs at least one, so the total weight bounds the key count.
    return min(MAX_BUCKET_BITS, max(MIN_BUCKET_BITS, math.ceil(math.log2(max(total, 1) / KEYS_PER_BUCKET + 1))))


class _Cuts:
    """Where consecutive segments of given sizes begin and end among hash buckets of known weights."""

    def __init__(self, weights: dict[int, int], sizes: list[int]):
        if (got := sum(weights.values())) != sum(sizes):
            raise ValueError(f"segment sizes add up to {sum(sizes)} but the rows weigh {got}")
        self.bounds = [0, *itertools.accumulate(sizes)]
        cuts, self.start, pos = self.bounds[1:-1], {}, 0
        for b in sorted(weights):
            self.start[b] = pos
            pos += weights[b]
        self.boundary = sorted({b for b, w in weights.items() for c in cuts if self.start[b] < c < self.start[b] + w})
        # Buckets wholly at or after a cut lie in a later segment.
        self.first_after = [min(after) for c in cuts if (after := [b for b in weights if self.start[b] >= c])]

    def on_boundary(self) -> Column:
        return F.col("_b").isin(self.boundary)

    def whole_buckets(self, df: DataFrame) -> DataFrame:
        """Rows of buckets that lie in one segment, with ``_segment``."""
        segment = sum(((F.col("_b") >= F.lit(b)).cast("int") for b in self.first_after), F.lit(0))
        return (df.where(~self.on_boundary()) if self.boundary else df).withColumn("_segment", segment)

    def split_buckets(self, weighted: DataFrame, keys: list[str], weight: str) -> DataFrame:
        """Keys of the other buckets, ranked inside, with ``_segment`` and their copies in it as ``_n``."""
        starts = F.create_map(*[x for b in self.boundary for x in (F.lit(b), F.lit(self.start[b]))])
        w = Window.partitionBy("_b").orderBy("_h", *keys).rowsBetween(Window.unboundedPreceding, -1)
        edge = (weighted.where(self.on_boundary())
                .withColumn("_lo", F.element_at(starts, F.col("_b")) + F.coalesce(F.sum(weight).over(w), F.lit(0)))
                .withColumn("_hi", F.col("_lo") + F.col(weight)))
        parts = F.array(*[
            F.struct(F.lit(j).alias("seg"), (F.least(F.col("_hi"), F.lit(hi)) - F.greatest(F.col("_lo"), F.lit(lo))).alias("n"))
            for j, (lo, hi) in enumerate(itertools.pairwise(self.bounds))])
        return (edge.select("*", F.explode(parts).alias("_p")).where(F.col("_p.n") > 0)
                .withColumn("_segment", F.col("_p.seg")).withColumn("_n", F.col("_p.n")).drop("_p", "_lo", "_hi"))


def _with_buckets(df: DataFrame, keys: list[str], total: int, seed: int, salt: str) -> DataFrame:
    return df.withColumn("_h", seeded_hash(keys, seed, salt)).withColumn("_b", F.shiftright("_h", 64 - _bucket_bits(total)))


def assign_segments(weighted: DataFrame, keys: list[str], sizes: list[int], seed: int, salt: str,
                    weight: str = "_copies") -> DataFrame:
    """Split weighted keys, in seeded-hash order, into consecutive segments of the given sizes.

    Returns the input columns plus ``_segment`` and ``_n`` (copies of the key in
    that segment); a key whose copies straddle a cut appears once per segment.
    ``sizes`` must add up to the total weight.
    """
    with_b = _with_buckets(weighted, keys, sum(sizes), seed, salt)
    cuts = _Cuts({r["_b"]: r["w"] for r in with_b.groupBy("_b").agg(F.sum(weight).alias("w")).collect()}, sizes)
    out = cuts.whole_buckets(with_b).withColumn("_n", F.col(weight))
    if cuts.boundary:
        out = out.unionByName(cuts.split_buckets(with_b, keys, weight))
    return out.drop("_h", "_b")


def assign_rows(df: DataFrame, keys: list[str], sizes: list[int], seed: int, salt: str) -> DataFrame:
    """Rows with ``_segment``, as ``assign_segments`` gives it to their copies.

    Rows stay where they are, except for those of the few buckets that straddle a cut.
    """
    with_b = _with_buckets(df, keys, sum(sizes), seed, salt)
    cuts = _Cuts({r["_b"]: r["count"] for r in with_b.groupBy("_b").count().collect()}, sizes)
    out = cuts.whole_buckets(with_b)
    if cuts.boundary:
        weighted = collapse_copies(with_b.where(cuts.on_boundary()), keys)
        out = out.unionByName(expand_copies(cuts.split_buckets(weighted, keys, "_copies")).drop("_copies", "_n"))
    return out.drop("_h", "_b")


def expand_copies(df: DataFrame, count: str = "_n", chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Repeat each row ``count`` times, spreading very large counts over tasks in chunks."""
    biggest = df.agg(F.max(count)).first()[0] or 0
    pieces = df.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(count) - 1) / chunk).cast("long"))))
    pieces = pieces.withColumn("_len", F.least(F.lit(chunk), F.col(count) - F.col("_c") * chunk))
    if biggest > chunk:
        pieces = pieces.repartition("_c", F.xxhash64(*df.columns))
    out = pieces.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len").cast("long"))).alias("_i"))
    return out.drop("_c", "_len", "_i")
