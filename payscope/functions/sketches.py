"""Approximate distinct counts that are exact for small groups.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per group
and merges sketches map side, so it scales to any input; its relative error is
about ``rsd``. Groups whose estimate is small are recounted exactly with a
two-level aggregation restricted to those groups, which is cheap precisely
because they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimates below this are replaced by exact counts.
EXACT_BELOW = 1_000

# Groups whose keys may be broadcast for the exact recount.
MAX_BROADCAST_GROUPS = 200_000


def distinct_counts(df: DataFrame, keys: list[str], value: str, name: str, rsd: float = 0.01,
                    exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group: ``row_count`` (exact) and ``name`` (distinct non-null ``value``s)."""
    if not keys:
        grouped = distinct_counts(df.withColumn("_all", F.lit(1)), ["_all"], value, name, rsd, exact_below)
        return grouped.drop("_all")
    est = df.groupBy(*keys).agg(F.count("*").alias("row_count"),
                                F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    n_small = small.count()
    if n_small == 0:
        return est.select(*keys, F.col("_est").cast("long").alias(name), "row_count")
    if n_small <= MAX_BROADCAST_GROUPS:
        small = F.broadcast(small)
    in_small = df.join(small, [df[k].eqNullSafe(small[k]) for k in keys], "left_semi")
    exact = (in_small.where(F.col(value).isNotNull()).select(*keys, value).distinct()
             .groupBy(*keys).agg(F.count("*").alias("_exact")))
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(*[est[k] for k in keys],
                         F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0)))
                         .otherwise(F.col("_est")).cast("long").alias(name), "row_count")
