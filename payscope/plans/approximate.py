"""Approximate statistics for very large inputs, with stated error bounds.

Quantiles use ``percentile_approx`` (a mergeable quantile sketch, rank error
about n / accuracy); distinct counts use HyperLogLog sketches, which are exact or
recounted exactly for small groups. Both combine map side, so a hot group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.sketches import distinct_counts
from payscope.functions.text import split_tokens
from payscope.operators.describe import utc_day
from payscope.plans.common import cleaned_records
from payscope.sources.tables import read_table

QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]

# Sketch accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Registers of a token sketch, as a power of two: its relative error is about 1 %.
SKETCH_BITS = 14


def approx_title_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary deciles and quartiles in lakhs per canonical title (actual values)."""
    clean = cleaned_records(spark, data_dir)
    agg = clean.groupBy("Job_Title").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("Salary_LPA", QUANTILE_PROBS, QUANTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILE_PROBS]).alias("p"), F.col("_q").alias("value"))
    return agg.select("Job_Title", "row_count", F.explode(pairs).alias("e")).select(
        "Job_Title", F.col("e.p").alias("p"), F.col("e.value").alias("value"), "row_count")


def approx_distinct_skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct skill tokens per canonical title and overall (title NULL).

    Tokens are read once, into one sketch per title; the sketches together give the overall count.
    """
    tokens = cleaned_records(spark, data_dir).select(
        "Job_Title", F.posexplode_outer(split_tokens(F.col("Skills"))).alias("p", "token"))
    marked = F.concat(F.lit("="), "token")  # sketches pass over empty text, which is a token here
    titles = tokens.groupBy("Job_Title").agg(
        F.count_if(F.coalesce("p", F.lit(0)) == 0).alias("row_count"), F.hll_sketch_agg(marked, SKETCH_BITS).alias("_sketch"))
    return titles.rollup("Job_Title").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("distinct_tokens"), F.sum("row_count").alias("row_count"))


def approx_distinct_profiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct profiles per UTC day of submission."""
    raw = read_table(spark, data_dir, "salary_records").select(
        utc_day("submitted_at").alias("day"), "profile_id")
    counted = distinct_counts(raw, ["day"], "profile_id", "distinct_profiles")
    return counted.select("day", F.col("row_count").alias("rows"), "distinct_profiles")
