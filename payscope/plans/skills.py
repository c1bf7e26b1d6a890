"""Skill features of cleaned profiles: model input rows and skill statistics.

Training flags use case-insensitive substring matching of each vocabulary skill
in the free-text skills (so 'JavaScript' also sets Java); the token variant
matches whole comma-separated tokens instead. All statistics are computed in a
single aggregation pass with one aggregate per skill or skill pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.text import split_tokens
from payscope.operators.scoring import substring_flags
from payscope.plans.common import cleaned_records
from payscope.sources.tables import load_vocabulary


def flagged_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    vocab = load_vocabulary(spark, data_dir)
    clean = cleaned_records(spark, data_dir)
    return clean.withColumn("skill_flags", F.array(*substring_flags(F.col("Skills"), vocab))), vocab


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned categories, experience, fifteen substring skill flags and the salary label."""
    flagged, _ = flagged_records(spark, data_dir)
    return flagged.select("profile_id", "Job_Title", "Experience_Years", "Education_Level", "Location",
                          "skill_flags", "Salary_INR")


def _per_skill(agg_row_df: DataFrame, vocab: list[str], fields: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(i + 1).alias("skill_pos"), F.lit(s).alias("skill"),
                        *[F.col(f"{f}_{i}").alias(f) for f in fields], F.col("_n").alias("_n"))
               for i, s in enumerate(vocab)]
    return agg_row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def skill_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows flagged for each vocabulary skill, and their share of all rows."""
    flagged, vocab = flagged_records(spark, data_dir)
    agg = flagged.agg(F.count("*").alias("_n"),
                      *[F.sum(F.col("skill_flags")[i]).alias(f"flagged_{i}") for i in range(len(vocab))])
    rows = _per_skill(agg, vocab, ["flagged"])
    return rows.select(F.col("skill_pos").cast("int").alias("skill_pos"), "skill",
                       F.coalesce(F.col("flagged"), F.lit(0)).cast("long").alias("flagged_rows"),
                       F.try_divide(F.coalesce(F.col("flagged"), F.lit(0)), F.col("_n")).alias("share"))


def skill_token_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags by whole-token match, and whether they differ from the substring flags."""
    flagged, vocab = flagged_records(spark, data_dir)
    tokens = F.transform(split_tokens(F.col("Skills")), lambda t: F.lower(t))
    token_flags = F.array(*[F.coalesce(F.array_contains(tokens, F.lit(s.lower())), F.lit(False)).cast("int")
                            for s in vocab])
    return flagged.select("profile_id", "submitted_at", token_flags.alias("_t"), "skill_flags").select(
        "profile_id", "submitted_at", F.col("_t").alias("skill_flags"),
        (F.col("_t") != F.col("skill_flags")).alias("differs_from_substring"))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary of profiles flagged for each skill against those not flagged."""
    flagged, vocab = flagged_records(spark, data_dir)
    f, y = F.col("skill_flags"), F.col("Salary_LPA")
    aggs = [F.count("*").alias("_n")]
    for i in range(len(vocab)):
        aggs += [F.count_if(f[i] == 1).alias(f"with_{i}"), F.count_if(f[i] == 0).alias(f"without_{i}"),
                 F.avg(F.when(f[i] == 1, y)).alias(f"mwith_{i}"), F.avg(F.when(f[i] == 0, y)).alias(f"mwithout_{i}")]
    rows = _per_skill(flagged.agg(*aggs), vocab, ["with", "without", "mwith", "mwithout"])
    return rows.select(
        F.col("skill_pos").cast("int").alias("skill_pos"), "skill",
        F.col("with").cast("long").alias("rows_with"), F.col("without").cast("long").alias("rows_without"),
        F.col("mwith").alias("mean_lpa_with"), F.col("mwithout").alias("mean_lpa_without"),
        (F.col("mwith") - F.col("mwithout")).alias("premium_lpa"))


def skill_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagging both skills of each vocabulary pair, their share and lift.

    Rows are first counted by their whole set of flags; pairs are then counted
    on those few sets.
    """
    flagged, vocab = flagged_records(spark, data_dir)
    f = F.col("skill_flags")
    pairs = list(combinations(range(len(vocab)), 2))
    sets = flagged.groupBy("skill_flags").agg(F.count("*").alias("rows"))
    rows = F.col("rows")
    agg = sets.agg(
        F.sum(rows).alias("_n"),
        *[F.sum(f[i] * rows).alias(f"s_{i}") for i in range(len(vocab))],
        *[F.sum(f[i] * f[j] * rows).alias(f"p_{i}_{j}") for i, j in pairs])
    entries = [F.struct(F.lit(vocab[i]).alias("skill_a"), F.lit(vocab[j]).alias("skill_b"),
                        F.col(f"p_{i}_{j}").alias("both"), F.col(f"s_{i}").alias("na"), F.col(f"s_{j}").alias("nb"),
                        F.col("_n").alias("n")) for i, j in pairs]
    e = agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("both") > 0)
    share = F.col("both") / F.col("n")
    return e.select("skill_a", "skill_b", F.col("both").cast("long").alias("both_rows"), share.alias("share"),
                    (share / ((F.col("na") / F.col("n")) * (F.col("nb") / F.col("n")))).alias("lift"))
