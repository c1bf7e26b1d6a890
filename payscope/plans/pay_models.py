"""Evaluating the published pay models on cleaned salaries, and advice for
the current version of every profile.

Each pay model becomes one expression; scoring all models is a projection that
emits one (model, prediction) pair per model and row, and the metrics are a
single grouped aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import models, scoring
from payscope.operators.cleaning import fit_cleaning
from payscope.operators.versions import latest_versions
from payscope.plans.skills import flagged_records
from payscope.sources.tables import (
    PayModel,
    deployed_pay_model,
    load_category_rules,
    load_pay_models,
    load_vocabulary,
    read_table,
    salary_records,
)


def score_with_each(flagged: DataFrame, published: list[PayModel], vocab: list[str], extra: list[str]) -> DataFrame:
    """One row per cleaned row and pay model: unfloored prediction, residual and the ``extra`` columns."""
    held = [F.col("skill_flags")[i] for i in range(len(vocab))]
    preds = []
    for m in published:
        s = scoring.LinearPayScorer(m, tuple(vocab))
        raw = s.raw(F.col("Job_Title"), F.col("Location"), F.col("Education_Level"), F.col("Experience_Years"), held)
        preds.append(F.struct(F.lit(m.model_id).alias("model_id"), raw.alias("prediction")))
    return flagged.select("profile_id", "Salary_INR", *extra, F.explode(F.array(*preds)).alias("p")).select(
        "p.model_id", "profile_id", "Salary_INR", "p.prediction",
        (F.col("Salary_INR") - F.col("p.prediction")).alias("residual"), *extra)


def _scored_rows(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    flagged, vocab = flagged_records(spark, data_dir)
    return score_with_each(flagged, load_pay_models(spark, data_dir), vocab, extra)


def score_clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row scored by each published pay model, unfloored, with the residual."""
    return _scored_rows(spark, data_dir, [])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of each published pay model against cleaned salaries."""
    return models.metrics(_scored_rows(spark, data_dir, []), ["model_id"])


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published pay model with the highest R² on cleaned salaries; ties to the smaller id."""
    metrics = regression_metrics(spark, data_dir)
    names = read_table(spark, data_dir, "pay_models").select("model_id", "model_name")
    best = metrics.orderBy(F.col("r2").desc(), F.col("model_id").asc()).limit(1)
    return best.join(names, "model_id").select("model_id", "model_name", "mae", "r2")


def pay_model_residuals_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual and MAE of each pay model per canonical city."""
    scored = _scored_rows(spark, data_dir, ["Location"])
    return scored.groupBy("model_id", "Location").agg(
        F.count("*").alias("row_count"), F.avg("residual").alias("mean_residual"),
        F.avg(F.abs("residual")).alias("mae"))


def profile_skill_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three skill recommendations for the latest version of every cleaned profile."""
    vocab = load_vocabulary(spark, data_dir)
    latest = latest_versions(salary_records(spark, data_dir))
    clean = fit_cleaning(latest, load_category_rules(spark, data_dir)).transform(latest)
    scorer = scoring.LinearPayScorer(deployed_pay_model(spark, data_dir), tuple(vocab))
    profiles = scoring.score_profiles(scoring.with_flag_columns(
        clean.select("profile_id", "Job_Title", "Location", "Education_Level", "Experience_Years", "Skills"),
        scoring.substring_flags(F.col("Skills"), vocab)), scorer)
    recs = scoring.uplift_candidates(profiles, scorer).select(
        "profile_id", scoring.top_recommendations(F.col("uplift")).alias("r"))
    return recs.select("profile_id", F.posexplode_outer("r").alias("i", "t")).where(F.col("i").isNotNull()).select(
        "profile_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("t.skill").alias("skill"),
        F.col("t.gain_inr").alias("gain"))
