"""Refitting the published pay model on current profiles."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import presets
from payscope.functions.stats import with_global_position
from payscope.operators import models, scoring
from payscope.operators.least_squares import fit_pay_model
from payscope.plans.common import current_profiles
from payscope.sources.storage import checkpoint_root, scratch_path
from payscope.sources.tables import PayModel, deployed_pay_model, load_category_rules, load_vocabulary, read_table

AGE = ["submitted_at", "profile_id"]


def newest_from(profiles: DataFrame, share: float = presets.TEST_FRACTION) -> tuple[int, DataFrame]:
    """How many profiles are not among the newest ``share``, and the age of the oldest that is (one row, or none)."""
    n = profiles.count()
    older = n - math.ceil(share * n)
    placed = with_global_position(profiles.select(*AGE), AGE)
    return older, placed.where(F.col("_pos") == older).select(*AGE)


def run_refit_pay_model(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Fit on the older profiles, compare with the deployed model on the newest, and write the results.

    ``pay_models`` and ``pay_model_terms`` hold the published models and the new one, which is
    marked as deployed only if its R² is higher; ``comparison`` says how both did.
    """
    checkpoint_root(spark)
    vocab, rules = load_vocabulary(spark, data_dir), load_category_rules(spark, data_dir)
    deployed = deployed_pay_model(spark, data_dir)
    profiles = current_profiles(spark, data_dir).withColumn(
        "skill_flags", F.array(*scoring.substring_flags(F.col("Skills"), vocab))).checkpoint()
    n_train, first = newest_from(profiles)
    edge = first.first()
    is_test = F.lit(False) if edge is None else F.struct(*AGE) >= F.struct(*[F.lit(edge[c]) for c in AGE])
    train, test = profiles.where(~is_test), profiles.where(is_test)

    published = read_table(spark, data_dir, "pay_models")
    about = published.agg(F.max("model_id")).first()[0] + 1
    refit = fit_pay_model(train, rules, vocab, model_id=about, model_name="refit", mae=0.0, r2=0.0,
                          trained_at=train.agg(F.max("submitted_at")).first()[0] or deployed.trained_at, is_deployed=False)
    held = [F.col("skill_flags")[i] for i in range(len(vocab))]

    def prediction(model: PayModel):
        scorer = scoring.LinearPayScorer(model, tuple(vocab))
        return scorer.raw(F.col("Job_Title"), F.col("Location"), F.col("Education_Level"), F.col("Experience_Years"), held)

    both = F.array(*[F.struct(F.lit(name).alias("model"), prediction(m).alias("prediction"))
                     for name, m in (("deployed", deployed), ("refit", refit))])
    scored = test.select("Salary_INR", F.explode(both).alias("p")).select("Salary_INR", "p.*")
    found = {r["model"]: r for r in models.metrics(scored, ["model"]).collect()}
    promoted = bool(found) and found["refit"]["r2"] > found["deployed"]["r2"]
    if found:
        refit = replace(refit, mae=found["refit"]["mae"], r2=found["refit"]["r2"], is_deployed=promoted)

    _write_models(spark, data_dir, out_dir, published, refit)
    rows = [(name, n_train, r["n"], r["mae"], r["rmse"], r["r2"], (name == "refit") == promoted) for name, r in found.items()]
    spark.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, promoted boolean",
    ).write.parquet(f"{out_dir}/comparison")
    return {name: f"{out_dir}/{name}" for name in ("comparison", "pay_models", "pay_model_terms")}


def _write_models(spark: SparkSession, data_dir: str, out_dir: str, published: DataFrame, refit: PayModel) -> None:
    """The published models and their terms with the new model added."""
    row = spark.createDataFrame([tuple(getattr(refit, c) for c in published.columns)], published.schema)
    others = published.withColumn("is_deployed", F.col("is_deployed") & F.lit(not refit.is_deployed))
    others.unionByName(row).write.parquet(f"{out_dir}/pay_models")
    terms = read_table(spark, data_dir, "pay_model_terms")
    new = [(refit.model_id, kind, term, weight) for kind, weights in refit.weights.items() for term, weight in weights.items()]
    added = spark.createDataFrame(new, "model_id bigint, kind string, term string, weight double")
    terms.unionByName(added).write.parquet(f"{out_dir}/pay_model_terms")


def refit_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the deployed and the refitted pay model, and which of them is promoted."""
    return spark.read.parquet(run_refit_pay_model(spark, data_dir, scratch_path(spark, "refit-pay-model"))["comparison"])
