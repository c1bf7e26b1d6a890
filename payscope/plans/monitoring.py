"""Judging pay models and skill advice by what happened after they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.stats import exact_percentiles
from payscope.operators import scoring
from payscope.operators.describe import utc_month
from payscope.operators.versions import KEY, consecutive_versions
from payscope.plans.pay_models import score_with_each
from payscope.plans.skills import flagged_records
from payscope.sources.storage import checkpoint_root
from payscope.sources.tables import deployed_pay_model, load_pay_models, load_vocabulary, read_table, salary_records


def monitor_pay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly errors of each pay model on salaries submitted after its training.

    ``within_mae`` is the share of salaries inside the range that users are shown, which is
    the prediction plus and minus the published error. Copies of a submission count once.
    """
    checkpoint_root(spark)
    published = load_pay_models(spark, data_dir)
    flagged, vocab = flagged_records(spark, data_dir)
    about = F.broadcast(read_table(spark, data_dir, "pay_models").select(
        "model_id", "trained_at", F.col("mae").alias("published_mae")))
    submissions = flagged.dropDuplicates(KEY).drop("Skills").checkpoint()
    later = score_with_each(submissions, published, vocab, ["submitted_at"]).join(about, "model_id").where(
        "submitted_at > trained_at").select(
        "model_id", utc_month("submitted_at").alias("month"), "residual", F.abs("residual").alias("error"), "published_mae")
    key = ["model_id", "month"]
    within = F.avg((F.col("error") <= F.col("published_mae")).cast("int"))
    means = later.groupBy(*key).agg(
        F.count("*").alias("row_count"), F.avg("error").alias("mae"), F.avg("residual").alias("mean_residual"),
        F.max("published_mae").alias("published_mae"), within.alias("within_mae"))
    return means.join(exact_percentiles(later, key, "error", {"median_error": 0.5}), key).select(
        *key, "row_count", "mae", "median_error", "mean_residual", "published_mae", "within_mae")


def skill_advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary skill, the raises of profiles that gained it and of those still without it.

    A raise is the change of salary between a profile's consecutive versions. The difference
    of both medians stands beside the gain that the deployed pay model promises.
    """
    vocab = load_vocabulary(spark, data_dir)
    pairs = consecutive_versions(salary_records(spark, data_dir), ["Salary_INR", "Skills"]).where(
        "Salary_INR is not null and prev_Salary_INR is not null and Skills is not null and prev_Skills is not null")
    now, before = [scoring.substring_flags(F.col(c), vocab) for c in ("Skills", "prev_Skills")]
    lacking = F.array_compact(F.array(*[
        F.when(b == 0, F.struct(F.lit(i).alias("skill_pos"), n.alias("gained"))) for i, (b, n) in enumerate(zip(before, now), 1)]))
    raises = pairs.select((F.col("Salary_INR") - F.col("prev_Salary_INR")).alias("raise"), F.explode(lacking).alias("s"))
    medians = exact_percentiles(raises.select("raise", "s.*"), ["skill_pos", "gained"], "raise", {"median": 0.5}, rows="pairs")

    def of(gained: int, c: str):
        return F.max(F.when(F.col("gained") == gained, F.col(c)))

    per_skill = medians.groupBy("skill_pos").agg(
        of(1, "pairs").alias("gained_pairs"), of(0, "pairs").alias("other_pairs"),
        of(1, "median").alias("median_raise_gained"), of(0, "median").alias("median_raise_other"))
    promised = deployed_pay_model(spark, data_dir).weights.get("skill", {})
    skills = spark.createDataFrame([(i, s, promised.get(s, 0.0)) for i, s in enumerate(vocab, 1)],
                                   "skill_pos int, skill string, promised_gain double")
    return skills.join(per_skill, "skill_pos", "left").fillna(0, ["gained_pairs", "other_pairs"]).select(
        "skill_pos", "skill", "gained_pairs", "other_pairs", "median_raise_gained", "median_raise_other",
        (F.col("median_raise_gained") - F.col("median_raise_other")).alias("observed_gain"), "promised_gain")
