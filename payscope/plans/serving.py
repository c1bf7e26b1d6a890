"""Scoring requests with the deployed pay model: validation, scores, ranges,
experience curves, skill gains and recommendations, for whole request tables.

Requests are validated against the form's limits; exact repeats of a request
count once. Every per-request answer is a projection over the request row, so
the only shuffle is the de-duplication by request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope import presets
from payscope.operators import scoring
from payscope.operators.describe import utc_day
from payscope.sources.storage import scratch_path
from payscope.sources.tables import (
    deployed_pay_model,
    load_category_rules,
    load_vocabulary,
    read_table,
    vocabulary_frame,
)

LAKH = presets.RUPEES_PER_LAKH


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_category_rules(spark, data_dir)
    vocab = load_vocabulary(spark, data_dir)
    return scoring.validate_requests(read_table(spark, data_dir, "score_requests"), rules, vocab)


def flagged_requests(spark: SparkSession, data_dir: str, valid_only: bool = True) -> DataFrame:
    """Validated requests with one exact-membership flag column per vocabulary skill."""
    vocab = load_vocabulary(spark, data_dir)
    v = validated_requests(spark, data_dir)
    if valid_only:
        v = v.where("is_valid")
    return scoring.with_flag_columns(v, scoring.exact_flags(F.col("skill_list"), vocab))


def valid_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, scoring.LinearPayScorer, float]:
    model = deployed_pay_model(spark, data_dir)
    scorer = scoring.LinearPayScorer(model, tuple(load_vocabulary(spark, data_dir)))
    return scoring.score_profiles(flagged_requests(spark, data_dir), scorer), scorer, model.mae


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's violations of the form's limits and whether it is valid.

    Invalid requests are also written to a quarantine table with their violations.
    """
    checked = validated_requests(spark, data_dir)
    _quarantine(checked, f"{scratch_path(spark, 'validated-requests')}/quarantine")
    return checked.select("request_id", "violations", "is_valid")


def _quarantine(checked: DataFrame, path: str) -> None:
    invalid = checked.where(~F.col("is_valid")).select("request_id", "requested_at", "violations")
    invalid.write.parquet(path)


def request_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests as model input, with exact-membership skill flags in vocabulary order."""
    vocab = load_vocabulary(spark, data_dir)
    valid = validated_requests(spark, data_dir).where("is_valid")
    return valid.select("request_id", "Job_Title", "Location", "Education_Level", "Experience_Years",
                        F.array(*scoring.exact_flags(F.col("skill_list"), vocab)).alias("skill_flags"))


def floored_salary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed-model score of each valid request, raw and with the rupee floor."""
    scored, _, _ = valid_scored(spark, data_dir)
    return scored.select("request_id", "raw_score", "salary_inr")


def salary_prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored score plus and minus the deployed model's test MAE, in rupees and lakhs."""
    scored, _, mae = valid_scored(spark, data_dir)
    s = F.col("salary_inr")
    return scored.select(
        "request_id", s.alias("salary_inr"), (s - F.lit(mae)).alias("low_inr"), (s + F.lit(mae)).alias("high_inr"),
        (s / LAKH).alias("salary_lpa"), ((s - F.lit(mae)) / LAKH).alias("low_lpa"),
        ((s + F.lit(mae)) / LAKH).alias("high_lpa"))


def experience_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored salary in lakhs of each valid request at 0 to 20 years, all else unchanged."""
    _, scorer, _ = valid_scored(spark, data_dir)
    flags = scoring.flag_columns(len(scorer.vocabulary))
    years = F.explode(F.array(*[F.lit(float(y)) for y in presets.CURVE_YEARS])).alias("years")
    expanded = flagged_requests(spark, data_dir).select(
        "request_id", "Job_Title", "Location", "Education_Level", *flags, years)
    raw = scorer.raw(F.col("Job_Title"), F.col("Location"), F.col("Education_Level"), F.col("years"), flags)
    return expanded.select("request_id", "years", (scoring.floored(raw) / LAKH).alias("salary_lpa"))


def missing_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary skills each valid request does not hold, in vocabulary order."""
    vocab = load_vocabulary(spark, data_dir)
    valid = validated_requests(spark, data_dir).where("is_valid")
    return valid.select("request_id", scoring.missing_vocabulary(F.col("skill_list"), vocab).alias("missing"))


def _uplifts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, scorer, _ = valid_scored(spark, data_dir)
    return scoring.uplift_candidates(scored, scorer)


def skill_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored gain from adding each missing vocabulary skill alone; gains above 1,000 only."""
    scored, scorer, _ = valid_scored(spark, data_dir)
    return scoring.uplift_rows(scored, scorer).select("request_id", "skill", "skill_pos", "gain")


def top_skill_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three skills per valid request with the largest gains; ties by vocabulary order."""
    u = _uplifts(spark, data_dir).select("request_id", scoring.top_recommendations(F.col("uplift")).alias("r"))
    return u.select("request_id", F.posexplode_outer("r").alias("i", "t")).where(F.col("i").isNotNull()).select(
        "request_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("t.skill").alias("skill"),
        F.col("t.gain_inr").alias("gain"), (F.col("t.gain_inr") / LAKH).alias("gain_lpa"))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored salary, ±MAE range and top three recommendations for each valid request.

    Writes them, and the invalid requests with their violations, and returns the stored rows.
    """
    return spark.read.parquet(run_score_request_batch(spark, data_dir)["scored"])


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request scored with the deployed pay model."""
    scored, scorer, mae = valid_scored(spark, data_dir)
    return score_batch_rows(scoring.uplift_candidates(scored, scorer), mae)


def score_batch_rows(with_uplift: DataFrame, mae: float) -> DataFrame:
    s = F.col("salary_inr")
    return with_uplift.select(
        "request_id", s.alias("salary_inr"), (s / LAKH).alias("salary_lpa"),
        (s - F.lit(mae)).alias("range_low_inr"), (s + F.lit(mae)).alias("range_high_inr"),
        scoring.top_recommendations(F.col("uplift")).alias("recommendations"))


def run_score_request_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Score the request table and write scored rows and quarantined requests.

    Invalid requests go to ``quarantine`` with their violations; scored rows go
    to ``scored``. Returns the two paths.
    """
    out_dir = out_dir or scratch_path(spark, "score-request-batch")
    _quarantine(validated_requests(spark, data_dir), f"{out_dir}/quarantine")
    scored_requests(spark, data_dir).write.parquet(f"{out_dir}/scored")
    return {"scored": f"{out_dir}/scored", "quarantine": f"{out_dir}/quarantine"}


def formatted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each valid request's salary, range and lakh values."""
    r = salary_prediction_range(spark, data_dir)

    def lakhs(c: str):
        return F.regexp_replace(F.format_number(F.col(c), 2), ",", "")

    return r.select(
        "request_id",
        F.format_number(F.col("salary_inr").cast("long"), 0).alias("salary_text"),
        F.format_number(F.bround("low_inr", 0), 0).alias("low_text"),
        F.format_number(F.bround("high_inr", 0), 0).alias("high_text"),
        lakhs("salary_lpa").alias("lpa_text"), lakhs("low_lpa").alias("low_lpa_text"),
        lakhs("high_lpa").alias("high_lpa_text"))


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, MAE in rupees and lakhs, and R² of the deployed pay model."""
    models = read_table(spark, data_dir, "pay_models").where("is_deployed")
    return models.select(
        "model_id", "model_name", F.col("mae").alias("mae_inr"), (F.col("mae") / LAKH).alias("mae_lpa"),
        "r2", "trained_at", F.format_number("mae", 2).alias("mae_text"))


def title_experience_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored deployed-model salary for every canonical title at 0 to 20 years, other inputs at defaults."""
    model = deployed_pay_model(spark, data_dir)
    scorer = scoring.LinearPayScorer(model, tuple(load_vocabulary(spark, data_dir)))
    d = presets.DEFAULT_PROFILE
    titles = read_table(spark, data_dir, "category_rules").where(F.col("field") == "title") \
        .select(F.col("canonical").alias("Job_Title")).distinct()
    grid = titles.select("Job_Title", F.explode(F.array(*[F.lit(float(y)) for y in presets.CURVE_YEARS])).alias("years"))
    held = [F.lit(1 if s in d["skill_list"] else 0) for s in scorer.vocabulary]
    raw = scorer.raw(F.col("Job_Title"), F.lit(d["Location"]), F.lit(d["Education_Level"]), F.col("years"), held)
    return grid.select("Job_Title", "years", scoring.floored(raw).alias("salary_inr")).withColumn(
        "salary_lpa", F.col("salary_inr") / LAKH)


def recommendation_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each skill is recommended at each rank across valid requests."""
    recs = top_skill_recommendations(spark, data_dir)
    agg = recs.groupBy("skill").agg(
        F.count_if(F.col("rank") == 1).alias("times_rank1"), F.count_if(F.col("rank") == 2).alias("times_rank2"),
        F.count_if(F.col("rank") == 3).alias("times_rank3"), F.count("*").alias("total"),
        F.avg("gain").alias("mean_gain"))
    with_pos = agg.join(F.broadcast(vocabulary_frame(spark, data_dir)), "skill", "left")
    w = Window.orderBy(F.col("total").desc(), F.col("skill_pos").asc())
    return with_pos.select("skill", "times_rank1", "times_rank2", "times_rank3", "total", "mean_gain",
                           F.row_number().over(w).cast("int").alias("position"))


def request_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day, how many were valid, and their mean floored score."""
    model = deployed_pay_model(spark, data_dir)
    scorer = scoring.LinearPayScorer(model, tuple(load_vocabulary(spark, data_dir)))
    v = scoring.score_profiles(flagged_requests(spark, data_dir, valid_only=False), scorer)
    return v.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("requests"), F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.avg(F.when(F.col("is_valid"), F.col("salary_inr"))).alias("mean_salary_inr"))
