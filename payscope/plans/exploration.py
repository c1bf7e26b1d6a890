"""Exploratory analysis of cleaned salary records.

Each function takes a SparkSession and the folder holding the survey tables
and returns a result DataFrame. They cover the chart statistics of the salary
analysis (distribution, experience trend, box plots, city means, skill demand)
and a few breakdowns (city by title, experience bands, monthly trend).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.stats import exact_percentiles
from payscope.functions.text import split_tokens
from payscope.operators import describe
from payscope.plans.common import cleaned_records
from payscope.sources.storage import checkpoint_root
from payscope.sources.tables import load_vocabulary


def city_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary in lakhs per canonical city, lowest first."""
    clean = cleaned_records(spark, data_dir)
    return describe.group_mean_ranked(clean, "Location").select(
        "Location", F.col("row_count").cast("long").alias("row_count"), "mean_salary_lpa",
        F.col("rank").cast("int").alias("rank"))


def city_title_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median salary for every (city, title) pair, titles ranked by mean within city."""
    clean = cleaned_records(spark, data_dir)
    keys = ["Location", "Job_Title"]
    stats = exact_percentiles(clean, keys, "Salary_LPA", {"median_lpa": 0.5},
                              rows="row_count", mean="mean_lpa")
    w = Window.partitionBy("Location").orderBy(F.col("mean_lpa").desc(), F.col("Job_Title").asc())
    return stats.select(
        *keys, "row_count", "mean_lpa", "median_lpa",
        F.row_number().over(w).cast("int").alias("title_rank_in_city"))


def experience_band_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles and mean per five-year band of (imputed) experience."""
    clean = cleaned_records(spark, data_dir).withColumn(
        "band_start", (F.floor(F.col("Experience_Years") / 5) * 5).cast("int"))
    q = exact_percentiles(clean, ["band_start"], "Salary_LPA", describe.BOX_PROBS,
                          rows="row_count", mean="mean_lpa")
    return q.select("band_start", "row_count", "q1", "median", "q3", "mean_lpa")


def monthly_title_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median and mean salary per title, with the change from the previous month."""
    clean = cleaned_records(spark, data_dir).withColumn("month", describe.utc_month("submitted_at"))
    keys = ["month", "Job_Title"]
    cur = exact_percentiles(clean, keys, "Salary_LPA", {"median_lpa": 0.5},
                            rows="row_count", mean="mean_lpa")
    prev = cur.select(F.add_months("month", 1).alias("month"), "Job_Title", F.col("median_lpa").alias("_prev"))
    return cur.join(prev, keys, "left").select(
        *keys, "row_count", "median_lpa", "mean_lpa", (F.col("median_lpa") - F.col("_prev")).alias("change_from_previous"))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of salary in lakhs with their row counts."""
    return describe.histogram(cleaned_records(spark, data_dir))


def salary_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of salary in lakhs on 200 points, scaled to the histogram."""
    return describe.density_curve(cleaned_records(spark, data_dir))


def experience_salary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience and salary in lakhs for every cleaned row (scatter view)."""
    return cleaned_records(spark, data_dir).select("profile_id", "Experience_Years", "Salary_LPA")


def experience_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of salary in lakhs on years of experience."""
    return describe.linear_trend(cleaned_records(spark, data_dir))


def trend_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence band around the experience-salary line on 100 grid points."""
    return describe.trend_band(cleaned_records(spark, data_dir))


def bootstrap_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap band around the experience-salary line, for uneven spread and outliers."""
    return describe.bootstrap_trend_band(cleaned_records(spark, data_dir), ["profile_id", "submitted_at"])


def title_salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of salary in lakhs per canonical job title."""
    return describe.box_stats(cleaned_records(spark, data_dir), "Job_Title")


def education_salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of salary in lakhs per canonical education level."""
    return describe.box_stats(cleaned_records(spark, data_dir), "Education_Level")


def salary_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows outside the whiskers of their title or education group."""
    clean = cleaned_records(spark, data_dir)
    return describe.box_outliers(clean, "Job_Title", "job_title").unionByName(
        describe.box_outliers(clean, "Education_Level", "education"))


def skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's skills text split into stripped tokens."""
    return describe.skill_tokens(cleaned_records(spark, data_dir))


def skill_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per skill token, most frequent first, no limit."""
    return describe.token_frequency(cleaned_records(spark, data_dir)).select(
        "token", "mentions", F.col("rank").cast("int").alias("rank"))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of canonical titles, cities and degrees after cleaning."""
    clean = cleaned_records(spark, data_dir)
    return describe.ranked_value_counts(
        clean, {"job_title": "Job_Title", "location": "Location", "education": "Education_Level"}
    ).select("field", "value", "row_count", F.col("rank").cast("int").alias("rank"))


# Ratio to the group median beyond which a salary looks like a tenfold entry.
OUTLIER_RATIO = 5.0


def salary_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible salaries relative to comparable profiles, flagged before training.

    Comparable profiles share canonical title and five-year experience band.
    A row is flagged when its salary is not positive, or at least five times
    (or at most a fifth of) its group's exact median: the signature of an extra
    or missing zero. One row per flagged cleaned row, repeats included.
    """
    clean = cleaned_records(spark, data_dir).withColumn(
        "band_start", (F.floor(F.col("Experience_Years") / 5) * 5).cast("int"))
    keys = ["Job_Title", "band_start"]
    med = exact_percentiles(clean.where(F.col("Salary_INR") > 0), keys, "Salary_INR", {"group_median_inr": 0.5})
    joined = clean.join(med, keys, "left")
    ratio = F.col("Salary_INR") / F.col("group_median_inr")
    reason = (F.when(F.col("Salary_INR") <= 0, F.lit("nonpositive"))
              .when(ratio >= OUTLIER_RATIO, F.lit("tenfold_high"))
              .when(ratio <= 1.0 / OUTLIER_RATIO, F.lit("tenfold_low")))
    return joined.withColumn("ratio_to_median", F.when(F.col("Salary_INR") > 0, ratio)).withColumn(
        "reason", reason).where(F.col("reason").isNotNull()).select(
        "profile_id", "submitted_at", "Job_Title", "band_start", "Salary_INR", "group_median_inr",
        "ratio_to_median", "reason")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six exploratory result tables of the salary analysis from one cleaning run.

    The cleaned table is checkpointed once to the shared checkpoint folder and
    every analysis reads it: salary distribution (histogram and density),
    experience trend, salary by title, mean salary by city, salary by degree,
    and skill demand. The result is one long table of
    (section, item, statistic, value) rows.
    """
    checkpoint_root(spark)
    clean = cleaned_records(spark, data_dir).checkpoint(eager=True)

    def long(df: DataFrame, section: str, item, stats: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
                            for s in stats])
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         F.explode(entries).alias("e")).select("section", "item", "e.statistic", "e.value")

    box = ["n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outlier_count"]
    parts = [
        long(describe.histogram(clean), "salary_histogram", F.col("bin"), ["lower", "upper", "row_count"]),
        long(describe.density_curve(clean), "salary_density", F.col("point_index"),
             ["salary_lpa", "density", "scaled_count"]),
        long(describe.linear_trend(clean), "experience_trend", F.lit("all"), ["n", "slope", "intercept", "r2"]),
        long(describe.box_stats(clean, "Job_Title"), "title_box", F.col("Job_Title"), box),
        long(describe.group_mean_ranked(clean, "Location"), "city_mean", F.col("Location"),
             ["row_count", "mean_salary_lpa", "rank"]),
        long(describe.box_stats(clean, "Education_Level"), "education_box", F.col("Education_Level"), box),
        long(describe.token_frequency(clean), "skill_demand", F.col("token"), ["mentions", "rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empirical_experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed median and mean salary in lakhs per canonical title and whole year of experience.

    The data-side counterpart of the model's what-if grid: for each title and
    floor(Experience_Years), the row count, exact median and mean of cleaned
    salaries.
    """
    clean = cleaned_records(spark, data_dir).withColumn(
        "years", F.floor(F.col("Experience_Years")).cast("int"))
    keys = ["Job_Title", "years"]
    stats = exact_percentiles(clean, keys, "Salary_LPA", {"median_lpa": 0.5},
                              rows="row_count", mean="mean_lpa")
    return stats.select(*keys, "row_count", "median_lpa", "mean_lpa")


def unmatched_skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill tokens that match no vocabulary skill (ignoring case), most frequent first.

    For vocabulary maintenance: which skills people list that the model cannot
    see. Empty tokens are left out; rank is by mentions, then token.
    """
    vocab = [s.lower() for s in load_vocabulary(spark, data_dir)]
    tokens = cleaned_records(spark, data_dir).select(
        F.posexplode_outer(split_tokens(F.col("Skills"))).alias("p", "token")).where(F.col("p").isNotNull())
    counts = (tokens.where((F.col("token") != "") & ~F.lower(F.col("token")).isin(vocab))
              .groupBy("token").agg(F.count("*").alias("mentions")))
    return describe.dense_order_rank(counts, [-F.col("mentions"), F.col("token")]).select(
        "token", "mentions", F.col("rank").cast("int").alias("rank"))
