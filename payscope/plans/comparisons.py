"""Comparing pay between like profiles: by attribute, by skill, by peers and by outlier.

Cleaned rows are first counted by cell (canonical attributes and experience), so that
comparisons across many groupings read one compact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope import presets
from payscope.functions.stats import exact_percentiles
from payscope.operators.describe import BOX_PROBS
from payscope.plans import serving
from payscope.plans.common import cleaned_records, current_profiles
from payscope.plans.skills import flagged_records

ATTRIBUTES = {"title": "Job_Title", "location": "Location", "education": "Education_Level"}
PROFILE = list(ATTRIBUTES.values())

# Peers have at most this many years more or less.
PEER_YEARS = 1.0

# A salary this many times above or below its group's median is suspicious.
OUTLIER_FACTOR = 5


def five_year_band(years: str) -> Column:
    return (F.floor(F.col(years) / 5) * 5).cast("int")


def like_for_like_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay per title, city and degree beside what like rows earn on average.

    Rows are alike if they agree in the other two attributes and the five-year band of
    experience. ``pay_index`` is the ratio of both means: 1.1 is 10 % above like rows.
    """
    clean = cleaned_records(spark, data_dir)
    cells = clean.groupBy(*PROFILE, five_year_band("Experience_Years").alias("band")).agg(
        F.count("*").alias("n"), F.sum("Salary_LPA").alias("pay"))
    entries = [F.struct(F.lit(name).alias("attribute"), F.col(c).alias("value"),
                        F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(o for o in PROFILE if o != c)]).alias("rest"))
               for name, c in ATTRIBUTES.items()]
    long = cells.select("band", "n", "pay", F.explode(F.array(*entries)).alias("e")).select("e.*", "band", "n", "pay")
    alike = Window.partitionBy("attribute", "rest", "band")
    expected = long.withColumn("like_pay", F.sum("pay").over(alike) / F.sum("n").over(alike))
    per_value = expected.groupBy("attribute", "value").agg(
        F.sum("n").alias("row_count"), (F.sum("pay") / F.sum("n")).alias("mean_lpa"),
        (F.sum(F.col("n") * F.col("like_pay")) / F.sum("n")).alias("expected_lpa"))
    index = F.when(F.col("expected_lpa") != 0, F.try_divide("mean_lpa", "expected_lpa"))
    return per_value.withColumn("pay_index", index)


def request_peer_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's score beside the quartiles of what comparable profiles earn.

    Peers share title, city and degree and have at most a year more or less of experience.
    Requests give experience in half-year steps, so every profile is a peer of at most
    five of them: it is sent to each, which turns the range join into an equal one.
    """
    scored, _, _ = serving.valid_scored(spark, data_dir)
    asked = scored.select("request_id", (F.col("salary_inr") / presets.RUPEES_PER_LAKH).alias("salary_lpa"),
                          *PROFILE, (F.col("Experience_Years") / presets.EXPERIENCE_STEP).cast("int").alias("step"))
    years, step = F.col("Experience_Years"), F.lit(presets.EXPERIENCE_STEP)
    low = F.greatest(F.ceil((years - PEER_YEARS) / step), F.lit(int(presets.EXPERIENCE_MIN / presets.EXPERIENCE_STEP)))
    high = F.least(F.floor((years + PEER_YEARS) / step), F.lit(int(presets.EXPERIENCE_MAX / presets.EXPERIENCE_STEP)))
    near = current_profiles(spark, data_dir).select(*PROFILE, "Salary_LPA", low.alias("low"), high.alias("high")).where("low <= high")
    steps = F.sequence(F.col("low").cast("int"), F.col("high").cast("int"))
    peers = near.select(*PROFILE, "Salary_LPA", F.explode(steps).alias("step"))
    key = [*PROFILE, "step"]
    wanted = peers.join(asked.select(key).distinct(), key, "left_semi")
    quartiles = exact_percentiles(wanted, key, "Salary_LPA", BOX_PROBS, rows="peer_count")
    return asked.join(quartiles, key, "left").select(
        "request_id", "salary_lpa", F.coalesce("peer_count", F.lit(0)).cast("long").alias("peer_count"),
        F.col("q1").alias("q1_lpa"), F.col("median").alias("median_lpa"), F.col("q3").alias("q3_lpa"))


def skill_premium_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary with and without each vocabulary skill within each canonical title."""
    flagged, vocab = flagged_records(spark, data_dir)
    skills = F.array(*[F.struct(F.lit(i + 1).alias("skill_pos"), F.lit(s).alias("skill"), F.col("skill_flags")[i].alias("held"))
                       for i, s in enumerate(vocab)])
    rows = flagged.select("Job_Title", "skill_flags", (F.col("Salary_INR") / presets.RUPEES_PER_LAKH).alias("lpa"))
    sets = rows.groupBy("Job_Title", "skill_flags").agg(F.count("*").alias("n"), F.sum("lpa").alias("pay"))
    long = sets.select("Job_Title", "n", "pay", F.explode(skills).alias("s")).select("Job_Title", "s.*", "n", "pay")
    total = lambda c, held: F.coalesce(F.sum(F.when(F.col("held") == held, F.col(c))), F.lit(0))
    with_, without = [F.try_divide(total("pay", h), total("n", h)) for h in (1, 0)]
    return long.groupBy("Job_Title", "skill_pos", "skill").agg(
        total("n", 1).cast("long").alias("rows_with"), total("n", 0).cast("long").alias("rows_without"),
        with_.alias("mean_lpa_with"), without.alias("mean_lpa_without"), (with_ - without).alias("premium_lpa"))


def outlier_screen_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero and tenfold salaries, judged by the median of the same title, city and experience band."""
    clean = cleaned_records(spark, data_dir).withColumn("band_start", five_year_band("Experience_Years"))
    key, pay, median = ["Job_Title", "Location", "band_start"], F.col("Salary_INR"), F.col("group_median_inr")
    medians = exact_percentiles(clean.where("Salary_INR > 0"), key, "Salary_INR", {"group_median_inr": 0.5}, rows="group_rows")
    reason = (F.when(pay <= 0, "nonpositive").when(pay >= OUTLIER_FACTOR * median, "too_high")
              .when(OUTLIER_FACTOR * pay <= median, "too_low"))
    judged = clean.join(medians, key, "left").withColumn("reason", reason).where("reason is not null")
    return judged.select("profile_id", "submitted_at", *key, "Salary_INR",
                         F.coalesce("group_rows", F.lit(0)).cast("long").alias("group_rows"), "group_median_inr", "reason")
