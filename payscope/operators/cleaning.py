"""Cleaning of raw salary submissions.

``fit_cleaning`` learns the fill values over labelled rows (exact median
experience, most frequent raw degree and city spellings) in one aggregation
job; the resulting ``CleaningModel`` applies the whole cleaning as a single
projection: drop unlabelled rows, fill, canonicalise, add salary in lakhs.
Fill values are learned before canonicalising, so raw spellings compete for the
mode, and the model can be saved and reapplied to new raw tables.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope import presets
from payscope.functions.rules import canonicalize_columns
from payscope.functions.stats import median_of_steps, median_step
from payscope.sources.tables import CategoryRules, nan_to_null

CLEAN_COLUMNS = [
    "profile_id", "Job_Title", "Experience_Years", "Education_Level", "Location",
    "Skills", "Salary_INR", "Salary_LPA", "submitted_at",
]


def drop_unlabelled(df: DataFrame, label: str = "Salary_INR") -> DataFrame:
    """Keep rows whose label is present (neither NULL nor NaN).

    Written as two predicates so that ``IsNotNull`` reaches the Parquet scan.
    """
    return df.where(F.col(label).isNotNull() & ~F.isnan(F.col(label)))


@dataclass(frozen=True)
class FillValues:
    median_experience: float | None
    mode_education: str | None
    mode_location: str | None
    default_skills: str = presets.DEFAULT_SKILLS_TEXT

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FillValues":
        return FillValues(**json.loads(text))


def learn_fill_values(labelled: DataFrame) -> FillValues:
    """Fill values over already-labelled rows, repeats counted each time.

    One aggregation counts experience in small steps and every distinct raw degree and
    city spelling (combined map side). The exact median and the modes come from those
    counts; equally frequent spellings go to the smallest.
    """
    experience = nan_to_null("Experience_Years").cast("double")
    nothing = {"s": F.lit(None).cast("string"), "step": F.lit(None).cast("double"), "d": F.lit(None).cast("double")}

    def entry(name: str, **given) -> Column:
        return F.struct(F.lit(name).alias("f"), *[c.alias(k) for k, c in (nothing | given).items()])

    counts = labelled.select(F.explode(F.array(
        entry("experience", step=median_step(experience), d=experience),
        entry("education", s=F.col("Education_Level").cast("string")),
        entry("location", s=F.col("Location").cast("string")),
    )).alias("e")).select("e.*").where("s is not null or d is not null").groupBy("f", "s", "step").agg(
        F.count("*").alias("count"), F.min("d").alias("low"), F.max("d").alias("high"))
    step = F.when(F.col("step").isNotNull(), F.struct("low", "high", "count"))
    fills = {r["f"]: r for r in counts.groupBy("f").agg(
        F.collect_list(step).alias("steps"),
        F.min(F.struct((-F.col("count")).alias("fewer"), "s"))["s"].alias("mode")).collect()}
    steps = [tuple(r) for r in fills["experience"]["steps"]] if "experience" in fills else []
    return FillValues(
        median_experience=median_of_steps(labelled.select(experience.alias("d")), "d", steps),
        mode_education=fills["education"]["mode"] if "education" in fills else None,
        mode_location=fills["location"]["mode"] if "location" in fills else None,
    )


@dataclass(frozen=True)
class CleaningModel:
    fills: FillValues
    rules: CategoryRules

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "CleaningModel":
        saved = json.loads(text)
        groups = {field: [(canonical, tuple(words)) for canonical, words in rules]
                  for field, rules in saved["rules"]["groups"].items()}
        return CleaningModel(FillValues(**saved["fills"]), CategoryRules(groups, saved["rules"]["defaults"]))

    def fill(self, df: DataFrame) -> DataFrame:
        f = self.fills
        return df.withColumns({
            "Experience_Years": F.coalesce(nan_to_null("Experience_Years"), F.lit(f.median_experience).cast("double")),
            "Education_Level": F.coalesce(F.col("Education_Level"), F.lit(f.mode_education).cast("string")),
            "Location": F.coalesce(F.col("Location"), F.lit(f.mode_location).cast("string")),
            "Skills": F.coalesce(F.col("Skills"), F.lit(f.default_skills)),
        })

    def fill_and_canonicalize(self, df: DataFrame) -> DataFrame:
        """Clean every row, labelled or not; all columns stay."""
        return canonicalize_columns(self.fill(df), self.rules)

    def transform(self, raw: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
        """Clean raw records: one output row with ``columns`` per labelled input row."""
        labelled = drop_unlabelled(raw).withColumn("Salary_INR", nan_to_null("Salary_INR"))
        out = self.fill_and_canonicalize(labelled)
        out = out.withColumn("Salary_LPA", F.col("Salary_INR") / presets.RUPEES_PER_LAKH)
        return out.select(*columns)


def fit_cleaning(raw: DataFrame, rules: CategoryRules) -> CleaningModel:
    labelled = drop_unlabelled(raw)
    return CleaningModel(fills=learn_fill_values(labelled), rules=rules)


def clean(raw: DataFrame, rules: CategoryRules) -> DataFrame:
    return fit_cleaning(raw, rules).transform(raw)
