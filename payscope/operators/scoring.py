"""Scoring profiles with published linear pay models, and what-if analysis.

A pay model is intercept + per_year * y + per_year_sq * y^2 plus the weight of
the profile's title, location and education and of each distinct vocabulary
skill it holds (absent terms weigh 0). The model's few terms become literal
maps inside native expressions, so scoring a table is one projection with no
join, and a what-if variant (another experience value, one more skill) is just
another expression over the same row. Gains from adding one skill are
``floor(raw + w_skill) - floor(raw)`` because the score is additive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope import presets
from payscope.sources.tables import CategoryRules, PayModel


def _weight_map(weights: dict[str, float]) -> Column | None:
    if not weights:
        return None
    items = []
    for k, v in sorted(weights.items()):
        items += [F.lit(k), F.lit(float(v))]
    return F.create_map(*items)


def _lookup(m: Column | None, key: Column) -> Column:
    if m is None:
        return F.lit(0.0)
    return F.coalesce(F.try_element_at(m, key), F.lit(0.0))


def floored(raw: Column, floor: float = presets.SALARY_FLOOR_INR) -> Column:
    """max(floor, raw), keeping a missing score missing."""
    return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(raw, F.lit(floor)))


@dataclass(frozen=True)
class LinearPayScorer:
    """Expressions that score rows with one published pay model.

    Skills enter as one 0/1 column per vocabulary skill (see ``exact_flags`` and
    ``substring_flags``), so the skill part of the score is a plain weighted
    sum and every what-if variant stays linear-size arithmetic.
    """

    model: PayModel
    vocabulary: tuple[str, ...]

    def skill_weights(self) -> list[float]:
        w = self.model.weights.get("skill", {})
        return [float(w.get(s, 0.0)) for s in self.vocabulary]

    def raw(self, title: Column, location: Column, education: Column, years: Column, flags: list[Column]) -> Column:
        m = self.model
        w = m.weights
        skill_sum = F.lit(0.0)
        for f, wt in zip(flags, self.skill_weights()):
            if wt != 0.0:
                skill_sum = skill_sum + f * F.lit(wt)
        return (F.lit(m.intercept) + F.lit(m.per_year) * years + F.lit(m.per_year_sq) * years * years
                + _lookup(_weight_map(w.get("title", {})), title)
                + _lookup(_weight_map(w.get("location", {})), location)
                + _lookup(_weight_map(w.get("education", {})), education)
                + skill_sum)


FLAG_PREFIX = "_held_"


def with_flag_columns(df: DataFrame, flags: list[Column]) -> DataFrame:
    """Materialise 0/1 skill flags as columns ``_held_0``, ``_held_1``, ..."""
    return df.withColumns({f"{FLAG_PREFIX}{i}": f for i, f in enumerate(flags)})


def flag_columns(n: int) -> list[Column]:
    return [F.col(f"{FLAG_PREFIX}{i}") for i in range(n)]


def drop_flag_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(FLAG_PREFIX)])


def score_profiles(df: DataFrame, scorer: LinearPayScorer) -> DataFrame:
    """Add ``raw_score`` and floored ``salary_inr`` to a table with ``_held_i`` flag columns."""
    raw = scorer.raw(F.col("Job_Title"), F.col("Location"), F.col("Education_Level"), F.col("Experience_Years"),
                     flag_columns(len(scorer.vocabulary)))
    return df.withColumn("raw_score", raw).withColumn("salary_inr", floored(F.col("raw_score")))


def missing_vocabulary(skills: Column, vocabulary: list[str]) -> Column:
    """Vocabulary skills not exactly in the list, in vocabulary order."""
    vocab = F.array(*[F.lit(s) for s in vocabulary])
    return F.filter(vocab, lambda v: ~F.coalesce(F.array_contains(skills, v), F.lit(False)))


def uplift_candidates(df: DataFrame, scorer: LinearPayScorer) -> DataFrame:
    """Add ``uplift``: per missing vocabulary skill, its floored gain, as an array of structs.

    Needs ``raw_score`` and the ``_held_i`` flags. The array is ordered by
    vocabulary position; every missing skill appears, including those whose
    gain is too small to recommend.
    """
    raw = F.col("raw_score")
    base = floored(raw)
    entries = []
    for i, (skill, wt) in enumerate(zip(scorer.vocabulary, scorer.skill_weights())):
        gain = floored(raw + F.lit(wt)) - base
        entries.append(F.when(F.col(f"{FLAG_PREFIX}{i}") == 0, F.struct(
            F.lit(skill).alias("skill"), F.lit(i + 1).alias("skill_pos"), gain.alias("gain"))))
    return df.withColumn("uplift", F.array_compact(F.array(*entries)))


def uplift_rows(df: DataFrame, scorer: LinearPayScorer, min_gain: float = presets.MIN_RECOMMENDED_GAIN_INR) -> DataFrame:
    """One row per (row, missing vocabulary skill) with gain > ``min_gain``.

    Needs ``raw_score`` and the ``_held_i`` flags. Each row is paired with the
    vocabulary as a small literal array (position, skill, weight), so every
    output row evaluates one short gain expression.
    """
    vocab = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("skill"), F.lit(w).alias("w"))
                      for i, (s, w) in enumerate(zip(scorer.vocabulary, scorer.skill_weights()))])
    held = F.array(*flag_columns(len(scorer.vocabulary)))
    rows = df.withColumn("_held", held).select("*", F.explode(vocab).alias("_v"))
    raw = F.col("raw_score")
    gain = floored(raw + F.col("_v.w")) - floored(raw)
    out = (rows.where(F.col("_held")[F.col("_v.i")] == 0)
           .withColumn("gain", gain)
           .where(F.col("gain") > F.lit(min_gain)))
    return out.withColumn("skill", F.col("_v.skill")).withColumn(
        "skill_pos", (F.col("_v.i") + 1).cast("int")).drop("_v", "_held")


def top_recommendations(uplift: Column, k: int = presets.TOP_RECOMMENDATIONS,
                        min_gain: float = presets.MIN_RECOMMENDED_GAIN_INR) -> Column:
    """Up to ``k`` (skill, gain_inr) pairs with gain > ``min_gain``: largest first, ties by position."""
    kept = F.filter(uplift, lambda u: u["gain"] > F.lit(min_gain))
    keyed = F.transform(kept, lambda u: F.struct((-u["gain"]).alias("k1"), u["skill_pos"].alias("k2"),
                                                  u["skill"].alias("skill"), u["gain"].alias("gain_inr")))
    ranked = F.slice(F.sort_array(keyed), 1, k)
    return F.transform(ranked, lambda r: F.struct(r["skill"].alias("skill"), r["gain_inr"].alias("gain_inr")))


def validation_codes(rules: CategoryRules, vocabulary: list[str]) -> Column:
    """Violation codes of a request row, in a fixed order, each at most once."""
    titles = rules.canonical_values("title")
    locations = rules.canonical_values("location")
    degrees = rules.canonical_values("education")
    y = F.col("Experience_Years")
    missing_y = y.isNull() | F.isnan(y)
    skills = F.col("skill_list")

    def unknown(c: str, allowed: list[str]) -> Column:
        return F.col(c).isNull() | ~F.col(c).isin(allowed)

    codes = [
        F.when(unknown("Job_Title", titles), F.lit("unknown_title")),
        F.when(unknown("Location", locations), F.lit("unknown_location")),
        F.when(unknown("Education_Level", degrees), F.lit("unknown_education")),
        F.when(missing_y, F.lit("missing_experience")),
        F.when(~missing_y & ((y < presets.EXPERIENCE_MIN) | (y > presets.EXPERIENCE_MAX)),
               F.lit("experience_out_of_range")),
        F.when(~missing_y & ((y % presets.EXPERIENCE_STEP) != 0), F.lit("experience_not_half_step")),
        F.when(F.exists(skills, lambda s: s.isNull()), F.lit("null_skill")),
        F.when(F.exists(skills, lambda s: s.isNotNull() & ~s.isin(vocabulary)), F.lit("unknown_skill")),
    ]
    return F.array_compact(F.array(*codes))


def validate_requests(requests: DataFrame, rules: CategoryRules, vocabulary: list[str]) -> DataFrame:
    """One row per request_id (exact repeats collapse) with ``violations`` and ``is_valid``."""
    distinct = requests.dropDuplicates(["request_id"])
    return (distinct.withColumn("violations", validation_codes(rules, vocabulary))
            .withColumn("is_valid", F.size("violations") == 0))


def substring_flags(text: Column, vocabulary: list[str]) -> list[Column]:
    """One 0/1 flag per skill: the lower-cased skill is a substring of the lower-cased text."""
    low = F.lower(text)
    return [F.coalesce(low.contains(F.lit(s.lower())), F.lit(False)).cast("int") for s in vocabulary]


def exact_flags(skills: Column, vocabulary: list[str]) -> list[Column]:
    """One 0/1 flag per skill: the skill is exactly an element of the list (NULL list gives zeros)."""
    return [F.coalesce(F.array_contains(skills, F.lit(s)), F.lit(False)).cast("int") for s in vocabulary]

