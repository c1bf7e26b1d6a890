"""Readers for the survey tables.

Large tables (``salary_records``, ``survey_csv_lines``, ``score_requests``) stay
lazy DataFrames. The four reference tables (category rules, skill vocabulary,
pay models and their terms) are small by nature; readers that bring them to the
driver check their size first and refuse tables beyond a hard bound.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows of a reference table brought to the driver.
MAX_REFERENCE_ROWS = 100_000

RAW_COLUMNS = [
    "profile_id", "Job_Title", "Experience_Years", "Education_Level", "Location",
    "Skills", "Salary_INR", "submitted_at", "received_at",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into NULL (Spark keeps them apart)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw salary submissions with NaN read as missing."""
    df = read_table(spark, data_dir, "salary_records")
    return df.withColumns({
        "Experience_Years": nan_to_null("Experience_Years"),
        "Salary_INR": nan_to_null("Salary_INR"),
    })


def collect_bounded(df: DataFrame, what: str, limit: int = MAX_REFERENCE_ROWS) -> list:
    """Collect a small table, failing clearly if it is not small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a reference table")
    return rows


@dataclass(frozen=True)
class CategoryRules:
    """Ordered keyword rules per field: (canonical, keywords) groups and a default."""

    groups: dict[str, list[tuple[str, tuple[str, ...]]]] = field(default_factory=dict)
    defaults: dict[str, str | None] = field(default_factory=dict)

    def canonical_values(self, fld: str) -> list[str]:
        values = {c for c, _ in self.groups.get(fld, [])}
        if self.defaults.get(fld) is not None:
            values.add(self.defaults[fld])
        return sorted(values)


def load_category_rules(spark: SparkSession, data_dir: str) -> CategoryRules:
    rows = collect_bounded(read_table(spark, data_dir, "category_rules").distinct(),
                           "category_rules")
    return category_rules_from_rows(rows)


def category_rules_from_rows(rows) -> CategoryRules:
    by_field: dict[str, dict[tuple[int, str], set[str]]] = {}
    defaults: dict[str, tuple[int, str]] = {}
    for r in rows:
        fld, order, kw, canon = r["field"], int(r["rule_order"]), r["keyword"], r["canonical"]
        if kw is None:
            if fld not in defaults or order < defaults[fld][0]:
                defaults[fld] = (order, canon)
        else:
            by_field.setdefault(fld, {}).setdefault((order, canon), set()).add(kw)
    groups = {
        fld: [(canon, tuple(sorted(kws))) for (order, canon), kws in sorted(g.items())]
        for fld, g in by_field.items()
    }
    for fld in defaults:
        groups.setdefault(fld, [])
    return CategoryRules(groups=groups, defaults={f: d[1] for f, d in defaults.items()})


def load_vocabulary(spark: SparkSession, data_dir: str) -> list[str]:
    """Vocabulary skills in ``skill_pos`` order."""
    rows = collect_bounded(read_table(spark, data_dir, "skill_vocabulary"), "skill_vocabulary")
    return [r["skill"] for r in sorted(rows, key=lambda r: r["skill_pos"])]


def vocabulary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_vocabulary").select("skill_pos", "skill")


@dataclass(frozen=True)
class PayModel:
    """A published linear pay model with its per-term weights."""

    model_id: int
    model_name: str
    intercept: float
    per_year: float
    per_year_sq: float
    mae: float
    r2: float
    trained_at: object
    is_deployed: bool
    weights: dict[str, dict[str, float]]


def load_pay_models(spark: SparkSession, data_dir: str) -> list[PayModel]:
    """All published pay models, sorted by model_id."""
    try:
        models = collect_bounded(read_table(spark, data_dir, "pay_models"), "pay_models")
        terms = collect_bounded(read_table(spark, data_dir, "pay_model_terms").distinct(),
                                "pay_model_terms")
    except Exception as exc:
        raise RuntimeError(f"cannot read the pay models or their terms under {data_dir}: {exc}") from exc
    weights: dict[int, dict[str, dict[str, float]]] = {}
    for t in terms:
        weights.setdefault(int(t["model_id"]), {}).setdefault(t["kind"], {})[t["term"]] = float(t["weight"])
    out = []
    for m in sorted(models, key=lambda r: r["model_id"]):
        out.append(PayModel(
            model_id=int(m["model_id"]), model_name=m["model_name"],
            intercept=float(m["intercept"]), per_year=float(m["per_year"]),
            per_year_sq=float(m["per_year_sq"]), mae=float(m["mae"]), r2=float(m["r2"]),
            trained_at=m["trained_at"], is_deployed=bool(m["is_deployed"]),
            weights=weights.get(int(m["model_id"]), {}),
        ))
    return out


def deployed_pay_model(spark: SparkSession, data_dir: str) -> PayModel:
    deployed = [m for m in load_pay_models(spark, data_dir) if m.is_deployed]
    if len(deployed) != 1:
        raise RuntimeError(f"expected exactly one deployed pay model, found {len(deployed)}")
    return deployed[0]
