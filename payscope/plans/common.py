"""Inputs shared by the query plans: raw and cleaned salary records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.cleaning import CleaningModel, fit_cleaning
from payscope.operators.versions import latest_versions
from payscope.sources.tables import load_category_rules, read_table, salary_records


def cleaning_model(spark: SparkSession, data_dir: str) -> CleaningModel:
    """Cleaning learned over all labelled salary records."""
    return fit_cleaning(read_table(spark, data_dir, "salary_records"), load_category_rules(spark, data_dir))


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned salary table: one row per labelled record, repeats kept.

    Cleaning reads NaN as missing itself, so the raw table is passed as stored
    and the label filter reaches the Parquet scan.
    """
    return cleaning_model(spark, data_dir).transform(read_table(spark, data_dir, "salary_records"))


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every profile, cleaned with what these versions teach."""
    latest = latest_versions(salary_records(spark, data_dir))
    return fit_cleaning(latest, load_category_rules(spark, data_dir)).transform(latest)
