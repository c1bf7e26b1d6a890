"""Tune, export, reload and score with the exported model (small search spaces)."""

import json
import os
import tempfile

import pytest
from payscope.plans import  training
from payscope.sources.tables import read_table

SMALL_SPACES = {
    "fast": ({"rounds": [3, 5], "depth": [2, 3], "rate": [0.1]}, 2),
    "slow": ({"rounds": [4], "depth": [2, 3], "rate": [0.05, 0.1]}, 2),
}


def test_changed_table_is_split_anew(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-changing-")
    for name in ("category_rules", "skill_vocabulary"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    raw = read_table(spark, small_dir, "salary_records").where("Salary_INR > 0").limit(60).checkpoint()
    raw.limit(20).write.parquet(f"{folder}/salary_records.parquet")
    assert training.split_rows(spark, folder).count() == 20
    raw.limit(40).write.mode("append").parquet(f"{folder}/salary_records.parquet")
    assert training.split_rows(spark, folder).count() == 60
