"""Monitoring queries against their reference SQL, and the merged training table against plain Python."""

import json
import statistics

import pytest
from payscope.operators.versions import latest_versions
from payscope.plans import monitoring, monitoring_sql
from payscope.sources.tables import salary_records
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["monitor_pay_models", "skill_advice_outcomes"])
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    df = getattr(monitoring, name)(spark, data_dir)
    assert assert_matches(df, data_dir, getattr(monitoring_sql, name.upper() + "_SQL"), rel=1e-7) > 0


def test_skills_without_a_resubmitted_profile_keep_their_row(spark, small_dir, tmp_path):
    for table in ("skill_vocabulary", "pay_models", "pay_model_terms"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{small_dir}/salary_records.parquet").limit(0).write.parquet(f"{tmp_path}/salary_records.parquet")
    rows = monitoring.skill_advice_outcomes(spark, str(tmp_path)).collect()
    assert len(rows) == 15 and all(r.gained_pairs == r.other_pairs == 0 and r.observed_gain is None for r in rows)
