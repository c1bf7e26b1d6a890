"""Final results of the streaming jobs against their reference SQL."""

import pytest

from payscope.streaming import jobs, jobs_sql
from tests.oracle import assert_matches

CASES = [
    ("stream_ingest_salary_records", "STREAM_INGEST_SALARY_RECORDS_SQL"),
    ("stream_daily_submission_counts", "STREAM_DAILY_SUBMISSION_COUNTS_SQL"),
    ("stream_city_running_salary", "STREAM_CITY_RUNNING_SALARY_SQL"),
    ("stream_score_requests", "STREAM_SCORE_REQUESTS_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_stream_result_matches_reference_sql(spark, odd_dir, name, sql):
    assert assert_matches(getattr(jobs, name)(spark, odd_dir), odd_dir, getattr(jobs_sql, sql), rel=1e-9) > 0
