"""Exploration queries against their reference SQL, on normal and odd rows."""

import pytest

from payscope.plans import exploration, exploration_sql
from tests.oracle import assert_matches

CASES = [
    ("city_mean_salary", "CITY_MEAN_SALARY_SQL"),
    ("city_title_mean_salary", "CITY_TITLE_MEAN_SALARY_SQL"),
    ("experience_band_salary_quantiles", "EXPERIENCE_BAND_SALARY_QUANTILES_SQL"),
    ("monthly_title_salary_trend", "MONTHLY_TITLE_SALARY_TREND_SQL"),
    ("salary_histogram", "SALARY_HISTOGRAM_SQL"),
    ("salary_density_curve", "SALARY_DENSITY_CURVE_SQL"),
    ("experience_salary_points", "EXPERIENCE_SALARY_POINTS_SQL"),
    ("experience_salary_trend", "EXPERIENCE_SALARY_TREND_SQL"),
    ("trend_confidence_band", "TREND_CONFIDENCE_BAND_SQL"),
    ("title_salary_box_stats", "TITLE_SALARY_BOX_STATS_SQL"),
    ("education_salary_box_stats", "EDUCATION_SALARY_BOX_STATS_SQL"),
    ("salary_box_outliers", "SALARY_BOX_OUTLIERS_SQL"),
    ("skill_tokens", "SKILL_TOKENS_SQL"),
    ("skill_token_frequency", "SKILL_TOKEN_FREQUENCY_SQL"),
    ("category_value_counts", "CATEGORY_VALUE_COUNTS_SQL"),
    ("empirical_experience_curve", "EMPIRICAL_EXPERIENCE_CURVE_SQL"),
    ("unmatched_skill_tokens", "UNMATCHED_SKILL_TOKENS_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    df = getattr(exploration, name)(spark, odd_dir)
    assert assert_matches(df, odd_dir, getattr(exploration_sql, sql), rel=1e-7) > 0
