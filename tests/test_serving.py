"""Request scoring, skill and pay-model queries against their reference SQL."""

import pytest

from payscope.plans import pay_models, serving, serving_sql, skills
from tests.oracle import assert_matches

CASES = [
    (serving, "validate_score_requests", "VALIDATE_SCORE_REQUESTS_SQL"),
    (serving, "floored_salary_score", "FLOORED_SALARY_SCORE_SQL"),
    (serving, "skill_uplift", "SKILL_UPLIFT_SQL"),
    (serving, "top_skill_recommendations", "TOP_SKILL_RECOMMENDATIONS_SQL"),
    (serving, "score_request_batch", "SCORE_REQUEST_BATCH_SQL"),
    (serving, "experience_response_curve", "EXPERIENCE_RESPONSE_CURVE_SQL"),
    (serving, "request_daily_summary", "REQUEST_DAILY_SUMMARY_SQL"),
    (serving, "formatted_amounts", "FORMATTED_AMOUNTS_SQL"),
    (serving, "model_card", "MODEL_CARD_SQL"),
    (serving, "title_experience_grid", "TITLE_EXPERIENCE_GRID_SQL"),
    (skills, "training_rows", "TRAINING_ROWS_SQL"),
    (skills, "skill_flag_counts", "SKILL_FLAG_COUNTS_SQL"),
    (skills, "skill_salary_premium", "SKILL_SALARY_PREMIUM_SQL"),
    (skills, "skill_pair_cooccurrence", "SKILL_PAIR_COOCCURRENCE_SQL"),
    (skills, "skill_token_flags", "SKILL_TOKEN_FLAGS_SQL"),
    (pay_models, "score_clean_profiles", "SCORE_CLEAN_PROFILES_SQL"),
    (pay_models, "regression_metrics", "REGRESSION_METRICS_SQL"),
    (pay_models, "pay_model_residuals_by_city", "PAY_MODEL_RESIDUALS_BY_CITY_SQL"),
    (pay_models, "select_best_model", "SELECT_BEST_MODEL_SQL"),
    (pay_models, "profile_skill_advice", "PROFILE_SKILL_ADVICE_SQL"),
    (serving, "salary_prediction_range", "SALARY_PREDICTION_RANGE_SQL"),
    (serving, "missing_skills", "MISSING_SKILLS_SQL"),
    (serving, "request_feature_flags", "REQUEST_FEATURE_FLAGS_SQL"),
    (serving, "recommendation_leaderboard", "RECOMMENDATION_LEADERBOARD_SQL"),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, module, name, sql):
    df = getattr(module, name)(spark, odd_dir)
    assert assert_matches(df, odd_dir, getattr(serving_sql, sql), rel=1e-9) > 0
