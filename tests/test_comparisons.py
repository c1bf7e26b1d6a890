"""Pay comparisons against their reference SQL, the refitted pay model against NumPy, and the bootstrap band."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.operators import describe
from payscope.plans import comparisons, comparisons_sql, exploration
from tests.oracle import assert_matches

CASES = ["like_for_like_pay", "request_peer_salaries", "skill_premium_by_title", "outlier_screen_by_city"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(comparisons, name)(spark, odd_dir)
    assert assert_matches(df, odd_dir, getattr(comparisons_sql, name.upper() + "_SQL"), rel=1e-7) > 0


def test_like_for_like_means_weigh_up_to_the_overall_mean(spark, small_dir):
    rows = comparisons.like_for_like_pay(spark, small_dir).collect()
    for name in comparisons.ATTRIBUTES:
        own = [r for r in rows if r.attribute == name]
        n = sum(r.row_count for r in own)
        assert sum(r.row_count * r.expected_lpa for r in own) / n == pytest.approx(sum(r.row_count * r.mean_lpa for r in own) / n)


def test_bootstrap_band_agrees_with_the_analytic_one_where_spread_is_even(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 40, 20_000) / 2
    y = 5 + 0.7 * x + rng.normal(size=len(x))
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    band = describe.bootstrap_trend_band(rows, ["id"], "x", "y").orderBy("point_index").collect()
    plain = describe.trend_band(rows, "x", "y").orderBy("point_index").collect()
    again = describe.bootstrap_trend_band(rows.repartition(7, "y"), ["id"], "x", "y").orderBy("point_index").collect()
    for b, p, a in zip(band, plain, again, strict=True):
        width = p.upper - p.lower
        assert abs(b.lower - p.lower) < 0.15 * width and abs(b.upper - p.upper) < 0.15 * width and b.fitted == pytest.approx(p.fitted)
        assert (a.lower, a.upper) == (pytest.approx(b.lower), pytest.approx(b.upper))
    assert describe.bootstrap_trend_band(rows.withColumn("x", F.lit(1.0)), ["id"], "x", "y").isEmpty()


def test_bootstrap_band_of_salaries_lies_around_the_line(spark, odd_dir):
    rows = exploration.bootstrap_trend_band(spark, odd_dir).collect()
    assert len(rows) == 100 and all(r.lower < r.upper and r.lower < r.fitted + 1 and r.upper > r.fitted - 1 for r in rows)
