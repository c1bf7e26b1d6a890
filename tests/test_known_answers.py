"""Model and exploration queries on small made-up tables whose answers are worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.linalg import Vectors

from payscope import presets
from payscope.operators import models
from payscope.plans import exploration, training

RECORDS = ("profile_id long, Job_Title string, Experience_Years double, Education_Level string, Location string, "
           "Skills string, Salary_INR double, submitted_at timestamp, received_at timestamp")


def _tables(spark, small_dir, rows):
    """A new data folder with these (experience, city, skills, salary) records and the usual rule tables."""
    folder, day = tempfile.mkdtemp(prefix="run-tables-"), dt.datetime(2025, 1, 1)
    records = [(i, "Data Scientist", years, "Master's", city, skills, float(salary), day, day)
               for i, (years, city, skills, salary) in enumerate(rows)]
    spark.createDataFrame(records, RECORDS).write.parquet(f"{folder}/salary_records.parquet")
    for name in ("category_rules", "skill_vocabulary"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def two_cities(spark, small_dir):
    """Forty made-up profiles paid by city alone: 1,000,000 in Pune, 2,000,000 in Bangalore."""
    return _tables(spark, small_dir, [(2.0, ("Pune", "Bangalore")[i % 2], "Python", (i % 2 + 1) * 1e6) for i in range(40)])


@pytest.fixture
def few_rounds(monkeypatch):
    for preset in (presets.BOOSTED_FAST, presets.BOOSTED_SLOW):
        monkeypatch.setitem(preset, "rounds", 3)


@pytest.mark.parametrize("query", ["random_forest_fit", "boosted_fast_fit", "boosted_slow_fit"])
def test_trees_learn_pay_that_depends_on_the_city_alone(spark, two_cities, few_rounds, query):
    rows = getattr(training, query)(spark, two_cities).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.Salary_INR == (r.profile_id % 2 + 1) * 1e6
        assert r.prediction == pytest.approx(r.Salary_INR)


def test_regressors_are_compared_on_the_test_rows(spark, two_cities, few_rounds):
    got = {r.model: r for r in training.compare_regressors(spark, two_cities).collect()}
    assert set(got) == {"elastic_net", "random_forest", "boosted_fast", "boosted_slow"}
    assert {(r.train_rows, r.test_rows) for r in got.values()} == {(32, 8)}
    for name in ("random_forest", "boosted_fast", "boosted_slow"):
        assert got[name].r2 == pytest.approx(1) and got[name].mae == pytest.approx(0, abs=1)
    assert 0.8 < got["elastic_net"].r2 < 1 and got["elastic_net"].rmse >= got["elastic_net"].mae > 1


def test_every_fold_is_scored_on_its_own_rows(spark, two_cities, few_rounds):
    got = {r.fold: (r.n, r.r2) for r in training.cross_validate_r2(spark, two_cities).collect()}
    assert sorted(n for n, _ in got.values()) == [10, 11, 11, 32] and got[-1][0] == 32
    assert all(r2 == pytest.approx(1) for _, r2 in got.values())


def test_category_slots_are_in_ascending_order(spark, two_cities):
    got = {(r.field, r.category, r.slot) for r in training.one_hot_categories(spark, two_cities).collect()}
    assert {("Location", "Bangalore", 0), ("Location", "Pune", 1), ("Job_Title", "Data Scientist", 0)} < got
    assert len(got) == 4


def test_features_are_scaled_years_then_categories_then_flags(spark):
    columns = "Experience_Years double, Job_Title string, Location string, Education_Level string, skill_flags array<int>"
    seen = spark.createDataFrame([(1.0, "B", "X", "M", [0, 1]), (3.0, "A", "X", "M", [1, 1])], columns)
    new = spark.createDataFrame([(4.0, "C", "X", "M", [0, 0])], columns)
    fitted = Pipeline(stages=models.preprocessing_stages(2)).fit(models.with_flag_columns(seen, 2))
    rows = [r.features.toArray().tolist() for df in (seen, new)
            for r in fitted.transform(models.with_flag_columns(df, 2)).collect()]
    # years, title A, title B, city X, degree M, two skill flags
    assert rows == [[-1, 0, 1, 1, 1, 0, 1], [1, 1, 0, 1, 1, 1, 1], [2, 0, 0, 1, 1, 0, 0]]


def test_second_tree_adds_the_rate_times_the_residual(spark):
    rows = [(Vectors.dense(a, b), 8.0 * a + 2.0 * b) for a in (0, 1) for b in (0, 1)]
    df = spark.createDataFrame(rows, [models.FEATURES, models.LABEL]).coalesce(1)
    fitted = models.boosted_trees(2, 1, 0.5).fit(df)
    # The first tree splits on a (leaves 1 and 9); residuals of -1 and 1 remain, by b.
    assert [r.prediction for r in fitted.transform(df).collect()] == pytest.approx([0.5, 1.5, 8.5, 9.5])


@pytest.fixture(scope="module")
def odd_salaries(spark, small_dir):
    """Made-up salaries of comparable profiles, one of them ten times too high."""
    return _tables(spark, small_dir, [(1.0, "Pune", "Python, SQL", 1e6), (1.0, "Pune", "Python", 1e6),
                                      (2.0, "Pune", "SQL", 1.2e6), (3.0, "Bangalore", "Python", 1.2e7)])


def test_a_tenfold_salary_is_screened_out(spark, odd_salaries):
    row, = exploration.salary_outlier_screen(spark, odd_salaries).collect()
    assert (row.profile_id, row.band_start, row.reason) == (3, 0, "tenfold_high")
    assert row.group_median_inr == pytest.approx(1.1e6) and row.ratio_to_median == pytest.approx(12 / 1.1)


def test_report_holds_every_section(spark, odd_salaries):
    rows = exploration.eda_report(spark, odd_salaries).collect()
    got = {(r.section, r.item, r.statistic): r.value for r in rows}
    assert {r.section for r in rows} == {"salary_histogram", "salary_density", "experience_trend", "title_box",
                                         "city_mean", "education_box", "skill_demand"}
    assert sum(v for (section, _, s), v in got.items() if (section, s) == ("salary_histogram", "row_count")) == 4
    assert got["city_mean", "Pune", "mean_salary_lpa"] == pytest.approx(32 / 3)
    assert got["title_box", "Data Scientist", "median"] == pytest.approx(11)
    assert got["skill_demand", "Python", "mentions"] == 3 and got["skill_demand", "SQL", "mentions"] == 2
    # Years 1, 1, 2, 3 against 10, 10, 12, 120 lakhs.
    assert got["experience_trend", "all", "slope"] == pytest.approx(138 / 2.75)
