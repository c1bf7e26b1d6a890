"""Hand-derived cases for cleaning rules, statistics and feature operators."""

import math
import random

import pytest
from pyspark.sql import functions as F

from payscope.functions import stats
from payscope.functions.rules import canonical_expr
from payscope.functions.text import split_tokens
from payscope.operators import describe, models
from payscope.operators.cleaning import learn_fill_values
from payscope.operators.scoring import substring_flags
from payscope.sources.tables import load_category_rules

CANONICAL_CASES = [
    ("title", "  DATA SCIENTIST ", "Data Scientist"),
    ("title", "NLP Data Scientist", "Data Scientist"),
    ("title", "HTML Engineer", "Machine Learning Engineer"),
    ("title", "Deep Learning Researcher", "Deep Learning Engineer"),
    ("title", "Backend QA", "Backend Developer"),
    ("title", "Full-Stack Developer", "Software Engineer"),
    ("title", "Software Development Engineer", "Product Manager"),
    ("title", None, "Software Engineer"),
    ("title", " data scientist\t", "Data Scientist"),
    ("location", "Noida, Delhi NCR", "Delhi NCR"),
    ("location", "Navi Mumbai", "Mumbai"),
    ("location", "Gurgaon", "Bangalore"),
    ("location", None, "Bangalore"),
    ("education", "M.Tech", "Master's"),
    ("education", "MSc", "Master's"),
    ("education", "M.Sc", "Bachelor's"),
    ("education", "PhD in Information Systems", "Master's"),
    ("education", "Doctorate", "PhD"),
    ("education", "Ph.D", "Bachelor's"),
]


def test_canonical_rules(spark, small_dir):
    rules = load_category_rules(spark, small_dir)
    df = spark.createDataFrame([(f, v, e) for f, v, e in CANONICAL_CASES], "f string, v string, e string")
    for fld in ("title", "location", "education"):
        rows = df.where(F.col("f") == fld).select("v", "e", canonical_expr(F.col("v"), rules, fld).alias("c")).collect()
        for r in rows:
            assert r["c"] == r["e"], (fld, r["v"], r["c"], r["e"])


def test_fill_values_median_and_mode(spark):
    df = spark.createDataFrame(
        [(1.0, "b", "x", 1.0), (2.0, "a", "x", 1.0), (3.0, "b", "y", 1.0), (10.0, "a", "y", 1.0),
         (None, None, None, 1.0), (float("nan"), None, None, 1.0)],
        "Experience_Years double, Education_Level string, Location string, Salary_INR double")
    fills = learn_fill_values(df)
    assert fills.median_experience == 2.5
    assert fills.mode_education == "a"
    assert fills.mode_location == "x"


def test_skill_flags_and_tokens(spark):
    vocab = ["Python", "Java", "C++", "JavaScript", "Go", "SQL", "Spark", "AWS"]
    df = spark.createDataFrame([("JavaScript",), ("Django, MySQL",), ("c++,PySpark",), ("AWS,, AWS",)], "s string")
    rows = df.select(F.array(*substring_flags(F.col("s"), vocab)).alias("f"), split_tokens(F.col("s")).alias("t")).collect()
    on = [[v for v, f in zip(vocab, r["f"]) if f] for r in rows]
    assert on == [["Java", "JavaScript"], ["Go", "SQL"], ["C++", "Spark"], ["AWS"]]
    assert rows[3]["t"] == ["AWS", "", "AWS"]
    assert rows[1]["t"] == ["Django", "MySQL"]


def test_box_stats_and_histogram(spark):
    df = spark.createDataFrame([(("g", float(x))) for x in [*range(1, 10), 100]], "k string, Salary_LPA double")
    b = describe.box_stats(df, "k").first()
    assert (b["q1"], b["median"], b["q3"]) == (3.25, 5.5, 7.75)
    assert (b["whisker_low"], b["whisker_high"], b["outlier_count"]) == (1.0, 9.0, 1)
    h = describe.histogram(spark.createDataFrame([(float(x),) for x in range(4)], "Salary_LPA double"), bins=3)
    assert [r["row_count"] for r in h.orderBy("bin").collect()] == [1, 1, 2]


def test_box_stats_of_many_groups_join_without_broadcast(spark, monkeypatch):
    df = spark.range(4000).selectExpr("concat('g', id % 50) as k", "double(id * id % 97) as Salary_LPA", "id as profile_id", "id as submitted_at")
    few = [describe.box_stats(df, "k"), describe.box_outliers(df, "k", "k")]
    monkeypatch.setattr(describe, "MAX_BROADCAST_GROUPS", 10)
    many = [describe.box_stats(df, "k"), describe.box_outliers(df, "k", "k")]
    for a, b in zip(few, many):
        assert sorted(a.collect()) == sorted(b.collect())
    assert "ResolvedHint" not in str(many[0]._jdf.queryExecution().analyzed())


@pytest.fixture(params=["true", "false"])
def ranges(spark, request):
    """Small tables in one range, and dealt over several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_exact_percentiles_with_a_hot_group(spark, ranges):
    rnd = random.Random(7)
    # Made-up values: one group holds most rows, others are small or constant.
    rows = [("hot", rnd.random() * 100) for _ in range(3000)] + [("small", float(i)) for i in range(5)] + [
        ("one", 4.0), ("same", 2.0), ("same", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    found = stats.exact_percentiles(df, ["k"], "v", {"a": 0.25, "b": 0.9})
    got = {r["k"]: (r["a"], r["b"]) for r in found.collect()}
    for key in ("hot", "small", "one", "same"):
        vals = sorted(v for k, v in rows if k == key)

        def q(p):
            h = (len(vals) - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            return vals[lo] + (h - lo) * (vals[hi] - vals[lo])

        assert got[key][0] == pytest.approx(q(0.25), rel=1e-12)
        assert got[key][1] == pytest.approx(q(0.9), rel=1e-12)


def test_population_scaler_and_metrics(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "Experience_Years double")
    m = models.PopulationStandardScaler(inputCol="Experience_Years", outputCol="z").fit(df)
    z = [r["z"] for r in m.transform(df).orderBy("Experience_Years").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    preds = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (7.0, 8.0), (9.0, 11.0)], "Salary_INR double, prediction double")
    r = models.metrics(preds).first()
    assert (r["mae"], r["r2"]) == (1.0, pytest.approx(0.7))
    assert r["rmse"] == pytest.approx(1.224745, abs=1e-6)


def test_one_value_on_half_the_rows_is_one_row_of_the_sort(spark, monkeypatch):
    sorted_rows = []
    in_ranges = stats.in_ranges

    def counted(df, order_cols):
        sorted_rows.append(df.count())
        return in_ranges(df, order_cols)

    monkeypatch.setattr(stats, "in_ranges", counted)
    df = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 3.5).otherwise(F.col("id")).alias("v"))
    got = stats.exact_percentiles(df, [], "v", {"low": 0.25, "high": 1.0}, rows="n").first()
    assert tuple(got) == (3.5, 19_999.0, 20_000)
    assert sorted_rows == [10_001]


def test_fill_values_are_the_exact_median_and_modes(spark):
    rows = [(1.0, "b", "x"), (2.0, "b", None), (4.0, "a", "\u00e9"), (8.0, "a", "z"), (float("nan"), "c", "z"), (None, None, None)]
    df = spark.createDataFrame(rows, "Experience_Years double, Education_Level string, Location string")
    fills = learn_fill_values(df)
    assert (fills.median_experience, fills.mode_education, fills.mode_location) == (3.0, "a", "z")
    none = learn_fill_values(df.limit(0))
    assert (none.median_experience, none.mode_education, none.mode_location) == (None, None, None)


def test_global_rank_follows_the_whole_order(spark, ranges):
    # Made-up counts with ties on the first key, broken by the second.
    rows = sorted({(f"t{i % 37}", (i * 7919) % 11) for i in range(400)})
    df = spark.createDataFrame(rows, "token string, mentions long")
    got = sorted(map(tuple, describe.dense_order_rank(df, [-F.col("mentions"), F.col("token")]).collect()), key=lambda r: r[2])
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(*r, i + 1) for i, r in enumerate(want)]


def test_percentiles_with_count_and_mean(spark, ranges):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", None), (None, 7.0), ("c", None)], "k string, v double")
    found = stats.exact_percentiles(df, ["k"], "v", {"med": 0.5}, rows="n", mean="m")
    assert {r["k"]: tuple(r)[1:] for r in found.collect()} == {"a": (2.0, 2, 2.0), "b": (5.0, 1, 5.0), None: (7.0, 1, 7.0)}


def test_stripping_removes_what_python_strips(spark):
    from payscope.functions.text import strip_ws

    blank = "".join(c for c in map(chr, range(0x10000)) if c.isspace())
    texts = ["", blank, f"{blank}a{blank}b​{blank}", "a\n", "é ", *(f"{c}x{c}" for c in blank)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all(r["s"] == r["t"].strip() for r in rows.select("t", strip_ws(F.col("t")).alias("s")).collect())
