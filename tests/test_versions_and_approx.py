"""Profile versions, upserts in batches, and approximate statistics within their bounds."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from payscope.operators import versions
from payscope.plans import approximate
from payscope.plans.common import cleaned_records
from payscope.functions.text import split_tokens
from payscope.operators.describe import utc_day
from payscope.sources.tables import read_table, salary_records


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_in_any_batch_order_keeps_newest(spark, odd_dir):
    raw = salary_records(spark, odd_dir)
    store = tempfile.mkdtemp(prefix="run-store-")
    # Batches arrive newest-first, so later merges must not overwrite newer versions.
    for lo, hi in [("2026-01-01", "2100-01-01"), ("2025-06-01", "2026-01-01"), ("1900-01-01", "2025-06-01")]:
        batch = raw.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
        versions.upsert_into_store(spark, store, batch)
    got = versions.read_current_profiles(spark, store)
    want = versions.latest_versions(raw)
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_version_changes_follow_each_profile_across_ranges(spark, odd_dir):
    raw = salary_records(spark, odd_dir)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    got = _sorted(versions.version_changes(raw))
    spark.conf.set(name, before)
    newest = {}
    want = []
    rows = {(r["profile_id"], r["submitted_at"]): r for r in raw.where("profile_id is not null").collect()}
    minus = lambda a, b: None if a is None or b is None else a - b
    for (profile, at), r in sorted(rows.items()):
        if profile in newest:
            old = newest[profile]
            want.append((profile, at, old["submitted_at"], minus(r["Salary_INR"], old["Salary_INR"]),
                         minus(r["Experience_Years"], old["Experience_Years"]), r["Skills"] != old["Skills"]))
        newest[profile] = r
    assert want and got == sorted(want, key=repr)


def test_version_changes_skip_copies_without_sorting_the_input(spark):
    """Made-up versions, the second of them with many copies that lie in several ranges."""
    rows = [(1, day, float(day), 1.0, "SQL") for day in (1, 3)] + [(1, 2, 2.0, 1.0, "Java")] * 500 + [(2, 1, None, 1.0, None)] * 2
    raw = spark.createDataFrame(rows, "profile_id long, day int, Salary_INR double, Experience_Years double, Skills string")
    raw = raw.withColumn("submitted_at", F.make_timestamp(F.lit(2025), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))).repartition(4)
    ranges, checkpoint = [], DataFrame.checkpoint

    def planned(df, *args, **options):
        ranges.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **options)

    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", planned)
        got = versions.version_changes(raw).orderBy("submitted_at").collect()
    spark.conf.set(name, before)
    assert [(r["profile_id"], r["submitted_at"].day, r["previous_submitted_at"].day, r["salary_change"], r["skills_changed"]) for r in got] == [
        (1, 2, 1, 1.0, True), (1, 3, 2, 1.0, True)]
    assert len(ranges) == 1 and "Sort" not in ranges[0]


def test_approximate_distinct_profiles_within_bounds(spark, odd_dir):
    got = {r["day"]: r for r in approximate.approx_distinct_profiles_by_day(spark, odd_dir).collect()}
    exact = {r["day"]: r["n"] for r in read_table(spark, odd_dir, "salary_records").select(
        utc_day("submitted_at").alias("day"), "profile_id").groupBy("day").agg(
        F.countDistinct("profile_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        est = got[day]["distinct_profiles"]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_approximate_tokens_and_quantiles_within_bounds(spark, odd_dir):
    clean = cleaned_records(spark, odd_dir)
    tokens = clean.select("Job_Title", F.explode(split_tokens(F.col("Skills"))).alias("t"))
    exact = {r["Job_Title"]: r["n"] for r in tokens.groupBy("Job_Title").agg(F.countDistinct("t").alias("n")).collect()}
    exact[None] = tokens.select("t").distinct().count()
    got = {r["Job_Title"]: r["distinct_tokens"] for r in approximate.approx_distinct_skill_tokens(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
    values = {}
    for r in clean.select("Job_Title", "Salary_LPA").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approximate.approx_title_salary_quantiles(spark, odd_dir).collect():
        vals = sorted(values[r["Job_Title"]])
        n = len(vals)
        assert r["row_count"] == n and r["value"] in vals
        lo = sum(v < r["value"] for v in vals)
        hi = sum(v <= r["value"] for v in vals)
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_tokens_are_split_once_and_the_empty_one_counts(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-tokens-")
    read_table(spark, small_dir, "category_rules").write.parquet(f"{folder}/category_rules.parquet")
    # Skills made up for this test.
    read_table(spark, small_dir, "salary_records").withColumn("Skills", F.lit("SQL,, SQL ,Python")).write.parquet(
        f"{folder}/salary_records.parquet")
    found = approximate.approx_distinct_skill_tokens(spark, folder)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate posexplode") == 1
    rows = found.collect()
    assert {r["distinct_tokens"] for r in rows} == {3}
    assert [r["row_count"] for r in rows if r["Job_Title"] is None] == [cleaned_records(spark, folder).count()]
