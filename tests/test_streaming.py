"""Streaming jobs survive stop and restart without loss or duplicates."""

import os
import tempfile
from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payscope.plans import serving
from payscope.streaming import jobs
from payscope.sources.tables import nan_to_null, read_table


def _pieces(data_dir, table, order_col, parts):
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    t = t.sort_by(order_col)
    step = -(-t.num_rows // parts)
    pieces = [t.slice(i * step, step) for i in range(parts)]
    # The last piece repeats the first rows again, as a late duplicate delivery.
    pieces.append(t.slice(0, 25))
    return pieces


def _paths(source):
    root = tempfile.mkdtemp(prefix="run-stream-")
    return jobs.StreamPaths(source=source, pattern="*.parquet", checkpoint=f"{root}/ck", output=f"{root}/out")


def _write(source, i, piece):
    tmp = os.path.join(source, f".tmp-{i}")
    pq.write_table(piece, tmp)
    os.replace(tmp, os.path.join(source, f"part-{i:03d}.parquet"))


def test_ingest_restart_keeps_each_record_once(spark, small_dir):
    source = tempfile.mkdtemp(prefix="run-src-")
    pieces = _pieces(small_dir, "salary_records", "received_at", 3)
    paths = _paths(source)
    for i, piece in enumerate(pieces[:2]):
        _write(source, i, piece)
    jobs.run_ingest_salary_records(spark, paths)
    for i, piece in enumerate(pieces[2:], start=2):
        _write(source, i, piece)
    out = spark.read.parquet(jobs.run_ingest_salary_records(spark, paths))
    raw = read_table(spark, small_dir, "salary_records")
    assert out.count() == raw.select("profile_id", "submitted_at").distinct().count()
    assert out.groupBy("profile_id", "submitted_at").count().where("count > 1").count() == 0
    assert out.where(F.isnan("Salary_INR") | F.isnan("Experience_Years")).count() == 0


def test_running_city_state_after_restart(spark, small_dir):
    source = tempfile.mkdtemp(prefix="run-src-")
    pieces = _pieces(small_dir, "salary_records", "received_at", 3)
    paths = _paths(source)
    _write(source, 0, pieces[0])
    jobs.run_city_running_salary(spark, paths, small_dir)
    for i, piece in enumerate(pieces[1:], start=1):
        _write(source, i, piece)
    got = {r["Location"]: r for r in jobs.latest_result(
        spark, jobs.run_city_running_salary(spark, paths, small_dir)).collect()}
    from payscope.functions.rules import canonical_expr
    from payscope.sources.tables import load_category_rules
    rules = load_category_rules(spark, small_dir)
    raw = read_table(spark, small_dir, "salary_records").dropDuplicates(["profile_id", "submitted_at"])
    want = (raw.withColumn("s", nan_to_null("Salary_INR")).where(F.col("s").isNotNull())
            .groupBy(canonical_expr(F.col("Location"), rules, "location").alias("Location"))
            .agg(F.count("*").alias("n"), F.avg("s").alias("m"), F.max("received_at").alias("last")).collect())
    assert len(got) == len(want)
    for w in want:
        g = got[w["Location"]]
        assert g["row_count"] == w["n"] and abs(g["mean_salary_inr"] - w["m"]) < 1e-6
        assert g["last_received_at"] == w["last"]


def test_score_stream_matches_batch_after_restart(spark, small_dir):
    source = tempfile.mkdtemp(prefix="run-src-")
    pieces = _pieces(small_dir, "score_requests", "requested_at", 2)
    paths = _paths(source)
    _write(source, 0, pieces[0])
    jobs.run_score_requests(spark, paths, small_dir)
    for i, piece in enumerate(pieces[1:], start=1):
        _write(source, i, piece)
    out = jobs.run_score_requests(spark, paths, small_dir)
    got = jobs.stored_batches(spark, out["scored"])
    want = serving.score_request_batch(spark, small_dir)
    assert got.count() == want.count() == got.select("request_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_after_restart_match_batch(spark, small_dir):
    from payscope.functions.rules import canonical_expr
    from payscope.operators.describe import utc_day
    from payscope.sources.tables import load_category_rules

    source = tempfile.mkdtemp(prefix="run-src-")
    pieces = _pieces(small_dir, "salary_records", "received_at", 3)
    paths = _paths(source)
    _write(source, 0, pieces[0])
    jobs.run_daily_submission_counts(spark, paths, small_dir)
    for i, piece in enumerate(pieces[1:], start=1):
        _write(source, i, piece)
    got = jobs.latest_result(spark, jobs.run_daily_submission_counts(spark, paths, small_dir))
    rules = load_category_rules(spark, small_dir)
    raw = read_table(spark, small_dir, "salary_records")
    on_time = raw.where(~(F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 48 HOURS")))
    want = on_time.dropDuplicates(["profile_id", "submitted_at"]).groupBy(
        utc_day("submitted_at").alias("day"), canonical_expr(F.col("Location"), rules, "location").alias("Location")
    ).agg(F.count("*").alias("submissions"), F.count_if(nan_to_null("Salary_INR").isNotNull()).alias("with_salary"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    late = spark.read.parquet(f"{paths.output}/late")
    assert late.select("profile_id", "submitted_at").distinct().count() == raw.where(
        F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 48 HOURS")).select(
        "profile_id", "submitted_at").distinct().count()


def _forget_last_commit(checkpoint):
    """Make a job take its last batch for unfinished, as if it had failed right after writing."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


def test_replayed_batch_counts_once_and_overwrites_nothing(spark, small_dir):
    source = tempfile.mkdtemp(prefix="run-src-")
    t = pq.read_table(os.path.join(small_dir, "survey_csv_lines.parquet"))
    half = t.num_rows // 2
    paths = _paths(source)
    _write(source, 0, t.slice(0, half))
    _write(source, 1, t.slice(half))
    rows = jobs.run_csv_uploads(spark, paths)["rows"]
    before = jobs.stored_batches(spark, rows).collect()
    batch = _forget_last_commit(f"{paths.checkpoint}/uploads")
    jobs.run_csv_uploads(spark, paths)
    assert sorted(n for n in os.listdir(f"{rows}/batch={batch}")) == ["version=1", "version=2"]
    assert sorted(map(str, jobs.stored_batches(spark, rows).collect())) == sorted(map(str, before))


def test_unfinished_version_is_not_read(spark):
    store = tempfile.mkdtemp(prefix="run-store-")
    spark.range(3).write.parquet(f"{store}/batch=0/version=1")
    spark.range(5).write.parquet(f"{store}/batch=1/version=1")
    os.makedirs(f"{store}/batch=1/version=2")
    assert jobs.stored_batches(spark, store).count() == 8
    assert jobs.latest_result(spark, store).count() == 5


def test_streams_read_tables_stored_as_part_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-parts-")
    for table, parts in (("salary_records", 3), ("survey_csv_lines", 3), ("category_rules", 1)):
        read_table(spark, small_dir, table).repartition(parts).write.parquet(f"{folder}/{table}.parquet")
    for job in (jobs.stream_ingest_salary_records, jobs.stream_city_running_salary, jobs.stream_csv_uploads):
        assert job(spark, folder).count() == job(spark, small_dir).count()


def test_cleaning_and_scoring_plans_have_no_python_nodes(spark, small_dir):
    from payscope.plans import exploration

    for df in (exploration.city_mean_salary(spark, small_dir), serving.score_request_batch(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_small_files_share_a_batch(spark, small_dir):
    source = tempfile.mkdtemp(prefix="run-src-")
    for i, piece in enumerate(_pieces(small_dir, "salary_records", "received_at", 5)):
        _write(source, i, piece)
    paths = _paths(source)
    jobs.run_city_running_salary(spark, paths, small_dir)
    assert [n for n in os.listdir(f"{paths.checkpoint}/cities/commits") if n.isdigit()] == ["0"]


@pytest.mark.parametrize("job, table, state", [
    (lambda spark, paths, tables: jobs.run_ingest_salary_records(spark, paths), "salary_records", "records"),
    (jobs.run_daily_submission_counts, "salary_records", "counts"),
    (lambda spark, paths, tables: jobs.run_csv_uploads(spark, paths), "survey_csv_lines", "uploads"),
    (jobs.run_score_requests, "score_requests", "requests"),
])
def test_state_lies_in_few_partitions_whatever_shuffles_use(spark, small_dir, job, table, state):
    paths, setting = replace(_paths(small_dir), pattern=f"{table}.parquet"), "spark.sql.shuffle.partitions"
    usual, most = spark.conf.get(setting), max(jobs.STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, str(most + 10))
    try:
        job(spark, paths, small_dir)
        assert spark.conf.get(setting) == str(most + 10)
    finally:
        spark.conf.set(setting, usual)
    assert sum(n.isdigit() for n in os.listdir(f"{paths.checkpoint}/{state}/state/0")) == most
