"""Structured Streaming jobs over arriving survey data.

Every job reads Parquet files as they appear in a source folder, keeps its
progress and state in a checkpoint folder, and writes to stored tables, so a
stopped job resumes where it left off without losing or repeating rows:

* append sinks are Spark's file sink (exactly once through its commit log) or
  ``foreachBatch`` writes into one folder per batch id. A batch that is replayed
  after a failure adds a newer version to its folder, and readers take the newest
  finished one, so nothing is overwritten or counted twice;
* running aggregates are complete-mode results written whole each batch;
* repeats are dropped with streaming de-duplication state keyed by the
  record's identity, so a repeat is caught whichever batch it arrives in.

``run_*`` functions take explicit source, checkpoint and output locations and
return when every available file has been processed (``availableNow``); the
query functions of the same name run them on a table folder with fresh
locations under the shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payscope import presets
from payscope.functions.rules import canonical_expr
from payscope.operators import scoring
from payscope.operators.describe import utc_day
from payscope.plans.serving import score_batch_rows
from payscope.sources.csv_lines import parse_upload_lines
from payscope.sources.storage import finished_batches, is_folder, new_version, newest_version, scratch_path
from payscope.sources.tables import (
    deployed_pay_model,
    load_category_rules,
    load_vocabulary,
    nan_to_null,
    table_path,
)

RECORD_KEY = ["profile_id", "submitted_at"]

# Bytes of files that one batch takes.
BATCH_BYTES = 1 << 30

# Partitions that a stream's state is spread over, or as many as tasks run at once if that is more.
# Each task reports on the state of all partitions, so what reports cost grows with their square.
STATE_PARTITIONS = 64

# Upload headers are few and short: those of so many batches fit one file.
HEADER_BATCHES_PER_FILE = 1_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, keeps its progress, and writes."""

    source: str
    pattern: str
    checkpoint: str
    output: str


def _paths(spark: SparkSession, data_dir: str, table: str, purpose: str) -> StreamPaths:
    """Fresh locations for one run over a table, which is a file or a folder of part files."""
    root, path = scratch_path(spark, purpose), table_path(data_dir, table)
    source, pattern = (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{table}.parquet")
    return StreamPaths(source=source, pattern=pattern, checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def read_stream(spark: SparkSession, paths: StreamPaths, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files matching ``pattern`` under ``source`` as a stream, oldest files first.

    A batch takes as many files as fit ``batch_bytes``, and one at least. What a batch costs
    besides its rows, such as saving the state, so doesn't grow with the number of files.
    """
    schema = spark.read.option("pathGlobFilter", paths.pattern).parquet(paths.source).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", paths.pattern)
            .option("maxBytesPerTrigger", batch_bytes).option("latestFirst", "false").parquet(paths.source))


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with its state in a bounded number of partitions, whatever shuffles of this session use.

    A stream keeps the settings that it starts with, and a resumed one the partitions that its state has.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    most = max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, str(min(int(usual), most)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, usual)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def _store_batch(rows: DataFrame, store: str, batch_id: int) -> str:
    """Write what a batch gives to ``store`` as a new version of that batch."""
    path = new_version(rows.sparkSession, f"{store}/batch={batch_id}")
    rows.write.parquet(path)
    return path


def _finished(spark: SparkSession, store: str) -> dict[int, str]:
    done = finished_batches(spark, store)
    if not done:
        raise RuntimeError(f"no batch has been written under {store} yet")
    return done


def stored_batches(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all batches under ``store``, each batch once however often it was replayed."""
    return spark.read.parquet(*_finished(spark, store).values())


def latest_result(spark: SparkSession, store: str) -> DataFrame:
    """The newest finished batch under ``store``: the present state of a running aggregate."""
    done = _finished(spark, store)
    return spark.read.parquet(done[max(done)])


def _late(hours: int = presets.LATE_AFTER_HOURS):
    return F.col("received_at") > F.col("submitted_at") + F.expr(f"INTERVAL {hours} HOURS")


# ------------------------------------------------------------------ ingest


def run_ingest_salary_records(spark: SparkSession, paths: StreamPaths) -> str:
    """Append each distinct (profile_id, submitted_at) once to a raw store; NaN becomes NULL."""
    records = read_stream(spark, paths).withColumns({
        "Experience_Years": nan_to_null("Experience_Years"), "Salary_INR": nan_to_null("Salary_INR")})
    q = _start(spark, records.dropDuplicates(RECORD_KEY).writeStream.format("parquet")
               .option("path", f"{paths.output}/records").option("checkpointLocation", f"{paths.checkpoint}/records")
               .outputMode("append").trigger(availableNow=True).queryName("ingest_salary_records"))
    _await(q)
    return f"{paths.output}/records"


def stream_ingest_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records streamed into a raw store: one row per distinct (profile_id, submitted_at)."""
    path = run_ingest_salary_records(spark, _paths(spark, data_dir, "salary_records", "stream-ingest"))
    return spark.read.parquet(path)


# ------------------------------------------------------------ daily counts


def _complete_to_table(result: DataFrame, target: str, checkpoint: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, target, batch_id)

    return _start(result.sparkSession, result.writeStream.outputMode("complete").foreachBatch(write)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name))


def run_daily_submission_counts(spark: SparkSession, paths: StreamPaths, data_dir: str) -> str:
    """On-time submissions per (UTC day, canonical city); late rows go to a quarantine sink."""
    rules = load_category_rules(spark, data_dir)
    records = read_stream(spark, paths)
    late = (records.where(_late()).writeStream.format("parquet")
            .option("path", f"{paths.output}/late").option("checkpointLocation", f"{paths.checkpoint}/late")
            .trigger(availableNow=True).queryName("late_submissions").start())
    on_time = records.where(~_late()).dropDuplicates(RECORD_KEY)
    counts = on_time.groupBy(utc_day("submitted_at").alias("day"),
                             canonical_expr(F.col("Location"), rules, "location").alias("Location")).agg(
        F.count("*").alias("submissions"),
        F.count_if(nan_to_null("Salary_INR").isNotNull()).alias("with_salary"))
    q = _complete_to_table(counts, f"{paths.output}/counts", f"{paths.checkpoint}/counts", "daily_counts")
    _await(late, q)
    return f"{paths.output}/counts"


def stream_daily_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed count of on-time submissions per UTC day and canonical city."""
    target = run_daily_submission_counts(spark, _paths(spark, data_dir, "salary_records", "stream-daily"), data_dir)
    return latest_result(spark, target)


# ----------------------------------------------------------- running means


def run_city_running_salary(spark: SparkSession, paths: StreamPaths, data_dir: str) -> str:
    """Running count, mean and max salary and last arrival per canonical city."""
    rules = load_category_rules(spark, data_dir)
    records = read_stream(spark, paths).dropDuplicates(RECORD_KEY).withColumn(
        "Salary_INR", nan_to_null("Salary_INR")).where(F.col("Salary_INR").isNotNull())
    state = records.groupBy(canonical_expr(F.col("Location"), rules, "location").alias("Location")).agg(
        F.count("*").alias("row_count"), F.avg("Salary_INR").alias("mean_salary_inr"),
        F.max("Salary_INR").alias("max_salary_inr"), F.max("received_at").alias("last_received_at"))
    q = _complete_to_table(state, f"{paths.output}/cities", f"{paths.checkpoint}/cities", "city_running_salary")
    _await(q)
    return f"{paths.output}/cities"


def stream_city_running_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed running count and mean salary per canonical city."""
    target = run_city_running_salary(spark, _paths(spark, data_dir, "salary_records", "stream-cities"), data_dir)
    return latest_result(spark, target)


# ------------------------------------------------------------ score stream


def run_score_requests(spark: SparkSession, paths: StreamPaths, data_dir: str) -> dict[str, str]:
    """Validate and score streamed requests with the deployed model fixed at start.

    Each batch stores its scored rows and its quarantined requests. Read both
    with ``stored_batches``, which gives every valid request exactly once.
    """
    model = deployed_pay_model(spark, data_dir)
    vocab = load_vocabulary(spark, data_dir)
    rules = load_category_rules(spark, data_dir)
    scorer = scoring.LinearPayScorer(model, tuple(vocab))
    requests = scoring.validate_requests(read_stream(spark, paths), rules, vocab)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        refused = batch.where(~F.col("is_valid")).select("request_id", "requested_at", "violations")
        _store_batch(refused, f"{paths.output}/quarantine", batch_id)
        valid = scoring.with_flag_columns(batch.where("is_valid"), scoring.exact_flags(F.col("skill_list"), vocab))
        scored = scoring.uplift_candidates(scoring.score_profiles(valid, scorer), scorer)
        _store_batch(score_batch_rows(scored, model.mae), f"{paths.output}/scored", batch_id)
        batch.unpersist()

    q = _start(spark, requests.writeStream.foreachBatch(write).option("checkpointLocation", f"{paths.checkpoint}/requests")
               .trigger(availableNow=True).queryName("score_requests"))
    _await(q)
    return {"scored": f"{paths.output}/scored", "quarantine": f"{paths.output}/quarantine"}


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed request scoring: one row per valid request_id, as in the batch scorer."""
    out = run_score_requests(spark, _paths(spark, data_dir, "score_requests", "stream-score"), data_dir)
    return stored_batches(spark, out["scored"])


# ------------------------------------------------------------- CSV uploads


def run_csv_uploads(spark: SparkSession, paths: StreamPaths) -> dict[str, str]:
    """Parse uploaded CSV lines as they arrive; each (file_name, line_no) counts once.

    An upload may be spread over several batches. Each batch stores all headers met so
    far, its own merged into those of the batch before, and lines that come before their
    header wait in ``waiting`` for a later batch. Read rows and quarantine with
    ``stored_batches``, and what still waits with ``latest_result``.
    """
    lines = read_stream(spark, paths).dropDuplicates(["file_name", "line_no"])
    headers, waiting = f"{paths.output}/headers", f"{paths.output}/waiting"

    def write(batch: DataFrame, batch_id: int) -> None:
        waited = newest_version(spark, f"{waiting}/batch={batch_id - 1}")
        if waited:
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(waited))
        batch = batch.persist()
        header = batch.where("line_no = 1")
        known = newest_version(spark, f"{headers}/batch={batch_id - 1}")
        if known:
            header = header.unionByName(spark.read.schema(batch.schema).parquet(known))
        merged = _store_batch(header.coalesce(1 + batch_id // HEADER_BATCHES_PER_FILE), headers, batch_id)
        header = spark.read.schema(batch.schema).parquet(merged)
        body = batch.where("line_no != 1")
        _store_batch(body.join(header, "file_name", "left_anti"), waiting, batch_id)
        needed = header.join(body, "file_name", "left_semi")
        parsed = parse_upload_lines(body.join(header, "file_name", "left_semi").unionByName(needed))
        _store_batch(parsed.rows, f"{paths.output}/rows", batch_id)
        _store_batch(parsed.quarantine, f"{paths.output}/quarantine", batch_id)
        batch.unpersist()

    q = _start(spark, lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{paths.checkpoint}/uploads")
               .trigger(availableNow=True).queryName("csv_uploads"))
    _await(q)
    return {"rows": f"{paths.output}/rows", "quarantine": f"{paths.output}/quarantine", "waiting": waiting}


def stream_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of streamed CSV uploads, each data line once."""
    out = run_csv_uploads(spark, _paths(spark, data_dir, "survey_csv_lines", "stream-csv"))
    return stored_batches(spark, out["rows"])
