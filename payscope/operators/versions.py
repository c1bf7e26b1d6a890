"""Profile versions: the newest version per profile, a merge into a stored
current-profile table, and the change between consecutive versions.

A profile may be resubmitted; a later ``submitted_at`` is a newer version and
rows with the same (profile_id, submitted_at) are copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.stats import in_ranges
from payscope.sources.storage import new_version, newest_version
from payscope.sources.tables import nan_to_null

KEY = ["profile_id", "submitted_at"]

# A task sorts the rows of a range. Up to 200 partitions, Spark writes a shuffle without
# holding the rows of the writing task in memory.
ROWS_PER_RANGE, MOST_RANGES = 100_000, 200


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per profile_id: the version with the greatest submitted_at.

    ``max_by`` combines map side, so a profile with very many versions still
    sends one candidate row per task to the final aggregation.
    """
    cols = records.columns
    others = [c for c in cols if c != "profile_id"]
    best = records.groupBy("profile_id").agg(F.max_by(F.struct(*others), F.col("submitted_at")).alias("_v"))
    return best.select("profile_id", *[F.col(f"_v.{c}").alias(c) for c in others])


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a current-profile table; older arrivals never win."""
    return latest_versions(current.unionByName(batch.select(*current.columns)))


def read_current_profiles(spark: SparkSession, store: str) -> DataFrame | None:
    newest = newest_version(spark, store)
    return None if newest is None else spark.read.parquet(newest)


def upsert_into_store(spark: SparkSession, store: str, batch: DataFrame) -> str:
    """Merge ``batch`` into the current-profile table kept under ``store``.

    Each merge writes a complete new version folder and readers take the
    newest finished one, so an interrupted merge leaves the previous version
    intact and can simply be rerun.
    """
    batch = batch.withColumns({"Experience_Years": nan_to_null("Experience_Years"),
                               "Salary_INR": nan_to_null("Salary_INR")})
    current = read_current_profiles(spark, store)
    merged = latest_versions(batch) if current is None else merge_latest(current, batch)
    target = new_version(spark, store)
    merged.repartition("profile_id").write.parquet(target)
    return target


def consecutive_versions(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per version after a profile's first: ``columns`` and the same ones of the version before, as ``prev_``.

    Rows are dealt into ranges of (profile_id, submitted_at), so that a profile with very
    many versions or copies is spread over tasks. The first row of a range follows the last
    one of the range before. A row that follows a copy of itself is left out; the next
    version may follow any copy, as they are equal.
    """
    cols = [*KEY, *columns]
    numbers = {c: nan_to_null(c) for c, t in records.select(*columns).dtypes if t == "double"}
    rows = records.select(*cols).withColumns(numbers).withColumn("_row", F.monotonically_increasing_id())
    ranges = min(MOST_RANGES, math.ceil(records.count() / ROWS_PER_RANGE)) or 1
    placed = in_ranges(rows, [*KEY, "_row"], ranges)
    version = F.struct(*cols)
    last = placed.groupBy("_part").agg(F.max_by(version, F.struct(*KEY)).alias("last"))
    edges = last.select(F.col("_part").alias("_range"), F.lag("last").over(Window.orderBy("_part")).alias("_edge"))
    inside = F.lag(version).over(Window.partitionBy("_part").orderBy(*KEY))
    paired = placed.repartitionById(ranges, "_part").withColumn("_inside", inside).join(F.broadcast(edges), F.col("_part") == F.col("_range"))
    paired = paired.withColumn("_prev", F.coalesce("_inside", "_edge")).where(
        (F.col("_prev.submitted_at") < F.col("submitted_at")) & F.col("_prev.profile_id").eqNullSafe(F.col("profile_id")))
    return paired.select(*cols, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in cols[1:]])


def version_changes(records: DataFrame) -> DataFrame:
    """What changed in salary, experience and skills since a profile's previous version."""
    def diff(c: str):
        return F.col(c) - F.col(f"prev_{c}")

    return consecutive_versions(records, ["Salary_INR", "Experience_Years", "Skills"]).select(
        "profile_id", "submitted_at", F.col("prev_submitted_at").alias("previous_submitted_at"),
        diff("Salary_INR").alias("salary_change"), diff("Experience_Years").alias("experience_change"),
        (~F.col("Skills").eqNullSafe(F.col("prev_Skills"))).alias("skills_changed"))
