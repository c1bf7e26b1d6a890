"""Exact percentiles and ranks that hold up when one group or one value holds most rows.

Equal values are counted first, so a common value costs one row. What is left is
dealt into ranges of the wanted order. Totals of the ranges say where each one
begins, and running sums inside them give every row's position, so no task holds
a whole group. Percentiles interpolate linearly at position ``(n - 1) * p`` of a
group's sorted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.sources.storage import checkpoint_root


def in_ranges(df: DataFrame, order_cols: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``_part``: rows with a smaller one come first in the order of ``order_cols``.

    Without a number of ``ranges``, there are as many as Spark finds fit.

    The result is checkpointed to the shared checkpoint folder, so that a lost
    executor cannot deal rows anew between the passes that follow.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)
    return dealt.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def with_global_position(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in the order of ``order_cols``.

    Rows that tie on every order column get consecutive positions in some order.
    """
    placed = in_ranges(df, order_cols)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select(
        F.col("_part").alias("_range"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    numbered = placed.withColumn("_own", own).join(F.broadcast(starts), F.col("_part") == F.col("_range"))
    return numbered.withColumn("_pos", F.col("_start") + F.col("_own") - 1).drop("_part", "_range", "_start", "_own")


def counted_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct non-null values ``_v`` per group of ``keys`` with their counts ``_c``, stored in ranges."""
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    return in_ranges(values.groupBy(*keys, "_v").agg(F.count("*").alias("_c")), [*keys, "_v"])


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      rows: str | None = None, mean: str | None = None) -> DataFrame:
    """Per group of ``keys``, the exact p-quantiles of ``value``; missing values are left out.

    Returns ``keys`` and one double column per entry of ``probs``. ``rows`` and
    ``mean`` name further columns for the number of values and their mean. Groups
    without a value are absent.
    """
    return percentiles_of_counts(counted_values(df, keys, value), keys, probs, rows, mean)


def percentiles_of_counts(placed: DataFrame, keys: list[str], probs: dict[str, float],
                          rows: str | None = None, mean: str | None = None) -> DataFrame:
    """``exact_percentiles`` from the result of ``counted_values``."""
    group = Window.partitionBy(*keys)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys, "_part").agg(F.sum("_c").alias("_own")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_part").alias("_range"),
        F.coalesce(F.sum("_own").over(before), F.lit(0)).alias("_start"), F.sum("_own").over(group).alias("_n"))
    within = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.col("_part") == F.col("_range")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    spans = placed.withColumn("_upto", F.sum("_c").over(within)).join(totals, same)
    end = F.col("_start") + F.col("_upto")

    def value_at(position):
        return F.max(F.when((position >= end - F.col("_c")) & (position < end), F.col("_v")))

    found, out = [], []
    for i, (name, p) in enumerate(probs.items()):
        position = (F.col("_n") - 1) * F.lit(float(p))
        found += [value_at(F.floor(position)).alias(f"_low{i}"), value_at(F.ceil(position)).alias(f"_high{i}")]
        share = position - F.floor(position)
        out.append((F.col(f"_low{i}") + share * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name))
    out += [F.col("_n").alias(rows)] if rows else []
    out += [(F.col("_sum") / F.col("_n")).alias(mean)] if mean else []
    grouped = spans.groupBy(*keys).agg(
        *found, F.sum(F.col("_c") * F.col("_v")).alias("_sum"), F.max("_n").alias("_n"))
    return grouped.select(*keys, *out)


# A median is found by counting values in so many steps on each side of zero.
MEDIAN_STEPS, STEPS_PER_UNIT = 1 << 15, 16
LARGEST = 1e300


def median_step(value: Column) -> Column:
    """The step of a value on a fixed scale; all values far from zero share the outermost ones."""
    scaled = F.least(F.greatest(value * STEPS_PER_UNIT, F.lit(-float(MEDIAN_STEPS))), F.lit(float(MEDIAN_STEPS)))
    return F.floor(scaled).cast("double")


def median_of_steps(values: DataFrame, value: str, steps: list[tuple]) -> float | None:
    """Exact median of a column from the counts of its steps (least value, greatest value, count).

    Where a middle value lies in a step with different values, that step alone is counted
    again in finer steps, so no task ever holds all distinct values.
    """
    n = sum(count for _, _, count in steps)
    if not n:
        return None
    return (_value_at(values, value, steps, (n - 1) // 2) + _value_at(values, value, steps, n // 2)) / 2


def _value_at(values: DataFrame, value: str, steps: list[tuple], position: int) -> float:
    """The value with so many smaller ones before it."""
    while True:
        for low, high, count in sorted(steps):
            if position < count:
                break
            position -= count
        if low == high:
            return low
        least, greatest = max(low, -LARGEST), min(high, LARGEST)
        width = (greatest / MEDIAN_STEPS - least / MEDIAN_STEPS) or 5e-324
        at = F.col(value)
        step = F.floor(F.greatest(F.least(at, F.lit(greatest)), F.lit(least)) / width - F.lit(least / width))
        inside = values.where(at.between(low, high)).select(at.alias("_v"), step.alias("_step"))
        finer = [tuple(r)[1:] for r in inside.groupBy("_step").agg(F.min("_v"), F.max("_v"), F.count("*")).collect()]
        if len(finer) == 1:  # neighbouring numbers that no step can part
            finer = [(r["_v"], r["_v"], r["count"]) for r in inside.groupBy("_v").count().collect()]
        steps = finer
