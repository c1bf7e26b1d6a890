"""Descriptive statistics of a cleaned salary table: the numbers behind charts.

Each operator returns a small result table. Scalars that shape a later pass
(minimum, maximum, bandwidth) are computed by one aggregate and read back; the
per-row work is native expressions with map-side partial aggregation, so no
operator moves whole groups between tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.stats import counted_values, percentiles_of_counts, with_global_position
from payscope.functions.text import split_tokens

BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tables of one row per group are broadcast up to so many groups.
MAX_BROADCAST_GROUPS = 200_000

# Random groups of rows that a bootstrap draws from, and how often it does.
BOOTSTRAP_GROUPS = 20_000
RESAMPLES = 1_000


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    return F.trunc(utc_day(ts), "month")


def dense_order_rank(df: DataFrame, keys: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ascending ``keys`` over the whole table.

    Express a descending order with a negated key. Rows are sorted in ranges, so
    no single task sorts everything.
    """
    order = [f"_o{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(o) for k, o in zip(keys, order)])
    return with_global_position(keyed, order).select(*df.columns, (F.col("_pos") + 1).cast("int").alias(name))


def group_mean_ranked(clean: DataFrame, key: str, value: str = "Salary_LPA") -> DataFrame:
    """Row count and mean of ``value`` per ``key``; rank by mean ascending, then key."""
    agg = clean.groupBy(key).agg(F.count("*").alias("row_count"), F.avg(value).alias("mean_salary_lpa"))
    w = Window.orderBy(F.col("mean_salary_lpa").asc(), F.col(key).asc())
    return agg.withColumn("rank", F.row_number().over(w))


def histogram(clean: DataFrame, value: str = "Salary_LPA", bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins kept.

    A constant column is widened by 0.5 on each side. Counts are taken in one
    pass as ``bins`` conditional counts, so there is no shuffle and no join.
    """
    stats = clean.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if stats["lo"] is None:
        return clean.sparkSession.createDataFrame([], "bin int, lower double, upper double, row_count bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    x = F.col(value)
    b0 = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower_of = lambda b: F.lit(lo) + (b - 1) * F.lit(w)
    b = (F.when(x < lower_of(b0), b0 - 1)
         .when((b0 < bins) & (x >= lower_of(b0 + 1)), b0 + 1)
         .otherwise(b0))
    with_bin = clean.where(x.isNotNull()).select(b.alias("_b"))
    counts = with_bin.agg(F.array(*[F.count_if(F.col("_b") == i) for i in range(1, bins + 1)]).alias("c"))
    return counts.select(F.posexplode("c").alias("i", "row_count")).select(
        (F.col("i") + 1).cast("int").alias("bin"),
        (F.lit(lo) + F.col("i") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("i") + 1) * F.lit(w)).alias("upper"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def density_curve(clean: DataFrame, value: str = "Salary_LPA", points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, scaled to a ``bins``-bin histogram.

    Bandwidth is Scott's rule on the sample standard deviation. Rows are counted
    by value first. Each distinct value then adds its kernel, times its count, to
    every grid point; the per-point sums are combined map side.
    """
    s = clean.agg(F.count(value).alias("n"), F.stddev_samp(value).alias("s"),
                  F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    empty = "point_index int, salary_lpa double, density double, scaled_count double"
    if not s["n"] or s["s"] is None or s["s"] == 0 or math.isnan(s["s"]):
        return clean.sparkSession.createDataFrame([], empty)
    n, sd, lo, hi = int(s["n"]), float(s["s"]), float(s["lo"]), float(s["hi"])
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    g = F.lit(lo) + F.col("j") * F.lit(step)
    values = clean.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("x")).agg(F.count("*").alias("c"))
    grid = values.select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    z = (g - F.col("x")) / F.lit(h)
    sums = grid.groupBy("j").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("k"))
    norm = 1.0 / (math.sqrt(2 * math.pi) * n * h)
    return sums.select(
        F.col("j").cast("int").alias("point_index"),
        (F.lit(lo) + F.col("j") * F.lit(step)).alias("salary_lpa"),
        (F.col("k") * F.lit(norm)).alias("density"),
        (F.col("k") * F.lit(norm) * F.lit(n * (hi - lo) / bins)).alias("scaled_count"),
    )


def _regression_stats(clean: DataFrame, x: str, y: str) -> DataFrame:
    return clean.agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("xbar"), F.regr_avgy(y, x).alias("ybar"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("xmin"), F.max(x).alias("xmax"),
    )


def linear_trend(clean: DataFrame, x: str = "Experience_Years", y: str = "Salary_LPA") -> DataFrame:
    """Least-squares line of ``y`` on ``x``; NULL slope, intercept and r2 if x is constant."""
    st = _regression_stats(clean, x, y)
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    r2 = F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    r2 = F.when(ok & (F.col("syy") == 0), F.lit(None).cast("double")).otherwise(r2)
    return st.select(
        F.col("n").cast("long").alias("n"), slope.alias("slope"),
        F.when(ok, F.col("ybar") - slope * F.col("xbar")).alias("intercept"), r2.alias("r2"),
    )


def trend_band(clean: DataFrame, x: str = "Experience_Years", y: str = "Salary_LPA",
               points: int = 100, z: float = 1.96) -> DataFrame:
    """Large-sample 95% confidence band of the least-squares line on a grid of x.

    The grid is generated from the one-row statistics, so the whole query is
    one aggregate followed by a projection.
    """
    st = _regression_stats(clean, x, y).where((F.col("sxx") > 0) & (F.col("n") >= 3))
    slope = F.col("sxy") / F.col("sxx")
    intercept = F.col("ybar") - slope * F.col("xbar")
    s = F.sqrt((F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2))
    grid = st.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    gx = F.col("xmin") + F.col("point_index") * (F.col("xmax") - F.col("xmin")) / F.lit(points - 1)
    fitted = intercept + slope * gx
    half = F.lit(z) * s * F.sqrt(1.0 / F.col("n") + (gx - F.col("xbar")) ** 2 / F.col("sxx"))
    return grid.select(
        F.col("point_index").cast("int").alias("point_index"), gx.alias("experience_years"),
        fitted.alias("fitted"), (fitted - half).alias("lower"), (fitted + half).alias("upper"),
    )


def bootstrap_trend_band(clean: DataFrame, keys: list[str], x: str = "Experience_Years", y: str = "Salary_LPA",
                         resamples: int = RESAMPLES, groups: int = BOOTSTRAP_GROUPS, seed: int = 42) -> DataFrame:
    """95% bootstrap band of the least-squares line, on the grid of ``trend_band``.

    One scan deals the rows into random groups, by a hash of ``keys`` and a copy's
    number, and keeps the five sums of each that a line needs. Every resample gives
    each group a Poisson weight, which spreads the lines as far as weighting single rows would.
    So the work after the scan is the same for any number of rows. Copies are counted before
    they are dealt; one with more copies than there are groups lies in all of them.
    """
    grid = trend_band(clean, x, y).orderBy("point_index").collect()
    if not grid:
        return trend_band(clean, x, y)
    counted = clean.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys, x, y).agg(F.count("*").alias("c"))
    dealt = counted.select("*", F.explode(F.sequence(F.lit(1), F.least("c", F.lit(groups)).cast("int"))).alias("copy"))
    n, group = F.col("c") / F.least("c", F.lit(groups)), F.pmod(F.xxhash64(F.lit(seed), *keys, x, y, "copy"), F.lit(groups))
    a, b = F.col(x), F.col(y)
    sums = dealt.groupBy(group.alias("group")).agg(
        F.sum(n), F.sum(n * a), F.sum(n * b), F.sum(n * a * a), F.sum(n * a * b)).orderBy("group").collect()
    per_group, rng, drawn = np.array([r[1:] for r in sums], float), np.random.default_rng(seed), []
    for at in range(0, resamples, 100):
        drawn.append(rng.poisson(1.0, (min(100, resamples - at), len(per_group))) @ per_group)
    with np.errstate(divide="ignore", invalid="ignore"):
        count, sx, sy, sxx, sxy = np.concatenate(drawn).T
        slope = (sxy - sx * sy / count) / (sxx - sx * sx / count)
        intercept = (sy - slope * sx) / count
    whole = np.isfinite(slope) & np.isfinite(intercept)  # a resample of few rows may hold a single x
    at = np.array([r["experience_years"] for r in grid])
    low, high = np.quantile(intercept[whole, None] + slope[whole, None] * at, [0.025, 0.975], axis=0)
    rows = [(r["point_index"], r["experience_years"], r["fitted"], float(lo), float(hi)) for r, lo, hi in zip(grid, low, high)]
    return clean.sparkSession.createDataFrame(
        rows, "point_index int, experience_years double, fitted double, lower double, upper double")


def _box_stats(clean: DataFrame, key: str, value: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Box statistics, and how to join tables of one row per group: broadcast if the groups are few."""
    counts = counted_values(clean, [key], value)
    few = counts.select(key).distinct().count() <= MAX_BROADCAST_GROUPS
    small = F.broadcast if few else lambda groups: groups
    iqr = F.col("q3") - F.col("q1")
    fences = percentiles_of_counts(counts, [key], BOX_PROBS).select(
        key, "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_hf"))
    x, c = F.col("_v"), F.col("_c")
    return counts.join(small(fences), key).groupBy(key).agg(
        F.sum(c).alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(x >= F.col("_lf"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_hf"), x)).alias("whisker_high"),
        F.sum(F.when((x < F.col("_lf")) | (x > F.col("_hf")), c).otherwise(0)).alias("outlier_count"),
    ), small


def box_stats(clean: DataFrame, key: str, value: str = "Salary_LPA") -> DataFrame:
    """Quartiles, IQR, observed whiskers within 1.5 IQR, and outlier counts per group.

    The rows are read once and counted by group and value; quartiles, whiskers and
    outliers all come from the counts. A row lies outside the observed whiskers
    exactly when it lies outside the fences.
    """
    return _box_stats(clean, key, value)[0]


def box_outliers(clean: DataFrame, key: str, grouping: str, value: str = "Salary_LPA") -> DataFrame:
    """Rows outside their group's whiskers, labelled with the grouping name."""
    stats, small = _box_stats(clean, key, value)
    whiskers = stats.select(key, "whisker_low", "whisker_high")
    x = F.col(value)
    return (clean.join(small(whiskers), key)
            .where((x < F.col("whisker_low")) | (x > F.col("whisker_high")))
            .select(F.lit(grouping).alias("grouping"), F.col(key).alias("group_value"),
                    "profile_id", "submitted_at", value))


def skill_tokens(clean: DataFrame, text: str = "Skills") -> DataFrame:
    """One row per comma-separated piece of the skills text, stripped, in text order."""
    pieces = F.posexplode_outer(split_tokens(F.col(text))).alias("p", "token")
    return clean.select("profile_id", "submitted_at", pieces).where(F.col("p").isNotNull()).select(
        "profile_id", "submitted_at", (F.col("p") + 1).cast("int").alias("token_pos"), "token")


def token_frequency(clean: DataFrame, text: str = "Skills") -> DataFrame:
    """Mentions per token, ranked by mentions descending then token ascending."""
    counts = (clean.select(F.posexplode_outer(split_tokens(F.col(text))).alias("p", "token"))
              .where(F.col("p").isNotNull())
              .groupBy("token").agg(F.count("*").alias("mentions")))
    return dense_order_rank(counts, [-F.col("mentions"), F.col("token")])


def ranked_value_counts(clean: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Frequencies per (field, value), ranked within field by count then value.

    ``columns`` maps output field names to column names. The window runs over
    aggregated (field, value) pairs, partitioned by field.
    """
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in columns.items()
    ])).alias("fv")).select("fv.field", "fv.value")
    counts = long.groupBy("field", "value").agg(F.count("*").alias("row_count"))
    w = Window.partitionBy("field").orderBy(F.col("row_count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w))
