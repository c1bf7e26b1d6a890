"""Exact-size seeded splits, samples and folds: sizes, repeatability, copies."""

import math

from pyspark.sql import functions as F

from payscope.operators.sampling import assign_rows, assign_segments, collapse_copies, expand_copies
from payscope.plans import training

KEY = ["profile_id", "submitted_at"]


def _rows(spark, n_keys=500, hot_copies=300):
    # Made-up keyed rows: distinct keys, a few doubled keys and one key with many identical copies.
    rows = [(i, i * 10, float(i)) for i in range(n_keys)]
    rows += [(i, i * 10, float(i)) for i in range(0, 40)]
    rows += [(9999, 99990, 1.0)] * hot_copies
    return spark.createDataFrame(rows, "profile_id long, submitted_at long, v double")


def _split(df, sizes, seed=42, salt="s"):
    seg = assign_segments(collapse_copies(df, KEY), KEY, sizes, seed, salt)
    return expand_copies(seg)


def test_exact_sizes_and_whole_rows(spark):
    df = _rows(spark)
    n = df.count()
    test = math.ceil(0.2 * n)
    out = _split(df, [test, n - test])
    counts = {r["_segment"]: r["count"] for r in out.groupBy("_segment").count().collect()}
    assert counts == {0: test, 1: n - test}
    assert sorted(tuple(r) for r in out.select(*KEY, "v").collect()) == sorted(tuple(r) for r in df.collect())


def test_repeatable_across_partitioning_and_seed_sensitive(spark):
    df = _rows(spark)
    n = df.count()
    sizes = [math.ceil(0.2 * n), n - math.ceil(0.2 * n)]

    def assignment(frame, seed=42):
        return sorted((r["profile_id"], r["_segment"]) for r in _split(frame, sizes, seed).collect())

    base = assignment(df)
    assert assignment(df.repartition(7)) == base
    assert assignment(df.orderBy(F.desc("profile_id")).coalesce(1)) == base
    assert assignment(df, seed=43) != base


def test_folds_differ_by_at_most_one_even_with_a_hot_copy_group(spark):
    df = _rows(spark, n_keys=100, hot_copies=400)
    n = df.count()
    q, r = divmod(n, 3)
    sizes = [q + 1 if i < r else q for i in range(3)]
    out = _split(df, sizes, salt="fold")
    got = sorted(r["count"] for r in out.groupBy("_segment").count().collect())
    assert got == sorted(sizes)
    assert max(got) - min(got) <= 1
    assert out.where(F.col("profile_id") == 9999).count() == 400


def test_expand_copies_in_chunks(spark):
    df = spark.createDataFrame([(1, 250_001), (2, 3)], "k long, _n long")
    counts = {r["k"]: r["count"] for r in expand_copies(df, chunk=100_000).groupBy("k").count().collect()}
    assert counts == {1: 250_001, 2: 3}


def test_one_very_common_row_leaves_the_others_spread(spark):
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.when(F.col("id") == 0, 250_000).otherwise(1).alias("_n"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, False)  # small partitions would be merged here
    try:
        out = expand_copies(rows)
        assert out.count() == 269_999
        per_task = [r["count"] for r in out.where("k > 0").groupBy(F.spark_partition_id()).count().collect()]
        assert len(per_task) > 1 and max(per_task) < 15_000
    finally:
        spark.conf.unset(merging)


def test_rows_get_the_segments_of_their_keys_without_being_moved(spark):
    df = _rows(spark).repartition(4).checkpoint()
    n = df.count()
    sizes = [100, 300, n - 400]
    whole = assign_rows(df, KEY, sizes, 42, "s")
    want = _split(df, sizes).select(*whole.columns)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, want.collect()))
    # A cut at a bucket's end: no row at all is shuffled.
    plan = assign_rows(df, KEY, [n], 42, "s")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_training_rows_of_a_huge_table_are_dealt_without_holding_them(spark):
    """Beyond 200 partitions, a writing task would hold all its rows in memory."""
    assert training._spread(spark.range(1_000), 10**9).rdd.getNumPartitions() == 200
    assert training._spread(spark.range(1_000), 600_000).rdd.getNumPartitions() == 3
