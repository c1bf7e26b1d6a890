"""Mix text sources to target weights by repeating and sampling documents.

Sources, in code-point order with the null source last, take the weights given
in turn. Each gets that share of all words, but no source is repeated more than
``max_repeats`` times: what it can't fill is shared again among the others by
weight. A document is then taken floor(rate) times, plus once more with the
fraction's probability, decided by a seeded hash of its id, so reruns agree.
Of ``N_SEEDS`` seeds each source uses the one whose draws take closest to its
target, so that sources of few or very unequal documents come near it too.

Everything runs as DataFrame expressions. Only per-source totals are ranked in
one place; documents meet them in a join that Spark broadcasts when the
totals are small.

Null text counts no words. Null sources form a source of their own. Rows with
the same ``doc_id`` (or a null one) make the same draw. Sources without words,
and empty tables, give a target of 0 and take nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 42
N_SEEDS = 32


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size and target, in words.

    Capped sources are those whose limit per unit of weight lies below the
    common level that the remaining words give to the remaining weight. In order
    of that limit they come first, so running sums find the level directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("limit", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
    )
    uncapped = F.when(F.col("limit") >= F.col("level"), F.struct("limit", "level"))
    level = F.min(uncapped).over(everything)["level"]
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"))


def copies(doc_id: str, rate: Column, seed: int | Column = SEED) -> Column:
    """How often a document is taken at this repetition rate."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col(doc_id)), 11) / F.lit(float(2**53))
    whole = F.floor(rate)
    return whole + F.when(draw < rate - whole, 1).otherwise(0)


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    per_source = per_source.withColumnRenamed("source", "_source")
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def source_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED, n_seeds: int = N_SEEDS) -> DataFrame:
    """Per source of ``sizes`` (doc_id, source, size): source_size, target, rate and the seed of its draws."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = written(source_targets(sizes, weights, max_repeats).withColumn("rate", rate), "source-targets")
    seeds = range(seed, seed + n_seeds)
    taken = [F.sum(copies("doc_id", F.col("rate"), s) * F.col("size")) for s in seeds]
    misses = [F.struct(F.abs(t - F.first("target")).alias("miss"), F.lit(s).alias("seed")) for s, t in zip(seeds, taken)]
    drawn = _with_source(sizes, targets).groupBy("source").agg(F.array_min(F.array(*misses))["seed"].alias("seed"))
    return written(_with_source(targets, drawn), "source-seeds")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document's row as often as it is taken, same columns."""
    sizes = written(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    planned = _with_source(rows, source_plan(sizes, weights, max_repeats, seed))
    n_copies = copies("doc_id", F.col("rate"), F.col("seed")).cast("int")
    each = F.explode(F.array_repeat(F.lit(0), n_copies))
    return planned.select("row", each.alias("_copy")).select("row.*")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes of it."""
    sizes = written(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    taken = copies("doc_id", F.col("rate"), F.col("seed")).cast("long") * F.col("size")
    return _with_source(sizes, source_plan(sizes, weights, max_repeats, seed)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))
