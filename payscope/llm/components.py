"""Connected components of a graph given as a table of links.

Alternating star rounds: every vertex passes its smallest neighbour on to its
larger neighbours, then to its smaller ones, until every vertex hangs directly
on the smallest of its component. Each step is a grouped minimum and a join of
two stored tables, so Spark can split a vertex with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.storage import written


def _with_smallest(links: DataFrame) -> DataFrame:
    """Rows (u, v, m): each link with the smallest vertex next to u, or u itself."""
    smallest = links.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return links.join(written(smallest, "smallest-neighbours"), "u")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``links`` (a, b); the component is its smallest vertex.

    Links with a null end, loops and repeated links add nothing. An empty table
    gives an empty result.
    """
    complete = links.where("a is not null and b is not null and a != b")
    start = complete.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = written(start.distinct(), "links")
    before = None
    while (digest := _digest(now)) != before:
        before = digest
        both = written(now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v"))), "links")
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(large.where("u > v").distinct(), "links")
        small = _with_smallest(large)
        own = small.select("u", F.col("m").alias("v"))
        others = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = written(own.union(others).distinct(), "links")
    roots = now.select(F.col("v").alias("id")).distinct()
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
