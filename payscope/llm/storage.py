"""Intermediate tables written to the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from payscope.sources.storage import scratch_path

_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def written(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This computes the rows once, cuts their lineage so that a lost executor
    costs no recomputation, and gives the planner the table's true size. Inside
    ``temporary_tables`` the table lasts until the end of the block, unless ``keep`` is set.
    """
    path, temporary = scratch_path(df.sparkSession, purpose), _TEMPORARY.get()
    if temporary is not None and not keep:
        temporary.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` stores inside this block when it ends.

    Operators return results that still read such tables, so write or collect a result
    inside the block. Without a block, intermediate tables stay in the checkpoint folder.
    """
    paths: list[str] = []
    outer = _TEMPORARY.set(paths)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
