"""Whiten embeddings: uncorrelated components of variance one, by distributed block matrices.

Vectors are centred and numbered, and become the rows of an MLlib ``BlockMatrix`` X.
Its transpose times itself is the scatter matrix, as small as a vector is long, and
NumPy finds its eigenvectors on the driver. Multiplying X by them, each divided by the
root of its eigenvalue, projects all rows.

Vectors that are null or hold null or non-finite components take no part. Shorter
vectors count as filled up with zeros. Directions without variance (as good as none beside
the largest) have no component, so equal vectors, or a single one, give no rows, like an empty
table. Repeated rows count each time, rows without an id too.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.storage import written

COMPONENTS = 8
ROWS_PER_BLOCK = 1024
# Blocks whose products are summed in one task before the sums meet.
BLOCKS_PER_SUM = 16
LEAST_SHARE = 1e-12


def finite(vector: str) -> Column:
    """Whether a vector is not null and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row``: 0, 1, 2, ... in some order, the same whenever the result is read."""
    places = F.monotonically_increasing_id()  # partition number in the upper bits, position in the lower 33
    stored = written(rows.select("*", F.shiftright(places, 33).alias("_part"), (places % (1 << 33)).alias("_at")), "vectors")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return stored.join(F.broadcast(starts), "_part").withColumn("row", F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """Rows (row, vector array) as a matrix of blocks."""
    vectors = rows.select("row", array_to_vector("vector").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(ROWS_PER_BLOCK, width)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times the matrix.

    The product has one block. Summing it in several tasks first takes an argument of ``multiply``
    that only the Java class has.
    """
    java = lambda m: m._java_matrix_wrapper._java_model
    sums = max(1, math.ceil(blocks.numRowBlocks / BLOCKS_PER_SUM))
    product = java(blocks.transpose()).multiply(java(blocks), sums)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding) and component: vec_id, component and more.

    Components are numbered from 1 by falling variance. ``n`` is the number of vectors,
    ``deviation`` a vector's squared distance from the mean, times n squared (exact for whole
    numbers, null beyond a long), ``whitened`` its coordinate, ``explained`` the component's share of all
    variance, and ``identity_error`` how far the coordinates' covariance is from the identity at most.
    """
    spark = vectors.sparkSession
    known = vectors.where(finite("embedding")).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    kept = written(numbered(known), "numbered-vectors")
    sums = kept.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).orderBy("at").collect()
    empty = spark.createDataFrame([], _schema(vectors))
    n, width = kept.count(), len(sums)
    if not n or not width:
        return empty
    means = F.array(*[F.lit(r["sum"] / n) for r in sums])
    centred = F.zip_with("vector", means, lambda x, m: F.coalesce(x, F.lit(0.0)) - m)
    blocks = block_matrix(kept.select("row", centred.alias("vector")), width).persist(StorageLevel.MEMORY_AND_DISK)
    values, directions = np.linalg.eigh(scatter(blocks) / n)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * LEAST_SHARE]
    if not len(order):
        return empty
    weights = directions[:, order] / np.sqrt(values[order])
    local = DenseMatrix(width, len(order), weights.ravel(order="F"))
    onto = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, len(order))
    projected = blocks.multiply(onto).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(scatter(projected) / n - np.eye(len(order))).max())
    rows = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    coordinates = written(spark.createDataFrame(rows, "row long, coordinates array<double>"), "coordinates")
    total = F.array(*[F.lit(r["sum"]) for r in sums])
    apart = F.zip_with("vector", total, lambda x, s: (n * F.coalesce(x, F.lit(0.0)) - s).try_cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                          lambda a, x: F.try_add(a, F.try_multiply(x, x)).try_cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v)) for v in values[order] / values.sum()])
    each = kept.select("vec_id", "row", squares.alias("deviation")).join(coordinates, "row").select(
        "vec_id", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))


def _schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")
