"""Whitened vectors: uncorrelated components of equal variance.

Vectors are rows of a distributed block matrix.  Its transpose times itself
gives the scatter matrix, whose size depends only on the vectors' dimension;
its eigenvectors are found on the driver.  Multiplying the block matrix by
them, each divided by the root of its eigenvalue, gives the whitened rows.

Entries are put on a grid first, as whole numbers, so that sums, and with them
the centre, are exact whatever the order of rows.  Rows with a null vector, or
one with null or non-finite entries, are left out, and repeated rows count
each time.  Vectors of different lengths have no covariance with each other:
each length is a fit of its own.  Components that do not vary have no
whitened value and are left out.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm.tables import stored

#: Steps of the grid in one unit of a vector's entries, and the number put at zero.
STEPS, ZERO = 64, 1_000_000
#: Rows of a block of the matrix.
BLOCK_ROWS = 1024
#: Eigenvalues below this share of the largest are rounding errors of a component that does not vary.
LEAST_SHARE = 1e-12

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def on_grid(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, x, size) for the usable vectors, their entries as whole steps of the grid."""
    entries = F.transform(vector, lambda v: v.cast("double"))
    usable = F.col(vector).isNotNull() & ~F.exists(entries, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    x = F.transform(entries, lambda v: F.floor(v * STEPS).cast("long") + ZERO)
    return rows.where(usable & (F.size(vector) > 0)).select(F.col(key).alias("id"), x.alias("x"), F.size(vector).alias("size"))


def numbered(rows: DataFrame) -> DataFrame:
    """Stored rows with ``index``, counting from 0 without gaps, so that blocks are full."""
    place = F.monotonically_increasing_id()
    placed = stored(rows.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "vectors")
    sizes = placed.groupBy("part").count().orderBy("part").collect()
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    starts = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, before, strict=False)], "part long, start long")
    return placed.join(F.broadcast(starts), "part").withColumn("index", F.col("start") + F.col("place")).drop("part", "start", "place")


def block_matrix(rows: DataFrame, entries: str, size: int) -> BlockMatrix:
    """The matrix with the rows' entries, an array of doubles, at their ``index``."""
    indexed = rows.select("index", array_to_vector(entries).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector")).toBlockMatrix(BLOCK_ROWS, size)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times the matrix.

    The sum over rows is split, since all blocks would otherwise meet in the
    one task that holds the product's only block.
    """
    splits = max(1, min(matrix.numRowBlocks, matrix.blocks.getNumPartitions()))
    java = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened_rows(vectors: DataFrame, size: int, components: int) -> DataFrame:
    """The result for vectors (id, x) of one length."""
    spark = vectors.sparkSession
    sums = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("sum"), F.count("*").alias("n")).orderBy("i").collect()
    n = sums[0]["n"]
    total = F.array(*(F.lit(row["sum"]) for row in sums))
    centred = F.zip_with("x", total, lambda v, s: v * n - s)
    squares = F.aggregate(centred, F.lit(0).cast("decimal(38,0)"), lambda all_, v: (all_ + v.cast("decimal(19,0)") * v).cast("decimal(38,0)"))
    rows = numbered(vectors.select("id", F.transform(centred, lambda v: v / n).alias("entries"), squares.cast("long").alias("deviation")))
    matrix = block_matrix(rows, "entries", size)
    covariance = scatter(matrix) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * LEAST_SHARE).sum())
    if not kept:
        return nothing(spark, vectors)
    whitening = axes[:, :kept] / np.sqrt(values[:kept])
    local = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, kept, whitening.ravel(order="F")))])
    product = matrix.multiply(BlockMatrix(local, size, kept)).toIndexedRowMatrix()
    projected = stored(product.rows.map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, whitened array<double>"), "whitened")
    identity_error = float(np.abs(scatter(block_matrix(projected, "whitened", kept)) / n - np.eye(kept)).max())
    explained = F.array(*(F.lit(float(v)) for v in values[:kept] / np.trace(covariance)))
    long = rows.select("id", "index", "deviation").join(projected, "index").select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return long.select(
        "id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("i")].alias("explained"), F.lit(identity_error).alias("identity_error")
    )


def nothing(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    return spark.createDataFrame([], f"id {vectors.schema['id'].dataType.simpleString()}, {RESULT}")


def whiten(rows: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error), one row per vector and component.

    Components are numbered from 1 by falling variance.  ``deviation`` is the
    squared distance of a vector from the centre in grid steps times n, exactly;
    ``explained`` the component's share of all variance; ``identity_error`` how
    far the covariance of the whitened rows is from the identity matrix.
    """
    vectors = stored(on_grid(rows, key, vector), "vectors-on-grid")
    sizes = [row["size"] for row in vectors.select("size").distinct().orderBy("size").collect()]
    parts = [whitened_rows(vectors.where(F.col("size") == size), size, components) for size in sizes]
    return functools.reduce(DataFrame.unionByName, parts or [nothing(rows.sparkSession, vectors)]).withColumnRenamed("id", key)
