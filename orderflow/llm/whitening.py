"""Whitening of embeddings with MLlib's distributed matrices.

Centred vectors become the rows of a matrix that is cut into blocks. Its transpose times
itself gives the scatter of all distinct vectors, a small square matrix whose eigenvectors are
found locally. A second product turns every row into uncorrelated components of unit variance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import stored

STEPS = 256  # entries are rounded down to multiples of 1/256, so that equal vectors compare as equal
LARGEST = float(1 << 62)  # in steps; larger entries don't fit a long
BLOCK_ENTRIES = 1 << 17  # entries of one block, 1 MB as doubles
BLOCKS_PER_TASK = 16


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project each vector of ``vectors`` (vec_id, embedding) on its leading whitened components.

    Means and variances are those of the distinct vectors, each counted once. Returns per
    usable row:

    - ``vec_id``;
    - ``whitened``: one value per component, by falling variance;
    - ``explained``: the share of all variance that each component holds;
    - ``n``: the number of distinct vectors;
    - ``deviation``: the squared distance of n times the vector from the sum of all, in steps,
      exact, or null beyond 38 digits;
    - ``identity_error``: the largest entry by which the covariance of the whitened values
      differs from the identity.

    Left out are rows without a vector, with null, non-finite or too large entries, or of
    another length than most. Repeated rows each get their row, and an empty table gives
    none. Directions without variance are no components, so equal vectors alone give empty
    lists. Other columns are ignored.
    """
    steps = _whole_steps(vectors)
    length = steps.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        none = steps.selectExpr("vec_id", "cast(null as decimal(38,0)) deviation", "cast(null as array<double>) whitened")
        return _described(none, 0, [], 0.0)
    d = length["d"]
    rows, n_rows = _numbered(steps.filter(F.size("x") == d))
    height = max(1, BLOCK_ENTRIES // d)
    distinct = stored(rows.groupBy("x").agg(F.min("index").alias("index")), "vectors")
    n, total = _sums(distinct, d)
    mean = [value / n for value in total]

    scatter = _scatter(_centred(distinct, mean, n_rows, height))
    axes, explained = _components(scatter / n, components)
    values = _projected(_centred(rows, mean, n_rows, height), axes)
    known = stored(rows.select("vec_id", "index", _deviation(n, total).alias("deviation")).join(values, "index"), "whitened")
    error = _identity_error(known.join(distinct.select("index"), "index"), len(explained), n)
    return _described(known, n, explained, error)


def _described(rows: DataFrame, n: int, explained: list[float], error: float) -> DataFrame:
    shares = F.array(*[F.lit(share) for share in explained]).cast("array<double>")
    return rows.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares.alias("explained"), F.lit(error).alias("identity_error"),
    )


def _whole_steps(vectors: DataFrame) -> DataFrame:
    """Each usable vector as ``x``, its entries counted in whole steps."""
    scaled = F.transform("embedding", lambda c: c.cast("double") * STEPS)
    usable = F.size("scaled") > 0
    usable &= F.forall("scaled", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return (
        vectors.select("vec_id", scaled.alias("scaled")).filter(usable)
        .select("vec_id", F.transform("scaled", lambda c: F.floor(c)).alias("x"))
    )


def _numbered(steps: DataFrame) -> tuple[DataFrame, int]:
    """Number the vectors without gaps: each task's rows follow those of the task before."""
    held = stored(steps.withColumn("id", F.monotonically_increasing_id()), "vectors")
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    sizes = held.groupBy(part.alias("part")).count().orderBy("part").collect()  # one per task
    begins = np.cumsum([0, *(row["count"] for row in sizes)]).tolist()
    offsets = steps.sparkSession.createDataFrame([(row["part"], begin) for row, begin in zip(sizes, begins)], "part long, begin long")
    numbered = held.withColumn("part", part).join(F.broadcast(offsets), "part")
    return numbered.select("vec_id", "x", (F.col("begin") + place).alias("index")), begins[-1]


def _sums(distinct: DataFrame, d: int) -> tuple[int, list[int]]:
    """The number of distinct vectors and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            if len(x) and int(np.abs(x).max()) * len(x) >= 1 << 63:
                x = x.astype(object)  # Python's integers don't overflow
            totals = [len(x), *map(int, x.sum(axis=0))]
            yield pa.record_batch({"place": pa.array(range(d + 1), pa.int32()), "total": pa.array(totals, pa.decimal128(38, 0))})

    sums = distinct.select("x").mapInArrow(add, "place int, total decimal(38,0)")
    n, *total = (int(row["total"]) for row in sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    return n, total


def _centred(rows: DataFrame, mean: list[float], n_rows: int, height: int) -> BlockMatrix:
    """The vectors minus their mean, each in the row of its index; other rows are zero."""
    vector = array_to_vector(F.zip_with("x", F.lit(mean), lambda value, middle: value - middle))
    spread = rows.select("index", "x").repartition(-(-n_rows // (height * BLOCKS_PER_TASK)))
    indexed = MLUtils.convertVectorColumnsFromML(spread.select("index", vector.alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n_rows, len(mean)).toBlockMatrix(height, len(mean))


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The result is one block, which one task would compute from all rows. The number of
    splits, which only the JVM method takes, deals the rows to many tasks and adds up their
    products.
    """
    splits = -(-centred.numRows() // (centred.rowsPerBlock * BLOCKS_PER_TASK))
    turned = centred.transpose()
    product = turned._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def _components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, list[float]]:
    """The leading eigenvectors, each over the root of its eigenvalue, and their shares of the variance."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > max(values[0], 0) * len(values) * np.finfo(float).eps
    k = min(most, int(real.sum()))
    return vectors[:, :k] / np.sqrt(values[:k]), (values[:k] / np.trace(covariance)).tolist() if k else []


def _projected(centred: BlockMatrix, axes: np.ndarray) -> DataFrame:
    """Multiply all rows by ``axes``; returns (index, whitened)."""
    spark = SparkSession.active()
    d, k = axes.shape
    scale = axes if k else np.zeros((d, 1))
    right = spark.sparkContext.parallelize([((0, 0), DenseMatrix(d, scale.shape[1], scale.ravel(order="F")))], 1)
    product = centred.multiply(BlockMatrix(right, d, scale.shape[1])).toIndexedRowMatrix()
    return spark.createDataFrame(product.rows.map(lambda row: (row.index, row.vector.toArray()[:k].tolist())), "index long, whitened array<double>")


def _deviation(n: int, total: list[int]) -> Column:
    def whole(value: Column) -> Column:
        return value.cast("decimal(38,0)")

    away = F.zip_with("x", F.array(*[whole(F.lit(str(value))) for value in total]), lambda value, middle: whole(F.try_subtract(whole(F.try_multiply(whole(value), whole(F.lit(str(n))))), middle)))
    return F.aggregate(away, whole(F.lit("0")), lambda known, value: whole(F.try_add(known, whole(F.try_multiply(value, value)))))


def _identity_error(distinct: DataFrame, k: int, n: int) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity."""
    if not k:
        return 0.0
    z = [F.get("whitened", F.lit(i)) for i in range(k)]
    mean = distinct.agg(*[F.sum(value) / n for value in z]).first()
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    products = distinct.agg(*[F.sum((z[i] - mean[i]) * (z[j] - mean[j])) / n for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, products))
