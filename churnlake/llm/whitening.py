"""Whitening of embeddings: rows turned and scaled so that their covariance is the identity.

Rows are numbered and laid out as the blocks of a distributed matrix. The centred matrix times its own
transpose gives the scatter, whose eigenvectors are found locally: it has one row per dimension, however
many vectors there are. A second block multiplication projects every row.

Vectors hold whole numbers (fixed point). Their sums are then exact, so mean and result do not depend on
the order in which executors add.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import written

#: Rows of a block.
BLOCK = 1024
COMPONENTS = 16
#: Directions with less than this share of the largest variance hold rounding errors only.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """What the distinct vectors say: their number and sums, and the leading directions with their variances."""

    n: int = 0
    sums: list[int] = field(default_factory=list)
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    total_variance: float = 0.0


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def fixed_point(vector: str, steps: int, shift: int = 0) -> Column:
    """Entries as whole numbers of 1/`steps`, rounded down, plus `shift`."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + F.lit(shift).cast("long"))


def differences(vector: str, n: int, sums: list[int]) -> Column:
    """`n` times the distance of each entry from the mean, in whole numbers."""
    return F.zip_with(vector, F.array(*(F.lit(x).cast("long") for x in sums)), lambda x, s: x * n - s)


def numbered(rows: DataFrame) -> DataFrame:
    """`rows`, written down, with a gap-free `row` number from 0.

    A task's rows follow those of the tasks before it, so only one count per task is added up.
    """
    rows = written(rows.withColumn("line", F.monotonically_increasing_id()), "vectors")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.shiftright("line", 33).alias("task")).agg(F.count("*").alias("lines"))
        .select("task", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start"))
    )
    within = F.col("line").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        rows.join(F.broadcast(starts), F.shiftright("line", 33) == F.col("task"))
        .withColumn("row", F.col("start") + within).drop("line", "task", "start")
    )


def as_matrix(rows: DataFrame, height: int, width: int) -> BlockMatrix:
    """`rows` (`row` and `vector`, an array of doubles) as a distributed matrix; rows left out are zero."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, height, width).toBlockMatrix(BLOCK, width)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The matrix' transpose times itself, its row blocks dealt over `tasks` whose products are added.

    PySpark's own `multiply` has no argument for that and sends all blocks to the task of the result.
    """
    left = matrix.transpose()
    product = left._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, left.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def times(matrix: BlockMatrix, small: np.ndarray) -> DataFrame:
    """`row` and `vector` of the matrix times a small one."""
    sc = SparkContext.getOrCreate()
    block = DenseMatrix(*small.shape, small.ravel(order="F"))
    product = matrix.multiply(BlockMatrix(sc.parallelize([((0, 0), block)], 1), *small.shape)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("vector"))


def covariance(rows: DataFrame, n: int, height: int, width: int) -> np.ndarray:
    """Covariance of `n` centred `rows`, with divisor `n`."""
    return scatter(as_matrix(rows, height, width), rows.sparkSession.sparkContext.defaultParallelism) / n


def learn(rows: DataFrame, height: int, components: int) -> tuple[Whitening, DataFrame]:
    """The whitening of the distinct vectors of `rows` (`row`, `vector`), and the row of each such vector."""
    distinct = written(rows.groupBy("vector").agg(F.min("row").alias("row")), "distinct-vectors")
    entries = distinct.select(F.posexplode("vector").alias("place", "entry"))
    totals = entries.groupBy("place").agg(F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    if not totals:
        return Whitening(), distinct.select("row")
    n, sums = totals[0]["n"], [x["total"] for x in totals]
    away = distinct.select("row", F.transform(differences("vector", n, sums), lambda x: x.cast("double") / n).alias("vector"))
    values, vectors = np.linalg.eigh(covariance(away, n, height, len(sums)))
    order = [x for x in np.argsort(-values)[:components] if values[x] > LEAST_SHARE * values.max()]
    return Whitening(n, sums, values[order], vectors[:, order], float(values.sum())), distinct.select("row")


def whiten(vectors: DataFrame, id_column: str, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """`id`, `vector` and `whitened` (up to `components` values) of each row, the fit, and its error.

    `vector` holds whole numbers, null nowhere, as many in every row as in the longest; rows with a null
    or shorter vector are left out. Mean and covariance (divisor n) are those of the distinct vectors, so
    copies weigh nothing. Components come by falling variance, with either sign; directions in which the
    vectors do not vary are left out. The error is the largest entry by which the covariance of the
    whitened distinct vectors, measured on the rows, departs from the identity. Rows that repeat an id
    are rows of their own. An empty table, or one with a single distinct vector, gives an empty result.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
    width = given.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = numbered(given.where(F.size("vector") == max(width, 1)))
    height = rows.count()
    fit, distinct = learn(rows, height, components)
    if not len(fit.variances):
        return rows.select("id", "vector", F.array().cast("array<double>").alias("whitened")).limit(0), fit, 0.0
    away = rows.select("row", F.transform(differences("vector", fit.n, fit.sums), lambda x: x.cast("double") / fit.n).alias("vector"))
    turned = written(times(as_matrix(away, height, width), fit.directions / np.sqrt(fit.variances)), "whitened")
    measured = covariance(turned.join(distinct, "row", "left_semi"), fit.n, height, len(fit.variances))
    error = float(np.abs(measured - np.eye(len(measured))).max())
    return rows.join(turned.withColumnRenamed("vector", "whitened"), "row").select("id", "vector", "whitened"), fit, error
