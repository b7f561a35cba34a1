"""Whitening of embeddings: uncorrelated components of unit variance.

Each block of centred vectors is reduced to a triangular matrix by QR, and
these are merged in the same way until one is left for all vectors. Its
singular values and directions are those of the vectors themselves, found
without ever squaring them into a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.llm.bidiagonal import principal_directions

#: So many triangular matrices are merged by one task at a time.
MERGED_AT_ONCE = 256
#: Variances below this share of the largest are rounding errors.
LEAST_VARIANCE = 1e-24


@dataclass(frozen=True)
class Whitening:
    """What is known of the vectors it was fitted on. directions has a unit
    row for each component, the one with the largest variance first."""

    count: int
    sums: list[float]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """Square triangular matrix with the same singular values and directions."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def _reduce(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    so_far = np.zeros((len(mean), len(mean)))
    for batch in batches:
        rows = _rows(batch.column(0), len(mean)) - mean
        # In steps, so that a batch of wide vectors is not copied whole.
        for start in range(0, len(rows), 4 * len(mean)):
            so_far = _triangle(np.vstack([so_far, rows[start : start + 4 * len(mean)]]))
    yield pa.RecordBatch.from_arrays([pa.array([so_far.ravel()], pa.list_(pa.float64()))], names=["triangle"])


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """Find the components of the largest variance.

    Vectors that aren't usable() are left out, as are those that don't have the
    most common length (of equally common ones, the longest). Every other row
    counts, repeated ones each time. Components without variance are left out;
    without any vector there is nothing to fit, and the result is None. The
    input is read three times, so store it if it is costly to make.
    """
    good = vectors.where(usable(F.col(column)) & (F.size(column) > 0)).select(F.col(column).alias("vector"))
    lengths = good.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if not lengths:
        return None
    dimensions, count = lengths
    good = good.where(F.size("vector") == dimensions)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _rows(batch.column(0), dimensions).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(sums)], names=["at", "sum"])

    whole = good.schema["vector"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    added = good.mapInArrow(add_up, f"at long, sum {'long' if whole else 'double'}").groupBy("at").agg(F.sum("sum").alias("sum"))
    sums = [row["sum"] for row in added.orderBy("at").collect()]
    mean = np.array(sums, float) / count

    triangles = good.mapInArrow(partial(_reduce, mean=mean), "triangle array<double>")

    def merge(group: pa.Table) -> pa.Table:
        so_far = np.zeros((dimensions, dimensions))
        for triangle in group.column("triangle"):
            so_far = _triangle(np.vstack([so_far, np.array(triangle.as_py()).reshape(dimensions, dimensions)]))
        return pa.table({"triangle": pa.array([so_far.ravel()], pa.list_(pa.float64()))})

    for group in (F.floor(F.spark_partition_id() / MERGED_AT_ONCE), F.lit(0)):
        triangles = triangles.withColumn("part", group).groupBy("part").applyInArrow(merge, "triangle array<double>")
    triangle = np.array(triangles.first()["triangle"]).reshape(dimensions, dimensions)

    values, directions = principal_directions(triangle, components)
    kept = values > LEAST_VARIANCE * values.max(initial=0.0)
    return Whitening(count, sums, directions[kept], values[kept] / count, float((triangle**2).sum()) / count)


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add an array with the value of each component.

    It is NULL for vectors that the fit would have left out, and for all without
    a model. All rows and other columns stay; a column named as the output is
    replaced.
    """
    if model is None:
        return vectors.withColumn(output, F.lit(None).cast("array<double>"))
    mean = np.array(model.sums, float) / model.count
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T

    @F.arrow_udf("array<double>")
    def project(vector: pa.Array) -> pa.Array:
        values = (_rows(vector, len(mean)) - mean) @ scaled
        ends = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))

    # Python gets whole vectors only: the others are replaced before and after.
    fits = usable(F.col(column)) & (F.size(column) == len(mean))
    blank = F.array_repeat(F.lit(0), len(mean)).cast(vectors.schema[column].dataType)
    return vectors.withColumn(output, F.when(fits, project(F.when(fits, F.col(column)).otherwise(blank))))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest difference between the covariance of whitened rows and the
    identity matrix; None without rows."""
    first = whitened.select(F.size(column)).where(F.col(column).isNotNull()).first()
    if not first or not first[0]:
        return None
    pairs = [(i, j) for i in range(first[0]) for j in range(i + 1)]
    return max(abs(x) for x in whitened.agg(*(F.covar_pop(F.col(column)[i], F.col(column)[j]) - F.lit(float(i == j)) for i, j in pairs)).first())
