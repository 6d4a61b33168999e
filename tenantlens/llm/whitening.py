"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are rounded to 1/64, so that sums and products over any number of vectors are
exact whole numbers and do not depend on how rows are dealt to tasks. Tasks pass on
sums by dimension and by pair of dimensions, which Spark adds up. Only that covariance
reaches the driver, whose size depends on the number of dimensions alone. Its
eigenvectors are found in single precision and refined beyond double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.eigen import WIDE, refined_eigenvectors

STEPS, SHIFT = 64, 1_000_000
#: Larger entries count as this much, which keeps all products exact.
LARGEST = 1 << 16
#: Rows whose products are added up at once; their sums stay below 2**53, where doubles are exact.
ROWS = 128
#: Components with less than this part of the largest variance hold only rounding and cannot be whitened.
LEAST_VARIANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``centre`` is the rounded mean, ``rest`` the sum of what the vectors exceed it by."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def scale(self, kept: int) -> tuple[np.ndarray, np.ndarray]:
        """(mean above the centre, matrix) that whiten a centred vector."""
        roots = np.sqrt(self.variances[:kept])
        return (self.rest.astype(WIDE) / self.n).astype(float), (self.directions[:, :kept] / roots).astype(float)


def _steps(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, whole numbers) of the vectors without null or non-finite entries, for each length or only one."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    begins = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist() if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        matrix = values[begins[rows][:, None] + np.arange(length)].astype(float)
        good = np.isfinite(matrix).all(1)
        yield rows[good], np.floor(np.clip(matrix[good], -LARGEST, LARGEST) * STEPS).astype(np.int64) + SHIFT


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """(number, sum) of the vectors of the most frequent length; of equally frequent ones the greatest counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _steps(batch.column("embedding")):
                size = matrix.shape[1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, len(matrix))),
                                                  pa.array(matrix.sum(0))], ["size", "place", "n", "total"])

    found = vectors.mapInArrow(add, "size long, place long, n long, total long")
    found = found.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    best = found.where("place = 0").orderBy(F.desc("n"), F.desc("size")).limit(1).select("size")
    rows = sorted(found.join(F.broadcast(best), "size").collect(), key=lambda r: r.place)  # one row a dimension
    return (rows[0].n if rows else 0), np.array([int(r.total) for r in rows], object)


def _covariance(vectors: DataFrame, n: int, total: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Covariance of the vectors, from exact sums of products of centred entries."""
    size = len(centre)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _steps(batch.column("embedding"), size):
                centred = (matrix - centre).astype(float)
                products = np.zeros((size, size), np.int64)
                for begin in range(0, len(centred), ROWS):
                    part = centred[begin: begin + ROWS]
                    products += (part.T @ part).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, upper), pa.array(products[upper])], ["i", "j", "product"])

    found = vectors.mapInArrow(multiply, "i long, j long, product long").groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product"))
    rest = [int(t) - n * int(c) for t, c in zip(total, centre)]
    covariance = np.zeros((size, size), WIDE)
    for i, j, product in found.collect():  # one row a pair of dimensions
        exact = Fraction(n * int(product) - rest[i] * rest[j], n * n)
        near = WIDE(float(exact))
        covariance[i, j] = covariance[j, i] = near + WIDE(float(exact - Fraction(float(near))))
    return covariance


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on all vectors of ``vectors`` (embedding) that are whole and finite; None without any.

    Vectors of another length than most are left out.
    """
    n, total = _sums(vectors)
    if not n:
        return None
    centre = np.array([(2 * int(t) + n) // (2 * n) for t in total], np.int64)
    covariance = _covariance(vectors, n, total, centre)
    variances, directions = refined_eigenvectors(covariance)
    useful = int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum())
    rest = np.array([int(t) - n * int(c) for t, c in zip(total, centre)], np.int64)
    return Whitening(n, centre, rest, variances[:useful], directions[:, :useful], float(np.trace(covariance)))


def whitened_vectors(vectors: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """(vec_id, deviation, whitened) of the vectors that ``fitted`` can take.

    ``deviation`` is the exact sum over all dimensions of (n * x - S)**2, where x is a
    rounded entry and S its sum over all vectors. ``whitened`` has one number for each
    of the first ``components`` components, or fewer if the vectors vary in fewer
    directions. Repeated rows and null ids are kept.
    """
    kept = min(components, len(fitted.variances))
    mean, matrix = fitted.scale(kept)
    n, centre, rest = fitted.n, fitted.centre, fitted.rest
    rest_squares = sum(int(r) ** 2 for r in rest)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in _steps(batch.column("embedding"), len(centre)):
                centred = steps - centre
                squares, mixed = (centred**2).sum(1).tolist(), [int(m) for m in centred.astype(object) @ rest.astype(object)]
                deviations = [Decimal(n * n * square - 2 * n * mix + rest_squares) for square, mix in zip(squares, mixed)]
                found = (centred - mean) @ matrix
                offsets = pa.array(np.arange(len(rows) + 1) * kept, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(deviations, pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["vec_id", "deviation", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.mapInArrow(whiten, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` less the identity."""
    pairs = np.triu_indices(components)
    names = ["i", "j", "n", "product", "left", "right"]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("whitened").flatten().to_numpy().reshape(-1, components)
            sums, count = values.sum(0), np.full(len(pairs[0]), len(values))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*pairs, count, (values.T @ values)[pairs], sums[pairs[0]], sums[pairs[1]]))], names)

    sums = whitened.select("whitened").mapInArrow(multiply, "i long, j long, n long, product double, left double, right double")
    sums = sums.groupBy("i", "j").agg(*(F.sum(name).alias(name) for name in names[2:]))
    entry = F.col("product") / F.col("n") - F.col("left") / F.col("n") * F.col("right") / F.col("n")
    return sums.agg(F.max(F.abs(entry - (F.col("i") == F.col("j")).cast("int")))).first()[0] or 0.0


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The first whitened components of all ``vectors`` (vec_id, embedding), one row for each vector and component.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted),
    deviation (see ``whitened_vectors``), whitened, explained (share of the total
    variance) and identity_error (how far the covariance of the result is from the
    identity). Vectors that are null, empty, or hold null or non-finite entries are
    left out, and so are vectors of another length than most. Directions without
    variance have no component, so a table of equal vectors gives no rows.
    """
    fitted = fit_whitening(vectors.select("embedding"))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not fitted or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    found = whitened_vectors(vectors, fitted, components)
    kept = min(components, len(fitted.variances))
    shares = F.array(*(F.lit(float(v) / fitted.total) for v in fitted.variances[:kept]))
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return rows.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("k")).alias("explained"), F.lit(identity_error(found, kept)).alias("identity_error"))


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of the embeddings table."""
    rows = whitened_components(spark.read.parquet(f"{root}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
