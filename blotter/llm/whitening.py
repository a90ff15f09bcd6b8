"""Whitening of embeddings: projection on the leading directions, each scaled to variance one.

The directions are eigenvectors of the vectors' covariance. The covariance is
never built: each of its products with a block of columns is one distributed
pass over the centred vectors, and the eigenvector solver asks for few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.eigenvectors import leading_eigenvectors
from blotter.llm.totals import lists, total
from blotter.session import materialize

COMPONENTS = 32
#: Steps for each unit of an entry, and the number added to the steps, in the whole-number form of vectors.
STEPS, OFFSET = 64, 1_000_000
#: Entries of this size or more would not give exact sums.
TOO_LARGE = 1 << 20
#: Directions with less than this share of the largest variance hold only rounding errors.
NEGLIGIBLE = 1e-11


def in_steps(vectors: DataFrame) -> DataFrame:
    """Store vec_id and the vector as whole numbers: ``floor(64 * entry) + 1000000`` in column ``x``.

    Left out are vectors that are NULL, empty, hold a NULL, a NaN or an entry of
    2^20 or more, or differ in length from most.
    """
    usable = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < TOO_LARGE))
    rows = vectors.select("vec_id", "vector").where(F.coalesce(usable, F.lit(False)) & (F.size("vector") > 0))
    rows = materialize(
        rows.select("vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET).alias("x"))
    )
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (size["size"] if size else 0))


@dataclass
class Whitening:
    """What whitening needs to know about the vectors it was fitted to.

    ``centre`` holds the means' whole parts and ``sums`` the entries' sums after
    these are taken off, so that neither large tables nor large means cost digits.
    """

    count: int
    centre: np.ndarray
    sums: np.ndarray
    variance: float
    values: np.ndarray
    directions: np.ndarray

    def scores(self, steps: np.ndarray) -> np.ndarray:
        """Whitened form of vectors whose ``centre`` is taken off."""
        return (steps - self.sums / self.count) @ self.directions / np.sqrt(self.values)

    def deviations(self, steps: np.ndarray) -> list[Decimal]:
        """Exact squared distances from the mean, times the squared number of vectors."""
        squares, along = (steps * steps).sum(axis=1), steps @ self.sums
        n, rest = self.count, sum(int(s) ** 2 for s in self.sums)
        return [Decimal(n * n * a - 2 * n * b + rest) for a, b in zip(squares.tolist(), along.tolist())]


def _matrix(batch: pa.RecordBatch, centre: np.ndarray) -> np.ndarray:
    return lists(batch.column("x"))[0].reshape(-1, len(centre)) - centre


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the directions of largest variance of the vectors in column ``x``; None for an empty table."""
    first = rows.select("x").first()
    if first is None:
        return None
    guess = np.array(first["x"])
    size = len(guess)
    vectors = rows.select("x")

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        steps = _matrix(batch, guess)
        return np.r_[len(steps), steps.sum(axis=0)]

    count, *sums = (int(v) for v in total(vectors, counted, np.zeros(size + 1, np.int64)))
    nearest = [(2 * s + count) // (2 * count) for s in sums]
    centre = guess + np.array(nearest)
    sums = np.array([s - m * count for s, m in zip(sums, nearest)])
    mean = sums / count

    def product(columns: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            centred = _matrix(batch, centre) - mean
            return centred.T @ (centred @ columns)

        return total(vectors, part, np.zeros(columns.shape)) / count

    spread = total(vectors, lambda b: np.array([((_matrix(b, centre) - mean) ** 2).sum()]), np.zeros(1))
    values, directions = leading_eigenvectors(product, size, components)
    some = values > NEGLIGIBLE * values[0]
    return Whitening(count, centre, sums, float(spread[0]) / count, values[some], directions[:, some])


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's whitened form: vec_id, deviation decimal(38,0) and whitened array<double>."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch, model.centre)
            scores = model.scores(steps)
            offsets = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(model.deviations(steps), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel())),
                ],
                names=["vec_id", "deviation", "whitened"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x").mapInArrow(apply, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    size = len(model.values)

    def part(batch: pa.RecordBatch) -> np.ndarray:
        scores = model.scores(_matrix(batch, model.centre))
        return scores.T @ scores

    covariance = total(rows.select("x"), part, np.zeros((size, size))) / model.count
    return float(np.abs(covariance - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings' whitened entries, a row for each vector and component.

    A deviation beyond the range of a long is NULL. There are no rows if all
    vectors are equal, since no direction has any variance then.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    rows = in_steps(vectors)
    model = fit(rows)
    if model is None or not len(model.values):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    error = identity_error(rows, model)
    explained = F.array(*(F.lit(float(v)) for v in model.values / model.variance))
    return whitened(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
