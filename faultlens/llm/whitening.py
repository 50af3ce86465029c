"""Whitening of embedding vectors: uncorrelated components of unit variance, strongest first.

The directions are fitted on the distinct vectors, so that copies don't weigh more.  Every task
centres its rows and reduces them, block by block, to one small triangular factor.  Stacked
factors reduce in the same way, so whatever the number of rows, the driver only gets a few
matrices as wide as the vectors.  The singular values of the last factor give the variances,
which keeps twice the digits that a covariance matrix would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.bidiagonal import right_singular
from faultlens.llm.storage import stored

STEPS = 64
#: Grid positions beyond this can't be summed exactly; rows with such entries are left out.
FARTHEST = 1 << 31
BLOCK_ROWS = 4096
LAST_FACTORS = 16
#: Directions whose deviation is below this share of the greatest are rounding errors.
LEAST_DEVIATION = 1e-10


def grid_positions(vector: Column, steps: int = STEPS) -> Column:
    """Each entry as a whole number of steps, rounded down; null if the vector or an entry is unusable."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) * steps < FARTHEST))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def triangular_factor(blocks: Iterator[np.ndarray]) -> np.ndarray:
    """The triangular factor of all rows in ``blocks``, taken a block at a time."""
    factor = None
    for block in blocks:
        for first in range(0, len(block), BLOCK_ROWS):
            part = block[first : first + BLOCK_ROWS]
            factor = np.linalg.qr(part if factor is None else np.vstack([factor, part]), mode="r")
    return np.empty((0, 0)) if factor is None else factor


def _factors(rows_of: Callable[[pa.RecordBatch], np.ndarray]):
    """Arrow batches to the rows of one triangular factor, each with its place in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = triangular_factor(rows_of(b) for b in batches if b.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(factor)), pa.int32()), pa.array(list(factor), pa.list_(pa.float64()))], ["at", "row"])

    return run


def reduced_factor(rows: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The triangular factor of a whole table; ``rows_of`` makes a matrix of an Arrow batch."""
    shape = "at int, row array<double>"
    factors = stored(rows.mapInArrow(_factors(rows_of), shape), "factors")
    few = factors.repartition(LAST_FACTORS, "at").mapInArrow(_factors(lambda b: _rows(b.column(1))), shape)
    return triangular_factor(iter([np.array([r["row"] for r in few.collect()])]))


@dataclass
class Whitening:
    """Fitted directions: ``directions[:, k] / deviations[k]`` maps centred rows to component k + 1."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Rows minus the mean; whole steps are taken off first, so nothing is lost to rounding."""
        return (grid - self.sums // self.n) - (self.sums % self.n) / self.n

    def components(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.directions / self.deviations)

    def distances(self, grid: np.ndarray) -> list[int]:
        """Each row's squared distance from the mean times n², exactly."""
        near, rest = grid - self.sums // self.n, self.sums % self.n
        farthest = int(np.abs(near).max(initial=0))
        if farthest * max(farthest, self.n) * near.shape[1] >= 1 << 62:  # sums would overflow, so take Python's integers
            near, rest = near.astype(object), rest.astype(object)
        squares, crossed = (near * near).sum(axis=1).astype(object), (near @ rest).astype(object)
        return list(self.n**2 * squares - 2 * self.n * crossed + sum(int(r) ** 2 for r in rest))


def fit_whitening(distinct: DataFrame, most: int) -> Whitening | None:
    """Fit up to ``most`` components on a table with one column ``grid`` of equally long vectors."""
    sums = distinct.select(F.posexplode("grid").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"), F.count("*").alias("n"))
    columns = sorted(sums.collect())
    if not columns:
        return None
    start = Whitening(columns[0]["n"], np.array([c["total"] for c in columns]), np.empty(0), np.empty(0), np.empty(0))
    factor = reduced_factor(distinct, lambda b: start.centred(_rows(b.column(0))))
    width = len(columns)
    values, directions = right_singular(np.vstack([factor, np.zeros((width - len(factor), width))]), most)
    used = int((np.sqrt(values[:most]) > LEAST_DEVIATION * np.sqrt(values[0])).sum())
    return Whitening(start.n, start.sums, directions[:, :used], np.sqrt(values[:used] / start.n), values[:used] / max(values.sum(), 1e-300))


def whiten(embeddings: DataFrame, components: int = 16, steps: int = STEPS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``whitened``, and how the fit went.

    Vectors are first put on a grid of 1 / ``steps``, which makes equal ones comparable and sums
    exact.  Left out are rows whose vector is null, empty, holds a null, an infinite or no number
    or one beyond 2^31 steps, or has another length than most.  Repeated rows and ids each get
    their row.  ``whitened`` has up to ``components`` entries; directions without variance are
    left out, so a table of equal vectors gives empty lists.

    ``n`` is the number of distinct vectors, ``deviation`` the exact sum of (n * x - sum)² over
    the entries, as a decimal, ``explained`` each component's share of the variance, and
    ``identity_error`` the greatest entry of the whitened vectors' covariance minus the identity.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_column).alias("id"), grid_positions(F.col(vector_column), steps).alias("grid")).where("grid IS NOT NULL")
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("grid").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    shape = f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], shape)
    rows = rows.where(F.size("grid") == lengths["length"])
    distinct = stored(rows.select("grid").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components)
    used = len(fit.deviations)
    error = 0.0
    if used:
        factor = reduced_factor(distinct, lambda b: fit.components(_rows(b.column(0))))
        error = float(np.abs(factor.T @ factor / fit.n - np.eye(used)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = _rows(batch.column(1))
                exact = pa.array([d if d < 10**38 else None for d in fit.distances(grid)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column(0), exact, pa.array(list(fit.components(grid)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    made = rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.lit([float(x) for x in fit.explained]) if used else F.array().cast("array<double>")
    return made.select("id", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
