"""Whiten embeddings by their leading principal components.

The components come from Chebyshev-filtered subspace iteration. Each round
applies a polynomial of the covariance to a block of vectors: its recurrence
needs only products with the centred data, one distributed pass each, and it
shrinks what belongs to the lower part of the spectrum. Orthogonal factors and a
Rayleigh-Ritz step follow, until every wanted pair's residual certifies it. The
covariance itself is never formed, and only blocks of vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_text_table

COMPONENTS = 32
# Entries become whole numbers: STEPS to the unit, counted from SHIFT, so sums are exact.
STEPS, SHIFT = 64, 1_000_000
DEGREE, ROUNDS = 12, 60
# A pair is certified when its residual is at most this part of the largest eigenvalue.
CERTIFIED = 1e-13
# Components with less than this part of the largest variance are rounding errors.
FLAT = 1e-12


def usable(vector: str) -> Column:
    """Whether a vector is there, not empty and all of its entries are finite numbers."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, entry_ok), F.lit(False))


def whole_numbers(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(F.lit(STEPS) * c.cast("double")) + F.lit(SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """Entries ``(at, value)`` of many tasks added up by Spark: ``size`` numbers reach the driver."""
    out = np.zeros(size)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def column_sums(rows: DataFrame, dims: int) -> list[int]:
    """Exact sums of each dimension of ``x``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for b in batches:
            if b.num_rows:
                total += _matrix(b.column(0)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total)], names=["at", "value"])

    sums = rows.select("x").mapInArrow(add, "at int, value long")
    found = dict(sums.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    return [int(found[i]) for i in range(dims)]


class CentredData:
    """Products of the covariance with blocks of vectors, each one pass over the stored rows."""

    def __init__(self, rows: DataFrame, n: int, sums: list[int]) -> None:
        self.rows, self.n, self.dims = rows.select("x"), n, len(sums)
        # The mean less SHIFT, so that nothing is lost where numbers nearly cancel.
        self.offset = np.array([(s - n * SHIFT) / n for s in sums])

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``."""
        offset, width = self.offset, block.shape[1]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for b in batches:
                if b.num_rows:
                    centred = (_matrix(b.column(0)) - SHIFT) - offset
                    total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["at", "value"])

        total = _summed(self.rows.mapInArrow(multiply, "at int, value double"), self.dims * width)
        return total.reshape(self.dims, width) / self.n

    def trace(self) -> float:
        offset = self.offset

        def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((((_matrix(b.column(0)) - SHIFT) - offset) ** 2).sum() for b in batches if b.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([float(total)])], names=["at", "value"])

        return float(_summed(self.rows.mapInArrow(squares, "at int, value double"), 1)[0]) / self.n


def leading_components(data: CentredData, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, their unit vectors, and the covariance times these.

    Half as many vectors again take part, so that the filter parts what is wanted
    from what isn't. The spectrum below the least Ritz value is damped: on it the
    Chebyshev polynomial stays within one, above it grows fast. Raises an error
    if a pair can't be certified.
    """
    size = min(data.dims, wanted + max(8, wanted // 2))
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((data.dims, size)))[0]
    for _ in range(ROUNDS):
        image = data.times(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if (residual <= CERTIFIED * max(values[0], 0)).all():
            return values[:wanted], basis[:, :wanted], image[:, :wanted]
        # Map the unwanted part, from 0 to the least Ritz value, to [-1, 1], and run the recurrence.
        half = max(values[-1], FLAT * values[0]) / 2
        before, now = basis, image / half - basis
        for _ in range(DEGREE - 1):
            # Columns grow at different rates; one common scale keeps the recurrence and avoids overflow.
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
            before, now = now, 2 * (data.times(now) / half - now) - before
        basis = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {ROUNDS} rounds: residuals up to {residual.max():g}")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened value on every leading component, one row each.

    Vectors that are null, empty or hold null or non-finite entries take no part,
    nor do those shorter than the longest. Repeated rows and rows with null or equal
    ids count and are returned like any other. Components without variance are left
    out, so a table of equal vectors, or without vectors, gives no rows. ``deviation`` is
    exact: a sum beyond a long fails the job. Columns: the id, ``component`` from 1,
    ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.
    """
    names = [F.col(id_col).alias("_id"), whole_numbers(vector_col).alias("x")]
    rows = vectors.where(usable(vector_col)).select(*names)
    id_type = vectors.schema[id_col].dataType.simpleString()
    out = (f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")
    dims = rows.agg(F.max(F.size("x"))).first()[0]
    if not dims:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.where(F.size("x") == dims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, sums = rows.count(), column_sums(rows, dims)
        data = CentredData(rows, n, sums)
        trace = data.trace()
        if trace <= 0:
            return vectors.sparkSession.createDataFrame([], out)
        values, basis, image = leading_components(data, min(components, dims))
    finally:
        rows.unpersist()
    some = values > FLAT * values[0]
    values, basis, image = values[some], basis[:, some], image[:, some]
    scaled = basis / np.sqrt(values)
    error = float(np.abs(scaled.T @ (image / np.sqrt(values)) - np.eye(len(values))).max())
    offset, explained = data.offset, values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for b in batches:
            if b.num_rows:
                scores = ((_matrix(b.column(1)) - SHIFT) - offset) @ scaled
                each = np.repeat(np.arange(b.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), b.num_rows)),
                     pa.array(np.full(len(each), n)), b.column(2).take(pa.array(each)), pa.array(scores.ravel()),
                     pa.array(np.tile(explained, b.num_rows)), pa.array(np.full(len(each), error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    gap = lambda x, s: (F.lit(n).cast("long") * x - s) * (F.lit(n).cast("long") * x - s)
    total = F.array(*[F.lit(s).cast("long") for s in sums])
    deviation = F.aggregate(F.zip_with("x", total, gap), F.lit(0).cast("long"), lambda a, d: a + d)
    return rows.select("_id", "x", deviation.alias("deviation")).mapInArrow(project, out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings by their 32 leading components."""
    return whiten(read_text_table(spark, data_dir, "embeddings"))
