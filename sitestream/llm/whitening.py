"""Whiten vectors: uncorrelated components of variance one, strongest first.

Two passes over all vectors give the exact sums and then the covariance, which
is centred before anything is multiplied, so a large common offset costs no
precision. The matrix grows with the dimensions only, never with the rows; its
eigenvectors are found on the driver and sent to the tasks that project the
vectors.

The eigenvectors come from spectral divide and conquer. The polar factor of the
covariance less a shift has the eigenvalues 1 and -1, which tells the directions
above the shift from those below. Each side is a smaller problem of its own. The
factor is computed with the QR-based dynamically weighted Halley iteration
(QDWH), which needs six rounds at most and only stable steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, free_name, lists, sum_arrays, with_columns

EPSILON = np.finfo(np.float64).eps


class Whitening(NamedTuple):
    """What is known of the vectors that a model was fitted to."""

    count: int
    sums: np.ndarray  # by dimension, exact for vectors of integers
    axes: np.ndarray  # one column a component: its unit eigenvector
    variances: np.ndarray  # of the components, falling
    total: float  # variance over all dimensions


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors, with the signs of its eigenvalues."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPSILON / np.sqrt(size)  # a bound below the singular values that count
    while abs(1 - low) > 4 * EPSILON:
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthonormal basis whose first columns span the eigenvectors above a shift, and how many those are.

    None if no shift inside the spectrum tells the eigenvalues apart.
    """
    size, diagonal = len(matrix), np.diag(matrix)
    for shift in (np.median(diagonal), diagonal.mean(), diagonal.max() * 0.75 + diagonal.min() * 0.25, diagonal.max() * 0.25 + diagonal.min() * 0.75):
        shifted = matrix - shift * np.eye(size)
        if not np.linalg.norm(shifted):
            continue
        above = (polar_factor(shifted) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:  # else the shift meets an eigenvalue
            basis = np.random.default_rng(size).standard_normal((size, rank))
            for _ in range(2):
                basis, _ = np.linalg.qr(above @ basis)
            return np.linalg.qr(np.hstack([basis, np.eye(size)]))[0], rank
    return None


def strongest_axes(matrix: np.ndarray, wanted: int, noise: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get some orthonormal basis of their space.
    """
    size, wanted = len(matrix), min(wanted, len(matrix))
    noise = EPSILON * np.linalg.norm(matrix) if noise is None else noise
    values = np.diag(matrix)
    apart = _split(matrix) if np.abs(matrix - np.diag(values)).max() > noise else None
    if apart is None:
        order = np.argsort(-values, kind="stable")[:wanted]
        return values[order], np.eye(size)[:, order]
    basis, rank = apart
    found = []
    for side in (basis[:, :rank], basis[:, rank:]):
        left = wanted - sum(len(v) for v, _ in found)
        if left > 0:
            inner = side.T @ matrix @ side
            inner_values, inner_axes = strongest_axes((inner + inner.T) / 2, left, noise)
            found.append((inner_values, side @ inner_axes))
    return np.concatenate([v for v, _ in found]), np.hstack([a for _, a in found])


def usable_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has finite entries only.

    Vectors of another length than most have are left out too, and so are
    empty ones; if two lengths are as frequent, the longer one stays.
    """
    finite = rows.where(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = finite.groupBy(F.size(vector_col).alias("length")).count().where("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(vector_col) == (usual["length"] if usual else -1))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, one a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(rows: DataFrame, vector_col: str) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum by dimension; exact for integers."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column(0))
                sums = np.insert(found.sum(axis=0), 0, len(found)).astype(kind)
                yield pa.RecordBatch.from_pydict({"part": pa.array([0], pa.int32()), "counts": pa.array([sums.tobytes()], pa.binary())})

    entry = rows.schema[vector_col].dataType.elementType.typeName()
    kind = np.float64 if entry in ("float", "double") else np.int64
    found = sum_arrays(rows.select(vector_col).mapInArrow(add, "part int, counts binary"), ["part"], 1, kind).first()
    sums = np.frombuffer(found["counts"], dtype=kind) if found else np.zeros(1, dtype=kind)
    return int(sums[0]), sums[1:]


def covariance(rows: DataFrame, vector_col: str, count: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of all vectors (divisor: their number). Its rows are added up apart from each other."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - sums / count
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(sums)), pa.int32()), "counts": pa.array([row.tobytes() for row in total], pa.binary())})

    out = np.zeros((len(sums), len(sums)))
    if count:
        parts = rows.select(vector_col).mapInArrow(multiply, "part int, counts binary")
        for row in sum_arrays(parts, ["part"], kind=np.float64).collect():  # one row a dimension
            out[row["part"]] = np.frombuffer(row["counts"]) / count
    return out


def fit(rows: DataFrame, components: int, vector_col: str = "embedding") -> Whitening:
    """Find the strongest components of vectors that ``usable_vectors`` has let through.

    Directions without any variance are no components, so there may be fewer
    than asked for; of no vectors, or of equal ones, there are none.
    """
    count, sums = column_sums(rows, vector_col)
    spread = covariance(rows, vector_col, count, sums)
    values, axes = strongest_axes(spread, components) if len(sums) else (np.zeros(0), np.zeros((0, 0)))
    real = values > len(sums) * EPSILON * max(values, default=0)
    return Whitening(count, sums, axes[:, real], values[real], float(np.trace(spread)))


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's components with variance one, strongest first. A column of that name is replaced."""
    schema = StructType([StructField(f.name, f.dataType, True) for f in extended(rows, "whitened array<double>")])
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            if batch.num_rows:
                values = (_matrix(batch.column(vector_col)) - known.sums / known.count) @ known.axes / np.sqrt(known.variances)
                yield with_columns(batch, schema, whitened=lists(pa.array(values.ravel()), np.full(len(values), values.shape[1])))

    return rows.mapInArrow(project, schema)


def deviation(vector_col: str, count: int, sums: np.ndarray) -> Column:
    """The squared distance from the mean times ``count`` squared, exact for vectors of integers; null if too large for a long."""
    gaps = F.zip_with(vector_col, F.array(*(F.lit(int(s)) for s in sums)), lambda x, s: F.lit(count) * x - s)
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))


def component_rows(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each usable vector of integers and component, with how well the whole set is whitened.

    ``explained`` is the component's share of all variance, ``identity_error``
    the largest entry by which the covariance of all whitened vectors differs
    from the identity. Repeated ids each keep their rows. A component that the
    vectors lack, as equal ones do, has null in ``whitened`` and 0 in ``explained``.
    """
    usable = usable_vectors(rows.select(F.col(id_col), F.col(vector_col)), vector_col)
    model = fit(usable, components, vector_col)
    found, asked = len(model.variances), min(components, len(model.sums))
    white = whiten(usable, model, vector_col)
    count, sums = column_sums(white, "whitened")
    error = float(np.abs(covariance(white, "whitened", count, sums) - np.eye(found)).max()) if found else None
    shares = [float(v / model.total) for v in model.variances] + [0.0] * (asked - found)
    at, number = free_name(white, "number"), F.explode(F.sequence(F.lit(1), F.lit(asked))) if asked else F.lit(0)
    return white.withColumn("deviation", deviation(vector_col, model.count, model.sums)).withColumn(at, number).select(
        id_col, F.col(at).cast("int").alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        F.try_element_at("whitened", F.col(at)).alias("whitened") if asked else F.lit(None).cast("double").alias("whitened"),
        F.try_element_at(F.array(*(F.lit(s) for s in shares)).cast("array<double>"), F.greatest(F.col(at), F.lit(1))).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
