"""Whitening of embeddings: components without correlation and of equal variance.

Passes over the vectors give exact sums, then the covariance, then the result. The
components come from contour integration. The spectrum is cut into intervals, and
inertia counts tell how many eigenvalues each must yield. Every interval is solved
in a task of its own: solves with the covariance, shifted along a circle in the
complex plane, project a random basis onto the interval's eigenvectors, and a
Rayleigh-Ritz step extracts them. An interval is done when none of the eigenvalues
counted in it is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from campusflow.llm.common import ship_package

#: An entry is rounded down to this many steps a unit, and moved by OFFSET steps.
STEPS, OFFSET = 64, 1_000_000
#: Entries of this size or more count as non-finite, so that sums stay exact.
TOO_LARGE = 2.0**24
#: Points of the quadrature on the upper half of the circle.
CONTOUR_POINTS = 8
#: Eigenvalues in an interval, unless more of them are equal.
INTERVAL_SIZE = 12
#: Tasks that add up what the partitions found.
SUMMING_TASKS = 32
_BLOCK_ENTRIES = 2**20


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the per-dimension ``sums`` of their steps; ``values`` and ``vectors``
    (one column each) of the components, by falling eigenvalue; the share of variance each
    explains; and the largest entry of the whitened covariance minus the identity."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def _usable(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors with ``dims`` finite entries, and their steps."""
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(at), dims)
    finite = (np.abs(values) < TOO_LARGE).all(axis=1)
    return at[finite], np.floor(values[finite] * STEPS).astype(np.int64) + OFFSET


def _blocks(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    rows = max(_BLOCK_ENTRIES // max(dims, 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _total(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(steps)`` over all vectors.

    Each partition adds up its own and a fixed number of tasks adds up the partitions,
    so the driver receives a few arrays however large the table is.
    """
    none = part(np.zeros((0, dims), np.int64))

    def of_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = none.copy()
        for block in _blocks(batches, dims):
            total += part(_usable(block.column(0), dims)[1])
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    def of_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = none.copy()
        for batch in batches:
            for row in batch.column(0):
                total += np.frombuffer(row.as_py(), none.dtype).reshape(none.shape)
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    parts = vectors.mapInArrow(of_vectors, "part binary").repartition(SUMMING_TASKS).mapInArrow(of_parts, "part binary")
    return sum((np.frombuffer(r.part, none.dtype).reshape(none.shape) for r in parts.collect()), none)


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        w = a[k + 1:, k + 1:] @ v
        w -= (v @ w) * v
        a[k + 1:, k + 1:] -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
    return np.diag(a).tolist(), np.diag(a, -1).tolist()


def count_above(form: tuple[list[float], list[float]], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    diagonal, beside = form
    tiny = float(np.finfo(float).tiny) ** 0.5
    count, pivot = 0, 1.0
    for i, entry in enumerate(diagonal):
        pivot = entry - shift - (beside[i - 1] ** 2 / pivot if i else 0.0)
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def spectrum_intervals(matrix: np.ndarray, components: int) -> tuple[int, list[tuple[float, float, int]]]:
    """How many of the asked components exist, and intervals (low, high, eigenvalues inside)
    that hold the largest ones. Eigenvalues that rounding can't tell from 0 give none."""
    form, top = tridiagonal(matrix), float(np.abs(matrix).sum(axis=0).max(initial=0)) * 1.01
    if top == 0:
        return 0, []
    low = float(top * len(matrix) * np.finfo(float).eps)
    rank = count_above(form, low)
    while count_above(form, low * 4) == rank and low * 4 < top:
        low *= 2  # the edge ends half-way between 0 and the smallest eigenvalue
    wanted = min(components, rank)

    def cut(low: float, high: float, above_low: int, above_high: int) -> list[tuple[float, float, int]]:
        inside = above_low - above_high
        if not inside or above_high >= wanted:
            return []
        if inside <= INTERVAL_SIZE or high - low < 1e-9 * top:
            return [(low, high, inside)]
        width = high - low
        edges = [low + width * share for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65)]
        free = [e for e in edges if count_above(form, e - width / 500) == count_above(form, e + width / 500)]
        middle = (free or edges)[0]
        above = count_above(form, middle)
        return cut(middle, high, above, above_high) + cut(low, middle, above_low, above)

    return wanted, cut(low, top, rank, 0)


def solve_interval(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The unit eigenvectors (columns) of the ``inside`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (places + 1))  # the lower half of the circle mirrors the upper one
    tolerance = 1e-14 * size * np.abs(matrix).max()
    width = min(size, 2 * inside + 8)
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(20):
            if width < size:
                basis = sum((weight * radius / 2) * (turn * np.linalg.solve(
                    (centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))).real
                    for turn, weight in zip(turns, weights))
            basis = np.linalg.qr(basis)[0]
            values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ mixed
            chosen = np.argsort(np.abs(values - centre), kind="stable")[:inside]
            found = basis[:, chosen]
            error = np.abs(matrix @ found - found * values[chosen]).max()
            within = np.abs(values[chosen] - centre).max() <= radius + tolerance
            if width == size or (within and error <= tolerance):
                return found
        width = min(size, 2 * width)  # some are missing yet: look in a larger space


def principal_components(spark: SparkSession, matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors (columns)."""
    wanted, intervals = spectrum_intervals(matrix, components)
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"found": [solve_interval(shared.value, **row).tobytes()]})

    solved = spark.createDataFrame(intervals, "low double, high double, inside int").mapInArrow(solve, "found binary").collect()
    shared.unpersist()
    basis = np.linalg.qr(np.hstack([np.frombuffer(r.found).reshape(len(matrix), -1) for r in solved]))[0]
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mixed)[:, ::-1][:, :wanted]


def fit_whitening(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening:
    """Fit on all usable vectors of ``vectors``.

    A vector is left out if it is null, holds a null or non-finite entry, or has another
    length than most. Repeated vectors count each time. There are at most as many
    components as the vectors have directions to vary in: none for equal vectors, a
    single one or an empty table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    column = vectors.select(vectors[f"`{vector_col}`"].alias("v"))
    usual = (column.filter("v is not null").groupBy(F.size("v").alias("dims")).count()
             .orderBy(F.desc("count"), F.desc("dims")).first())
    dims = usual.dims if usual else 0
    n, *sums = _total(column, dims, lambda x: np.array([len(x), *x.sum(axis=0)], np.int64)).tolist()
    sums = np.array(sums, np.int64)
    if not n or not dims:
        return Whitening(n, sums, np.zeros(0), np.zeros((dims, 0)), np.zeros(0), 0.0)

    def covariance(project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = project((n * x - sums) / n)
            return centred.T @ centred
        return _total(column, dims, part).reshape(size, size) / n

    matrix = covariance(lambda centred: centred, dims)
    values, found = principal_components(spark, matrix, components)
    scaled = found / np.sqrt(values)
    error = np.abs(covariance(lambda centred: centred @ scaled, len(values)) - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, values, found, values / np.trace(matrix) if len(values) else values, float(error))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector (see :func:`fit_whitening`): ``id_col``, ``deviation`` and ``whitened``.

    ``deviation`` is the exact squared distance from the mean, in steps and times n squared.
    ``whitened`` has an entry for each component.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(vectors[f"`{vector_col}`"].alias("v"), vectors[f"`{id_col}`"])
    n, sums, dims, scaled = model.n, model.sums, len(model.sums), model.vectors / np.sqrt(model.values)
    exact = pa.decimal128(38, 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, dims):
            at, x = _usable(block.column(0), dims)
            apart = n * x - sums
            wide = dims * int(np.abs(apart).max(initial=0)) ** 2 >= 2**63
            squares = (apart.astype(object) if wide else apart) ** 2
            whitened = apart / n @ scaled
            yield pa.RecordBatch.from_arrays([
                block.column(1).take(pa.array(at)),
                pa.array([Decimal(int(s)) for s in squares.sum(axis=1)], exact),
                pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * scaled.shape[1], pa.int32()), whitened.ravel())],
                [id_col, "deviation", "whitened"])

    returns = StructType([rows.schema[1], StructField("deviation", DecimalType(38, 0)),
                          StructField("whitened", ArrayType(DoubleType()))])
    return rows.mapInArrow(run, returns)
