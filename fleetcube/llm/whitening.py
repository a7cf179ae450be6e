"""Whitening of embeddings: uncorrelated components of equal spread.

Entries are put on a grid, so that equal vectors are found equal and sums are
whole numbers: each distinct vector counts once, and the covariance that Spark
adds up has no rounding. Its eigenvectors are first found in single precision.
Each correction by Ogita and Aishima then doubles their right digits with four
matrix products in extended precision. Vectors of nearly equal eigenvalues, which
that correction can't tell apart, are turned by solving the small problem that they span.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

GRID = 64
# Whole numbers up to this are exact in the double-precision products of a block of rows.
EXACT = 1 << 53
WIDE = np.longdouble
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the fit list's size and sums, and its components by falling eigenvalue."""

    n: int
    sums: np.ndarray  # whole numbers, of grid units
    components: np.ndarray  # a column for each component
    eigenvalues: np.ndarray
    trace: float

    def first(self, count: int) -> Whitening:
        """The same with only the ``count`` components of largest eigenvalue."""
        return replace(self, components=self.components[:, :count], eigenvalues=self.eigenvalues[:count])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened values of grid vectors, a row each."""
        # The whole part of the mean goes first, so that what is left is not rounded.
        centred = vectors - (self.sums // self.n).astype(np.int64) - (self.sums % self.n / self.n).astype(float)
        return centred @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance of n times each vector from the sums, exact; null where it exceeds a long."""
        near = vectors - (self.sums // self.n).astype(np.int64)
        if self.n * (float(np.abs(near).max(initial=0)) + 1) < np.sqrt(2.0 ** 62 / len(self.sums)):
            return pa.array(((self.n * near - (self.sums % self.n).astype(np.int64)) ** 2).sum(1))
        exact = ((self.n * near.astype(object) - self.sums % self.n) ** 2).sum(1)
        return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Correct approximate eigenvectors of a symmetric matrix in the precision of ``matrix``.

    Returns eigenvalues, falling, and vectors. Stops once corrections no longer get smaller.
    """
    a, x = matrix, vectors.astype(matrix.dtype)
    one, scale = np.eye(len(a), dtype=a.dtype), np.abs(a).sum(1).max()
    rounding = len(a) * np.finfo(a.dtype).eps
    last = np.inf
    for _ in range(rounds):
        r = one - x.T @ x
        s = x.T @ (a @ x)
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        wrong = np.sqrt(((s - np.diag(values)) ** 2).sum()) + scale * np.sqrt((r ** 2).sum())
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= max(2 * wrong, scale * rounding)
        # r / 2 makes the vectors orthogonal and the rest turns them, so turning by a small gap keeps them so.
        turn = np.where(near, 0, (s + (values[None, :] + values[:, None]) / 2 * r) / np.where(near, 1, gaps))
        x = x + x @ (r / 2 + turn)
        step = max(np.abs(r).max(), np.abs(turn).max())
        if _turn_clusters(a, x, values, near):
            last = np.inf
        elif step <= rounding or step > last / 2:
            break
        else:
            last = step
    values = np.diag(x.T @ (a @ x)) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _turn_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, near: np.ndarray) -> bool:
    """Within each run of near eigenvalues, turn the vectors to the eigenvectors of what they span."""
    order = np.argsort(values)
    cuts = np.flatnonzero(~near[order[1:], order[:-1]]) + 1
    turned = False
    for own in np.split(order, cuts):
        if len(own) == 1:
            continue
        part = x[:, own]
        # Less their mean, the small differences between near eigenvalues fill the working precision.
        small = part.T @ (a @ part) - values[own].mean() * (part.T @ part)
        largest = np.abs(small).max()
        if largest > len(a) * np.finfo(a.dtype).eps * np.abs(a).max():
            turn = np.linalg.eigh(((small + small.T) / (2 * largest)).astype(float))[1].astype(a.dtype)
            turned |= bool(np.abs(small - np.diag(np.diag(small))).max() > 1e-3 * largest)
            x[:, own] = part @ turn
    return turned


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, both right to double precision."""
    scale = np.abs(matrix).max()
    if not len(matrix) or not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix.astype(WIDE) / scale
    values, vectors = refine(scaled, np.linalg.eigh(scaled.astype(np.float32))[1])
    return (values * scale).astype(float), (vectors / np.sqrt((vectors ** 2).sum(0))).astype(float)


def on_grid(frame: DataFrame, row: str, vector: str, grid: int = GRID) -> DataFrame:
    """``(row, size, x)``: the vectors as whole numbers of 1 / ``grid``, rounded down.

    Vectors that are null, empty or hold a null, NaN or infinite entry are left out. ``x``
    has the bytes of 64-bit integers; entries too large for one become the largest or smallest.
    """
    def rows(batches):
        for batch in batches:
            column = batch.column(1)
            entries = column.flatten()
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            values = pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            kept = np.flatnonzero((sizes > 0) & (bad[ends] == bad[ends - sizes]))
            with np.errstate(invalid="ignore"):
                whole = np.clip(np.floor(values * grid), -2.0 ** 62, 2.0 ** 62).astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), pa.array(sizes[kept]),
                 pa.array([whole[ends[k] - sizes[k]:ends[k]].tobytes() for k in kept], pa.binary())],
                ["row", "size", "x"])

    return frame.select(F.col(row).cast("long"), F.col(vector).cast("array<double>")).mapInArrow(
        rows, "row long, size long, x binary")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def _products(vectors: DataFrame, size: int, width: int, prepare, number: str) -> np.ndarray:
    """The matrix of the sum of v v' over all rows, v being the ``width`` entries that ``prepare`` makes of a row.

    Blocks are cut so that whole numbers are multiplied and added without
    rounding; ``number`` is the type that Spark adds them up in.
    """
    upper = np.triu_indices(width)

    def rows(batches):
        for batch in batches:
            values = prepare(_matrix(batch.column(0), size))
            largest = max(1.0, float(np.abs(values).max(initial=0)))
            step = max(1, int(EXACT // largest ** 2))
            for k in range(0, len(values), step):
                part = values[k:k + step]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(upper[0]))), pa.array((part.T @ part)[upper])], ["place", "total"])

    # A row for each pair of entries reaches the driver, however many vectors or tasks there are.
    sums = (vectors.select("x").mapInArrow(rows, "place long, total double")
            .groupBy("place").agg(F.sum(F.col("total").cast(number)).alias("total")).collect())
    out = np.zeros((width, width), object)
    for r in sums:
        out[upper[0][r.place], upper[1][r.place]] = out[upper[1][r.place], upper[0][r.place]] = (
            r.total if number == "double" else int(r.total))
    return out


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray] | None:
    """How many vectors have the most common size (of equally common ones the largest), and their sums."""
    def rows(batches):
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                own = _matrix(batch.column(0).filter(pa.array(sizes == size)), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, len(own))),
                     pa.array(own.sum(0))], ["size", "place", "n", "total"])

    sums = (vectors.select("x", "size").mapInArrow(rows, "size long, place long, n long, total long")
            .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    by_size = sums.groupBy("size", "n").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("totals"))
    top = by_size.orderBy(F.desc("n"), F.desc("size")).first()
    return top and (top["n"], np.array([int(t["total"]) for t in top["totals"]], object))


def fit(vectors: DataFrame) -> Whitening | None:
    """Learn the whitening of distinct grid vectors ``(size, x)``; None if there are none.

    Components without spread are left out, as nothing can give them any.
    """
    found = _sums(vectors)
    if found is None:
        return None
    n, sums = found
    centre, left = (sums // n).astype(np.int64), sums % n
    own = vectors.where(F.col("size") == len(sums))
    products = _products(own, len(sums), len(sums), lambda x: (x - centre).astype(float), "decimal(38,0)")
    # What is left of the mean leaves the products in whole numbers, so nothing cancels.
    squared = n * products - np.outer(left, left)
    covariance = np.array([[WIDE(int(v)) for v in row] for row in squared], WIDE) / WIDE(n) / WIDE(n)
    values, components = eigen(covariance)
    spread = values > len(values) * np.finfo(float).eps * values.max()
    return Whitening(n, sums, components[:, spread], values[spread], float(np.trace(covariance)))


def whiten(frame: DataFrame, row: str, vector: str, count: int = 16) -> DataFrame:
    """Each row's values on the ``count`` components of largest eigenvalue, one row for each component.

    Returns the columns of ``WHITENED``. Components are numbered from 1. Rows whose
    vector is null, empty or has a null, NaN or infinite entry are dropped, and so are those of
    another size than most. Repeated rows are all returned, but equal vectors
    count once in what is learned. Components without any spread have no rows, so a
    table of equal vectors returns none. Other columns are not read.
    """
    spark = frame.sparkSession
    rows = on_grid(frame, row, vector)
    distinct = stored(rows.select("size", "x").distinct(), "distinct-vectors")
    model = fit(distinct)
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], WHITENED)
    model = model.first(count)
    size, width = len(model.sums), len(model.eigenvalues)
    # Whitened values have mean 0, as the mean is taken off before they are made.
    spread = _products(distinct.where(F.col("size") == size), size, width, model.apply, "double")
    error = float(np.abs(spread.astype(float) / model.n - np.eye(width)).max())

    def values(batches):
        for batch in batches:
            x = _matrix(batch.column(1), size)
            many = pa.array(np.repeat(np.arange(len(x)), width))
            total = len(x) * width
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(many), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(total, model.n)), model.deviations(x).take(many), pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(model.eigenvalues / model.trace, len(x))), pa.array(np.full(total, error))],
                [c.split()[0] for c in WHITENED.split(", ")])

    return rows.where(F.col("size") == size).select("row", "x").mapInArrow(values, WHITENED)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
