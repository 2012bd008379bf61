"""Whitening embeddings: uncorrelated components of variance one.

The covariance of all vectors is summed up by the tasks; only the sums, as many
as a vector has pairs of dimensions, reach the driver. Its eigenvectors are
first computed in single precision. Ogita-Aishima iterations, which consist of
matrix products in extended precision, then correct all of them at once and
double the number of right digits each time. They need gaps between the
eigenvalues: where some lie too close together, a small eigenproblem of that
cluster alone tells its vectors apart before the iterations go on.

Vectors are measured in whole steps (``STEPS`` to one) and centred on the whole
number nearest to the mean before anything is multiplied, so the sums are free
of rounding as long as they stay below 2^53; what the mean has beyond that
number is taken out at the end.

Vectors that are null, or hold a null, non-finite or immeasurably large entry,
take no part; nor do those of another length than most of them have (of equally
frequent lengths the greater counts). Repeated rows count each time. Directions
without any spread have no component, so equal vectors, or a single one, give
none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
LARGEST = float(1 << 40)  # in steps
MAX_ROUNDS = 12
EQUAL = 1e-14              # eigenvalues closer than this, seen from the largest, have no order
SMALL = 1e-9               # a correction whose square no longer counts

Wide = np.longdouble


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``count`` vectors with the exact ``sums`` per
    dimension, unit ``components`` in columns and their ``variances``, falling."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector has only entries that can be measured."""
    known = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) * STEPS < LARGEST))
    return F.coalesce(known & (F.size(vector) > 0), F.lit(False))


def measured(vector: Column) -> Column:
    """The entries in whole steps, as 64-bit numbers around ``OFFSET``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("bigint") + OFFSET)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sums(vectors: DataFrame) -> tuple[int, tuple[int, ...]]:
    """Number and sums of the vectors of the most frequent length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                own = _matrix(batch.column(0).filter(pa.array(sizes == size)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, len(own))),
                     pa.array(own.sum(axis=0))], ["size", "at", "n", "x"])

    parts = vectors.select("vector").mapInArrow(add, "size bigint, at bigint, n bigint, x bigint")
    sums = parts.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(28,0)")).alias("x"))
    lengths = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "x"))).alias("sums"))
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    return (most["n"], tuple(int(s["x"]) for s in most["sums"])) if most else (0, ())


def covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Covariance of the column ``vector``, with the number of rows as divisor.

    Entries are centred on ``centre``, near their mean, before they are multiplied.
    """
    size = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                near = (_matrix(batch.column(0)) - centre).astype(np.float64)
                near = np.column_stack([near, np.ones(len(near))])
                total += near.T @ near
        row, column = np.triu_indices(size + 1)
        if total[-1, -1]:
            yield pa.RecordBatch.from_arrays([pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)),
                                              pa.array(total[row, column])], ["row", "column", "x"])

    found = vectors.select("vector").mapInArrow(products, "row int, column int, x double")
    sums = np.zeros((size + 1, size + 1), dtype=Wide)
    for cell in found.groupBy("row", "column").agg(F.sum("x").alias("x")).collect():
        sums[cell["row"], cell["column"]] = sums[cell["column"], cell["row"]] = cell["x"]
    mean = sums[-1, :-1] / sums[-1, -1]
    return sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean)


def _clusters(values: np.ndarray, closeness: float) -> Iterator[slice]:
    """Runs of two or more sorted values, each within ``closeness`` of the next."""
    borders = np.flatnonzero(np.diff(values) > closeness) + 1
    for start, stop in zip([0, *borders], [*borders, len(values)]):
        if stop - start > 1:
            yield slice(int(start), int(stop))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues of a symmetric matrix and their unit vectors in columns,
    right to double precision."""
    matrix = matrix.astype(Wide)
    size = len(matrix)
    scale = np.abs(matrix).max() if size else 0
    if not scale:
        return np.zeros(size), np.eye(size)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(Wide)
    values = np.zeros(size, dtype=Wide)
    for _ in range(MAX_ROUNDS):
        slant = np.eye(size) - vectors.T @ vectors
        product = vectors.T @ matrix @ vectors
        values = np.diag(product) / (1 - np.diag(slant))
        order = np.argsort(values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        slant, product = slant[np.ix_(order, order)], product[np.ix_(order, order)]
        rest = np.linalg.norm((product - np.diag(values)).astype(np.float64))
        closeness = max(EQUAL, 2 * (rest + np.linalg.norm(slant.astype(np.float64))))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > closeness
        change = np.where(apart, (product + values[None, :] * slant) / np.where(apart, gaps, 1), slant / 2)
        vectors = vectors + vectors @ change
        for close in _clusters(values, closeness):
            # Seen from the cluster's own middle, differences between its values are large again.
            own = vectors[:, close]
            middle = values[close].mean()
            inner = own.T @ (matrix @ own - middle * own)
            spread = np.abs(inner).max()
            if spread > np.finfo(Wide).eps:
                vectors[:, close] = own @ np.linalg.eigh((inner / spread).astype(np.float64))[1].astype(Wide)
        if closeness == EQUAL and np.abs(change).max() < SMALL:
            break
    vectors = vectors @ (1.5 * np.eye(size) - vectors.T @ vectors / 2)
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


def fit(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Fit the transformation to all rows that take part."""
    vectors = rows.where(usable(F.col(vector))).select(measured(F.col(vector)).alias("vector"))
    count, sums = _sums(vectors)
    if not count:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = np.array([_nearest(s, count) for s in sums])
    spread = covariance(vectors.where(F.size("vector") == len(sums)), centre)
    values, found = eigenvectors(spread)
    total = float(np.trace(spread))
    falling = [i for i in np.argsort(-values, kind="stable") if values[i] > len(values) * np.finfo(float).eps * total]
    values, found = values[falling[:components]], found[:, falling[:components]]
    signs = np.sign(np.take_along_axis(found, np.abs(found).argmax(axis=0)[None, :], 0))
    return Whitening(count, sums, found * signs, values, total)


def _nearest(total: int, count: int) -> int:
    """The whole number nearest to an average."""
    return (2 * total + count) // (2 * count)


def whitened(vector: Column, fitted: Whitening) -> Column:
    """The components of a measured vector, each with variance one over all fitted vectors."""
    centre = [_nearest(s, fitted.count) for s in fitted.sums]
    beyond = np.array([(s - c * fitted.count) / fitted.count for s, c in zip(fitted.sums, centre)])
    scaled = fitted.components / np.sqrt(fitted.variances)

    def project(vectors: pa.Array) -> pa.Array:
        out = ((_matrix(vectors) - np.array(centre)) - beyond) @ scaled if len(vectors) else np.empty((0, 0))
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * scaled.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return F.arrow_udf(project, "array<double>")(vector)


def deviation(vector: Column, fitted: Whitening) -> Column:
    """Squared distance of a measured vector from the mean, times the squared number
    of fitted vectors: a whole number with up to 38 digits, exact."""
    def square(vectors: pa.Array) -> pa.Array:
        apart = _matrix(vectors) if len(vectors) else np.empty((0, 1), np.int64)
        largest = fitted.count * int(np.abs(apart).max(initial=0)) + max(map(abs, fitted.sums))
        if largest ** 2 * len(fitted.sums) >= 1 << 63:
            apart = apart.astype(object)
        apart = apart * fitted.count - np.array(fitted.sums, dtype=apart.dtype)
        return pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))

    return F.arrow_udf(square, "decimal(38,0)")(vector)


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """The rows that take part with ``whitened``, their components, and ``deviation``;
    and the fitted transformation, which further vectors can be passed through."""
    fitted = fit(rows, vector, components)
    taking_part = rows.where(usable(F.col(vector)) & (F.size(vector) == len(fitted.sums)))
    if not fitted.count:
        return taking_part.withColumns({"whitened": F.array().cast("array<double>"),
                                        "deviation": F.lit(0).cast("decimal(38,0)")}), fitted
    steps = measured(F.col(vector))
    return taking_part.withColumns({"whitened": whitened(steps, fitted), "deviation": deviation(steps, fitted)}), fitted


def identity_error(rows: DataFrame, column: str, size: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity,
    measured on the vectors; 0 without any components."""
    if not size:
        return 0.0
    found = covariance(rows.select(F.col(column).alias("vector")), np.zeros(size))
    return float(np.abs(found - np.eye(size)).max())
