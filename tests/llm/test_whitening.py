"""Whitening against exact arithmetic, on made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from windtally.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, whitened string"


def spread_vectors(n: int, size: int = 6) -> list[list[float]]:
    random = np.random.default_rng(3)
    mixed = random.normal(size=(n, size)) @ random.normal(size=(size, size)) * 3 + random.normal(size=size)
    return mixed.astype(np.float32).astype(float).tolist()


def exact_moments(vectors: list[list[float]]) -> tuple[list[list[int]], list[int], np.ndarray]:
    steps = [[int(np.floor(c * 64)) + 1_000_000 for c in v] for v in vectors]
    n, size = len(steps), len(steps[0])
    sums = [sum(v[i] for v in steps) for i in range(size)]
    exact = [[float(Fraction(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in steps), n ** 3))
              for j in range(size)] for i in range(size)]
    return steps, sums, np.array(exact)


def test_components_match_exact_arithmetic(spark):
    vectors = spread_vectors(400)
    steps, sums, exact = exact_moments(vectors)
    # Null, broken and odd-sized vectors, made up for the test, take no part.
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [2.0] * 4]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors, *odd])]
    found, fitted = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=4)
    error = whitening.identity_error(found, "whitened", 4)
    found = {r.vec_id: r for r in found.collect()}
    assert sorted(found) == list(range(len(vectors))) and fitted.count == len(vectors) and error < 1e-9
    values, directions = np.linalg.eigh(exact)
    assert np.allclose(fitted.variances, values[::-1][:4], rtol=1e-12)
    for k in range(4):
        want = directions[:, -1 - k]
        own = fitted.components[:, k]
        assert np.abs(own * np.sign(own @ want) - want).max() < 1e-12
    for i, v in enumerate(steps):
        assert found[i].deviation == sum((len(steps) * x - s) ** 2 for x, s in zip(v, sums))
        centred = np.array([float(Fraction(len(steps) * x - s, len(steps))) for x, s in zip(v, sums)])
        assert np.allclose(found[i].whitened, centred @ fitted.components / np.sqrt(fitted.variances), atol=1e-10)


@pytest.mark.parametrize("gap", [0.0, 1e-13, 1e-9, 1e-5])
def test_clustered_eigenvalues(gap):
    size = 24
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        basis = basis @ (1.5 * np.eye(size) - 0.5 * basis.T @ basis)
    values = np.concatenate([1 + gap * np.arange(6), [2, 2 + gap, 2 + 2 * gap], np.linspace(3, 900, size - 9)])
    matrix = (basis * values.astype(np.longdouble)) @ basis.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values), rtol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    if gap >= 1e-9:
        for k, i in enumerate(np.argsort(values, kind="stable")):
            own = vectors[:, k] * np.sign(vectors[:, k] @ basis[:, i].astype(float))
            assert np.abs(own - basis[:, i]).max() < 1e-16 * 900 / gap + 1e-14


def test_without_spread_there_are_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], "")] * 3):
        found, fitted = whitening.whiten(spark.createDataFrame(rows, VECTORS))
        assert fitted.count == len(rows) and not len(fitted.variances)
        assert [list(r.whitened) for r in found.collect()] == [[]] * len(rows)


def test_large_entries_stay_exact(spark):
    """Squares beyond 64 bits."""
    rows = [(0, [2.0 ** 33, 1.0], ""), (1, [-(2.0 ** 33), 0.0], ""), (2, [0.0, 3.0], "")]
    found, fitted = whitening.whiten(spark.createDataFrame(rows, VECTORS))
    steps, sums, _ = exact_moments([r[1] for r in rows])
    want = [sum((3 * x - s) ** 2 for x, s in zip(v, sums)) for v in steps]
    assert [int(r.deviation) for r in found.orderBy("vec_id").select(F.col("deviation")).collect()] == want
