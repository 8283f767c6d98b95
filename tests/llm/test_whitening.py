"""Whitened embeddings against a plain eigenvalue decomposition."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyworks.llm.whitening import count_above, leading_components, squared_distances, tridiagonal, whiten


def covariance(seed, size, spectrum):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    return (turn * spectrum) @ turn.T


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(9, 1, 30),
        np.array([5.0, 5, 5, 2, 2, 1]),
        np.array([4.0, 4 - 1e-9, 3, 1, 0, 0]),
        np.array([3.0, 1e-3, 0, 0]),
        np.array([2.0]),
        np.zeros(5),
        np.geomspace(1e12, 1, 12),
    ],
)
def test_leading_components_equal_the_full_decomposition(spectrum):
    matrix = covariance(2, len(spectrum), spectrum)
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 4)
    expected = spectrum[spectrum > 0][:4]
    assert values == pytest.approx(expected, rel=1e-9, abs=1e-13 * spectrum.max())
    assert np.allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(1, spectrum.max()))


def test_counts_equal_the_eigenvalues_above_the_shift():
    matrix = covariance(4, 25, np.random.default_rng(5).normal(size=25))
    values = np.linalg.eigvalsh(matrix)
    for shift in np.linspace(-3, 3, 41):
        assert count_above(*tridiagonal(matrix), shift) == (values > shift).sum()


def test_whitening_equals_numpy(spark):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(200, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + [5, 0, 0, -3, 0, 0]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1_000, vectors[0].tolist(), 1)] * 50 + [(None, vectors[1].tolist(), 1), (7, None, 1), (8, [None] * 6, 1)]
    rows += [(9, [float("nan")] * 6, 1), (10, [float("inf")] * 6, 1), (11, [], 1), (12, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    found = whiten(table.repartition(5)).collect()
    counts = Counter(row["vec_id"] for row in found)
    assert counts == Counter(i for i, v, _ in rows if v and len(v) == 6 and v[0] is not None and np.isfinite(v[0]) for _ in range(4))
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - total / n) @ axes / np.sqrt(values)
    for component in range(1, 5):
        mine = {r["vec_id"]: r for r in found if r["component"] == component}
        column = np.array([mine[i]["whitened"] for i in range(200)])
        sign = np.sign(column @ expected[:, component - 1])
        assert np.allclose(column * sign, expected[:, component - 1], atol=1e-9)
        assert [int(mine[i]["deviation"]) for i in range(200)] == ((n * x - total) ** 2).sum(axis=1).tolist()
        assert {r["n"] for r in mine.values()} == {n}
        assert [r["explained"] for r in mine.values()] == pytest.approx([values[component - 1] / values.sum()] * len(mine))
    assert len({r["identity_error"] for r in found}) == 1 and found[0]["identity_error"] < 1e-9


def test_distances_beyond_64_bits_are_exact():
    x = np.array([[3, -(1 << 40)], [0, 7]])
    assert squared_distances(x, 10**6, [5, 6]) == [(3 * 10**6 - 5) ** 2 + (-(1 << 40) * 10**6 - 6) ** 2, 25 + (7 * 10**6 - 6) ** 2]
    assert squared_distances(np.array([[1 << 62]]), 10**9, [0]) == [None]


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1e300, 0.5]), (2, [1e300, 0.5])], schema)).count() == 0
