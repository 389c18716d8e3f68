"""Whitening against numpy's dense eigenvalue solver."""

import numpy as np
import pytest

from tickflow.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 12), [5.0] * 12, [3.0] * 9 + [2.0] * 9, [1e6, 1e3, 1, 1e-3, 0, 0], [0.0] * 4, [7.0],
    np.random.default_rng(0).exponential(size=64) * 40])
def test_leading_components(values):
    values = np.sort(np.asarray(values))[::-1]
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-1.0, 0.5, 2.5, 6.0):
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()
    found, vectors = whitening.leading_components(matrix, 5)
    expected = values[:5][values[:5] > 0]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values[0], 1) * len(values))


def test_whitened(spark):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(300, 20)) * np.linspace(1, 4, 20)).round(3)
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*made, *made[:40]])]
    odd = [(1000, None, 1), (1001, [None] * 20, 1), (1002, [float("nan")] * 20, 1), (1003, [float("inf")] * 20, 1), (1004, [1.0], 1), (1005, [], 1)]
    got = whitening.whitened(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(3), 6).collect()
    x = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, c) for i in range(340) for c in range(1, 7)]
    result = np.zeros((340, 6))
    for r in got:
        result[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == ((n * x[r["vec_id"]] - total) ** 2).sum()
        assert r["identity_error"] < 1e-9
        assert np.isclose(r["explained"], values[r["component"] - 1] / np.trace(covariance), rtol=1e-10)
    expected = (x - total / n) @ vectors / np.sqrt(values)
    signs = np.sign((expected * result).sum(axis=0))
    assert np.allclose(result, expected * signs, atol=1e-8)


def test_few_and_huge_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitening.whitened(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    huge = whitening.whitened(spark.createDataFrame([(1, [1e300, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 5.0])], kind)).collect()
    assert {r["deviation"] for r in huge} == {None}
    pair = whitening.whitened(spark.createDataFrame([(1, [0.0, 0.0]), (None, [1.0, 0.0])], kind)).collect()
    assert [(r["vec_id"], r["component"], r["deviation"], abs(r["whitened"])) for r in pair] == [(1, 1, 4096, 1.0), (None, 1, 4096, 1.0)]
