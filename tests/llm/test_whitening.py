"""Whitening against an eigendecomposition of the whole covariance, with odd rows."""

import numpy as np
import pytest

from millrace.llm import whitening


def fitted(spark, matrix, most=32):
    rows = [(i, [int(x) for x in row]) for i, row in enumerate(matrix)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    model = whitening.fit(vectors, len(matrix), matrix.shape[1], most)
    return vectors, model, {r.id: r for r in whitening.whiten(vectors, model).collect()}


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(3)
    matrix = np.floor(rng.normal(size=(400, 12)) @ np.diag(10.0 ** np.linspace(0.5, 5, 12))).astype(np.int64) + 1_000_000
    matrix[50:90] = matrix[3]
    vectors, model, found = fitted(spark, matrix, 9)
    rows = len(matrix)
    apart = (rows * matrix - matrix.sum(axis=0)) / rows
    variances, directions = np.linalg.eigh(apart.T @ apart / rows)
    assert model.variances == pytest.approx(variances[::-1][:9], rel=1e-9)
    assert model.total == pytest.approx(variances.sum())
    whitened = np.array([found[i].whitened for i in range(rows)])
    expected = apart @ directions[:, ::-1][:, :9] / np.sqrt(variances[::-1][:9])
    assert np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max() < 1e-6
    assert np.abs(whitened.T @ whitened / rows - np.eye(9)).max() < 1e-9
    assert whitening.identity_error(vectors, model) < 1e-9
    exact = [sum((rows * int(x) - int(s)) ** 2 for x, s in zip(row, matrix.sum(axis=0), strict=True)) for row in matrix]
    assert [int(found[i].deviation) for i in range(rows)] == exact


def test_deviations_beyond_64_bits_are_exact(spark):
    matrix = np.array([[0, 1], [4_000_000_000, 2], [7, 3]])
    _, model, found = fitted(spark, matrix)
    exact = [sum((3 * int(x) - int(s)) ** 2 for x, s in zip(row, matrix.sum(axis=0), strict=True)) for row in matrix]
    assert [int(found[i].deviation) for i in range(3)] == exact and exact[1] > 2**63


def test_directions_without_spread_are_left_out(spark):
    rng = np.random.default_rng(4)
    matrix = rng.integers(0, 100, (200, 6))
    matrix[:, 2], matrix[:, 5] = 7, matrix[:, 0] + matrix[:, 1]
    vectors, model, found = fitted(spark, matrix)
    assert len(model.variances) == 4 == len(found[0].whitened)
    assert whitening.identity_error(vectors, model) < 1e-9


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_equal_or_no_vectors_have_no_components(spark, rows):
    vectors, model, found = fitted(spark, np.full((rows, 4), 5))
    assert len(model.variances) == 0 and len(found) == rows
    assert all(r.whitened == [] and r.deviation == 0 for r in found.values())
    assert whitening.identity_error(vectors, model) == 0
