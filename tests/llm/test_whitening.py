"""Whitening, and the solver below it, against numpy's own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from racelake.llm.bidiagonal import principal_directions
from racelake.llm.whitening import fit_whitening, identity_error, whiten

RANDOM = np.random.default_rng(3)
ROTATION = np.linalg.qr(RANDOM.normal(size=(12, 12)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        RANDOM.normal(size=(12, 12)),
        np.diag([9.0] * 4 + [2.0] * 5 + [1.0, 0.5, 0.0]) @ ROTATION,  # equal values, and one of nothing
        np.diag(10.0 ** -np.arange(12)) @ ROTATION,
        np.zeros((3, 3)),
        np.array([[-2.0]]),
    ],
)
def test_directions(matrix):
    values, rows = principal_directions(matrix, len(matrix))
    largest = np.linalg.norm(matrix, 2) ** 2 or 1
    assert np.allclose(values / largest, np.linalg.svd(matrix, compute_uv=False) ** 2 / largest, atol=1e-14)
    assert np.allclose(rows @ rows.T, np.eye(len(matrix)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ rows.T) / largest, rows.T * values / largest, atol=1e-13)


def test_whitening(spark):
    x = RANDOM.normal(size=(300, 6)) @ RANDOM.normal(size=(6, 6)) + 1e3
    odd = [None, [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0], []]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(x)] + [(-1, v, "odd") for v in odd]
    df = spark.createDataFrame(rows, "id long, embedding array<double>, whitened string").repartition(7)
    model = fit_whitening(df, components=3)
    found = whiten(df, model)
    covariance = np.cov(x.T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    assert np.allclose(model.variances, variances[::-1][:3]) and np.isclose(model.total_variance, np.trace(covariance))
    got = {r.id: r.whitened for r in found.collect()}
    assert got.pop(-1) is None and found.where("id = -1 and whitened is null").count() == len(odd)
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.allclose(np.abs([got[i] for i in range(300)]), np.abs(expected), atol=1e-8)
    assert identity_error(found) < 1e-9


def test_whole_numbers_repeated_and_missing_vectors(spark):
    df = spark.createDataFrame([([1, 2, 5],), ([3, 2, 5],), ([3, 2, 5],)], "v array<int>")
    model = fit_whitening(df, "v")
    assert (model.count, model.sums, len(model.variances)) == (3, [7, 6, 15], 1)
    assert fit_whitening(df.limit(1), "v").variances.size == 0
    assert fit_whitening(df.limit(0), "v") is None
    assert whiten(df, None, "v").where(F.col("whitened").isNull()).count() == 3
    assert identity_error(whiten(df, None, "v")) is None
