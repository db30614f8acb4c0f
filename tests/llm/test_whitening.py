import math

import numpy as np
import pytest

from martforge.llm.bidiagonal import principal_directions
from martforge.llm.whitening import fit, whiten

rng = np.random.default_rng(4)
EQUAL = np.linalg.qr(rng.normal(size=(9, 9)))[0] @ np.diag([5, 5, 5, 2, 2, 1e-3, 1e-3, 0, 0]) @ np.linalg.qr(rng.normal(size=(9, 9)))[0]
NEAR = np.diag(np.abs(np.arange(21) - 10.0) + 1) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)


@pytest.mark.parametrize(
    "matrix",
    [rng.normal(size=(64, 64)), EQUAL, NEAR, np.eye(5), np.zeros((4, 4)), [[3.0]], np.diag(10.0 ** -np.arange(12)) @ rng.normal(size=(12, 12))],
    ids=["random", "equal values", "near values", "identity", "zero", "one entry", "graded"],
)
def test_solver_agrees_with_svd(matrix):
    matrix = np.array(matrix, float)
    squares, directions = principal_directions(matrix, 99)
    wanted = np.linalg.svd(matrix, compute_uv=False)
    wanted = wanted[wanted > 1e-12 * max(wanted[0], 1e-300)]
    assert np.allclose(np.sqrt(squares), wanted, rtol=1e-9, atol=0)
    assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * squares, atol=1e-12 * max(wanted[:1], default=1) ** 2)


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = np.floor(rng.normal(size=(3000, 12)) @ np.diag(np.arange(1, 13)) * 4) + 1_000_000
    rows = [(k, v, "") for k, v in enumerate(vectors.tolist())]
    rows += [(5000 + k, rows[7][1], "") for k in range(2000)]
    rows += [(-1, None, ""), (-2, [], ""), (-3, [1.0] * 11 + [None], ""), (-4, [1.0] * 11 + [math.nan], ""), (-5, [math.inf] * 12, ""), (-6, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string").repartition(7)
    found = fit(table, 5)
    distinct = np.unique(vectors, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert found.n == len(distinct) and found.sums.tolist() == distinct.sum(0).tolist()
    assert np.allclose(found.values, values[::-1][:5]) and math.isclose(found.total, values.sum())
    assert np.allclose(np.abs(directions[:, ::-1][:, :5].T @ found.directions), np.eye(5), atol=1e-8)
    assert found.identity_error < 1e-10
    got = {r.vec_id: r.whitened for r in whiten(table, found).collect()}
    assert got.keys() == {r[0] for r in rows if r[0] >= 0}
    plain = (vectors - distinct.mean(0)) @ found.directions / np.sqrt(found.values)
    assert np.allclose([got[k] for k in range(3000)], plain, atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_tables_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = fit(table)
    assert len(found.values) == 0 and found.identity_error == 0
    assert [r.whitened for r in whiten(table, found).collect()] == [[]] * sum(v is not None for _, v in rows)
