"""Whitening against the eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from ledgerlake.llm import whitening


def vectors(spark, rows):
    return whitening.finite_vectors(spark.createDataFrame(
        [(i, row, "x") for i, row in enumerate(rows)], "vec_id long, embedding array<double>, component string"))


def test_coordinates_equal_the_full_decomposition(spark):
    draw = np.random.default_rng(4)
    values = np.floor(draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) * 50) + 1_000_000
    values = np.r_[values, values[:5]]                                     # repeated rows count again
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, []]
    found = whitening.whiten(spark, vectors(spark, [*values.tolist(), *odd]), components=5).toPandas()
    assert len(found) == 5 * len(values)
    centred = values - values.mean(axis=0)
    covariance = centred.T @ centred / len(values)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:5], directions[:, ::-1][:, :5]
    expected = centred @ directions / np.sqrt(variances)
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for one, other in zip(table.T, expected.T):
        assert min(np.abs(one - other).max(), np.abs(one + other).max()) < 1e-9
    shares = found.drop_duplicates("component").sort_values("component")["explained"]
    np.testing.assert_allclose(shares, variances / np.trace(covariance), rtol=1e-12)
    assert found["identity_error"].max() < 1e-12
    whole = values.astype(int)
    exact = ((len(whole) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].to_numpy() == exact).all()


@pytest.mark.parametrize("rows,count", [([], 0), ([[]], 0), ([[1.0, 2.0]], 0), ([[3.0, 4.0]] * 5, 0),
                                        ([[1.0, 1.0], [2.0, 2.0]], 2)])
def test_components_without_variance_are_left_out(spark, rows, count):
    assert whitening.whiten(spark, vectors(spark, rows)).count() == count


@pytest.mark.parametrize("size", [1, 7, 40, 150])
def test_eigenvectors_reach_double_precision(size):
    draw = np.random.default_rng(size)
    turn, _ = np.linalg.qr(draw.standard_normal((size, size)))
    values = np.sort(draw.uniform(1, 2, size))[::-1]
    values[:3] = values[0]                                                 # a tie
    matrix = turn * values @ turn.T
    wanted = min(8, size)
    found, directions = whitening.main_components(lambda block: matrix @ block, size, wanted)
    np.testing.assert_allclose(found, values[:wanted], rtol=1e-13)
    assert np.linalg.norm(matrix @ directions - directions * found, axis=0).max() < 1e-13
    np.testing.assert_allclose(directions.T @ directions, np.eye(wanted), atol=1e-13)
