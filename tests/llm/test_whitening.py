"""Whitened embeddings against numpy's own decomposition."""

import numpy as np
import pytest

from ledgerflow.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(5, 1, 20),
    np.r_[100.0, 99.999, 99.99, np.geomspace(10, 1e-3, 17)],
    np.r_[3.0, 3.0, 3.0, np.full(9, 2.0), np.linspace(1, 0.1, 8)],  # the eighth lies among equal ones
    np.r_[7.0, 2.0, np.zeros(18)],
])
def test_components_are_those_of_a_full_decomposition(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((20, 20)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix)
    assert len(found) == min(8, (values > 0).sum())
    np.testing.assert_allclose(found, np.sort(values)[::-1][:len(found)], rtol=1e-11)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * values.max())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    shifts = np.array([-1.0, 0.5, 2.5, 50.0])
    assert whitening.inertia(matrix)(shifts).tolist() == [int((values > s).sum()) for s in shifts]


def rows_of(x, ids):
    return [(i, [float(v) for v in row]) for i, row in zip(ids, x)]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 12)) * np.linspace(2, 0.2, 12) + 3
    x[1] = x[0]  # a repeated vector
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [float("nan")] * 12), (904, [1.0] * 11 + [None]), (905, [float("inf")] * 12)]
    ids = [None, *range(1, 300)]
    found = whitening.whiten(spark.createDataFrame(rows_of(x, ids) + odd, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(x * 1024).astype(int) + 100_000
    off = len(x) * whole - whole.sum(0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert len(found) == 300 * 8
    by_key = {(r["vec_id"], r["component"]): r for r in found}
    assert {r["identity_error"] for r in found} == {found[0]["identity_error"]} and found[0]["identity_error"] < 1e-9
    for k in range(1, 9):
        want = (whole - whole.mean(0)) @ vectors[:, -k] / values[-k] ** 0.5
        got = np.array([by_key[i, k]["whitened"] for i in ids])
        np.testing.assert_allclose(got * np.sign(got @ want), want, atol=1e-9)
        assert by_key[5, k]["explained"] == pytest.approx(values[-k] / values.sum())
    assert [by_key[i, 1]["deviation"] for i in ids] == (off**2).sum(1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_fewer_directions_than_components(spark):
    rows = [(k, [float(k % 3), float(k % 3), 5.0, 0.0]) for k in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["component"] for r in found} == {1} and len(found) == 9
