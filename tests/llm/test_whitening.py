"""Whitening against a plain computation, with clustered eigenvalues and odd vectors."""

from fractions import Fraction

import numpy as np
import pytest

from fleetcube.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, row string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", "y") for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_values_equal_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0]).round(3).tolist()
    odd = [None, [], [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    found = whitening.whiten(table(spark, [*vectors, *vectors[:40], *odd]), "vec_id", "embedding", 4).toPandas()
    x = np.floor(np.float32(vectors).astype(float) * 64).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, components = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert sorted(found.vec_id.unique()) == list(range(340)) and (found.n == n).all()
    assert found.identity_error.max() < 1e-12
    for k, own in found.groupby("component"):
        own = own.set_index("vec_id").sort_index()
        want = (x - sums / n) @ components[:, -k] / np.sqrt(values[-k])
        want = np.concatenate([want, want[:40]])
        assert np.allclose(own.whitened * np.sign(own.whitened[0] * want[0]), want, atol=1e-9)
        assert np.allclose(own.explained, values[-k] / values.sum())
        assert own.deviation.tolist()[:300] == ((n * x - sums) ** 2).sum(1).tolist()


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 5])
def test_tables_without_spread_have_no_components(spark, vectors):
    assert whitening.whiten(table(spark, vectors), "vec_id", "embedding").count() == 0


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 2.0, 1.0], [3.0, 3.0 - 1e-9, 3.0 - 2e-9, 1.0, 1.0 - 1e-7, 1e-6], [2.0, 2.0, 2.0, 1.0, 0.0, 0.0],
    list(1 + np.arange(40) * 1e-8)])
def test_eigenvectors_are_right_beyond_single_precision(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0].astype(whitening.WIDE)
    for _ in range(3):
        turn = turn @ (3 * np.eye(size, dtype=turn.dtype) - turn.T @ turn) / 2
    matrix = (turn * np.array(values, turn.dtype)) @ turn.T
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-14, atol=1e-16)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    # A vector of a single eigenvalue has one right direction, however near the next eigenvalue lies.
    for k, value in enumerate(values):
        if values.count(value) == 1:
            at = sorted(values, reverse=True).index(value)
            assert 1 - abs(float(vectors[:, at] @ turn[:, k])) < 1e-14
            assert np.abs(np.abs(vectors[:, at]) - np.abs(turn[:, k])).max() < 1e-9


def test_deviations_that_exceed_a_long_are_null():
    model = whitening.Whitening(10 ** 9, np.array([3, 10 ** 9], object), np.eye(2), np.ones(2), 2.0)
    exact = [(10 ** 9 * 4 - 3) ** 2 + (10 ** 9 - 10 ** 9) ** 2, None]
    assert model.deviations(np.array([[4, 1], [0, 5]])).to_pylist()[:1] == [None if exact[0] >= 1 << 63 else exact[0]]
    assert Fraction(model.deviations(np.array([[1, 2]]))[0].as_py()) == (10 ** 9 - 3) ** 2 + 10 ** 18
