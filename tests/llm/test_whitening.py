"""Whitening against eigenvectors of the covariance matrix computed by its definition."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from gridcast.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


def whitened(spark, vectors, components):
    rows = [(i, v, "x", None) for i, v in vectors]
    out = {}
    for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), components).collect():
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


def test_components_equal_the_definition(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6)) * [1, 1, 1, 1, 1, 40] + 3000
    rows = list(enumerate(vectors.tolist())) + [(200 + i, vectors[0].tolist()) for i in range(100)]
    odd = [None, [], [float("nan")] * 6, [1.0] * 5 + [None], [float("inf")] * 6, [1e300] * 6]
    found = whitened(spark, rows + [(400 + i, v) for i, v in enumerate(odd)], 4)
    assert sorted(found) == list(range(300))

    x = np.floor(64 * vectors).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov((distinct - total / n).T, bias=True))
    expected = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    for k in range(4):
        got = np.array([found[i][k + 1].whitened for i in range(200)])
        assert min(np.abs(got - expected[:, k]).max(), np.abs(got + expected[:, k]).max()) < 1e-8
        assert found[0][k + 1].explained == pytest.approx(variances[::-1][k] / variances.sum(), rel=1e-9)
    assert all(int(found[i][1].deviation) == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], total, strict=True)) for i in range(200))
    assert found[0][1].n == n and found[0][1].identity_error < 1e-9
    assert [found[200][k].whitened for k in range(1, 5)] == [found[0][k].whitened for k in range(1, 5)]


def test_covariances_are_exact_for_large_numbers():
    rng = np.random.default_rng(9)
    for size in (100, 2**40):
        y = rng.integers(-size, size, (30, 4))
        rest = y.astype(object).sum(axis=0)
        found = whitening.covariance(30, rest, whitening._pair_squares(y).astype(object))
        for i in range(4):
            for j in range(4):
                exact = Fraction(int(30 * (y[:, i].astype(object) * y[:, j]).sum() - rest[i] * rest[j]), 900)
                assert found[i, j] == float(exact)


def test_directions_without_variance_and_lengths_of_their_own(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)] + [(20, [1.0, 2.0]), (21, [3.0, 9.0]), (30, [4.0])]
    found = whitened(spark, [*rows, (None, [4.0])], 16)
    assert found[0][1].whitened is not None and found[0][2].whitened is None and found[0][3].whitened is None
    assert found[3][1].explained == pytest.approx(1) and found[3][1].identity_error < 1e-9
    assert abs(found[20][1].whitened) == pytest.approx(1) and found[20][1].n == 2
    assert found[30][1].whitened is None and found[30][1].explained is None and found[None][1].deviation == 0


def test_empty_table(spark):
    assert whitened(spark, [(1, None)], 3) == {}
