"""Whitened vectors, against a full eigendecomposition of the exact covariance."""

import math

import numpy as np
import pytest

from weft.llm.whitening import leading_eigenpairs, whiten


@pytest.mark.parametrize("size", [1, 3, 64, 200])
def test_leading_eigenpairs(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    for spectrum in (1 + rng.random(size), 1 / np.arange(1, size + 1), (np.arange(size) < 2) * 3.0):
        matrix = (turn * spectrum) @ turn.T
        values, vectors = leading_eigenpairs(lambda x: matrix @ x, size, 4)
        assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=0, atol=1e-13 * spectrum.max())
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * spectrum.max()
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_unconverged_pairs_raise():
    rng = np.random.default_rng(1)
    with pytest.raises(RuntimeError, match="not exact"):
        leading_eigenpairs(lambda x: rng.standard_normal(x.shape), 60, 4)


def test_matches_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.standard_normal(6) * [3, 1, 2, 0.5, 0.2, 4]]) for i in range(400)]
    rows += [(500 + i, rows[i % 7][1]) for i in range(300)] + [rows[0]]
    odd = [None, [], [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + list(enumerate(odd, 900))], "vec_id long, embedding array<float>, n int")
    got = whiten(table).collect()
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * len(rows)
    by_key = {(r.vec_id, r.component): r for r in got}
    for c in range(4):
        mine = np.array([by_key[i, c + 1].whitened for i, _ in rows])
        assert min(np.abs(mine - want[:, c]).max(), np.abs(mine + want[:, c]).max()) < 1e-9
    for (i, _), row in zip(rows, x.tolist()):
        r = by_key[i, 1]
        assert r.n == n and r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(row, sums))
        assert abs(r.explained - values[-1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [3.0, 6.0])], schema)).collect()
    assert [r.component for r in line] == [1, 1, 1] and all(r.explained == pytest.approx(1) for r in line)
