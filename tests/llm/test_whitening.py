"""Whitening against a plain double-precision fit, and the eigenvector correction by itself."""

import math

import numpy as np
import pytest

from ludex.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_equals_a_plain_fit(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20)) / 5).astype(np.float32).tolist()
    vectors[100:250] = [vectors[100]] * 150  # many copies of one vector count once in the fit
    odd = [(900, None, ""), (901, [math.nan] * 20, ""), (902, [None] * 20, ""), (903, [math.inf] * 20, ""), (904, [1.0], ""), (905, [], "")]
    docs = spark.createDataFrame([*((i, v, "") for i, v in enumerate(vectors)), *odd, (None, vectors[0], "")], SCHEMA)
    got = {}
    for r in whiten(docs).collect():
        got[r.vec_id, r.component] = r
    assert set(got) == {(i, c) for i in [*range(400), None] for c in range(1, 17)}

    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors]
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1], turn[:, ::-1]
    plain = (n * np.array(x) - sums) / n @ turn / np.sqrt(values)
    for c in range(16):
        own = np.array([got[i, c + 1].whitened for i in range(400)])
        assert np.allclose(own * np.sign(own[0]), plain[:, c] * np.sign(plain[0, c]), atol=1e-9)
        assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum())
    for i in (0, 100, 399):
        row = got[i, 1]
        assert (row.n, row.deviation) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(x[i], sums)))
        assert row.identity_error < 1e-9


def test_vectors_that_do_not_differ(spark):
    docs = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], SCHEMA)
    assert whiten(docs).collect() == whiten(docs.limit(0)).collect() == []
    line = whiten(spark.createDataFrame([(1, [0.0, 0.5], ""), (2, [1.0, 0.5], "")], SCHEMA)).collect()
    assert {(r.vec_id, r.component, round(abs(r.whitened), 12)) for r in line} == {(1, 1, 1.0), (2, 1, 1.0)}


@pytest.mark.parametrize("gap", [0.3, 1e-3, 1e-9, 1e-12, 0.0])
def test_eigenvectors_in_full_precision(gap):
    """Three eigenvalues lie ``gap`` apart; single precision can't tell the closer ones."""
    draw = np.random.default_rng(6)
    turn = np.linalg.qr(draw.normal(size=(30, 30)))[0].astype(np.longdouble)
    turn = turn + turn @ (np.eye(30) - turn.T @ turn) / 2
    true = np.sort(np.r_[5.0, 5.0 + gap, 5.0 + 2 * gap, np.linspace(0.01, 4, 27)])[::-1]
    matrix = (turn * true @ turn.T).astype(np.float64)
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigenvectors(matrix)
    assert np.allclose(values, true, rtol=0, atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * values).max() < 2e-14
    if gap >= 1e-3:
        assert np.allclose(np.abs((turn.T @ vectors).astype(float)).max(0), 1, atol=1e-15 / gap)
