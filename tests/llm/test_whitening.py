"""Whitening against plain linear algebra, and the inertia counts and contour solves by themselves."""

from __future__ import annotations

import numpy as np
import pytest

from campusflow.llm import whitening
from campusflow.llm.whitening import count_above, fit_whitening, solve_interval, spectrum_intervals, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation int"


def plain(vectors, components=32):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    return values[order], found[:, order], centred


def test_counts_and_contour_find_every_eigenvalue():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    for values in (rng.random(40), np.repeat([5.0, 2.0, 1.0, 0.0], 10), 10.0 ** -np.arange(40), np.r_[np.zeros(37), 3, 3, 9]):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        form = tridiagonal(matrix)
        for shift in (0.3, 1.5, 4.0):
            assert count_above(form, shift) == (values > shift).sum()
        wanted, intervals = spectrum_intervals(matrix, 15)
        found = np.sort(np.hstack([np.diag(v.T @ matrix @ v) for v in (solve_interval(matrix, *i) for i in intervals)]))[::-1]
        assert wanted >= min(15, (values > 1e-12).sum()) and len(found) >= wanted
        assert np.allclose(found[:wanted], np.sort(values)[::-1][:wanted], atol=1e-12)


def test_equals_plain_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((700, 48)) * np.linspace(1, 3, 48)).tolist()
    odd = [None, [1.0] * 47, [float("nan")] * 48, [float("inf"), *[0.0] * 47], [None, *[0.0] * 47], []]
    rows = [(i, v, "w", 1) for i, v in enumerate(vectors)] + [(None, vectors[0], "w", 1)] + [(-1, v, "w", 1) for v in odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    values, found, centred = plain(vectors + vectors[:1], 10)
    model = fit_whitening(df, components=10)
    assert model.n == 701 and np.allclose(model.values, values, rtol=1e-12) and model.identity_error < 1e-10
    assert np.allclose(model.explained, values / (centred**2).sum() * 701)
    got = whiten(df, model).collect()
    assert len(got) == 701 and None in {r.vec_id for r in got}
    steps = [[int(np.floor(np.float32(c) * 64.0)) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) + first for column, first in zip(zip(*steps), steps[0])]
    for r in got:
        i = r.vec_id or 0
        assert int(r.deviation) == sum((701 * x - s) ** 2 for x, s in zip(steps[i], sums))
        assert np.allclose(np.abs(r.whitened), np.abs(centred[i] @ found / np.sqrt(values)), atol=1e-8)


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[], []], 0),
                                                 ([[0.0, 1.0, 0.0], [1.0, 1.0, 0.0], [2.0, 1.0, 0.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    df = spark.createDataFrame([(i, v, "w", 1) for i, v in enumerate(vectors)], SCHEMA)
    model = fit_whitening(df)
    assert len(model.values) == components
    assert [len(r.whitened) for r in whiten(df, model).collect()] == [components] * len(vectors)


def test_wide_deviations_stay_exact(spark):
    df = spark.createDataFrame([(0, [1e7, 0.0], "w", 1), (1, [-1e7, 0.5], "w", 1), (2, [0.0, 0.0], "w", 1)], SCHEMA)
    model = whitening.Whitening(10**6, np.zeros(2, np.int64), np.zeros(0), np.zeros((2, 0)), np.zeros(0), 0.0)
    got = {r.vec_id: int(r.deviation) for r in whiten(df, model).collect()}
    assert got[0] == (10**6 * 641_000_000) ** 2 + (10**12) ** 2
