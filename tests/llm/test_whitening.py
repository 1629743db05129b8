"""Singular vectors against numpy's, and whitened vectors against a plain restatement in exact numbers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from delayscope.llm import singular, whitening


@pytest.mark.parametrize("kind", ["random", "graded", "repeated", "diagonal", "singular", "zero", "single"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(7)
    n = 1 if kind == "single" else 40
    a = np.triu(rng.standard_normal((n, n)))
    if kind == "graded":
        a *= 10.0 ** -np.arange(n)[:, None].clip(0, 6)
    if kind == "repeated":
        a = np.linalg.qr(rng.standard_normal((n, n)))[0] * np.repeat([5.0, 3.0, 3.0000001, 1.0], 10)
        a = np.linalg.qr(a @ np.linalg.qr(rng.standard_normal((n, n)))[0], mode="r")
    if kind == "diagonal":
        a = np.diag(np.repeat([2.0, 1.0], 20))
    if kind == "singular":
        a[:, 5] = a[:, 3] = 0
    if kind == "zero":
        a[:] = 0
    want = np.linalg.svd(a, compute_uv=False) ** 2
    want = want[want > 1e-25][:32]
    values, vectors = singular.right_singular(a, 32)
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-10)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-9
    assert np.abs(a.T @ a @ vectors - vectors * values).max(initial=0) < 1e-10 * max(1, want.max(initial=0))


def check(spark, rows, n):
    given = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, component int").repartition(5)
    got = whitening.whiten(given, 3).collect()
    used = [(i, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v in rows if v and len(v) == 5 and all(c is not None and math.isfinite(c) for c in v)]
    assert len(used) == n and len(got) == 3 * n
    x = [v for _, v in used]
    mean = [Fraction(sum(c), n) for c in zip(*x)]
    centred = np.array([[float(c - m) for c, m in zip(v, mean)] for v in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    deviations = {(i, sum(int((n * (c - m)) ** 2) for c, m in zip(v, mean))) for i, v in used}
    assert {(r.vec_id, r.deviation) for r in got} == deviations and {r.n for r in got} == {n}
    for k in (1, 2, 3):
        own = {r.vec_id: r for r in got if r.component == k}
        want = {i: p for (i, _), p in zip(used, centred @ vectors[:, -k] / np.sqrt(values[-k]))}
        first = max(want, key=lambda i: abs(want[i]))
        sign = np.sign(want[first] * own[first].whitened)
        assert all(abs(own[i].whitened - sign * want[i]) < 1e-9 for i in want)
        assert all(abs(r.explained - values[-k] / values.sum()) < 1e-9 and r.identity_error < 1e-9 for r in own.values())


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(c) for c in rng.standard_normal(5) * [3, 2, 1, 0.5, 0.2]]) for i in range(200)]
    odd = [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0, 4.0]), (903, [1.0, float("nan"), 2.0, 3.0, 4.0]), (904, [float("inf")] * 5), (905, [1.0, 2.0])]
    check(spark, [*rows, *odd], 200)


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [0.5])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
