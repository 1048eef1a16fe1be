"""Fitted operators against exact small-problem solutions and their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.features import (
    fit_yeo_johnson,
    isolation_forest,
    kmeans,
    kmeans_of_sizes,
    lda_direction,
    pca_fit,
    total_sum_of_squares,
    yeo_johnson_passes,
)
from quarry.operators.models import fit_logistic, p_one


def _logistic_exact(x, y, c=1.0, iters=50):
    """Newton's method on sum log-loss + ||w||^2 / (2C), intercept unpenalised."""
    xb = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + pen @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_exact_minimiser(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = (x @ np.array([1.5, -1.0, 0.5]) + rng.normal(size=200) > 0).astype(float)
    df = spark.createDataFrame([(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))], "k long, a double, b double, c double, y int")
    model = fit_logistic(df, ["a", "b", "c"], "y")
    w = _logistic_exact(x, y)
    assert model.intercept == pytest.approx(w[0], abs=1e-4)
    assert list(model.coefficients) == pytest.approx(list(w[1:]), abs=1e-4)
    p = {r["k"]: r["p"] for r in p_one(model, df, ["a", "b", "c"]).collect()}
    expected = 1 / (1 + np.exp(-(np.column_stack([np.ones(200), x]) @ w)))
    assert max(abs(p[i] - expected[i]) for i in range(200)) < 1e-3


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    mean, vals, comps = pca_fit(df, ["a", "b", "c", "d"])
    ev = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    assert vals == pytest.approx(ev)
    assert comps @ comps.T == pytest.approx(np.eye(4), abs=1e-9)
    assert all(c[np.argmax(np.abs(c))] > 0 for c in comps)


def test_lda_direction(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=(60, 2)) + [2, 0]
    b = rng.normal(size=(60, 2))
    rows = [(float(p), float(q), "Yes") for p, q in a] + [(float(p), float(q), "No") for p, q in b]
    df = spark.createDataFrame(rows, "x double, y double, lab string")
    _, w = lda_direction(df, ["x", "y"], "lab", "Yes")
    s = (a - a.mean(0)).T @ (a - a.mean(0)) + (b - b.mean(0)).T @ (b - b.mean(0))
    expected = np.linalg.solve(s, a.mean(0) - b.mean(0))
    assert w == pytest.approx(expected / np.linalg.norm(expected))


def test_kmeans_laws(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(30, 2)) + c for c in ([0, 0], [5, 5], [0, 6])])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double")
    assert total_sum_of_squares(df, ["a", "b"]) == pytest.approx(((x - x.mean(0)) ** 2).sum())
    model = kmeans(df, ["a", "b"], 3)
    centers = np.array(model.clusterCenters())
    assign = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(2), axis=1)
    for k in range(3):
        assert centers[k] == pytest.approx(x[assign == k].mean(0), abs=1e-6)


def test_yeo_johnson_maximises_likelihood(spark):
    rng = np.random.default_rng(4)
    x = np.exp(rng.normal(size=150)) - 0.5
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    lam, ll = fit_yeo_johnson(df, ["x"])["x"]

    def loglik(l):
        pos, neg = x >= 0, x < 0
        psi = np.empty_like(x)
        psi[pos] = np.log1p(x[pos]) if abs(l) < 1e-12 else ((x[pos] + 1) ** l - 1) / l
        psi[neg] = -np.log1p(-x[neg]) if abs(l - 2) < 1e-12 else -((1 - x[neg]) ** (2 - l) - 1) / (2 - l)
        return -len(x) / 2 * math.log(psi.var()) + (l - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()

    grid = np.linspace(lam - 0.05, lam + 0.05, 2001)
    best = max(loglik(g) for g in grid)
    assert ll == pytest.approx(loglik(lam), rel=1e-9)
    assert ll >= best - 1e-6 * abs(best)


def _yj(x, l):
    out = np.empty_like(x)
    pos, neg = x >= 0, x < 0
    out[pos] = np.log1p(x[pos]) if abs(l) < 1e-12 else ((x[pos] + 1) ** l - 1) / l
    out[neg] = -np.log1p(-x[neg]) if abs(l - 2) < 1e-12 else -((1 - x[neg]) ** (2 - l) - 1) / (2 - l)
    return out


def test_yeo_johnson_passes_fit_on_chosen_rows_then_rescale(spark):
    rng = np.random.default_rng(9)
    x = np.exp(rng.normal(size=120)) - 0.3
    fit = rng.random(120) < 0.7
    rows = [(i, float(v), bool(f)) for i, (v, f) in enumerate(zip(x, fit))]
    rows += [(120, None, True), (121, 50.0, False)]  # a missing value, and an unseen extreme outside the fit rows
    df = spark.createDataFrame(rows, "k int, x double, f boolean")
    out, lambdas = yeo_johnson_passes(df, ["x"], F.col("f"), passes=2)
    got = {r["k"]: r["x"] for r in out.collect()}
    assert len(lambdas) == 2
    assert got[120] is None
    # Each pass's lambda is the single-pass fit on the fitting rows' current values.
    cur = np.append(x, 50.0)
    fit_mask = np.append(fit, False)
    for lam in lambdas:
        sub = spark.createDataFrame([(float(v),) for v in cur[fit_mask]], "x double")
        assert lam["x"] == pytest.approx(fit_yeo_johnson(sub, ["x"])["x"][0], abs=1e-9)
        cur = _yj(cur, lam["x"])
    lo, hi = cur[fit_mask].min(), cur[fit_mask].max()
    expect = (cur - lo) / (hi - lo)
    for k in range(122):
        if k != 120:
            assert got[k] == pytest.approx(expect[k if k < 120 else 120], rel=1e-9, abs=1e-12)
    assert min(got[k] for k in range(120) if fit[k]) == pytest.approx(0.0, abs=1e-12)
    assert max(got[k] for k in range(120) if fit[k]) == pytest.approx(1.0)
    assert got[121] > 1.0


def test_isolation_forest_finds_planted_outlier(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)).tolist() + [[12.0, -12.0, 12.0]]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "k long, a double, b double, c double")
    out = {r["k"]: r for r in isolation_forest(df, ["a", "b", "c"], "k", trees=50, sample=128).collect()}
    assert out[400]["label"] == -1
    assert out[400]["score"] == max(r["score"] for r in out.values())
    assert sum(1 for r in out.values() if r["label"] == -1) < 0.2 * len(out)


def test_kmeans_of_several_sizes_ends_at_fixed_points(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(80, 2)) + c for c in ([0, 0], [6, 6], [0, 7])] + [np.zeros((30, 2))])
    df = spark.createDataFrame([*[tuple(map(float, r)) for r in x], (None, 1.0)], "a double, b double").repartition(5)
    found = kmeans_of_sizes(df, ["a", "b"], [1, 2, 3, 12, 40])
    assert sorted(found) == [1, 2, 3, 12, 40]
    for k, (centers, cost) in found.items():
        gaps = ((x[:, None, :] - centers[None]) ** 2).sum(2)
        near = gaps.argmin(axis=1)
        assert cost == pytest.approx(gaps.min(axis=1).sum())
        assert np.array([x[near == i].mean(axis=0) for i in range(k)]) == pytest.approx(centers, abs=1e-9)
    assert found[1][1] == pytest.approx(((x - x.mean(0)) ** 2).sum())


def test_kmeans_with_a_centre_for_every_point(spark):
    df = spark.createDataFrame([(float(i % 4),) for i in range(20)], "a double")
    centers, cost = kmeans_of_sizes(df, ["a"], [4])[4]
    assert sorted(centers.ravel()) == [0, 1, 2, 3] and cost == 0
