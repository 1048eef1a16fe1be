"""Pairwise tests against direct numpy calculations on small generated data."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.functions.distributions import t_two_sided
from quarry.operators.stats import (
    anova_two_way_typeii,
    average_ranks,
    anova_one_way,
    categorical_components,
    chi_square_pairs,
    correspondence,
    drop_dependent,
    dummy_correlations,
    levene_pairs,
    pearson_pairs,
    prune_by_vif,
    spearman_pairs,
)


def _data(seed=0, n=120):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    y = 0.6 * x + rng.normal(size=n)
    z = rng.integers(0, 4, size=n).astype(float)
    a = rng.choice(["p", "q"], size=n)
    b = rng.choice(["r", "s", "t"], size=n)
    return x, y, z, a, b


def test_pearson_and_constant_column(spark):
    x, y, z, _, _ = _data()
    rows = [(float(i), float(j), float(k), 1.0) for i, j, k in zip(x, y, z)]
    df = spark.createDataFrame(rows, "x double, y double, z double, c double")
    got = {(r["col_a"], r["col_b"]): r for r in pearson_pairs(df, ["x", "y", "c"]).collect()}
    r = np.corrcoef(x, y)[0, 1]
    assert got[("x", "y")]["r"] == pytest.approx(r, abs=1e-12)
    t = r * np.sqrt((len(x) - 2) / (1 - r * r))
    assert got[("x", "y")]["p_value"] == pytest.approx(t_two_sided(t, len(x) - 2))
    assert got[("x", "c")]["r"] is None and got[("x", "c")]["p_value"] is None


def test_spearman_uses_average_ranks(spark):
    x, _, z, _, _ = _data(1)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, z))]
    df = spark.createDataFrame(rows, "k long, x double, z double")
    ranks = {r["k"]: r["z"] for r in average_ranks(df, ["z"], "k").collect()}
    order = np.argsort(z, kind="stable")
    expected = np.empty(len(z))
    expected[order] = np.arange(1, len(z) + 1)
    for v in np.unique(z):
        expected[z == v] = expected[z == v].mean()
    assert [ranks[i] for i in range(len(z))] == pytest.approx(list(expected))
    rx = np.argsort(np.argsort(x)) + 1.0
    rho = np.corrcoef(rx, expected)[0, 1]
    assert spearman_pairs(df, ["x", "z"], "k").first()["rho"] == pytest.approx(rho, abs=1e-12)


def test_levene_median_centred(spark):
    x, y, _, _, _ = _data(2)
    df = spark.createDataFrame([(float(a), float(b) * 3) for a, b in zip(x, y)], "x double, y double")
    got = levene_pairs(df, ["x", "y"]).first()
    za, zb = np.abs(x - np.median(x)), np.abs(3 * y - np.median(3 * y))
    allz = np.concatenate([za, zb])
    n = len(x)
    ssb = n * (za.mean() - allz.mean()) ** 2 + n * (zb.mean() - allz.mean()) ** 2
    ssw = ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum()
    assert got["w"] == pytest.approx(ssb / (ssw / (2 * n - 2)))


def test_chi_square_pairs_statistic(spark):
    _, _, _, a, b = _data(3)
    df = spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a string, b string")
    got = chi_square_pairs(df, ["a", "b"]).first()
    table = np.array([[np.sum((a == i) & (b == j)) for j in ("r", "s", "t")] for i in ("p", "q")], dtype=float)
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert got["statistic"] == pytest.approx(((table - e) ** 2 / e).sum())
    assert got["dof"] == 2


def _rss(y, cols):
    x = np.column_stack([np.ones(len(y))] + cols) if cols else np.ones((len(y), 1))
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return float(((y - x @ beta) ** 2).sum()), int(np.linalg.matrix_rank(x))


def test_two_way_anova_type_ii(spark):
    x, _, _, a, b = _data(4)
    v = x + (a == "p") * 0.8 + (b == "t") * 0.5
    df = spark.createDataFrame([(float(i), j, k) for i, j, k in zip(v, a, b)], "v double, a string, b string")
    got = {r["term"]: r for r in anova_two_way_typeii(spark, df, ["v"], "a", ["b"]).collect()}
    da = [(a == "q").astype(float)]
    db = [(b == "s").astype(float), (b == "t").astype(float)]
    inter = [da[0] * d for d in db]
    rss_a, _ = _rss(v, da)
    rss_b, _ = _rss(v, db)
    rss_ab, _ = _rss(v, da + db)
    rss_full, rk_full = _rss(v, da + db + inter)
    assert got["A"]["ss"] == pytest.approx(rss_b - rss_ab)
    assert got["B"]["ss"] == pytest.approx(rss_a - rss_ab)
    assert got["A:B"]["ss"] == pytest.approx(rss_ab - rss_full)
    assert got["A:B"]["f"] == pytest.approx(((rss_ab - rss_full) / 2) / (rss_full / (len(v) - rk_full)))


def _indicators(columns):
    """0/1 matrix with one column for each (column number, level), sorted."""
    levels = sorted({(i, v) for i, c in enumerate(columns) for v in c})
    return levels, np.array([[float(columns[i][r] == v) for i, v in levels] for r in range(len(columns[0]))])


def test_correspondence_against_a_singular_value_decomposition(spark):
    _, _, _, a, b = _data(5)
    c = np.where(a == "p", b, "u_1")
    df = spark.createDataFrame(list(zip(a.tolist(), b.tolist(), c.tolist())), "c0 string, c1 string, c2 string")
    found = correspondence(df, ["c0", "c1", "c2"])
    levels, z = _indicators([a, b, c])
    p = z / z.sum()
    rows, cols = p.sum(1), p.sum(0)
    u, s, v = np.linalg.svd((p - np.outer(rows, cols)) / np.sqrt(np.outer(rows, cols)), full_matrices=False)
    assert found.total == pytest.approx((len(levels) - 3) / 3)
    assert found.inertias[: len(s)] == pytest.approx(s**2, abs=1e-12) and found.inertias.sum() == pytest.approx(found.total)
    for k in range(2):
        place, people = v[k] * s[k] / np.sqrt(cols), u[:, k] * s[k] / np.sqrt(rows)
        sign = np.sign(place @ found.coordinates[:, k])
        assert found.coordinates[:, k] == pytest.approx(sign * place, abs=1e-9)
        assert z @ found.weights[:, k] / 3 == pytest.approx(sign * people, abs=1e-9)


def test_categorical_components_against_quantified_data(spark):
    rng = np.random.default_rng(8)
    hidden = rng.normal(size=300)
    cols = [np.digitize(hidden * w + rng.normal(size=300), edges).astype(str) for w, edges in ((1.5, [-1, 0, 1]), (-1, [0]), (1, [-0.5, 0.5]), (0, [-1, 1]))]
    df = spark.createDataFrame(list(zip(*(c.tolist() for c in cols))), "c0 string, c1 string, c2 string, c3 string")
    found = categorical_components(df, df.columns, 2)
    assert all(b <= a + 1e-12 for a, b in zip(found.losses, found.losses[1:])) and found.losses[-1] < found.losses[0]
    number = {(int(c[1]), v): x for (c, v), x in zip(found.levels, found.quantifications)}
    x = np.array([[number[i, v] for v in c] for i, c in enumerate(cols)]).T
    assert x.mean(0) == pytest.approx(0, abs=1e-9) and x.std(0) == pytest.approx(1)
    # The components are those of an ordinary analysis of the quantified columns ...
    values = np.linalg.eigvalsh(np.corrcoef(x.T))[::-1]
    assert (found.loadings**2).sum(0) == pytest.approx(values[:2], abs=1e-4)
    _, z = _indicators(cols)
    scores = z @ found.weights / 4
    assert scores.T @ scores / 300 == pytest.approx(np.eye(2), abs=1e-6)
    assert x.T @ scores / 300 == pytest.approx(found.loadings, abs=1e-4)
    # ... and no other numbers for the levels explain more.
    for _ in range(200):
        other = {k: v + 0.1 * rng.normal() for k, v in number.items()}
        y = np.array([[other[i, v] for v in c] for i, c in enumerate(cols)]).T
        assert np.linalg.eigvalsh(np.corrcoef(y.T))[-2:].sum() <= values[:2].sum() + 1e-6


def test_one_dropped_of_each_dependent_pair():
    strong = [("a", "b", 9.0), ("b", "c", 8.0), ("a", "d", 9.0), ("c", "e", 7.0), ("d", "e", 7.0)]
    gone = drop_dependent(strong, "abcde")
    assert gone == {"b": (1, "a", 9.0), "d": (2, "a", 9.0), "e": (3, "c", 7.0)}
    assert not [t for t in strong if t[0] not in gone and t[1] not in gone]


def test_dummies_stay_with_their_column(spark):
    rng = np.random.default_rng(9)
    a = rng.choice(["b_x", "x", None], size=200)
    b = rng.choice(["x", "y"], size=200)
    x = np.where(a == "x", 1.0, 0.0) + rng.normal(size=200)
    df = spark.createDataFrame([(p, q, float(v), 2.0) for p, q, v in zip(a.tolist(), b.tolist(), x)], "a string, a_b string, x double, fixed double")
    dummies = spark.createDataFrame([("a", "b_x"), ("a", "x"), ("a_b", "x")], "column_name string, level string")
    got = {(r.column_name, r.level): r.r for r in dummy_correlations(df, ["x", "fixed"], dummies).collect()}
    want = {("a", "b_x"): a == "b_x", ("a", "x"): a == "x", ("a_b", "x"): b == "x"}
    assert got == {k: pytest.approx(np.corrcoef(v.astype(float), x)[0, 1]) for k, v in want.items()}


def test_variance_within_equal_values_is_zero(spark):
    df = spark.createDataFrame([(0.1 + i % 3, str(i % 3)) for i in range(90)], "x double, f string")
    assert [r.f for r in anova_one_way(df, ["x"], ["f"]).collect()] == [None]


def test_prune_by_vif_drops_exact_collinearity_first():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(50, 2))
    cols = np.column_stack([x, x[:, 0] + x[:, 1], rng.normal(size=50)])
    g = cols.T @ cols
    out = prune_by_vif(g, ["a", "b", "c", "d"])
    dropped = [r for r in out if r[1]]
    assert dropped[0][0] == "a" and dropped[0][3] == float("inf")
    assert all(r[3] <= 5 for r in out if not r[1])
