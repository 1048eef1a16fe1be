"""Attrition and churn reports against plain versions on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.features import nystrom_components
from quarry.operators.itemsets import association_rules
from quarry.operators.metrics import auc, information_criteria, precision_recall_curve, threshold_sweep
from quarry.operators.stats import flag_correlations
from quarry.operators.text import fit_text_logistic, predict_text_logistic
from quarry.operators.tuning import search, shrunk
from quarry.plans import attrition, churn, election


def chi_square(a, b):
    """Statistic of two columns of levels, with Yates' correction for two by two levels."""
    cells, rows, cols, n = Counter(zip(a, b)), Counter(a), Counter(b), len(a)
    yates = 0.5 if len(rows) == len(cols) == 2 else 0
    gaps = {(i, j): (abs(cells[i, j] - rows[i] * cols[j] / n), rows[i] * cols[j] / n) for i in rows for j in cols}
    return sum((d - min(yates, d)) ** 2 / e for d, e in gaps.values())


def test_dependence_on_attrition(spark, sf_small):
    df = attrition.employees(spark, sf_small)
    for rows, got in ((df, attrition.chi_square_vs_target(spark, sf_small)), (attrition.training(df), attrition.select_by_chi_square(spark, sf_small))):
        found = {r.feature: r for r in got.collect()}
        plain = rows.toPandas()
        for c in attrition.NUMERICS + attrition.CATEGORICALS:
            x = plain[c].to_numpy()
            if c in attrition.NUMERICS:
                x = np.minimum(np.floor((x - x.min()) / ((x.max() - x.min()) / 5)), 4)
            want = chi_square(x.tolist(), plain[attrition.LABEL].tolist())
            if "statistic" in got.columns:
                assert found[c].statistic == pytest.approx(want)
                assert found[c].dependent == (found[c].p_value < 0.05)
            else:
                assert found[c].kept == (found[c].p_value < 0.05)
        if "statistic" in got.columns:
            assert len({r.p_value < 0.05 for r in found.values()}) == 2


def test_flag_correlation(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.random() < 0.3), float(rng.normal())) for _ in range(80)]
    df = spark.createDataFrame([*rows, (1, None)], "f int, x double")
    got = flag_correlations(df, {"f": F.col("f")}, ["x"]).first()
    assert (got.n, got.r) == (80, pytest.approx(np.corrcoef(np.array(rows).T)[0, 1]))


def test_weighted_score_and_groups(spark, sf_small):
    df = attrition.employees(spark, sf_small)
    values = {r[attrition.KEY]: r for r in attrition.scaled(df).collect()}
    train = {r[0] for r in attrition.training(df).select(attrition.KEY).collect()}
    statistic = {r.feature: r.statistic for r in attrition.chi_square_vs_target(spark, sf_small).collect() if r.feature in attrition.NUMERICS}
    low, high = min(statistic.values()), max(statistic.values())
    raw = {k: sum((statistic[c] - low) / (high - low) * r[c] for c in attrition.NUMERICS) for k, r in values.items()}
    ends = [f(raw[k] for k in train) for f in (min, max)]
    got = {r[0]: r.score for r in attrition.chi_weighted_score(spark, sf_small).collect()}
    assert got == {k: pytest.approx((v - ends[0]) / (ends[1] - ends[0]), abs=1e-9) for k, v in raw.items()}

    partners = defaultdict(list)
    for r in attrition.associated_groups(spark, sf_small).collect():
        if r.variable in attrition.NUMERICS:
            partners[r.variable] += [r.partner] * (r.partner in attrition.NUMERICS)
    combined = {(r[0], r.group_name): (r.total, r["product"]) for r in attrition.combine_groups(spark, sf_small).collect()}
    want = {(k, g): [r[c] for c in [g, *cols]] for k, r in values.items() for g, cols in partners.items()}
    assert combined == {k: (pytest.approx(sum(v)), pytest.approx(math.prod(v))) for k, v in want.items()}


def test_rules_and_groups_against_all_itemsets(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(120):
        a = rnd.choice("xyz")
        rows.append(sorted({f"a_{a}", f"b_{a if rnd.random() < 0.9 else 'x'}", f"c_d_{rnd.choice('pq')}", *rnd.sample(["e_1", "f_1", "g_1"], 2)}))
    df = spark.createDataFrame([*((r,) for r in rows), (None,), ([],)], "items array<string>").repartition(3)
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in association_rules(df, "items", 0.1, 0.3, 1.2, 4).collect()}
    total = len(rows) + 2
    counts = Counter(s for r in rows for k in range(1, 5) for s in combinations(r, k))
    want = {}
    for s, n in counts.items():
        for c in s if len(s) > 1 and n >= 0.1 * total else ():
            rest = tuple(x for x in s if x != c)
            sure = n / counts[rest]
            if sure >= 0.3 and sure / (counts[c,] / total) >= 1.2:
                want[rest, c] = pytest.approx((n / total, sure, sure / (counts[c,] / total)))
    assert got == want and len(got) > 20

    sets = [{x.rsplit("_", 1)[0] for x in (*a, c)} for a, c in got]
    seen = Counter(v for s in sets for v in s)
    groups = {}
    for v in seen:
        if seen[v] > np.mean(list(seen.values())):
            near = Counter(u for s in sets if v in s for u in s - {v})
            groups |= {(v, u): n for u, n in near.items() if n > np.mean(list(near.values()))}
    rules = spark.createDataFrame([(list(a), c) for a, c in got], "antecedent array<string>, consequent string")
    assert {(r.variable, r.partner): r.n for r in attrition.groups_of(rules).collect()} == groups


def test_naive_bayes_against_numpy(spark, sf_small):
    data, feats = attrition.model_table(attrition.employees(spark, sf_small))
    plain = data.toPandas()
    train, test = plain[~plain["_test"]], plain[plain["_test"]]
    eps = 1e-9 * train[feats].to_numpy(float).var(0).max()
    joint = []
    for c in (0, 1):
        x = train[train["attrition_flag"] == c][feats].to_numpy(float)
        var = x.var(0) + eps
        joint.append(math.log(len(x) / len(train)) - 0.5 * (np.log(2 * math.pi * var) + (test[feats].to_numpy(float) - x.mean(0)) ** 2 / var).sum(1))
    want = dict(zip(test[attrition.KEY], 1 / (1 + np.exp(np.clip(joint[0] - joint[1], -700, 700)))))
    got = {r[attrition.KEY]: r.p_yes for r in attrition.gaussian_naive_bayes(spark, sf_small).collect()}
    assert got == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}


def test_curves_and_criteria(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.3), (0, 0.1), (0, 0.1)]
    df = spark.createDataFrame(rows, "y int, p double")
    curve = {r.threshold: (r.precision, r.recall) for r in precision_recall_curve(df, "y", "p").collect()}
    for t in {p for _, p in rows}:
        chosen = [y for y, p in rows if p >= t]
        assert curve[t] == pytest.approx((sum(chosen) / len(chosen), sum(chosen) / 3))
    for r in threshold_sweep(df.withColumn("p0", 1 - F.col("p")), "y", "p0", [0.2, 0.5]).collect():
        pairs = Counter((y, int(1 - p < r.threshold)) for y, p in rows)
        assert (r.tn, r.fp, r.fn, r.tp) == tuple(pairs[k] for k in ((0, 0), (0, 1), (1, 0), (1, 1)))
        assert r.accuracy == pytest.approx((pairs[0, 0] + pairs[1, 1]) / 6)
    found = {r.method: r for r in information_criteria(df, "y", "p", 2).collect()}
    own = [math.log((p if y else 1 - p) + 1e-9) for y, p in rows]
    assert found["standard"].aic == pytest.approx(4 - 2 * sum(own)) and found["standard"].aicc == pytest.approx(4 - 2 * sum(own) + 12 / 3)
    both = np.mean([math.log(p + 1e-9) for _, p in rows]) + np.mean([math.log(1 - p + 1e-9) for _, p in rows])
    assert found["reference"].aic == pytest.approx(4 - 2 * both)
    assert information_criteria(df, "y", "p", 5).first().aicc is None


def test_kernel_components_with_every_row_a_landmark(spark):
    x = np.random.default_rng(5).normal(size=(40, 3))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double")
    got = defaultdict(dict)
    for r in nystrom_components(df, ["a", "b", "c"], "id", k=3, landmarks=40, gamma=0.3).collect():
        got[r.component][r.id] = r.score
    kernel = np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(2))
    centre = np.eye(40) - 1 / 40
    values, vectors = np.linalg.eigh(centre @ kernel @ centre)
    for k, name in enumerate(sorted(got)):
        exact, score = vectors[:, -1 - k] * math.sqrt(values[-1 - k]), np.array([got[name][i] for i in range(40)])
        assert abs(exact @ score) == pytest.approx(values[-1 - k], rel=1e-6) and score @ score == pytest.approx(values[-1 - k], rel=1e-6)


def test_text_logistic_agrees_with_the_exact_minimiser(spark):
    rnd = random.Random(6)
    rows = [(k, " ".join(rnd.choices(["aa", "bb", "cc", "dd"], weights=[1 + 3 * (k == 1), 1 + 3 * (k == 3), 1, 1 + 3 * (k == 5)], k=12))) for k in (1, 3, 5) for _ in range(40)]
    df = spark.createDataFrame(rows, "stars int, text string")
    got = [r.predicted for r in predict_text_logistic(fit_text_logistic(df, "stars", "text"), df, "text").collect()]
    x = np.array([[t.split().count(w) for w in ("aa", "bb", "cc", "dd")] + [1] for _, t in rows], float)
    y, w = np.eye(3)[[(1, 3, 5).index(k) for k, _ in rows]], np.zeros((5, 3))
    for _ in range(20_000):
        z = np.exp(x @ w - (x @ w).max(1, keepdims=True))
        w -= 2e-4 * (x.T @ (z / z.sum(1, keepdims=True) - y) + w * [[1], [1], [1], [1], [0]])
    want = np.array([1, 3, 5])[(x @ w).argmax(1)]
    assert np.mean(np.array(got) == want) >= 0.99


@pytest.mark.parametrize("model", [attrition.random_forest_model, attrition.boosted_trees_model])
def test_models_rank_held_out_employees(spark, sf_mid, model):
    scored = model(spark, sf_mid).cache()
    assert scored.where("p_yes < 0 or p_yes > 1 or predicted <> int(p_yes > 0.5)").count() == 0
    assert auc(scored, "attrition_flag", "p_yes") >= 0.65


def test_search_narrows_around_the_best_point():
    bounds = np.array([[0.0, 10.0], [-1.0, 1.0]])
    ranges = shrunk(bounds, np.array([9.5, 0.0]), 0.5)
    assert ranges == pytest.approx(np.array([[5, 10], [-0.5, 0.5]]))
    top = np.array([7.0, 0.3])
    xs, ys = search(lambda points: [-float((((p - top) / (bounds[:, 1] - bounds[:, 0])) ** 2).sum()) for p in points], bounds, stages=6, each=4, seed=2)
    assert len(xs) == 24 and max(ys) > -0.005 and max(ys[:4]) < max(ys)
    assert all((bounds[:, 0] <= x).all() and (x <= bounds[:, 1]).all() for x in xs)


def test_results_pages(spark, sf_small):
    pages = election.table(spark, sf_small, "results_pages")
    rows = election.results_page_extract(spark, sf_small).collect()
    assert {r.page_id for r in rows} == {r.page_id for r in pages.collect()}
    assert all(r.votes_1 is not None and r.votes_2 is not None and "100% in" not in r.state_county for r in rows)
    latest = {}
    for p in pages.collect():
        latest[p.url] = max(latest.get(p.url, (p.fetched_at, 0)), (p.fetched_at, p.page_id))
    kept = {r.state_county for r in rows if r.page_id in {i for _, i in latest.values()}}
    joined = election.results_pages_county_join(spark, sf_small).collect()
    assert joined and {r.state_county for r in joined} <= {election_key for election_key in kept} | {r.state_county for r in joined if "de kalb" in r.state_county or "st " in r.state_county}
    assert len({r.state_county for r in joined}) == len(joined)
