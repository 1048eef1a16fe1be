from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quarry.plans import churn


def test_coordinates_keep_their_laws(spark, sf_small):
    inertia = {r.component: r.inertia for r in churn.mca_inertia(spark, sf_small).collect()}
    rows = churn.mca_coordinates(spark, sf_small).collect()
    people = {r[churn.KEY]: r for r in churn.customers(spark, sf_small).collect()}
    for k in (1, 2):
        at = {r.item: r.coordinate for r in rows if r.kind == "customer" and r.component == k}
        levels = {r.item: r.coordinate for r in rows if r.kind == "level" and r.component == k}
        x = np.array(list(at.values()))
        assert set(at) == set(people) and x.mean() == pytest.approx(0, abs=1e-9) and (x**2).mean() == pytest.approx(inertia[k])
        assert max(levels.values()) == pytest.approx(max(map(abs, levels.values())))
        for c in [*churn.CATEGORICALS, churn.LABEL]:
            own = [levels[f"{c}_{p[c]}"] for p in people.values()]
            assert np.mean(own) == pytest.approx(0, abs=1e-9)
            # A level lies at the mean of its customers, stretched by the component's singular value.
            by_level = defaultdict(list)
            for key, p in people.items():
                by_level[f"{c}_{p[c]}"].append(at[key])
            for level, places in by_level.items():
                assert levels[level] * inertia[k] ** 0.5 == pytest.approx(np.mean(places), abs=1e-9)


def test_no_strong_pair_is_left(spark, sf_small):
    least = 60.0
    rows = {r.column_name: r for r in churn.prune_dependent_categories(spark, sf_small, least).collect()}
    strong = [t for t in churn.chi_square_pairs(spark, sf_small).collect() if t.p_value < 0.05 and t.statistic >= least and churn.LABEL not in (t.col_a, t.col_b)]
    left = set(churn.CATEGORICALS)
    for step in range(1, 1 + sum(r.dropped for r in rows.values())):
        top = max((t for t in strong if t.col_a in left and t.col_b in left), key=lambda t: (round(t.statistic, 6), -churn.CATEGORICALS.index(t.col_a), -churn.CATEGORICALS.index(t.col_b)))
        assert (rows[top.col_b].step, rows[top.col_b].partner, rows[top.col_b].statistic) == (step, top.col_a, top.statistic)
        left.remove(top.col_b)
    assert left == {c for c, r in rows.items() if not r.dropped} and len(left) < len(rows)
    assert not [t for t in strong if t.col_a in left and t.col_b in left]


def test_interaction_pairs_from_dummy_columns(spark, sf_small):
    df = churn.customers(spark, sf_small)
    want = defaultdict(list)
    for column, dummies in churn.one_hot_spec(df):
        for dummy in dummies:
            for x in ("tenure", "MonthlyCharges"):
                pairs = np.array([tuple(r) for r in df.select(dummy, x).collect()], float)
                if pairs.std(0).min() > 0:
                    r = np.corrcoef(pairs.T)[0, 1]
                    if abs(r) * np.sqrt((len(pairs) - 2) / (1 - r * r)) > 1.98:
                        want[column, x].append(abs(r))
    got = {(r.column_name, r.numeric_column): (r.n_dummies, pytest.approx(r.max_abs_r)) for r in churn.interaction_pairs(spark, sf_small).collect()}
    assert got == {k: (len(v), max(v)) for k, v in want.items()}


def test_coefficients_of_the_plain_model_score_like_it(spark, sf_small):
    rows = churn.churn_model_coefficients(spark, sf_small).collect()
    assert len({(r.feature_set, r.penalty) for r in rows}) == 9 and len({(r.feature_set, r.penalty, r.feature) for r in rows}) == len(rows)
    weights = {r.feature: r.coefficient for r in rows if (r.feature_set, r.penalty) == ("all", "l2")}
    data, feats = churn.design(churn.customers(spark, sf_small))
    p = {r[churn.KEY]: 1 / (1 + np.exp(-weights["(intercept)"] - sum(weights[f] * r[f] for f in feats))) for r in data.collect()}
    for r in churn.churn_logistic(spark, sf_small).collect():
        assert p[r[churn.KEY]] == pytest.approx(r.p_churn, abs=1e-3)


def test_job_measures_its_choice_on_test_customers(spark, sf_small):
    rows = {r.step: r for r in churn.churn_modelling_job(spark, sf_small).collect()}
    board = {f"{r.feature_set}/{r.penalty}": r for r in churn.churn_model_comparison(spark, sf_small).collect()}
    assert rows["best_model"].value == max(r.cv_accuracy for r in board.values())
    assert rows["best_threshold"].value >= rows["best_model"].value
    assert rows["test_auc"].value == pytest.approx(board[rows["best_model"].detail].auc)
