"""Small hand-checkable inputs with known answers for the core formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_sf, f_sf, t_two_sided
from quarry.operators.encoding import equal_width_bin
from quarry.operators.metrics import classification_report, confusion_matrix, roc_curve
from quarry.operators.stats import anova_one_way, chi_square_from_counts, gram_matrix, vif_from_gram


def _from_matrix(spark, matrix, classes):
    rows = [(a, p) for i, a in enumerate(classes) for j, p in enumerate(classes) for _ in range(matrix[i][j])]
    return spark.createDataFrame(rows, "actual int, predicted int")


FIVE = [[55, 14, 24, 65, 27], [28, 16, 41, 122, 27], [5, 7, 35, 281, 37], [7, 0, 16, 629, 232], [6, 4, 6, 373, 443]]


def test_five_class_accuracy(spark):
    df = _from_matrix(spark, FIVE, [1, 2, 3, 4, 5])
    rep = {r["label"]: r for r in classification_report(df, "actual", "predicted", [1, 2, 3, 4, 5]).collect()}
    assert rep["accuracy"]["precision"] == pytest.approx(1178 / 2500)
    assert rep["accuracy"]["support"] == 2500
    cm = confusion_matrix(df, "actual", "predicted", [1, 2, 3, 4, 5])
    assert cm.count() == 25
    assert cm.filter("actual = 2 AND predicted = 4").first()["n"] == 122


def test_one_vs_five_precision_recall(spark):
    df = _from_matrix(spark, [[126, 58], [25, 813]], [1, 5])
    rep = {r["label"]: r for r in classification_report(df, "actual", "predicted", [1, 5]).collect()}
    assert rep["accuracy"]["precision"] == pytest.approx(0.91879, abs=1e-5)
    assert rep["1"]["precision"] == pytest.approx(0.83444, abs=1e-5)
    assert rep["5"]["precision"] == pytest.approx(0.93341, abs=1e-5)
    assert rep["1"]["recall"] == pytest.approx(0.68478, abs=1e-5)
    assert rep["5"]["recall"] == pytest.approx(0.97017, abs=1e-5)
    weighted = rep["weighted avg"]
    assert weighted["recall"] == pytest.approx(rep["accuracy"]["recall"])


def test_chi_square_yates(spark):
    counts = spark.createDataFrame(
        [("a", "b", "x", "u", 10), ("a", "b", "x", "v", 20), ("a", "b", "y", "u", 30), ("a", "b", "y", "v", 40)],
        "col_a string, col_b string, la string, lb string, n long",
    )
    with_y = chi_square_from_counts(counts).first()
    without = chi_square_from_counts(counts, yates=False).first()
    assert with_y["statistic"] == pytest.approx(0.446429, abs=1e-6)
    assert without["statistic"] == pytest.approx(0.793651, abs=1e-6)
    assert with_y["dof"] == 1
    assert with_y["p_value"] == pytest.approx(chi2_sf(0.4464285714, 1), rel=1e-9)


def test_chi_square_single_level_has_zero_dof(spark):
    counts = spark.createDataFrame([("a", "b", "x", "u", 5), ("a", "b", "x", "v", 7)], "col_a string, col_b string, la string, lb string, n long")
    r = chi_square_from_counts(counts).first()
    assert (r["statistic"], r["dof"], r["p_value"]) == (0.0, 0, 1.0)


def test_one_way_anova(spark):
    rows = [(float(v), g) for g, vals in (("a", [1, 2, 3]), ("b", [2, 3, 4]), ("c", [5, 6, 7])) for v in vals]
    df = spark.createDataFrame(rows, "x double, g string")
    r = anova_one_way(df, ["x"], ["g"]).first()
    assert r["f"] == pytest.approx(13.0)
    assert (r["df_between"], r["df_within"]) == (2, 6)
    assert r["p_value"] == pytest.approx(f_sf(13.0, 2, 6))


def test_anova_constant_groups_give_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (2.0, "b"), (2.0, "b")], "x double, g string")
    r = anova_one_way(df, ["x"], ["g"]).first()
    assert r["f"] is None and r["p_value"] is None


def test_uncentred_vif(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 2.0)], "x double, y double")
    v = vif_from_gram(gram_matrix(df, ["x", "y"]))
    assert v[0] == pytest.approx(28.0) and v[1] == pytest.approx(28.0)
    g = gram_matrix(df.withColumn("c", F.lit(1.0)), ["c", "x", "y"])
    rss_x = g[1, 1] / vif_from_gram(g)[1]
    # With an intercept the R^2 is centred: 1 / (1 - r^2) with r^2 = 0.75 gives 4.
    centred_ss = g[1, 1] - g[0, 1] ** 2 / g[0, 0]
    assert centred_ss / rss_x == pytest.approx(4.0)


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (5.0,), (10.0,)], "x double")
    got = [r[0] for r in df.select(equal_width_bin("x", 0.0, 10.0, 5)).collect()]
    assert got == [1, 2, 3, 5]
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double").select(equal_width_bin("x", 4.0, 4.0, 5)).collect()
    assert [r[0] for r in const] == [3, 3]


def test_auc(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    curve = roc_curve(df, "y", "s").collect()
    assert curve[0]["threshold"] == math.inf
    assert curve[0]["auc"] == pytest.approx(0.75)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.5), (1, 0.5)], "y int, s double")
    assert roc_curve(df, "y", "s").first()["auc"] == pytest.approx(0.5)


def test_tail_probabilities_against_closed_forms():
    # chi-square with 2 degrees: exp(-x / 2)
    for x in (0.1, 1.0, 5.0, 20.0):
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
    # F(2, 6): (1 + 2F/6)^-3
    for f in (0.5, 2.0, 13.0):
        assert f_sf(f, 2, 6) == pytest.approx((1 + f / 3) ** -3, rel=1e-10)
    # t with 1 degree (Cauchy): 1 - 2 atan(|t|) / pi
    for t in (0.3, 1.0, 7.0):
        assert t_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-10)
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)


def test_title_spellings_grouped_by_case_and_blanks(spark):
    from quarry.plans.trending import title_spelling_groups_of

    rows = [
        ("US", 1, "Film & Animation"),
        ("US", 1, "Film & Animation"),
        ("US", 30, "film &  animation"),
        ("US", 31, " FILM & ANIMATION\t"),
        ("US", 10, "Music"),
        ("GB", 10, "music"),
        ("GB", None, "Comedy"),
        ("GB", 23, "comedy"),
        ("CA", 2, None),
    ]
    lookup = spark.createDataFrame(rows, "country string, categoryid long, category_title string")
    got = {(r["country"], r["category_title"]): (r["title_key"], r["n_rows"], r["n_ids"], r["n_spellings"]) for r in title_spelling_groups_of(lookup).collect()}
    assert got == {
        ("US", "Film & Animation"): ("film & animation", 2, 1, 3),
        ("US", "film &  animation"): ("film & animation", 1, 1, 3),
        ("US", " FILM & ANIMATION\t"): ("film & animation", 1, 1, 3),
        ("GB", "Comedy"): ("comedy", 1, 0, 2),
        ("GB", "comedy"): ("comedy", 1, 1, 2),
    }
