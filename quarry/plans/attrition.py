"""Employee attrition: profiling, tests, transforms, engineered features, selection, models.

Employees are split reproducibly (30% held out by a hash of the employee
number).  Every fitted step (scalers, level lists, bins for selection, cluster
centres, components, models) learns on training rows only and is applied to
all rows.  Models are MLlib classifiers on a vector of the scaled numerics and
one 0/1 column per categorical level seen in training, except Gaussian naive
Bayes, which is a per-class moment table computed with one aggregation.
"""

from __future__ import annotations

import json
import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import hash_hex, hash_unit
from quarry.operators.encoding import encode_labels, equal_width_bin, level_codes, levels, min_max_columns, minmax_params, one_hot, zscore_columns, zscore_params
from quarry.operators.ensemble import BaggedEnsemble, BaggedEnsembleModel, with_member_scores
from quarry.operators.features import (
    fit_yeo_johnson,
    isolation_forest,
    kmeans,
    kmeans_of_sizes,
    lda_direction,
    nearest_centroid,
    nystrom_components,
    pca_fit,
    dot,
    total_sum_of_squares,
    yeo_johnson_passes,
)
from quarry.operators.forest import fit_forest
from quarry.operators.itemsets import association_rules as association_rules_of
from quarry.operators.metrics import auc, information_criteria, precision_recall_curve, roc_curve
from quarry.operators.models import assemble, boosted_trees, concurrently, fit_logistic, neural_network, p_one, random_forest
from quarry.operators.newton import Fit, elimination_order, fit_logistics
from quarry.operators.neighbours import neighbour_information
from quarry.operators.profile import column_extremes, distribution_by_group, numeric_summary, value_counts
from quarry.operators.sampling import bootstrap, contiguous_folds, upsample_minority
from quarry.operators.contingency import pair_counts
from quarry.operators.stats import categorical_components, chi_square_vs, levene_pairs, mean_weight, spearman_pairs
from quarry.operators.tuning import search, softmax_weights
from quarry.session import checkpoint_root, work_dir
from quarry.tables import table

KEY = "EmployeeNumber"
LABEL = "Attrition"
POSITIVE = "Yes"
# The fourteen numeric features.
NUMERICS = [
    "Age", "DailyRate", "DistanceFromHome", "HourlyRate", "MonthlyIncome", "MonthlyRate", "NumCompaniesWorked",
    "PercentSalaryHike", "TotalWorkingYears", "TrainingTimesLastYear", "YearsAtCompany", "YearsInCurrentRole",
    "YearsSinceLastPromotion", "YearsWithCurrManager",
]
# The sixteen categorical features (some hold integer codes).
CATEGORICALS = [
    "BusinessTravel", "Department", "Education", "EducationField", "EnvironmentSatisfaction", "Gender",
    "JobInvolvement", "JobLevel", "JobRole", "JobSatisfaction", "MaritalStatus", "OverTime", "PerformanceRating",
    "RelationshipSatisfaction", "StockOptionLevel", "WorkLifeBalance",
]
IDENTIFIERS = [KEY]
SPLIT_SEED = 40
ALPHA = 0.05
BINS = 5
MI_THRESHOLD = 0.01
VOTE_WEIGHT = 0.3
MIN_VOTES = 3


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    df = table(spark, base_dir, "employees")
    return df.withColumn("attrition_flag", F.when(F.col(LABEL) == POSITIVE, 1).otherwise(0))


def is_test() -> Column:
    """Held out when the first 8 md5 hex digits of '40:' || EmployeeNumber, mod 10, are below 3."""
    return (hash_unit(SPLIT_SEED, KEY) % 10) < 3


def training(df: DataFrame) -> DataFrame:
    return df.filter(~is_test())


def _long(df: DataFrame, cols: list[Column], value: str) -> DataFrame:
    wide = df.select(KEY, *cols)
    names = [c for c in wide.columns if c != KEY]
    return wide.unpivot(KEY, names, "column_name", value)


def scaled(df: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """KEY, label columns and N14 min-max scaled on the training rows."""
    params = minmax_params(fit if fit is not None else training(df), NUMERICS)
    return df.select(KEY, LABEL, "attrition_flag", *min_max_columns(params))


def binned(df: DataFrame, ranges_from: DataFrame | None = None) -> DataFrame:
    """N14 in five equal-width bins over the given rows' ranges (all rows by default)."""
    params = minmax_params(ranges_from if ranges_from is not None else df, NUMERICS)
    return df.select(
        KEY, LABEL, "attrition_flag", *CATEGORICALS, *[equal_width_bin(c, *params[c], BINS).alias(c) for c in NUMERICS]
    )


def model_table(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Scaled N14 plus a 0/1 column per categorical level seen in training rows."""
    train = training(df)
    params = minmax_params(train, NUMERICS)
    lv = levels(train, CATEGORICALS, numeric_order=True)
    dummies = [c for col in CATEGORICALS for c in one_hot(col, lv[col], drop=None)]
    out = df.select(KEY, "attrition_flag", is_test().alias("_test"), *min_max_columns(params), *dummies)
    feats = [c for c in out.columns if c not in (KEY, "attrition_flag", "_test")]
    return out, feats


# ---------------------------------------------------------------- profiling and tests


def drop_constant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    df = table(spark, base_dir, "employees")
    ext = column_extremes(df, df.columns)
    reason = F.when(F.col("column_name").isin(IDENTIFIERS), F.lit("identifier")).when(F.col("constant"), F.lit("constant"))
    return ext.orderBy("pos").select("column_name", reason.isNotNull().alias("dropped"), reason.alias("reason"))


def employee_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_summary(employees(spark, base_dir), NUMERICS)


def employee_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_counts(employees(spark, base_dir), CATEGORICALS + [LABEL]).select("column_name", "level", "n", "share")


def attrition_group_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = numeric_summary(employees(spark, base_dir), NUMERICS, by=[LABEL])
    return s.select("column_name", F.col(LABEL).alias("attrition"), "n", "min", "p25", "p50", "p75", "max")


def spearman_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return spearman_pairs(employees(spark, base_dir), NUMERICS, KEY)


def levene_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return levene_pairs(employees(spark, base_dir), NUMERICS)


def _chi_vs_target(df: DataFrame, ranges_from: DataFrame | None = None) -> DataFrame:
    b = binned(df, ranges_from)
    return chi_square_vs(b, NUMERICS + CATEGORICALS, LABEL)


def chi_square_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _chi_vs_target(employees(spark, base_dir))
    return out.withColumn("dependent", F.col("p_value") < ALPHA)


def select_by_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    train = training(employees(spark, base_dir))
    out = _chi_vs_target(train, train)
    return out.select("feature", "p_value", (F.col("p_value") < ALPHA).alias("kept"))


def mutual_information_of(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Plug-in mutual information (nats) of each feature with the label."""
    counts = pair_counts(df, [(f, label) for f in features])
    n = F.sum("n").over(_w("col_a"))
    px = F.sum("n").over(_w("col_a", "la"))
    py = F.sum("n").over(_w("col_a", "lb"))
    t = counts.withColumn("_pxy", F.col("n") / n).withColumn("_px", px / n).withColumn("_py", py / n)
    return t.groupBy(F.col("col_a").alias("feature")).agg(F.sum(F.col("_pxy") * F.log(F.col("_pxy") / (F.col("_px") * F.col("_py")))).alias("mi"))


def _w(*cols):
    from pyspark.sql import Window

    return Window.partitionBy(*cols)


def mutual_information(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    b = binned(df).filter(~is_test())
    out = mutual_information_of(b, NUMERICS + CATEGORICALS, LABEL)
    return out.withColumn("dropped", F.col("mi") < MI_THRESHOLD)


def neighbour_mutual_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual information of each numeric feature with attrition, from nearest neighbours instead of bins."""
    checkpoint_root(spark)
    found = neighbour_information(training(employees(spark, base_dir)), NUMERICS, LABEL, hash_unit(SPLIT_SEED, KEY))
    return found.withColumn("dropped", F.col("mi") < MI_THRESHOLD)


# ---------------------------------------------------------------- splits and resampling


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    df = table(spark, base_dir, "employees")
    return df.select(KEY, F.when(is_test(), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def upsample(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    train = training(table(spark, base_dir, "employees")).select(KEY, LABEL)
    return upsample_minority(train, LABEL, KEY, seed)


def bootstrap_sample(spark: SparkSession, base_dir: str, factor: int = 1, seed: int = 1) -> DataFrame:
    train = training(table(spark, base_dir, "employees")).select(KEY, LABEL)
    return bootstrap(train, KEY, factor, seed)


# ---------------------------------------------------------------- transforms


def min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    params = minmax_params(training(df), NUMERICS)
    return _long(df, min_max_columns(params), "value")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    params = zscore_params(training(df), NUMERICS)
    return _long(df, zscore_columns(params), "value")


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    return encode_labels(df, KEY, CATEGORICALS, level_codes(training(df), CATEGORICALS))


def discretize(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    params = minmax_params(df, NUMERICS)
    return _long(df, [equal_width_bin(c, *params[c], BINS).alias(c) for c in NUMERICS], "bin")


def yeo_johnson(spark: SparkSession, base_dir: str) -> DataFrame:
    train = training(employees(spark, base_dir))
    best = fit_yeo_johnson(train, NUMERICS)
    return spark.createDataFrame([(c, best[c][0], best[c][1]) for c in NUMERICS if c in best], "column_name string, lambda double, loglik double")


def isolation_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier (-1) or inlier (1) per employee from 100 isolation trees of 256 rows; counted, not removed."""
    return isolation_forest(employees(spark, base_dir), NUMERICS, KEY, trees=100, sample=256, seed=0)


def isolation_outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees per attrition class and isolation label (-1 outlier, 1 inlier).

    The analysis counts outliers rather than removing them; this is that count,
    split by class so a reader sees whether flagged rows lean to one class.
    """
    emp = employees(spark, base_dir)
    labels = isolation_forest(emp, NUMERICS, KEY, trees=100, sample=256, seed=0)
    joined = emp.select(KEY, LABEL).join(labels.select(KEY, "label"), KEY)
    return joined.groupBy(LABEL, "label").agg(F.count("*").alias("employees")).orderBy(LABEL, "label")


def yeo_johnson_values(spark: SparkSession, base_dir: str, passes: int = 2) -> DataFrame:
    """Numeric features brought toward equal variance: min-max scaled, Yeo-Johnson
    transformed twice, then min-max rescaled, one row per (employee, column).

    Every fit (scaling ranges and each pass's lambdas) uses training rows only
    and is applied to all employees, so held-out rows never shape the transform.
    Each column is transformed on its own values.
    """
    emp = employees(spark, base_dir)
    base = scaled(emp).select(KEY, is_test().alias("_test"), *NUMERICS)
    out, _ = yeo_johnson_passes(base, NUMERICS, ~F.col("_test"), passes=passes)
    wide = out.select(KEY, F.when(F.col("_test"), "test").otherwise("train").alias("split"), *NUMERICS)
    return wide.unpivot([KEY, "split"], NUMERICS, "column_name", "value")


def kmeans_elbow(spark: SparkSession, base_dir: str, k_max: int = 49) -> DataFrame:
    """Within-cluster sum of squares by number of clusters, and what each further cluster takes off it."""
    train = training(scaled(employees(spark, base_dir))).cache()
    distinct = train.select(*NUMERICS).dropna().distinct().count()
    found = kmeans_of_sizes(train, NUMERICS, range(2, min(k_max, distinct) + 1))
    costs = [total_sum_of_squares(train, NUMERICS), *(cost for _, (_, cost) in sorted(found.items()))]
    out = [(k, cost, None if before is None else before - cost) for k, (before, cost) in enumerate(zip([None, *costs], costs), 1)]
    return spark.createDataFrame(out, "k int, wcss double, diff double")


def cluster_features(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    df = employees(spark, base_dir)
    s = scaled(df)
    train = training(s)
    model = kmeans(train, NUMERICS, k)
    idx, dist = nearest_centroid(NUMERICS, [list(c) for c in model.clusterCenters()])
    return s.select(KEY, idx.alias("cluster"), dist.alias("distance"))


def pca_scores(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    df = employees(spark, base_dir)
    s = scaled(df)
    train = training(s)
    mean, vals, comps = pca_fit(train, NUMERICS)
    total = float(vals.sum())
    entries = [
        F.struct(F.lit(i + 1).alias("component"), dot(NUMERICS, comps[i], mean).alias("score"), F.lit(float(vals[i] / total)).alias("explained"))
        for i in range(min(k, len(vals)))
    ]
    return s.select(KEY, F.explode(F.array(*entries)).alias("e")).select(KEY, "e.component", "e.score", "e.explained")


def kernel_pca_nystrom(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    return nystrom_components(scaled(df), NUMERICS, KEY, k=20, landmarks=100, gamma=1.0 / len(NUMERICS))


def chi_weights(df: DataFrame) -> dict[str, float]:
    stats = {r["feature"]: r["statistic"] for r in _chi_vs_target(df).filter(F.col("feature").isin(NUMERICS)).collect()}
    lo, hi = min(stats.values()), max(stats.values())
    return {c: (0.0 if hi == lo else (stats[c] - lo) / (hi - lo)) for c in NUMERICS}


def chi_weighted_score(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    w = chi_weights(df)
    s = scaled(df).withColumn("_raw", dot(NUMERICS, [w[c] for c in NUMERICS]))
    lo, hi = training(s).agg(F.min("_raw"), F.max("_raw")).first()
    score = F.lit(0.0) if hi == lo else (F.col("_raw") - F.lit(lo)) / F.lit(hi - lo)
    return s.select(KEY, score.alias("score"))


def lda_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    s = scaled(df)
    train = training(s)
    mean, w = lda_direction(train, NUMERICS, LABEL, POSITIVE)
    return s.select(KEY, dot(NUMERICS, w, mean).alias("ld1"))


# ---------------------------------------------------------------- itemsets


def transactions(df: DataFrame) -> DataFrame:
    """Each employee as items 'column_level' (categoricals) and 'column_bin' (numerics)."""
    params = minmax_params(df, NUMERICS)
    items = [F.concat(F.lit(f"{c}_"), F.col(c).cast("string")) for c in CATEGORICALS]
    items += [F.concat(F.lit(f"{c}_"), equal_width_bin(c, *params[c], BINS).cast("string")) for c in NUMERICS]
    return df.select(KEY, F.array_sort(F.array(*items)).alias("items"))


def attribute_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions(employees(spark, base_dir))


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules among attribute levels that hold for a tenth of the employees and at least triple the odds."""
    return association_rules_of(transactions(employees(spark, base_dir)), "items", support=0.1, confidence=0.3, lift=3.0, longest=5)


def groups_of(rules: DataFrame) -> DataFrame:
    """Frequent variables and their most frequent partners among the rules' itemsets.

    An itemset has at most ``max_len`` items, so its variable pairs are bounded by
    that parameter; they are formed with array functions on each row.
    """
    var = lambda item: F.regexp_extract(item, r"^(.*)_[^_]*$", 1)
    sets = rules.select(
        F.md5(F.concat_ws("\u0001", F.concat_ws("\u0002", "antecedent"), "consequent")).alias("_rule"),
        F.array_distinct(F.transform(F.concat("antecedent", F.array("consequent")), var)).alias("vars"),
    )
    occ = sets.select(F.explode("vars").alias("variable")).groupBy("variable").agg(F.count("*").alias("occ"))
    mean_occ = occ.agg(F.avg("occ")).first()[0]
    kept = occ.filter(F.col("occ") > F.lit(mean_occ)).select("variable")
    pairs = sets.select(F.explode("vars").alias("variable"), "vars").select(
        "variable", F.explode(F.filter("vars", lambda u: u != F.col("variable"))).alias("partner")
    )
    n = pairs.join(F.broadcast(kept), "variable", "left_semi").groupBy("variable", "partner").agg(F.count("*").alias("n"))
    mean_n = F.avg("n").over(_w("variable"))
    return n.withColumn("_m", mean_n).filter(F.col("n") > F.col("_m")).select("variable", "partner", "n")


def associated_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups_of(association_rules(spark, base_dir))


def combine_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    df = employees(spark, base_dir)
    g = associated_groups(spark, base_dir).filter(F.col("variable").isin(NUMERICS)).collect()
    groups: dict[str, list[str]] = {}
    for r in g:
        group = groups.setdefault(r["variable"], [r["variable"]])  # alone if all its partners are categorical
        if r["partner"] in NUMERICS:
            group.append(r["partner"])
    s = scaled(df)
    if not groups:
        return s.select(KEY, F.lit(None).cast("string").alias("group_name"), F.lit(None).cast("double").alias("total"), F.lit(None).cast("double").alias("product")).limit(0)
    entries = []
    for name, cols in sorted(groups.items()):
        total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
        prod = F.col(cols[0])
        for c in cols[1:]:
            prod = prod * F.col(c)
        entries.append(F.struct(F.lit(name).alias("group_name"), total.alias("total"), prod.alias("product")))
    return s.select(KEY, F.explode(F.array(*entries)).alias("e")).select(KEY, "e.group_name", "e.total", "e.product")


def categorical_pca(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Principal components of the categoricals, each level standing for one optimally chosen number.

    Long output: (kind, variable, level, EmployeeNumber, component, value).  A 'quantification' is the number of a
    level, a 'loading' the correlation of a quantified variable with a component, a 'score' an employee's place on it.
    """
    df = employees(spark, base_dir)
    found = categorical_components(df, CATEGORICALS, k)
    rows = [("quantification", c, v, None, None, float(x)) for (c, v), x in zip(found.levels, found.quantifications)]
    rows += [("loading", c, None, None, i + 1, float(x)) for c, row in zip(CATEGORICALS, found.loadings) for i, x in enumerate(row)]
    out = spark.createDataFrame(rows, f"kind string, variable string, level string, {KEY} bigint, component int, value double")
    if not found.loadings.size:
        return out
    scores = F.posexplode(F.array(*[mean_weight(found.levels, w, CATEGORICALS) for w in found.weights.T])).alias("at", "value")
    none = F.lit(None).cast("string")
    scored = df.select(F.lit("score").alias("kind"), none.alias("variable"), none.alias("level"), F.col(KEY).cast("bigint").alias(KEY), scores)
    return out.unionByName(scored.withColumn("component", F.col("at") + 1).drop("at"))


# ---------------------------------------------------------------- models


def fit_gaussian_nb(train: DataFrame, feats: list[str]):
    """Gaussian naive Bayes from per-class means and population variances; returns a scorer of rows.

    Each variance is increased by 1e-9 x the largest feature variance over all
    training rows, so constant features stay finite.  The moments (classes x
    features) are the model; scoring is one expression per row without a shuffle.
    Missing feature values are left out of both.
    """
    moments = [f(F.col(c).cast("double")).alias(f"{n}{i}") for i, c in enumerate(feats) for n, f in (("n", F.count), ("mu", F.avg), ("var", F.var_pop))]
    per_class = {r["attrition_flag"]: r for r in train.groupBy("attrition_flag").agg(F.count("*").alias("n"), *moments).collect()}
    spread = []
    for i in range(len(feats)):  # the variance over all rows follows from those of the classes
        parts = [(r[f"n{i}"], r[f"mu{i}"], r[f"var{i}"]) for r in per_class.values() if r[f"n{i}"]]
        n = sum(p[0] for p in parts)
        mean = sum(p[0] * p[1] for p in parts) / max(n, 1)
        spread.append(sum(p[0] * (p[2] + (p[1] - mean) ** 2) for p in parts) / max(n, 1))
    eps = 1e-9 * max(spread, default=0.0)
    total = sum(r["n"] for r in per_class.values())

    def log_joint(cls: int) -> Column:
        if cls not in per_class:
            return F.lit(float("-inf"))
        r = per_class[cls]
        known = [(c, r[f"mu{i}"], r[f"var{i}"] + eps) for i, c in enumerate(feats) if r[f"mu{i}"] is not None]
        known = [(c, mu, var) for c, mu, var in known if var > 0]
        prior = math.log(r["n"] / total) - 0.5 * sum(math.log(2 * math.pi * var) for _, _, var in known)
        x = F.array(*[F.col(c).cast("double") for c, _, _ in known])
        mu, scale = F.lit([m for _, m, _ in known]), F.lit([math.sqrt(2 * v) for _, _, v in known])
        z = F.zip_with(F.zip_with(x, mu, lambda v, m: v - m), scale, lambda d, w: d / w)
        return F.aggregate(z, F.lit(prior), lambda acc, v: acc - F.coalesce(v * v, F.lit(0.0)))

    p = F.lit(1.0) / (F.lit(1.0) + F.exp(log_joint(0) - log_joint(1)))
    return lambda rows: _decided(rows.withColumn("p_yes", p))


def _decided(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("p_yes") > 0.5).cast("int"))


def fit_member(name: str, train: DataFrame, feats: list[str], seed: int = 7, params: dict | None = None):
    """Fit one ensemble member on ``train``; the scorer it returns adds ``p_yes`` and ``predicted`` to rows."""
    params = params or {}
    if name == "gaussian_naive_bayes":
        return fit_gaussian_nb(train, feats)
    if name == "random_forest" and train.count() > FOREST_ROWS:
        forest = fit_forest(train, feats, "attrition_flag", params.get("trees", 100), seed)
        return lambda rows: _decided(forest.score(rows, "p_yes"))
    if name == "logistic":
        model = fit_logistic(train, feats, "attrition_flag", "l2", params.get("C", 1.0))
    else:
        if name == "random_forest":
            learner = random_forest("_y", seed=seed, trees=params.get("trees", 100), depth=params.get("depth", 30))
        elif name == "boosted_trees":
            learner = boosted_trees("_y", seed=seed, rounds=params.get("rounds", 100), depth=params.get("depth", 6), rate=params.get("rate", 0.3))
        elif name == "neural_network":
            hidden = params.get("hidden", 100)
            budget = params.get("max_iter") or early_stopping_budget(train, feats, hidden, seed)
            learner = neural_network("_y", len(feats), hidden=hidden, seed=seed, max_iter=budget)
        else:
            raise ValueError(name)
        model = learner.fit(assemble(train, feats).select("_features", F.col("attrition_flag").cast("double").alias("_y")))
    return lambda rows: _decided(p_one(model, rows, feats, "p_yes"))


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL if either side is constant."""
    y = F.when(x.isNotNull(), y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def early_stopping_budget(train: DataFrame, feats: list[str], hidden: int, seed: int, budgets=(50, 100, 200, 400)) -> int:
    """The gradient-descent budget with the best two-fold cross-validated AUC on training rows.

    The perceptron has no weight penalty, so stopping early is its regulariser;
    the choice never looks at test rows.
    """
    rows = train.withColumn("_half", hash_unit("nn-validation", KEY) % 2).cache()
    classes = rows.groupBy("_half").agg(F.countDistinct("attrition_flag").alias("n")).collect()
    if sorted(r["n"] for r in classes) != [2, 2]:
        rows.unpersist()
        return budgets[1]

    def score(budget: int, half: int) -> float:
        fitted = fit_member("neural_network", rows.filter(F.col("_half") != half), feats, seed, {"hidden": hidden, "max_iter": budget})
        return auc(fitted(rows.filter(F.col("_half") == half)), "attrition_flag", "p_yes")

    trials = [(b, half) for b in budgets for half in (0, 1)]
    scores = concurrently([partial(score, *t) for t in trials])
    rows.unpersist()
    means = {b: float(np.mean([v for (t, _), v in zip(trials, scores) if t == b])) for b in budgets}
    return max(means, key=lambda b: (means[b], -b))


MEMBERS = ["logistic", "random_forest", "boosted_trees", "gaussian_naive_bayes", "neural_network"]


PREDICTION = [KEY, "attrition_flag", "p_yes", "predicted"]


def _member_predictions(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    data, feats = model_table(employees(spark, base_dir))
    data = data.cache()
    scorer = fit_member(name, data.filter(~F.col("_test")), feats)
    return scorer(data.filter(F.col("_test"))).select(*PREDICTION)


def random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _member_predictions(spark, base_dir, "random_forest")


def boosted_trees_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _member_predictions(spark, base_dir, "boosted_trees")


def neural_network_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return _member_predictions(spark, base_dir, "neural_network")


def gaussian_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _member_predictions(spark, base_dir, "gaussian_naive_bayes")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return roc_curve(gaussian_naive_bayes(spark, base_dir), "attrition_flag", "p_yes")


def precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    return precision_recall_curve(gaussian_naive_bayes(spark, base_dir), "attrition_flag", "p_yes")


def information_criterion(spark: SparkSession, base_dir: str) -> DataFrame:
    data, feats = model_table(employees(spark, base_dir))
    pred = fit_member("gaussian_naive_bayes", data.filter(~F.col("_test")), feats)(data.filter(F.col("_test")))
    return information_criteria(pred, "attrition_flag", "p_yes", len(feats))


def bagged_model(train: DataFrame, feats: list[str], weights: dict | None = None, params: dict | None = None, seed: int = 100) -> BaggedEnsembleModel:
    """Every member fitted on its own bootstrap of ``train``; their weighted hard votes decide."""
    params = params or {}
    members = {m: (lambda rows, s, m=m: fit_member(m, rows, feats, s, params.get(m))) for m in MEMBERS}
    return BaggedEnsemble(members, KEY, "attrition_flag", weights, seed).fit(train)


def bagged_predictions(data: DataFrame, feats: list[str], out_dir: str, **settings) -> DataFrame:
    """The ensemble's test predictions; those of each member are kept in ``out_dir``/members."""
    model = bagged_model(data.filter(~F.col("_test")), feats, **settings)
    model.member_predictions(data.filter(F.col("_test"))).write.parquet(f"{out_dir}/members")
    kept = data.sparkSession.read.parquet(f"{out_dir}/members")
    return model.combine(kept).select(KEY, "attrition_flag", "n_votes", "p_pooled", "predicted")


def bagged_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    data, feats = model_table(employees(spark, base_dir))
    return bagged_predictions(data.cache(), feats, work_dir(spark, "bagged-ensemble"))


def attrition_cross_validation(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    data, feats = model_table(employees(spark, base_dir))
    train = data.filter(~F.col("_test"))
    folded = contiguous_folds(train, [hash_hex(SPLIT_SEED, KEY), F.col(KEY)], k).cache()
    parts = []
    for f in range(k):
        model = fit_logistic(folded.filter(F.col("fold") != f), feats, "attrition_flag")
        parts.append(p_one(model, folded.filter(F.col("fold") == f), feats, "p_yes").select(KEY, "fold", "attrition_flag", "p_yes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("predicted", (F.col("p_yes") > 0.5).cast("int"))


def recursive_elimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank 1 for the model feature that is dropped last."""
    data, feats = model_table(employees(spark, base_dir))
    order = elimination_order(data.filter(~F.col("_test")).cache(), feats, "attrition_flag")
    return spark.createDataFrame([(f, len(order) - i) for i, f in enumerate(order)], "feature string, rank int")


# MLlib keeps all trees on the driver; above this number of training rows they are kept as a table.
FOREST_ROWS = 20_000


def importances_of(train: DataFrame, feats: list[str], seed: int = 7) -> dict[str, np.ndarray]:
    """Random forest and boosted-tree importances and |L1 logistic coefficients|."""
    data = assemble(train, feats).withColumn("_y", F.col("attrition_flag").cast("double")).cache()
    l1 = Fit(feats, "l1")

    def forest_importances() -> np.ndarray:
        if data.count() > FOREST_ROWS:
            return fit_forest(train, feats, "attrition_flag", seed=seed).importances()
        return random_forest("_y", seed=seed).fit(data).featureImportances.toArray()

    forest, boosted, _ = concurrently([forest_importances, partial(boosted_trees("_y", seed=seed).fit, data), partial(fit_logistics, train, "attrition_flag", [l1])])
    return {
        "random_forest": forest,
        "boosted_trees": boosted.featureImportances.toArray(),
        "l1_logistic": np.abs(l1.weights[:-1]),
    }


def model_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    data, feats = model_table(employees(spark, base_dir))
    imp = importances_of(data.filter(~F.col("_test")), feats)
    rows = [(f, m, float(v[i])) for m, v in imp.items() for i, f in enumerate(feats)]
    return spark.createDataFrame(rows, "feature string, model string, importance double")


NOISE_KINDS = ["normal", "uniform", "exponential", "logistic"]


def noise_columns(seed: int, n_each: int = 1) -> list[Column]:
    """Noise features from hashed uniforms through inverse CDFs (normal via Box-Muller)."""
    from quarry.functions.scalars import hash_uniform

    cols = []
    for j in range(n_each):
        u1 = hash_uniform(f"{seed}:n1:{j}", KEY)
        u2 = hash_uniform(f"{seed}:n2:{j}", KEY)
        cols.append((F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)).alias(f"noise_normal_{j}"))
        cols.append(hash_uniform(f"{seed}:u:{j}", KEY).alias(f"noise_uniform_{j}"))
        cols.append((-F.log(1 - hash_uniform(f"{seed}:e:{j}", KEY))).alias(f"noise_exponential_{j}"))
        u = hash_uniform(f"{seed}:l:{j}", KEY)
        cols.append(F.log(u / (1 - u)).alias(f"noise_logistic_{j}"))
    return cols


def noise_baseline_of(data: DataFrame, feats: list[str], rounds: int = 5) -> dict[str, float]:
    """Mean importance each voter gives fresh noise columns, over ``rounds`` rounds."""
    train = data.filter(~F.col("_test"))
    totals: dict[str, list[float]] = {}
    noisy_rows = [train.select("*", *noise_columns(r)) for r in range(rounds)]
    noise = [c for c in train.select(*noise_columns(0)).columns]
    found = concurrently([partial(importances_of, noisy, feats + noise, r) for r, noisy in enumerate(noisy_rows)])
    for noisy, imp in zip(noisy_rows, found):
        for voter, v in imp.items():
            totals.setdefault(voter, []).extend(v[len(feats):].tolist())
        binned_noise = equal_width_bins(noisy, noise, 10)
        mi = {row["feature"]: row["mi"] for row in mutual_information_of(binned_noise, noise, "attrition_flag").collect()}
        totals.setdefault("mutual_information", []).extend(mi.values())
    return {k: float(np.mean(v)) for k, v in totals.items()}


def equal_width_bins(df: DataFrame, cols: list[str], bins: int) -> DataFrame:
    """attrition_flag and each column in ``bins`` equal-width bins over its own range."""
    params = minmax_params(df, cols)
    return df.select("attrition_flag", *[equal_width_bin(c, *params[c], bins).alias(c) for c in cols])


def noise_baseline(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    data, feats = model_table(employees(spark, base_dir))
    base = noise_baseline_of(data.cache(), feats, rounds)
    return spark.createDataFrame(sorted(base.items()), "voter string, baseline double")


def vote_features(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    """Keep a feature when at least three of four voters rate it above 0.3 x their noise baseline."""
    df = employees(spark, base_dir)
    data, feats = model_table(df)
    data = data.cache()
    base = noise_baseline_of(data, feats, rounds)
    imp = importances_of(data.filter(~F.col("_test")), feats)
    mi_rows = mutual_information_of(equal_width_bins(data.filter(~F.col("_test")), feats, 10), feats, "attrition_flag").collect()
    mi = {r["feature"]: r["mi"] for r in mi_rows}
    rows = []
    for i, f in enumerate(feats):
        votes = {
            "random_forest": imp["random_forest"][i] > VOTE_WEIGHT * base["random_forest"],
            "boosted_trees": imp["boosted_trees"][i] > VOTE_WEIGHT * base["boosted_trees"],
            "l1_logistic": imp["l1_logistic"][i] > VOTE_WEIGHT * base["l1_logistic"],
            "mutual_information": (mi.get(f) or 0.0) > VOTE_WEIGHT * base["mutual_information"],
        }
        n = int(sum(votes.values()))
        rows.append((f, n, n >= MIN_VOTES))
    return spark.createDataFrame(rows, "feature string, votes int, kept boolean")


def _accuracy(df: DataFrame, pred: str = "predicted") -> float:
    v = df.agg(F.avg((F.col(pred) == F.col("attrition_flag")).cast("double"))).first()[0]
    return float(v) if v is not None else float("nan")


def ensemble_rules() -> dict[str, tuple[Column, Column]]:
    """(probability, decision) of each way to pool the members' ``p_`` and ``y_`` columns."""
    n = len(MEMBERS)
    votes = sum((F.col(f"y_{m}") for m in MEMBERS), F.lit(0))
    pooled = sum((F.col(f"p_{m}") for m in MEMBERS), F.lit(0.0)) / n
    odds = sum((F.log(F.col(f"p_{m}") + 1e-9) - F.log(1 - F.col(f"p_{m}") + 1e-9) for m in MEMBERS), F.lit(0.0))
    return {
        "hard_vote": (votes / n, votes > n / 2),
        "mean_probability": (pooled, pooled > 0.5),
        "log_probability_sum": (1 / (1 + F.exp(-odds)), odds > 0),
        "log_probability_mean": (1 / (1 + F.exp(-odds / n)), odds / n > 0),
    }


def attrition_model_comparison(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Five members and four ensembles: k-fold CV accuracy, test accuracy and AUC.

    The network trains for a fixed number of steps, so that nothing is chosen from held-out rows.
    """
    data, feats = model_table(employees(spark, base_dir))
    data = data.cache()
    train = data.filter(~F.col("_test"))
    folded = contiguous_folds(train, [hash_hex(SPLIT_SEED, KEY), F.col(KEY)], k).cache()
    params = {"neural_network": {"max_iter": 100}}
    # Part k is the held-out test set, scored by members fitted on all training rows.
    parts = [(folded.filter(F.col("fold") != f), folded.filter(F.col("fold") == f)) for f in range(k)]
    parts.append((train, data.filter(F.col("_test"))))
    fits = [partial(fit_member, m, rows, feats, params=params.get(m)) for rows, _ in parts for m in MEMBERS]
    scorers = concurrently(fits)
    scored = None
    for f, (_, held_out) in enumerate(parts):
        mine = dict(zip(MEMBERS, scorers[f * len(MEMBERS):]))
        part = with_member_scores(held_out, mine).select(F.lit(f).alias("part"), "attrition_flag", *[f"{c}_{m}" for m in MEMBERS for c in ("p", "y")])
        scored = part if scored is None else scored.unionByName(part)
    out = work_dir(spark, "attrition-comparison")
    scored.write.parquet(out)
    scored = spark.read.parquet(out)

    models = {m: (F.col(f"p_{m}"), F.col(f"y_{m}") == 1) for m in MEMBERS} | ensemble_rules()
    hits = [F.avg((decision.cast("int") == F.col("attrition_flag")).cast("double")).alias(m) for m, (_, decision) in models.items()]
    accuracy = {r["part"]: r for r in scored.groupBy("part").agg(*hits).collect()}
    rows = []
    for m, (p, _) in models.items():
        cv = float(np.mean([accuracy[f][m] for f in range(k) if f in accuracy]))
        test = scored.filter(F.col("part") == k).select("attrition_flag", p.alias("p_yes"))
        rows.append((m, cv, accuracy[k][m], auc(test, "attrition_flag", "p_yes")))
    return spark.createDataFrame(rows, "model string, cv_accuracy double, test_accuracy double, auc double")


# Tuned settings with their ranges; the ensemble weights are the softmax of one score per member.
TUNED = {
    ("logistic", "log10_C"): (-2, 2),
    ("random_forest", "trees"): (10, 100),
    ("boosted_trees", "depth"): (2, 6),
    ("boosted_trees", "rate"): (0.05, 0.5),
    ("neural_network", "hidden"): (20, 150),
    ("neural_network", "steps"): (50, 400),
} | {(m, "weight"): (-2, 2) for m in MEMBERS}


def tuned_settings(x: np.ndarray, rounds: int) -> tuple[dict, dict]:
    """Member parameters and ensemble weights of one point in the ranges of ``TUNED``."""
    v = dict(zip(TUNED, map(float, x)))
    params = {
        "logistic": {"C": 10 ** v["logistic", "log10_C"]},
        "random_forest": {"trees": round(v["random_forest", "trees"])},
        "boosted_trees": {"rounds": rounds, "depth": round(v["boosted_trees", "depth"]), "rate": v["boosted_trees", "rate"]},
        "neural_network": {"hidden": round(v["neural_network", "hidden"]), "max_iter": round(v["neural_network", "steps"])},
    }
    return params, softmax_weights([v[m, "weight"] for m in MEMBERS], MEMBERS)


def search_settings(data: DataFrame, feats: list[str], stages: int, k: int, rounds: int, seed: int) -> tuple[list[np.ndarray], list[float]]:
    """Points tried in the ranges of ``TUNED`` and their k-fold accuracies on training rows.

    Each trial fits the bagged ensemble on k - 1 folds and scores the held-out one, for every fold (mean accuracy);
    nothing else is chosen from the rows that score it.  Two trials make a stage, and each stage searches half the
    range of the one before, around the best point.
    """
    train = data.filter(~F.col("_test"))
    folded = contiguous_folds(train, [hash_hex(SPLIT_SEED, KEY), F.col(KEY)], k).cache()

    def accuracy(x: np.ndarray, f: int, fit_seed: int) -> float:
        params, weights = tuned_settings(x, rounds)
        return _accuracy(bagged_model(folded.filter(F.col("fold") != f), feats, weights, params, fit_seed).transform(folded.filter(F.col("fold") == f)))

    def score(points: list[np.ndarray]) -> list[float]:
        found = concurrently([partial(accuracy, x, f, 200 + f) for x in points for f in range(k)])
        return [float(np.mean(found[i * k : (i + 1) * k])) for i in range(len(points))]

    found = search(score, np.array(list(TUNED.values()), dtype=float), stages, 2, seed)
    folded.unpersist()
    return found


def tune_ensemble(spark: SparkSession, base_dir: str, stages: int = 3, k: int = 2, rounds: int = 20, seed: int = 0) -> DataFrame:
    """Bayesian optimisation of member settings and softmax ensemble weights.

    The best trial is refitted on all training rows and reported last, with its
    accuracy on the test rows.
    """
    data, feats = model_table(employees(spark, base_dir))
    data = data.cache()
    xs, ys = search_settings(data, feats, stages, k, rounds, seed)
    best = int(np.argmax(ys))
    params, weights = tuned_settings(xs[best], rounds)
    final = _accuracy(bagged_model(data.filter(~F.col("_test")), feats, weights, params, 300).transform(data.filter(F.col("_test"))))
    tried = [(i, "trial", y, x) for i, (x, y) in enumerate(zip(xs, ys))] + [(len(xs), "refit_best", final, xs[best])]
    rows = [(i, kind, y, json.dumps({" ".join(name): round(float(v), 4) for name, v in zip(TUNED, x)})) for i, kind, y, x in tried]
    return spark.createDataFrame(rows, "trial int, kind string, accuracy double, settings string")


def selected_features(df: DataFrame, components: int = 7, clusters: int = 10) -> tuple[DataFrame, list[str], dict[str, bool]]:
    """Model table of transformed and engineered features that depend on attrition, its features, and which were kept.

    Numerics are Yeo-Johnson transformed; principal components and the distance
    to the nearest cluster centre are added, neither of which looks at the label.
    A chi-square test on training rows then selects among these and the
    categoricals; if it keeps none, all stay.
    """
    params = minmax_params(training(df), NUMERICS)
    base = df.select(KEY, LABEL, "attrition_flag", is_test().alias("_test"), *CATEGORICALS, *min_max_columns(params))
    data = yeo_johnson_passes(base, NUMERICS, ~F.col("_test"), passes=2)[0].cache()
    train = data.filter(~F.col("_test"))
    mean, _, comps = pca_fit(train, NUMERICS)
    _, distance = nearest_centroid(NUMERICS, [list(c) for c in kmeans(train, NUMERICS, clusters).clusterCenters()])
    engineered = [dot(NUMERICS, c, mean).alias(f"component_{i + 1}") for i, c in enumerate(comps[:components])] + [distance.alias("cluster_distance")]
    data = data.select("*", *engineered).cache()
    train = data.filter(~F.col("_test"))
    numeric = [c for c in data.columns if c in NUMERICS or c not in base.columns]
    ranges = minmax_params(train, numeric)
    bins = train.select(LABEL, *CATEGORICALS, *[equal_width_bin(c, *ranges[c], BINS).alias(c) for c in numeric])
    tests = {r["feature"]: r["p_value"] for r in chi_square_vs(bins, numeric + CATEGORICALS, LABEL).collect()}
    kept = {c: tests.get(c) is not None and tests[c] < ALPHA for c in numeric + CATEGORICALS}
    chosen = [c for c in kept if kept[c]] or list(kept)
    lv = levels(train, CATEGORICALS, numeric_order=True)
    dummies = [d for c in CATEGORICALS if c in chosen for d in one_hot(c, lv[c], drop=None)]
    out = data.select(KEY, "attrition_flag", "_test", *min_max_columns({c: ranges[c] for c in numeric if c in chosen}), *dummies)
    return out, [c for c in out.columns if c not in (KEY, "attrition_flag", "_test")], kept


def attrition_modelling_job(spark: SparkSession, base_dir: str, stages: int = 3, k: int = 2, rounds: int = 20, seed: int = 0) -> DataFrame:
    """Profile, test, transform, engineer, select, tune, fit and evaluate; one row per step with its headline number.

    The ensemble is fitted on the selected features, with the settings and weights of the best trial.
    """
    out_root = work_dir(spark, "attrition-job")
    dropped = drop_constant_columns(spark, base_dir).filter("dropped").count()
    dependent = chi_square_vs_target(spark, base_dir).filter("dependent").count()
    data, feats, kept = selected_features(employees(spark, base_dir))
    data = data.cache()
    xs, ys = search_settings(data, feats, stages, k, rounds, seed)
    params, weights = tuned_settings(xs[int(np.argmax(ys))], rounds)
    ens = bagged_predictions(data, feats, out_root, weights=weights, params=params)
    ens.write.parquet(f"{out_root}/ensemble")
    stored = spark.read.parquet(f"{out_root}/ensemble")
    rows = [
        ("dropped_columns", float(dropped)),
        ("dependent_features", float(dependent)),
        ("engineered_features", float(len(kept) - len(NUMERICS + CATEGORICALS))),
        ("kept_by_chi_square", float(sum(kept.values()))),
        ("model_features", float(len(feats))),
        ("tuned_cv_accuracy", max(ys)),
        ("ensemble_test_accuracy", _accuracy(stored)),
        ("ensemble_test_auc", auc(stored, "attrition_flag", "p_pooled")),
    ]
    return spark.createDataFrame(rows, "step string, value double")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _numeric_union(cols: list[str], extra: str = "") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v{extra} FROM employees" for c in cols)


EMPLOYEE_NUMERIC_SUMMARY_SQL = f"""
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM ({_numeric_union(NUMERICS)}) GROUP BY column_name
"""

ATTRITION_GROUP_QUANTILES_SQL = f"""
SELECT column_name, attrition, count(v) AS n, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM ({_numeric_union(NUMERICS, ", Attrition AS attrition")}) GROUP BY column_name, attrition
"""

EMPLOYEE_VALUE_COUNTS_SQL = """
SELECT column_name, level, count(*) AS n, count(*) / (SELECT count(*) FROM employees) AS share FROM (
""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM employees" for c in CATEGORICALS + [LABEL]) + """
) GROUP BY column_name, level
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT EmployeeNumber,
       CASE WHEN CAST(('0x' || substr(md5('40:' || CAST(EmployeeNumber AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 < 3
            THEN 'test' ELSE 'train' END AS split
FROM employees
"""

_TRAIN_SQL = "SELECT * FROM employees WHERE CAST(('0x' || substr(md5('40:' || CAST(EmployeeNumber AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 >= 3"

MIN_MAX_SCALE_SQL = "WITH tr AS (" + _TRAIN_SQL + ")\n" + " UNION ALL ".join(
    f"SELECT EmployeeNumber, '{c}' AS column_name, CASE WHEN (SELECT max({c}) FROM tr) = (SELECT min({c}) FROM tr) THEN 0.0 "
    f"ELSE ({c} - (SELECT min({c}) FROM tr)) / CAST((SELECT max({c}) FROM tr) - (SELECT min({c}) FROM tr) AS DOUBLE) END AS value FROM employees"
    for c in NUMERICS
)

STANDARDIZE_SQL = "WITH tr AS (" + _TRAIN_SQL + ")\n" + " UNION ALL ".join(
    f"SELECT EmployeeNumber, '{c}' AS column_name, CASE WHEN (SELECT stddev_pop({c}) FROM tr) = 0 THEN 0.0 "
    f"ELSE ({c} - (SELECT avg({c}) FROM tr)) / (SELECT stddev_pop({c}) FROM tr) END AS value FROM employees"
    for c in NUMERICS
)

DISCRETIZE_SQL = " UNION ALL ".join(
    f"SELECT EmployeeNumber, '{c}' AS column_name, CASE WHEN (SELECT max({c}) FROM employees) = (SELECT min({c}) FROM employees) THEN 3 "
    f"ELSE CAST(least(greatest(floor(({c} - (SELECT min({c}) FROM employees)) / (((SELECT max({c}) FROM employees) - (SELECT min({c}) FROM employees)) / 5.0)) + 1, 1), 5) AS INTEGER) END AS bin FROM employees"
    for c in NUMERICS
)


def _label_encode_sql() -> str:
    parts = []
    for c in CATEGORICALS:
        parts.append(
            f"SELECT e.EmployeeNumber, '{c}' AS column_name, CAST(l.code AS INTEGER) AS code FROM employees e "
            f"LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT {c} AS v FROM tr WHERE {c} IS NOT NULL)) l "
            f"ON e.{c} = l.v"
        )
    return "WITH tr AS (" + _TRAIN_SQL + ")\n" + " UNION ALL ".join(parts)


LABEL_ENCODE_SQL = _label_encode_sql()


def _bin_sql(c: str, source: str = "employees") -> str:
    return (
        f"CASE WHEN (SELECT max({c}) FROM {source}) = (SELECT min({c}) FROM {source}) THEN 3 "
        f"ELSE CAST(least(greatest(floor(({c} - (SELECT min({c}) FROM {source})) / (((SELECT max({c}) FROM {source}) - "
        f"(SELECT min({c}) FROM {source})) / 5.0)) + 1, 1), 5) AS INTEGER) END"
    )


ATTRIBUTE_TRANSACTIONS_SQL = (
    "SELECT EmployeeNumber, list_sort([" + ", ".join([f"'{c}_' || CAST({c} AS VARCHAR)" for c in CATEGORICALS] + [f"'{c}_' || CAST({_bin_sql(c)} AS VARCHAR)" for c in NUMERICS]) + "]) AS items FROM employees"
)

MUTUAL_INFORMATION_SQL = (
    "WITH tr AS (" + _TRAIN_SQL + "), b AS (SELECT Attrition AS y, "
    + ", ".join([f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICALS] + [f"CAST({_bin_sql(c)} AS VARCHAR) AS {c}" for c in NUMERICS])
    + " FROM tr),\nl AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS x, y FROM b" for c in NUMERICS + CATEGORICALS)
    + """),
cnt AS (SELECT feature, x, y, count(*) AS n FROM l GROUP BY ALL),
tot AS (SELECT feature, x, y, n, sum(n) OVER (PARTITION BY feature) AS nn,
               sum(n) OVER (PARTITION BY feature, x) AS nx, sum(n) OVER (PARTITION BY feature, y) AS ny FROM cnt)
SELECT feature, sum(n / nn * ln((n / nn) / ((nx / nn) * (ny / nn)))) AS mi,
       sum(n / nn * ln((n / nn) / ((nx / nn) * (ny / nn)))) < 0.01 AS dropped
FROM tot GROUP BY feature
"""
)


def attrition_group_densities(spark: SparkSession, base_dir: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of each numeric feature per attrition class on a 50-point grid.

    The violin-plot data of the profiling step, computed as aggregates rather than drawn.
    """
    out = distribution_by_group(employees(spark, base_dir), NUMERICS, LABEL, points)
    return out.select("column_name", F.col(LABEL).alias("attrition"), "point", "density")
