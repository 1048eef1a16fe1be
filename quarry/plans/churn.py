"""Customer churn: cleaning, screening tests, encoding, collinearity pruning and logistic models.

The customer table is cleaned (text totals to numbers, mean imputation),
screened with pairwise tests (chi-square, Pearson, point-biserial, one- and
two-way ANOVA, VIF, MCA), dummy-coded and modelled with penalised logistic
regressions scored on reproducibly held-out customers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import hash_hex, hash_unit
from quarry.operators.encoding import interactions, levels, min_max_columns, minmax_params, one_hot
from quarry.operators.metrics import auc, threshold_sweep
from quarry.operators.models import concurrently, fit_logistic, p_one
from quarry.operators.newton import Fit, fit_logistics, probabilities
from quarry.operators.profile import crosstab_long, group_means, histogram
from quarry.operators.sampling import stratified_folds
from quarry.operators.stats import (
    anova_one_way as anova_one_way_of,
    anova_two_way_typeii,
    chi_square_pairs as chi_square_pairs_of,
    correspondence,
    drop_dependent,
    dummy_correlations,
    flag_correlations,
    gram_matrix,
    mean_weight,
    pearson_pairs,
    prune_by_vif,
    vif_from_gram,
)
from quarry.tables import table

KEY = "customerID"
LABEL = "Churn"
# Categorical attributes, in the order the tests and encoders use them.
CATEGORICALS = [
    "SeniorCitizen", "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod",
]
# One of each group of attributes that depend strongly on each other.
INDEPENDENT = ["SeniorCitizen", "gender", "Partner", "MultipleLines", "Contract", "PaperlessBilling"]
NUMERICS = ["tenure", "MonthlyCharges", "total_charges"]
INTERACTION_PAIRS = [("tenure", "Contract"), ("MonthlyCharges", "InternetService"), ("tenure", "PaymentMethod")]
SPLIT_SEED = 10
TEST_MODULUS = 5
THRESHOLDS = [0.4, 0.5, 0.6, 0.7]
FOLDS = 10
ALPHA = 0.05

# A decimal number, optionally signed ('1420.70', '.5', '12').
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def numeric_text(col: str) -> Column:
    """Text read as a decimal number after trimming spaces; blanks, 'n/a' and other text are NULL."""
    t = F.trim(F.col(col))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table with numeric total_charges and a 0/1 churn_flag."""
    df = table(spark, base_dir, "telco_customers")
    return df.withColumn("total_charges", numeric_text("TotalCharges")).withColumn(
        "churn_flag", F.when(F.col(LABEL) == "Yes", 1).otherwise(0)
    )


def imputed(df: DataFrame) -> DataFrame:
    """total_charges with NULLs replaced by the mean of the known values, and was_missing."""
    mean = df.agg(F.avg("total_charges")).first()[0]
    return df.withColumn("was_missing", F.col("total_charges").isNull()).withColumn(
        "total_charges", F.coalesce(F.col("total_charges"), F.lit(mean).cast("double"))
    )


def is_test() -> Column:
    return (hash_unit(SPLIT_SEED, KEY) % TEST_MODULUS) == 0


def one_hot_spec(df: DataFrame) -> list[tuple[str, list[Column]]]:
    """(column, dummy columns) for the categoricals: SeniorCitizen as is, others minus their last level."""
    lv = levels(df, CATEGORICALS[1:])
    spec = [("SeniorCitizen", [F.col("SeniorCitizen").cast("int").alias("SeniorCitizen")])]
    for c in CATEGORICALS[1:]:
        spec.append((c, one_hot(c, lv[c], drop="last")))
    return spec


def design(df: DataFrame, with_interactions: bool = False) -> tuple[DataFrame, list[str]]:
    """Model table: min-max scaled numerics (own range, all rows) plus the dummies."""
    df = imputed(df)
    params = minmax_params(df, NUMERICS)
    dummies = [c for _, cols in one_hot_spec(df) for c in cols]
    extra: list[Column] = []
    if with_interactions:
        lv = levels(df, [c for _, c in INTERACTION_PAIRS])
        for num, cat in INTERACTION_PAIRS:
            extra += interactions(num, cat, lv[cat])
    out = df.select(KEY, "churn_flag", *min_max_columns(params), *dummies, *extra)
    feats = [c for c in out.columns if c not in (KEY, "churn_flag")]
    return out, feats


# ---------------------------------------------------------------- registered queries


def total_charges_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers(spark, base_dir).select(KEY, "total_charges")


def impute_total_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputed(customers(spark, base_dir)).select(KEY, "total_charges", "was_missing")


def churn_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return crosstab_long(customers(spark, base_dir), CATEGORICALS, LABEL, "churn").select("column_name", "level", "churn", "n")


def churn_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(customers(spark, base_dir), NUMERICS, 10)


def churn_class_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_means(customers(spark, base_dir), LABEL, ["SeniorCitizen", *NUMERICS], "churn").select("churn", "column_name", "mean", "n")


def chi_square_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi_square_pairs_of(customers(spark, base_dir), CATEGORICALS + [LABEL])


def significant_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi_square_pairs(spark, base_dir).filter(F.col("p_value") < ALPHA).orderBy(F.col("statistic").desc())


def pearson_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return pearson_pairs(customers(spark, base_dir), NUMERICS).select("col_a", "col_b", "n", "r", "p_value")


def point_biserial(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    return flag_correlations(df, {"churn_flag": F.col("churn_flag"), "SeniorCitizen": F.col("SeniorCitizen")}, NUMERICS)


def anova_one_way(spark: SparkSession, base_dir: str) -> DataFrame:
    return anova_one_way_of(customers(spark, base_dir), NUMERICS, CATEGORICALS + [LABEL])


def anova_two_way(spark: SparkSession, base_dir: str) -> DataFrame:
    return anova_two_way_typeii(spark, customers(spark, base_dir), NUMERICS, LABEL, CATEGORICALS)


def vif_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    g = gram_matrix(customers(spark, base_dir), NUMERICS)
    v = vif_from_gram(g)
    return spark.createDataFrame([(c, float(x)) for c, x in zip(NUMERICS, v)], "column_name string, vif double")


def mca_inertia(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    found = correspondence(customers(spark, base_dir), CATEGORICALS + [LABEL])
    rows = [(i + 1, float(v), float(v / found.total) if found.total else None) for i, v in enumerate(found.inertias[:k])]
    return spark.createDataFrame(rows, "component int, inertia double, share double")


def mca_coordinates(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Customers and attribute levels on the first ``k`` components: levels near ``Churn_Yes`` go with leaving."""
    df, cols = customers(spark, base_dir), CATEGORICALS + [LABEL]
    found = correspondence(df, cols)
    k = min(k, len(found.levels))
    levels = [("level", f"{c}_{v}", i + 1, float(found.coordinates[j, i])) for j, (c, v) in enumerate(found.levels) for i in range(k)]
    out = spark.createDataFrame(levels, "kind string, item string, component int, coordinate double")
    if k:
        places = F.posexplode(F.array(*[mean_weight(found.levels, found.weights[:, i], cols) for i in range(k)]))
        rows = df.select(F.lit("customer").alias("kind"), F.col(KEY).alias("item"), places.alias("at", "coordinate"))
        out = rows.select("kind", "item", (F.col("at") + 1).alias("component"), "coordinate").unionByName(out)
    return out


def prune_dependent_categories(spark: SparkSession, base_dir: str, least_statistic: float = 1000.0) -> DataFrame:
    """Which categoricals to drop so that no two that stay are strongly dependent (significant, and a large statistic)."""
    strong = (F.col("p_value") < ALPHA) & (F.round("statistic", 6) >= least_statistic)
    tests = chi_square_pairs_of(customers(spark, base_dir), CATEGORICALS).where(strong).select("col_a", "col_b", "statistic").collect()
    gone = drop_dependent([tuple(t) for t in tests], CATEGORICALS)
    rows = [(c, c in gone, *gone.get(c, (None, None, None))) for c in CATEGORICALS]
    return spark.createDataFrame(rows, "column_name string, dropped boolean, step int, partner string, statistic double")


def dummy_levels(df: DataFrame) -> DataFrame:
    """(column_name, level) of every dummy: the flag's 1, and all but the last level of the other categoricals."""
    found = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in CATEGORICALS])).alias("e"))
    found = found.select("e.*").where("level is not null").distinct()
    last = found.groupBy("column_name").agg(F.max("level").alias("_last"))
    flag = F.col("column_name") == "SeniorCitizen"
    return found.join(last, "column_name").where((flag & (F.col("level") == "1")) | (~flag & (F.col("level") < F.col("_last")))).drop("_last")


def interaction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categoricals whose dummies correlate with tenure or monthly charges: pairs that deserve interaction features."""
    df = customers(spark, base_dir)
    tests = dummy_correlations(df, ["tenure", "MonthlyCharges"], dummy_levels(df)).where(F.col("p_value") <= ALPHA)
    return tests.groupBy("column_name", "numeric_column").agg(F.count("*").cast("int").alias("n_dummies"), F.max(F.abs("r")).alias("max_abs_r"))


def churn_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    cols = [c for _, cs in one_hot_spec(df) for c in cs]
    wide = df.select(KEY, *cols)
    names = [c for c in wide.columns if c != KEY]
    return wide.unpivot(KEY, names, "feature", "value").select(KEY, "feature", F.col("value").cast("int"))


def churn_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    lv = levels(df, [c for _, c in INTERACTION_PAIRS])
    cols = [c for num, cat in INTERACTION_PAIRS for c in interactions(num, cat, lv[cat])]
    wide = df.select(KEY, *cols)
    names = [c for c in wide.columns if c != KEY]
    return wide.unpivot(KEY, names, "feature", "value").select(KEY, "feature", F.col("value").cast("double"))


def _test_predictions(spark: SparkSession, base_dir: str, penalty: str = "l2", C: float = 1.0, with_interactions: bool = False):
    data, feats = design(customers(spark, base_dir), with_interactions)
    data = data.withColumn("_test", is_test())
    model = fit_logistic(data.filter(~F.col("_test")), feats, "churn_flag", penalty, C)
    return p_one(model, data.filter(F.col("_test")), feats, "p_churn"), feats


def churn_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    pred, _ = _test_predictions(spark, base_dir)
    return pred.select(KEY, "churn_flag", "p_churn", (F.col("p_churn") > 0.5).cast("int").alias("predicted"))


def churn_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    pred = churn_logistic(spark, base_dir).select("churn_flag", (1 - F.col("p_churn")).alias("p0"))
    return threshold_sweep(pred, "churn_flag", "p0", THRESHOLDS)


def cross_validated(data: DataFrame, feats: list[str], k: int, penalty: str = "l2", C: float = 1.0) -> DataFrame:
    """Out-of-fold P(churn) for each row of ``data`` (which carries a ``fold`` column)."""
    data = data.cache()
    parts = []
    for f in range(k):
        model = fit_logistic(data.filter(F.col("fold") != f), feats, "churn_flag", penalty, C)
        parts.append(p_one(model, data.filter(F.col("fold") == f), feats, "p_churn"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def churn_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    data, feats = design(customers(spark, base_dir))
    train = data.filter(~is_test())
    folded = stratified_folds(train, "churn_flag", [hash_hex(SPLIT_SEED, KEY), F.col(KEY)], FOLDS)
    oof = cross_validated(folded, feats, FOLDS)
    return oof.select(KEY, "fold", "churn_flag", "p_churn", (F.col("p_churn") > 0.5).cast("int").alias("predicted"))


def prune_collinear(spark: SparkSession, base_dir: str) -> DataFrame:
    df = imputed(customers(spark, base_dir))
    cols = [*[F.col(c).cast("double").alias(c) for c in NUMERICS], *[c for _, cs in one_hot_spec(df) for c in cs]]
    wide = df.select(*cols)
    names = wide.columns
    g = gram_matrix(wide, names)
    rows = prune_by_vif(g, names)
    return spark.createDataFrame(rows, "feature string, dropped boolean, step int, vif double")


PENALTIES = ["none", "l2", "l1"]


def churn_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every coefficient of nine models: three feature sets with three penalties.

    'all' has every feature; 'remaining' keeps one of each group of dependent attributes and adds the interactions that
    correlate with tenure or charges; 'dropped' has the attributes left out of it.  A coefficient that changes between
    sets shows confounding.  ``objective`` is the mean training loss with its penalty.
    """
    df = customers(spark, base_dir)
    data, feats = design(df)
    dummies = {c: df.select(*cols).columns for c, cols in one_hot_spec(df)}
    pairs = [tuple(r) for r in interaction_pairs(spark, base_dir).select("column_name", "numeric_column").orderBy("column_name", "numeric_column").collect()]
    products = {f"{d}_{x}": F.col(f"`{d}`") * F.col(x) for c, x in pairs if c in INDEPENDENT for d in dummies[c]}
    sets = {
        "all": feats,
        "remaining": ["tenure", "MonthlyCharges", *(d for c in INDEPENDENT for d in dummies[c]), *products],
        "dropped": ["total_charges", *(d for c in CATEGORICALS if c not in INDEPENDENT for d in dummies[c])],
    }
    fits = {(name, penalty): Fit(cols, penalty) for name, cols in sets.items() for penalty in PENALTIES}
    fit_logistics(data.where(~is_test()).withColumns(products), "churn_flag", list(fits.values()))
    rows = [(name, penalty, c, float(w), float(f.objective)) for (name, penalty), f in fits.items() for c, w in zip([*f.features, "(intercept)"], f.weights)]
    return spark.createDataFrame(rows, "feature_set string, penalty string, feature string, coefficient double, objective double")


def compared_models(spark: SparkSession, base_dir: str, k: int = FOLDS) -> tuple[DataFrame, DataFrame, dict[tuple[str, str], int]]:
    """Nine models (feature set, penalty), cross-validated over ``k`` stratified folds of the training customers.

    Returns the training rows with their out-of-fold probabilities, the test rows with those of the models fitted on all
    training rows (arrays called ``p``), and each model's place in them.
    """
    data, feats = design(customers(spark, base_dir), with_interactions=True)
    _, plain = design(customers(spark, base_dir))
    kept = {r[0] for r in prune_collinear(spark, base_dir).where("not dropped").select("feature").collect()}
    sets = {"all": plain, "pruned": [f for f in plain if f in kept], "interactions": feats}
    models = [(name, penalty) for name in sets for penalty in PENALTIES]
    train = stratified_folds(data.where(~is_test()), "churn_flag", [hash_hex(SPLIT_SEED, KEY), F.col(KEY)], k)
    whole = [Fit(sets[name], penalty) for name, penalty in models]
    by_fold = [[Fit(sets[name], penalty, without=i) for i in range(k)] for name, penalty in models]
    fit_logistics(train, "churn_flag", [*whole, *(f for m in by_fold for f in m)], fold="fold")
    scored = train.select(KEY, "churn_flag", probabilities(feats, by_fold, "fold").alias("p"))
    tested = data.where(is_test()).select(KEY, "churn_flag", probabilities(feats, whole).alias("p"))
    return scored.cache(), tested.cache(), {m: i for i, m in enumerate(models)}


def _accuracies(scored: DataFrame, models: int) -> list[float]:
    right = [F.avg(((F.col("p")[i] > 0.5).cast("int") == F.col("churn_flag")).cast("double")) for i in range(models)]
    return [float(x or 0.0) for x in scored.agg(*right).first()]


def churn_model_comparison(spark: SparkSession, base_dir: str, k: int = FOLDS) -> DataFrame:
    """Three feature sets x three penalties: cross-validated accuracy, test accuracy and AUC."""
    scored, tested, models = compared_models(spark, base_dir, k)
    cv, test = _accuracies(scored, len(models)), _accuracies(tested, len(models))
    areas = concurrently([partial(auc, tested.select("churn_flag", F.col("p")[i].alias("p")), "churn_flag", "p") for i in models.values()])
    rows = [(name, penalty, cv[i], test[i], areas[i]) for (name, penalty), i in models.items()]
    return spark.createDataFrame(rows, "feature_set string, penalty string, cv_accuracy double, test_accuracy double, auc double")


def churn_modelling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """End to end: screen, prune, add interactions, fit, cross-validate and pick a cut-off.

    The model and its cut-off are chosen by out-of-fold predictions of training customers; the test customers only
    measure the choice.  Returns one row per step with its headline number.
    """
    sig = significant_pairs(spark, base_dir).count()
    pruned = prune_collinear(spark, base_dir).filter(F.col("dropped")).count()
    scored, tested, models = compared_models(spark, base_dir)
    cv = _accuracies(scored, len(models))
    best = min(models, key=lambda m: (-cv[models[m]], m))
    p0 = (1 - F.col("p")[models[best]]).alias("p0")
    cut = threshold_sweep(scored.select("churn_flag", p0), "churn_flag", "p0", THRESHOLDS).orderBy(F.col("accuracy").desc(), "threshold").first()
    final = threshold_sweep(tested.select("churn_flag", p0), "churn_flag", "p0", [cut["threshold"]]).first()
    name = "/".join(best)
    rows = [
        ("significant_pairs", "count", float(sig)),
        ("collinear_dropped", "count", float(pruned)),
        ("best_model", name, cv[models[best]]),
        ("best_threshold", str(cut["threshold"]), float(cut["accuracy"])),
        ("test_accuracy", name, float(final["accuracy"])),
        ("test_auc", name, auc(tested.select("churn_flag", F.col("p")[models[best]].alias("p")), "churn_flag", "p")),
    ]
    return spark.createDataFrame(rows, "step string, detail string, value double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CUSTOMERS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS total_charges,
         CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag
  FROM telco_customers)
"""

TOTAL_CHARGES_NUMERIC_SQL = _CUSTOMERS_SQL + "SELECT customerID, total_charges FROM c"

IMPUTE_TOTAL_CHARGES_SQL = _CUSTOMERS_SQL + """
SELECT customerID, coalesce(total_charges, (SELECT avg(total_charges) FROM c)) AS total_charges,
       total_charges IS NULL AS was_missing FROM c
"""

CHURN_CLASS_MEANS_SQL = _CUSTOMERS_SQL + """
SELECT Churn AS churn, column_name, avg(v) AS mean, count(v) AS n FROM (
  SELECT Churn, 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS DOUBLE) AS v FROM c
  UNION ALL SELECT Churn, 'tenure', CAST(tenure AS DOUBLE) FROM c
  UNION ALL SELECT Churn, 'MonthlyCharges', MonthlyCharges FROM c
  UNION ALL SELECT Churn, 'total_charges', total_charges FROM c)
GROUP BY Churn, column_name
"""


def _crosstab_sql() -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, Churn FROM telco_customers" for c in CATEGORICALS)
    return f"""
WITH l AS ({parts}),
lv AS (SELECT DISTINCT column_name, level FROM l),
ch AS (SELECT DISTINCT Churn FROM telco_customers),
cnt AS (SELECT column_name, level, Churn, count(*) AS n FROM l GROUP BY ALL)
SELECT lv.column_name, lv.level, ch.Churn AS churn, coalesce(cnt.n, 0) AS n
FROM lv CROSS JOIN ch LEFT JOIN cnt ON cnt.column_name = lv.column_name AND cnt.level = lv.level AND cnt.Churn = ch.Churn
"""


CHURN_CROSSTAB_SQL = _crosstab_sql()

CHURN_HISTOGRAMS_SQL = _CUSTOMERS_SQL + """
, v AS (
  SELECT 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM c
  UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM c
  UNION ALL SELECT 'total_charges', total_charges FROM c WHERE total_charges IS NOT NULL),
r0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 10 AS w FROM r),
b AS (SELECT v.column_name, CAST(least(floor((x - lo) / w), 9) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN rw USING (column_name) GROUP BY ALL),
g AS (SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper
      FROM rw CROSS JOIN range(10) t(bin))
SELECT g.column_name, g.bin, g.lower, g.upper, coalesce(b.n, 0) AS n
FROM g LEFT JOIN b ON b.column_name = g.column_name AND b.bin = g.bin
"""

PEARSON_TESTS_SQL = _CUSTOMERS_SQL + """
SELECT col_a, col_b, n, r FROM (
  SELECT 'tenure' AS col_a, 'MonthlyCharges' AS col_b, count(*) FILTER (WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL) AS n,
         corr(CAST(tenure AS DOUBLE), MonthlyCharges) AS r FROM c
  UNION ALL
  SELECT 'tenure', 'total_charges', count(*) FILTER (WHERE tenure IS NOT NULL AND total_charges IS NOT NULL),
         corr(CAST(tenure AS DOUBLE), total_charges) FROM c
  UNION ALL
  SELECT 'MonthlyCharges', 'total_charges', count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND total_charges IS NOT NULL),
         corr(MonthlyCharges, total_charges) FROM c)
"""


def csv_type_report(spark: SparkSession, path: str) -> DataFrame:
    """(column_name, inferred_type, n_rows) of a header CSV read with inferred types."""
    from quarry.sources.staged import read_csv_inferred

    df = read_csv_inferred(spark, path)
    n = df.count()
    rows = [(f.name, f.dataType.simpleString(), n) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, inferred_type string, n_rows bigint")


def _dummy_sql() -> str:
    parts = ["SELECT customerID, 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS INTEGER) AS value FROM telco_customers"]
    for c in CATEGORICALS[1:]:
        parts.append(
            f"SELECT customerID, '{c}_' || lv AS feature, CAST({c} = lv AS INTEGER) AS value FROM telco_customers, "
            f"(SELECT DISTINCT {c} AS lv FROM telco_customers WHERE {c} IS NOT NULL "
            f"AND {c} <> (SELECT max({c}) FROM telco_customers)) l"
        )
    return " UNION ALL ".join(parts)


CHURN_ONE_HOT_SQL = _dummy_sql()


def _interaction_sql() -> str:
    parts = []
    for num, cat in INTERACTION_PAIRS:
        parts.append(
            f"SELECT customerID, '{cat}_' || lv || '_{num}' AS feature, CASE WHEN {cat} = lv THEN CAST({num} AS DOUBLE) ELSE 0.0 END AS value "
            f"FROM telco_customers, (SELECT DISTINCT {cat} AS lv FROM telco_customers WHERE {cat} IS NOT NULL "
            f"AND {cat} <> (SELECT max({cat}) FROM telco_customers)) l"
        )
    return " UNION ALL ".join(parts)


CHURN_INTERACTIONS_SQL = _interaction_sql()
