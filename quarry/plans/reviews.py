"""Business review mining: rating aggregates, bag-of-words and text classifiers.

Every row counts in the aggregates (exact copies included), as the raw review
export gives them.  The text experiments split reviews reproducibly by a hash of
the review id, learn the vocabulary on training rows only, and score held-out
rows with multinomial naive Bayes and L2-penalised multinomial logistic
regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import hash_unit
from quarry.operators.metrics import classification_report, confusion_matrix, misclassified
from quarry.operators.profile import null_profile, numeric_summary, trend_lines
from quarry.operators.ranking import top_n
from quarry.operators.text import (
    class_token_ratios,
    fit_naive_bayes,
    fit_text_logistic,
    predict_naive_bayes,
    predict_text_logistic,
    term_counts,
)
from quarry.session import work_dir
from quarry.tables import table

STARS = [1, 2, 3, 4, 5]
VOTES = ["cool", "useful", "funny"]
SPLIT_SEED = 1


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "business_reviews")


def is_test(review_id: str = "review_id") -> F.Column:
    """A review is held out when the first 8 md5 hex digits of '1:' || id are divisible by 4."""
    return (hash_unit(SPLIT_SEED, review_id) % 4) == 0


# ---------------------------------------------------------------- aggregates


def review_star_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share per star value; the share's total comes from the 5-row aggregate."""
    agg = reviews(spark, base_dir).groupBy("stars").agg(F.count("*").alias("quantity"))
    everything = Window.partitionBy(F.lit(1))
    return agg.withColumn("share", F.col("quantity") / F.sum("quantity").over(everything)).orderBy("stars")


def business_means(df: DataFrame) -> DataFrame:
    return df.groupBy("business_id").agg(F.avg("stars").alias("mean_stars"), F.count("*").alias("n_reviews"))


def top_business_mean_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_n(business_means(reviews(spark, base_dir)), "mean_stars", 10, ["business_id"])


def top_business_mean_stars_min_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    eligible = business_means(reviews(spark, base_dir)).filter(F.col("n_reviews") > 10)
    return top_n(eligible, "mean_stars", 10, ["business_id"])


def top_users_useful(spark: SparkSession, base_dir: str) -> DataFrame:
    per = reviews(spark, base_dir).groupBy("user_id").agg(F.sum("useful").cast("bigint").alias("useful_total"))
    return top_n(per, "useful_total", 10, ["user_id"])


def review_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_summary(reviews(spark, base_dir), ["stars", "useful", "funny", "cool"])


def review_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_profile(reviews(spark, base_dir))


def text_length_vote_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    df = reviews(spark, base_dir).filter(F.col("text").isNotNull())
    return trend_lines(df, F.char_length("text").cast("double"), VOTES)


def monthly_mean_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    df = reviews(spark, base_dir)
    out = df.groupBy(F.date_format("date", "MMMM").alias("month")).agg(
        F.avg("stars").alias("mean_stars"), F.count("*").alias("n")
    )
    return out.orderBy(F.col("mean_stars").desc(), "month")


def daily_mean_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    df = reviews(spark, base_dir)
    return df.groupBy("date").agg(F.avg("stars").alias("mean_stars"), F.count("*").alias("n")).orderBy("date")


# ---------------------------------------------------------------- text


def review_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return term_counts(reviews(spark, base_dir), "review_id", "text")


def subset(df: DataFrame, name: str) -> DataFrame:
    """'all' rows, 'one_five' (1 or 5 stars) or 'low_votes' (every vote count below 10)."""
    if name == "one_five":
        return df.filter(F.col("stars").isin(1, 5))
    if name == "low_votes":
        return df.filter((F.col("cool") < 10) & (F.col("useful") < 10) & (F.col("funny") < 10))
    return df


def classes_of(name: str) -> list[int]:
    return [1, 5] if name == "one_five" else STARS


def naive_bayes_predictions(df: DataFrame, classes: list[int]) -> DataFrame:
    """(review_id, stars, predicted) for every held-out row, copies included."""
    labelled = df.select("review_id", "stars", "text").withColumn("_test", is_test())
    train = labelled.filter(~F.col("_test"))
    test = labelled.filter(F.col("_test"))
    model = fit_naive_bayes(train, "stars", "text", classes)
    return predict_naive_bayes(model, test, "review_id", "text").select("review_id", "stars", "predicted")


def star_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_bayes_predictions(reviews(spark, base_dir), STARS)


def one_vs_five_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_bayes_predictions(subset(reviews(spark, base_dir), "one_five"), [1, 5])


def filtered_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_bayes_predictions(subset(reviews(spark, base_dir), "low_votes"), STARS)


def logistic_predictions(df: DataFrame) -> DataFrame:
    labelled = df.select("review_id", "stars", "text").withColumn("_test", is_test())
    model = fit_text_logistic(labelled.filter(~F.col("_test")), "stars", "text")
    return predict_text_logistic(model, labelled.filter(F.col("_test")), "text").select("review_id", "stars", "predicted")


def star_text_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_predictions(reviews(spark, base_dir))


def predictive_tokens(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` tokens by five-star / one-star ratio of (count + 1) / documents, both ways."""
    df = subset(reviews(spark, base_dir), "one_five").filter(~is_test())
    r = class_token_ratios(df, "stars", "text", 1, 5).withColumnRenamed("a", "one").withColumnRenamed("b", "five")
    five = r.select(F.lit("five").alias("direction"), "token", "one", "five", (F.col("five") / F.col("one")).alias("ratio"))
    one = r.select(F.lit("one").alias("direction"), "token", "one", "five", (F.col("one") / F.col("five")).alias("ratio"))
    return top_n(five, "ratio", k, ["token"]).unionByName(top_n(one, "ratio", k, ["token"]))


def misclassified_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    df = subset(reviews(spark, base_dir), "one_five")
    pred = misclassified(naive_bayes_predictions(df, [1, 5]), "stars", "predicted", 5, 1)
    texts = df.groupBy("review_id").agg(F.first("text").alias("text"))
    return pred.join(texts, "review_id").select("review_id", "stars", "predicted", "kind", "text")


def star_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_matrix(star_naive_bayes(spark, base_dir), "stars", "predicted", STARS)


def star_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_report(star_naive_bayes(spark, base_dir), "stars", "predicted", STARS)


def review_mining_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both classifiers on the three subsets; test predictions are written to a work folder."""
    df = reviews(spark, base_dir).select("review_id", "stars", "text", *VOTES)
    out_root = work_dir(spark, "review-mining")
    results = []
    for name in ["all", "one_five", "low_votes"]:
        part = subset(df, name)
        counts = part.groupBy(is_test().alias("_t")).count().collect()
        n_test = sum(r["count"] for r in counts if r["_t"])
        n_train = sum(r["count"] for r in counts if not r["_t"])
        for model_name, pred in [
            ("naive_bayes", naive_bayes_predictions(part, classes_of(name))),
            ("logistic", logistic_predictions(part)),
        ]:
            path = f"{out_root}/{name}/{model_name}"
            pred.write.mode("errorifexists").parquet(path)
            stored = spark.read.parquet(path)
            acc = stored.agg(F.avg((F.col("stars") == F.col("predicted")).cast("double")).alias("a")).first()["a"]
            results.append((name, model_name, n_train, n_test, float(acc) if acc is not None else None))
    return spark.createDataFrame(results, "subset string, model string, n_train bigint, n_test bigint, accuracy double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVIEW_STAR_COUNTS_SQL = """
SELECT stars, count(*) AS quantity, count(*) / sum(count(*)) OVER () AS share
FROM business_reviews GROUP BY stars ORDER BY stars
"""

REVIEW_NUMERIC_SUMMARY_SQL = """
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (
  SELECT 'stars' AS column_name, CAST(stars AS DOUBLE) AS v FROM business_reviews
  UNION ALL SELECT 'useful', CAST(useful AS DOUBLE) FROM business_reviews
  UNION ALL SELECT 'funny', CAST(funny AS DOUBLE) FROM business_reviews
  UNION ALL SELECT 'cool', CAST(cool AS DOUBLE) FROM business_reviews)
GROUP BY column_name
"""

TEXT_LENGTH_VOTE_TREND_SQL = """
SELECT vote_column, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
       CAST(regr_count(y, x) AS BIGINT) AS n
FROM (
  SELECT 'cool' AS vote_column, CAST(cool AS DOUBLE) AS y, CAST(length(text) AS DOUBLE) AS x FROM business_reviews WHERE text IS NOT NULL
  UNION ALL SELECT 'useful', CAST(useful AS DOUBLE), CAST(length(text) AS DOUBLE) FROM business_reviews WHERE text IS NOT NULL
  UNION ALL SELECT 'funny', CAST(funny AS DOUBLE), CAST(length(text) AS DOUBLE) FROM business_reviews WHERE text IS NOT NULL)
GROUP BY vote_column
"""

MONTHLY_MEAN_STARS_SQL = """
SELECT monthname(date) AS month, avg(stars) AS mean_stars, count(*) AS n
FROM business_reviews GROUP BY 1 ORDER BY mean_stars DESC
"""

DAILY_MEAN_STARS_SQL = """
SELECT date, avg(stars) AS mean_stars, count(*) AS n FROM business_reviews GROUP BY date ORDER BY date
"""

REVIEW_TERM_COUNTS_SQL = r"""
WITH docs AS (SELECT review_id, any_value(text) AS text FROM business_reviews GROUP BY review_id)
SELECT review_id, token, CAST(count(*) AS INTEGER) AS n
FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS token FROM docs)
GROUP BY review_id, token
"""


def naive_bayes_sql(where: str, classes: list[int]) -> str:
    """DuckDB multinomial naive Bayes over ``business_reviews`` rows matching ``where``."""
    cls = ", ".join(f"({c})" for c in classes)
    return rf"""
WITH rows AS (
  SELECT review_id, stars, text,
         (CAST(('0x' || substr(md5('1:' || review_id), 1, 8)) AS UBIGINT) % 4) = 0 AS is_test
  FROM business_reviews WHERE {where}
),
classes(c) AS (VALUES {cls}),
train_tok AS (
  SELECT stars AS c, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{{L}}\p{{N}}_]{{2,}}')) AS token
  FROM rows WHERE NOT is_test
),
nct AS (SELECT c, token, count(*) AS n FROM train_tok GROUP BY c, token),
vocab AS (SELECT DISTINCT token FROM train_tok),
vsize AS (SELECT count(*) AS v FROM vocab),
nc AS (SELECT classes.c, coalesce(sum(nct.n), 0) AS n FROM classes LEFT JOIN nct ON nct.c = classes.c GROUP BY classes.c),
prior AS (
  SELECT classes.c, count(r.review_id) * 1.0 / (SELECT count(*) FROM rows WHERE NOT is_test) AS p
  FROM classes LEFT JOIN (SELECT * FROM rows WHERE NOT is_test) r ON r.stars = classes.c GROUP BY classes.c
),
test_docs AS (SELECT review_id, any_value(text) AS text FROM rows WHERE is_test GROUP BY review_id),
test_tok AS (
  SELECT review_id, token, count(*) AS n FROM (
    SELECT review_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{{L}}\p{{N}}_]{{2,}}')) AS token FROM test_docs)
  WHERE token IN (SELECT token FROM vocab) GROUP BY review_id, token
),
tok_scores AS (
  SELECT t.review_id, classes.c, sum(t.n * ln(coalesce(x.n, 0) + 1)) AS s, sum(t.n) AS m
  FROM test_tok t CROSS JOIN classes LEFT JOIN nct x ON x.token = t.token AND x.c = classes.c
  GROUP BY t.review_id, classes.c
),
scores AS (
  SELECT d.review_id, classes.c,
         ln(prior.p) + coalesce(ts.s, 0) - coalesce(ts.m, 0) * ln(nc.n + vsize.v) AS s
  FROM test_docs d CROSS JOIN classes JOIN prior ON prior.c = classes.c JOIN nc ON nc.c = classes.c CROSS JOIN vsize
  LEFT JOIN tok_scores ts ON ts.review_id = d.review_id AND ts.c = classes.c
),
best AS (
  SELECT review_id, c AS predicted FROM (
    SELECT review_id, c, row_number() OVER (PARTITION BY review_id ORDER BY s DESC, c ASC) AS r FROM scores)
  WHERE r = 1
)
SELECT r.review_id, r.stars, CAST(b.predicted AS INTEGER) AS predicted
FROM rows r JOIN best b ON r.review_id = b.review_id WHERE r.is_test
"""


STAR_NAIVE_BAYES_SQL = naive_bayes_sql("TRUE", STARS)
ONE_VS_FIVE_NAIVE_BAYES_SQL = naive_bayes_sql("stars IN (1, 5)", [1, 5])
FILTERED_NAIVE_BAYES_SQL = naive_bayes_sql("cool < 10 AND useful < 10 AND funny < 10", STARS)

STAR_CONFUSION_MATRIX_SQL = (
    "WITH p AS (" + STAR_NAIVE_BAYES_SQL + """),
grid AS (SELECT a.c AS actual, b.c AS predicted FROM (VALUES (1), (2), (3), (4), (5)) a(c), (VALUES (1), (2), (3), (4), (5)) b(c))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted, CAST(count(p.review_id) AS BIGINT) AS n
FROM grid g LEFT JOIN p ON p.stars = g.actual AND p.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""
)

TOP_BUSINESS_MEAN_STARS_SQL = """
SELECT business_id, avg(stars) AS mean_stars, count(*) AS n_reviews FROM business_reviews
GROUP BY business_id ORDER BY mean_stars DESC, business_id LIMIT 10
"""

TOP_BUSINESS_MEAN_STARS_MIN_REVIEWS_SQL = """
SELECT business_id, avg(stars) AS mean_stars, count(*) AS n_reviews FROM business_reviews
GROUP BY business_id HAVING count(*) > 10 ORDER BY mean_stars DESC, business_id LIMIT 10
"""

TOP_USERS_USEFUL_SQL = """
SELECT user_id, CAST(sum(useful) AS BIGINT) AS useful_total FROM business_reviews
GROUP BY user_id ORDER BY useful_total DESC, user_id LIMIT 10
"""

STAR_CLASSIFICATION_REPORT_SQL = (
    "WITH p AS (" + STAR_NAIVE_BAYES_SQL + """),
cls(c) AS (VALUES (1), (2), (3), (4), (5)),
per AS (
  SELECT c, count(*) FILTER (WHERE p.stars = c AND p.predicted = c) AS tp,
         count(*) FILTER (WHERE p.stars = c) AS support, count(*) FILTER (WHERE p.predicted = c) AS pp
  FROM cls, p GROUP BY c),
m AS (
  SELECT CAST(c AS VARCHAR) AS label,
         CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""
)

MISCLASSIFIED_REVIEWS_SQL = (
    "WITH p AS (" + ONE_VS_FIVE_NAIVE_BAYES_SQL + """),
t AS (SELECT review_id, any_value(text) AS text FROM business_reviews WHERE stars IN (1, 5) GROUP BY review_id)
SELECT p.review_id, p.stars, p.predicted,
       CASE WHEN p.stars = 1 THEN 'false_positive' ELSE 'false_negative' END AS kind, t.text
FROM p JOIN t ON p.review_id = t.review_id WHERE p.predicted <> p.stars
"""
)
