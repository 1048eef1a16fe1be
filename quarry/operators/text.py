"""Text mining: tokens, term counts, multinomial naive Bayes and text logistic regression.

Documents never pass through the driver.  Term counts are built by exploding
tokens and aggregating with a map-side combine, so frequent tokens ("the")
collapse before the shuffle; the naive Bayes model is a per-token table joined to
the test tokens (broadcast only when the vocabulary is proven small, otherwise
a shuffle join whose skewed token partitions AQE splits).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import maybe_broadcast

# Maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text, in order; NULL or empty text gives an empty array."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def term_counts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, token, n) for each distinct document and token it contains.

    Copies of a document (same id) count once: documents are first reduced to
    one row per id, and the token aggregation reuses that hash partitioning.
    """
    one = docs.groupBy(doc_id).agg(F.first(text).alias("_text"))
    toks = one.select(doc_id, F.explode(tokens("_text")).alias("token"))
    return toks.groupBy(doc_id, "token").agg(F.count("*").cast("int").alias("n"))


class NaiveBayesTable:
    """A fitted multinomial naive Bayes model held as Spark tables.

    ``loglik`` has one row per vocabulary token with one ``log(N_ct + 1)`` column
    per class; ``prior`` and ``norm`` are per-class constants (sized by classes).
    """

    def __init__(self, classes: list[int], loglik: DataFrame, log_prior: dict, log_norm: dict, vocab_size: int):
        self.classes = classes
        self.loglik = loglik
        self.log_prior = log_prior
        self.log_norm = log_norm
        self.vocab_size = vocab_size


def fit_naive_bayes(train: DataFrame, label: str, text: str, classes: Sequence[int], alpha: float = 1.0) -> NaiveBayesTable:
    """Fit on training rows (copies included).

    prior(c) = rows of c / rows; P(t | c) = (N_ct + alpha) / (N_c + alpha |V|) with V
    the training tokens.  Priors are not smoothed.
    """
    import math

    classes = list(classes)
    per = (
        train.select(F.col(label).alias("_y"), F.explode(tokens(text)).alias("token"))
        .groupBy("token")
        .agg(*[F.count_if(F.col("_y") == c).alias(str(c)) for c in classes])
    )
    per = per.cache()
    stats = per.agg(F.count("*").alias("V"), *[F.sum(F.col(str(c))).alias(f"N{c}") for c in classes]).first()
    rows = train.groupBy(F.col(label).alias("_y")).count().collect()
    n_by = {r["_y"]: r["count"] for r in rows}
    total = sum(n_by.values())
    v = stats["V"]
    log_prior = {c: (math.log(n_by[c] / total) if n_by.get(c) else float("-inf")) for c in classes}
    log_norm = {c: math.log((stats[f"N{c}"] or 0) + alpha * v) if v else 0.0 for c in classes}
    loglik = per.select("token", *[F.log(F.col(str(c)) + alpha).alias(f"lp_{c}") for c in classes])
    return NaiveBayesTable(classes, loglik, log_prior, log_norm, v)


def predict_naive_bayes(model: NaiveBayesTable, docs: DataFrame, doc_id: str, text: str, out: str = "predicted") -> DataFrame:
    """Add ``out``: the class of highest posterior score (ties to the smaller class).

    Scores are computed once per distinct document id (copies share text), then
    joined back, so every input row keeps its own output row.
    """
    one = docs.groupBy(doc_id).agg(F.first(text).alias("_text"))
    toks = one.select(doc_id, F.explode(tokens("_text")).alias("token")).groupBy(doc_id, "token").agg(F.count("*").alias("_n"))
    lk = maybe_broadcast(model.loglik)
    scored = toks.join(lk, "token").groupBy(doc_id).agg(
        F.sum("_n").alias("_m"), *[F.sum(F.col("_n") * F.col(f"lp_{c}")).alias(f"_s{c}") for c in model.classes]
    )
    per_doc = one.select(doc_id).join(scored, doc_id, "left").fillna(0, ["_m", *[f"_s{c}" for c in model.classes]])
    scores = F.array(
        *[F.lit(model.log_prior[c]) + F.col(f"_s{c}") - F.col("_m") * F.lit(model.log_norm[c]) for c in model.classes]
    )
    per_doc = per_doc.select(doc_id, scores.alias("_scores"))
    idx = F.array_position(F.col("_scores"), F.array_max("_scores")).cast("int") - 1
    cls = F.array(*[F.lit(c) for c in model.classes])
    per_doc = per_doc.select(doc_id, F.element_at(cls, idx + 1).alias(out))
    return docs.join(per_doc, doc_id, "left")


def fit_text_logistic(train: DataFrame, label: str, text: str, reg: float = 1.0, max_iter: int = 300, tol: float = 1e-9):
    """Multinomial logistic regression on raw term counts of the training vocabulary.

    Minimises sum of log-losses + (1 / (2 C)) ||W||^2 with C = 1 / ``reg``
    (intercepts unpenalised): MLlib's objective scaled by the row count, so
    ``regParam = reg / n`` with standardisation off.  Returns a fitted pipeline.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    n = train.count()
    prepared = train.withColumn("_tokens", tokens(text)).withColumn("_label", F.col(label).cast("double"))
    cv = CountVectorizer(inputCol="_tokens", outputCol="_features", minDF=1.0, vocabSize=(1 << 31) - 1)
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_pred", probabilityCol="_prob",
        rawPredictionCol="_raw", family="multinomial", regParam=reg / n, elasticNetParam=0.0,
        standardization=False, maxIter=max_iter, tol=tol,
    )
    return Pipeline(stages=[cv, lr]).fit(prepared)


def predict_text_logistic(model, docs: DataFrame, text: str, out: str = "predicted") -> DataFrame:
    scored = model.transform(docs.withColumn("_tokens", tokens(text)))
    return scored.withColumn(out, F.col("_pred").cast("int")).drop("_tokens", "_features", "_raw", "_prob", "_pred")


def class_token_ratios(train: DataFrame, label: str, text: str, a, b) -> DataFrame:
    """Per token: (count in class ``a`` rows + 1) / rows of ``a``, and the same for ``b``.

    Divides by documents, not tokens.  Tokens are those of the training rows.
    A class without rows has NULL ratios.
    """
    n = train.groupBy(label).count().collect()
    docs = {r[label]: r["count"] for r in n}
    per = train.select(F.col(label).alias("_y"), F.explode(tokens(text)).alias("token")).groupBy("token").agg(
        F.count_if(F.col("_y") == a).alias("_na"), F.count_if(F.col("_y") == b).alias("_nb")
    )
    return per.select(
        "token",
        F.try_divide(F.col("_na") + 1, F.lit(float(docs.get(a, 0)))).alias("a"),
        F.try_divide(F.col("_nb") + 1, F.lit(float(docs.get(b, 0)))).alias("b"),
    )
