"""Classifier fitting on named feature columns with MLlib.

Features are assembled into one vector column; the fitted models score rows in
the JVM.  Probabilities come back as plain double columns via
``vector_to_array``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = "_features"
T = TypeVar("T")


def concurrently(fits: Sequence[Callable[[], T]], parallelism: int = 8) -> list[T]:
    """Results of independent fits, up to ``parallelism`` at a time.

    A fit is a long chain of short Spark jobs; running several at once lets the
    executors work on one while another is between jobs.
    """
    in_session = inheritable_thread_target(SparkSession.active())
    with ThreadPool(max(1, min(parallelism, len(fits)))) as pool:
        waiting = [pool.apply_async(in_session(f)) for f in fits]
        return [w.get() for w in waiting]


def assemble(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES, handleInvalid="keep").transform(df)


def logistic(penalty: str = "l2", C: float = 1.0, n: int = 1, label: str = "label", max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegression:
    """Logistic regression minimising sum of log-losses + penalty / C, intercept unpenalised.

    MLlib minimises the mean loss + regParam x penalty, so regParam = 1 / (C n); for
    L2 the penalty is half the squared norm (elasticNetParam 0), for L1 the norm
    (elasticNetParam 1); 'none' fits without a penalty.  Standardisation is off so
    the penalty applies to the weights as given.
    """
    reg = 0.0 if penalty == "none" else 1.0 / (C * n)
    return LogisticRegression(
        featuresCol=FEATURES, labelCol=label, regParam=reg, elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False, maxIter=max_iter, tol=tol, family="binomial",
    )


def fit_logistic(train: DataFrame, cols: Sequence[str], label: str, penalty: str = "l2", C: float = 1.0):
    data = assemble(train, cols).withColumn("_y", F.col(label).cast("double"))
    n = data.count()
    return logistic(penalty, C, n, "_y").fit(data)


def p_one(model, df: DataFrame, cols: Sequence[str], out: str = "p") -> DataFrame:
    """Add ``out`` = P(class 1) from a fitted classifier."""
    scored = model.transform(assemble(df, cols))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(FEATURES, "rawPrediction", "probability", "prediction")


def random_forest(label: str, seed: int = 7, trees: int = 100, depth: int = 30) -> RandomForestClassifier:
    """Bootstrap trees on sqrt(features) candidates, grown to MLlib's depth limit (30)."""
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
        impurity="gini", bootstrap=True, minInstancesPerNode=1, seed=seed, subsamplingRate=1.0,
    )


def boosted_trees(label: str, seed: int = 7, rounds: int = 100, depth: int = 6, rate: float = 0.3, min_gain: float = 0.0) -> GBTClassifier:
    """Gradient boosting on the logistic loss; ``min_gain`` stands in for a split penalty."""
    return GBTClassifier(
        featuresCol=FEATURES, labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=rate,
        lossType="logistic", minInfoGain=min_gain, seed=seed,
    )


def neural_network(label: str, n_features: int, hidden: int = 100, seed: int = 7, max_iter: int = 200, step: float = 1.0) -> MultilayerPerceptronClassifier:
    """One hidden layer of sigmoid units with a softmax output over two classes, on log-loss.

    Trained by full-batch gradient descent, so ``max_iter`` works as early stopping.
    """
    return MultilayerPerceptronClassifier(
        featuresCol=FEATURES, labelCol=label, layers=[n_features, hidden, 2], seed=seed, maxIter=max_iter, solver="gd", stepSize=step
    )


def gaussian_naive_bayes(label: str) -> NaiveBayes:
    return NaiveBayes(featuresCol=FEATURES, labelCol=label, modelType="gaussian")
