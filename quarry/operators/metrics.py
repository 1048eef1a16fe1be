"""Classifier evaluation: confusion matrix, per-class report, ROC, precision-recall, AIC.

All metrics are aggregates over prediction rows; curves group by distinct score
and take cumulative sums over that reduced table (one ordered pass over groups,
not over rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: Sequence[int]) -> DataFrame:
    """Counts for every (actual, predicted) pair of ``classes``, zero-filled."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count("*").alias("n"))
    lits = F.array(*[F.lit(c) for c in classes])
    grid = counts.sparkSession.range(1).select(F.explode(lits).alias("actual")).withColumn("predicted", F.explode(lits))
    return grid.join(counts, ["actual", "predicted"], "left").fillna(0, ["n"]).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def classification_report(df: DataFrame, actual: str, predicted: str, classes: Sequence[int]) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages.

    A zero denominator gives 0.
    """
    cm = confusion_matrix(df, actual, predicted, classes)
    per = cm.groupBy("actual").agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"),
    ).withColumnRenamed("actual", "label")
    pred = cm.groupBy("predicted").agg(F.sum("n").alias("pp")).withColumnRenamed("predicted", "label")
    per = per.join(pred, "label")

    def safe(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    per = per.select(
        F.col("label").cast("string").alias("label"),
        safe(F.col("tp"), F.col("pp")).alias("precision"),
        safe(F.col("tp"), F.col("support")).alias("recall"),
        "support",
        "tp",
    )
    per = per.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    )
    tot = per.agg(
        F.sum("tp").alias("tp"),
        F.sum("support").alias("n"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    acc = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("n"))
    summary = tot.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")),
            )
        ).alias("s")
    ).select("s.*")
    return per.select("label", "precision", "recall", "f1", F.col("support").cast("bigint")).unionByName(
        summary.select("label", "precision", "recall", "f1", F.col("support").cast("bigint"))
    )


def _score_groups(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, with cumulative counts from the top.

    There is one row per distinct score (about one per scored row for continuous
    scores), so the cumulative counts are distributed running sums and the
    totals a one-row aggregate, never a window over all scores in one task.
    """
    from quarry.operators.sampling import group_running_sums

    g = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    g = group_running_sums(g, [], [F.col("threshold").desc()], ["pos", "neg"])
    g = g.withColumn("tp", F.col("pos_before") + F.col("pos")).withColumn("fp", F.col("neg_before") + F.col("neg"))
    totals = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return g.drop("pos_before", "neg_before").crossJoin(F.broadcast(totals))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr, auc): one row per distinct score plus +infinity.

    auc is the trapezoid area, equal to P(random positive outranks random
    negative) with ties counting half.  Each score's segment starts at the
    point of the next higher score, whose counts are this score's counts less
    its own positives and negatives, so no window is needed.
    """
    g = _score_groups(df, label, score)
    fpr = F.try_divide(F.col("fp").cast("double"), F.col("N"))
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("P"))
    prev_fpr = F.try_divide((F.col("fp") - F.col("neg")).cast("double"), F.col("N"))
    prev_tpr = F.try_divide((F.col("tp") - F.col("pos")).cast("double"), F.col("P"))
    area = F.coalesce((fpr - prev_fpr) * (tpr + prev_tpr) / 2, F.lit(0.0))
    pts = g.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"), area.alias("_area"))
    totals = g.limit(1).select("P", "N")
    start = totals.select(
        F.lit(float("inf")).alias("threshold"),
        F.try_divide(F.lit(0.0), F.col("N")).alias("fpr"),
        F.try_divide(F.lit(0.0), F.col("P")).alias("tpr"),
        F.lit(0.0).alias("_area"),
    )
    pts = pts.unionByName(start)
    total_area = pts.agg(F.sum("_area").alias("auc"))
    return pts.crossJoin(F.broadcast(total_area)).select("threshold", "fpr", "tpr", "auc").orderBy(F.col("threshold").desc())


def precision_recall_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, precision, recall) for each distinct score: positive when score >= t."""
    g = _score_groups(df, label, score)
    return g.select(
        "threshold",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
    ).orderBy(F.col("threshold").desc())


def auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve as a number (one small aggregate)."""
    row = roc_curve(df, label, score).select("auc").first()
    return float(row["auc"]) if row and row["auc"] is not None else float("nan")


def accuracy(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    return df.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"), F.count("*").alias("n"))


def information_criteria(df: DataFrame, label: str, p_yes: str, k: int) -> DataFrame:
    """AIC and AICc of probabilities, in two forms.

    'standard': 2k - 2 sum ln(p of the true class + 1e-9).
    'reference': 2k - 2 (mean ln(p + 1e-9) + mean ln(1 - p + 1e-9)), ignoring labels.
    aicc = aic + 2k(k + 1) / (n - k - 1), NULL when n - k - 1 <= 0.
    """
    p = F.col(p_yes)
    true_p = F.when(F.col(label) == 1, p).otherwise(1 - p)
    a = df.agg(
        F.count("*").alias("n"),
        F.sum(F.log(true_p + 1e-9)).alias("ll"),
        F.avg(F.log(p + 1e-9)).alias("m1"),
        F.avg(F.log(1 - p + 1e-9)).alias("m0"),
    )
    std = F.lit(2.0 * k) - 2 * F.col("ll")
    ref = F.lit(2.0 * k) - 2 * (F.col("m1") + F.col("m0"))
    a = a.select(
        F.explode(
            F.array(
                F.struct(F.lit("standard").alias("method"), std.alias("aic"), F.col("n").alias("n")),
                F.struct(F.lit("reference").alias("method"), ref.alias("aic"), F.col("n").alias("n")),
            )
        ).alias("s")
    ).select("s.*")
    corr = F.when(F.col("n") - k - 1 <= 0, F.lit(None)).otherwise(F.col("aic") + F.lit(2.0 * k * (k + 1)) / (F.col("n") - k - 1))
    return a.select("method", "aic", corr.alias("aicc"), F.lit(k).cast("int").alias("k"), F.col("n").cast("bigint"))


def misclassified(df: DataFrame, actual: str, predicted: str, positive, negative) -> DataFrame:
    """Rows predicted wrong, labelled false_positive (negative predicted positive) or false_negative."""
    kind = F.when((F.col(actual) == negative) & (F.col(predicted) == positive), F.lit("false_positive")).when(
        (F.col(actual) == positive) & (F.col(predicted) == negative), F.lit("false_negative")
    )
    return df.filter(F.col(actual) != F.col(predicted)).withColumn("kind", kind)


def threshold_sweep(df: DataFrame, label: str, p0: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and accuracy when class 0 is predicted at P(class 0) >= t."""
    t = df.select(F.col(label).alias("_y"), F.col(p0).alias("_p0")).withColumn("threshold", F.explode(F.array(*[F.lit(float(x)) for x in thresholds])))
    yhat = F.when(F.col("_p0") >= F.col("threshold"), 0).otherwise(1)
    y = F.col("_y")
    agg = t.groupBy("threshold").agg(
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count("*").alias("_n"),
    )
    return agg.select("threshold", "tn", "fp", "fn", "tp", ((F.col("tn") + F.col("tp")) / F.col("_n")).alias("accuracy")).orderBy("threshold")
