"""Filling missing values from other rows of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The most frequent non-null ``value`` of each key; of equally frequent ones, the first in order.

    Values are counted before anything meets by key, so a key with many rows costs no more than its distinct values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    return counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias("_top")).select(*keys, F.col("_top.v").alias(value))


def fill_usual(df: DataFrame, rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``rows`` with missing values of ``value`` replaced by the usual one of their key in ``df``; null if it has none."""
    known = usual_values(df, keys, value).withColumnRenamed(value, "_usual")
    return rows.join(known, list(keys), "left").withColumn(value, F.coalesce(value, "_usual")).select(*rows.columns)
