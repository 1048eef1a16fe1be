"""Exact quantiles of any number of distinct values.

Values are counted, the counts sorted by value and summed across sorted partitions, and the order statistics are the
values whose counts span the wanted positions.  No task holds more than its own sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sampling import group_running_sums


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """One row per group with columns ``q0``, ``q1``, ...: a quantile for each of ``shares``, linearly interpolated.

    ``values`` is in long form.  Null values do not count, and a group without others gets no row; a null group is a
    group like any other.
    """
    groups = list(groups)
    counts = values.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n"))
    below = group_running_sums(counts, groups, ["_v"], ["_n"])
    totals = below.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]).agg(F.sum("_n").alias("_total"))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)] or [F.lit(True)]
    placed = below.join(F.broadcast(totals), same)  # one row for each group
    aggregates, out = [], []
    for i, share in enumerate(shares):
        position = (F.col("_total") - 1) * F.lit(float(share))
        for name, at in (("low", F.floor(position)), ("high", F.ceil(position))):
            inside = (at >= F.col("_n_before")) & (at < F.col("_n_before") + F.col("_n"))
            aggregates.append(F.max(F.when(inside, F.col("_v"))).alias(f"_{name}{i}"))
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        part = (F.col("_total") - 1) * F.lit(float(share))
        out.append(F.when(low == high, low).otherwise(low + (high - low) * (part - F.floor(part))).alias(f"q{i}"))
    return placed.groupBy(*groups, "_total").agg(*aggregates).select(*groups, *out)
