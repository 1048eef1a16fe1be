"""Nearest-neighbour statistics of sorted columns, across partition borders.

Rows are sorted once per question.  Neighbours are read in short overlapping stretches of the sorted rows, and counts
within a distance are differences of running sums, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sampling import group_positions, group_running_sums

#: Sorted rows of a group that one window works on.
STRETCH = 1 << 16


def digamma_whole(n: Column) -> Column:
    """Digamma function of whole numbers from 1 on."""
    small = [-np.euler_gamma + sum(1 / k for k in range(1, i)) for i in range(1, 16)]
    x = n.cast("double")
    y = 1 / (x * x)
    series = F.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y / 252))
    return F.when(n <= len(small), F.element_at(F.array(*[F.lit(float(v)) for v in small]), n.cast("int"))).otherwise(series)


def neighbour_distance(df: DataFrame, groups: Sequence[str], value: str, k: int, name: str = "distance") -> DataFrame:
    """Distance of each row's ``value`` to its k-th nearest other row of the group (the farthest, if there are fewer)."""
    placed = group_positions(df, groups, [value], "_at")
    own = F.floor(F.col("_at") / STRETCH)
    # Rows near the end of a stretch also appear in the next one, as neighbours only.
    inside = F.col("_at") % STRETCH
    spread = F.array_distinct(F.array(own, F.when(inside < k, own - 1).otherwise(own), F.when(inside >= STRETCH - k, own + 1).otherwise(own)))
    rows = placed.withColumn("_own", own).withColumn("_stretch", F.explode(spread))
    window = Window.partitionBy(*groups, "_stretch").orderBy("_at")
    near = [F.abs(F.col(value) - f(value, i).over(window)) for i in range(1, k + 1) for f in (F.lag, F.lead)]
    rows = rows.withColumn("_near", F.array(*near)).where(F.col("_stretch") == F.col("_own"))
    sorted_near = F.array_sort(F.filter("_near", lambda d: d.isNotNull()))
    return rows.select(*df.columns, F.get(sorted_near, F.least(F.lit(k), F.size(sorted_near)) - 1).alias(name))


def rows_within(df: DataFrame, groups: Sequence[str], id: str, value: str, distance: str, name: str) -> DataFrame:
    """``groups``, ``id`` and the number of other rows of the group whose ``value`` lies within ``distance``.

    ``id`` is unique within a group.
    """
    ends = F.array(
        F.struct((F.col(value) - F.col(distance)).alias("v"), F.lit(0).alias("kind")),
        F.struct(F.col(value).alias("v"), F.lit(1).alias("kind")),
        F.struct((F.col(value) + F.col(distance)).alias("v"), F.lit(2).alias("kind")),
    )
    points = df.select(*groups, id, F.explode(ends).alias("p")).select(*groups, id, "p.*", (F.col("p.kind") == 1).cast("long").alias("_one"))
    below = group_running_sums(points, groups, ["v", "kind", id], ["_one"])
    sign = F.when(F.col("kind") == 2, 1).when(F.col("kind") == 0, -1).otherwise(0)
    return below.groupBy(*groups, id).agg((F.sum(sign * F.col("_one_before")) - 1).alias(name))


def neighbour_information(df: DataFrame, features: Sequence[str], label: str, order: Column, k: int = 3) -> DataFrame:
    """(feature, mi): nearest-neighbour estimate of each feature's mutual information with a class label, in nats.

    A row whose k-th nearest neighbour of its own class has few other classes in between speaks for dependence.
    Features are whole numbers; ``order`` (a whole number below 2**32) parts equal values.  Classes of a single row, and
    rows without a label, are left out.  A negative estimate becomes 0.
    """
    classes = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("class")).agg(F.count("*").alias("c")).where("c > 1")
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("x")) for f in features])
    long = df.select(F.col(label).alias("class"), order.alias("h"), F.monotonically_increasing_id().alias("id"), F.explode(entries).alias("e"))
    values = long.select("e.feature", "class", "id", (F.col("e.x") * F.lit(1 << 32) + F.col("h")).alias("v")).join(classes, "class")
    near = neighbour_distance(values, ["feature", "class"], "v", k).checkpoint()
    same = rows_within(near, ["feature", "class"], "id", "v", "distance", "k").drop("class")
    every = rows_within(near, ["feature"], "id", "v", "distance", "m")
    joined = near.select("feature", "id", "c").join(same, ["feature", "id"]).join(every, ["feature", "id"])
    terms = digamma_whole(F.col("k")) - digamma_whole(F.col("c")) - digamma_whole(F.col("m"))
    return joined.groupBy("feature").agg(F.greatest(F.lit(0.0), digamma_whole(F.count("*")) + F.avg(terms)).alias("mi"))
