"""Connected components of a graph that no machine holds: alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir


def least_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star for each connected component of the pairs: its members, and the least of them for each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[x], least[y])
        after = least.copy()
        np.minimum.at(after, least[x], low)
        np.minimum.at(after, least[y], low)
        after = after[after]
        if (after == least).all() and (least[x] == least[y]).all():
            return nodes, nodes[least]
        least = after


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the least node around it: the larger ones, or the smaller ones."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = both.join(least, "a")
    if large:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable from it, for every node of ``edges`` (``a``, ``b``).

    Each step keeps the components and needs only group minima and joins, whose skewed keys Spark splits; a
    hub with many neighbours is never gathered.  Steps repeat until each node hangs on its root (the number of
    steps grows with the logarithm of the nodes).  Every step is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    path, before = work_dir(spark, "component-links"), None
    edges.select("a", "b").where("a <> b").distinct().write.parquet(path)  # each step reads the links several times
    edges = spark.read.parquet(path)
    while True:
        path = work_dir(spark, "component-links")
        _star(_star(edges, large=True), large=False).where("a <> b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
