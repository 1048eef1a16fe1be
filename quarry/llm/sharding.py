"""Shards that several metadata columns can prune: rows sorted along a Hilbert curve and cut into even runs.

Each column is quantised to as many levels as the curve has steps along a side.  Rows close on the curve are close in
every column, so each shard covers a narrow range of all of them, and readers skip shards by any column's range.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import maybe_broadcast
from quarry.operators.sampling import group_running_sums
from quarry.session import checkpoint_root, work_dir


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points (one row for each dimension) with coordinates below ``2**bits``."""
    x = places.astype(np.int64).copy()
    n = len(x)
    for b in reversed(range(1, bits)):  # undo the turns of the curve, from the largest cube down
        low = (1 << b) - 1
        for i in range(n):
            turned = (x[i] >> b & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in reversed(range(1, bits)):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for i in range(n):
            index = index << 1 | (x[i] >> b & 1)
    return index


def _cuts(docs: DataFrame, by: Sequence[str], levels: int) -> list[list]:
    """For each column, the values at which its levels begin; each level holds about as many rows."""
    kinds = {c: docs.schema[c].dataType for c in by}
    texts = [c for c in by if isinstance(kinds[c], (T.StringType, T.BinaryType))]
    numbers = [c for c in by if c not in texts]
    steps = [i / levels for i in range(1, levels)]
    found = dict(zip(numbers, docs.agg(*[F.percentile_approx(F.col(c).cast("double"), steps, 10000) for c in numbers]).first())) if numbers else {}
    for c in texts:  # whole values are ranked, so that a common beginning does not matter
        counts = group_running_sums(docs.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(F.count("*").alias("n")), [], ["v"], ["n"])
        total = docs.where(F.col(c).isNotNull()).count()
        level = F.floor(F.col("n_before") * levels / F.lit(max(1, total)))
        found[c] = [r[0] for r in counts.groupBy(level.alias("l")).agg(F.min("v").alias("v")).orderBy("v").select("v").collect()][1:]
    return [found[c] or [] for c in by]


def shard(docs: DataFrame, by: Sequence[str], within: Sequence[Column | str], shards: int = 16, bits: int = 4, together: str | None = None) -> DataFrame:
    """Add ``shard`` (0 up to ``shards``) and ``slot`` (0, 1, ... in each shard); shard sizes differ by at most a row.

    ``by`` names the columns that readers filter on: numbers, dates or texts.  Each is cut at quantiles into at most
    ``2**bits`` levels; nulls take the lowest.  Rows of the same cell of the curve, which may be a third of all, are
    ordered by ``within``, so that the sort can split them.  Rows with equal values of the column ``together`` follow
    each other, at the lowest cell that one of them has: only a group at a cut lies in more than one shard.  All rows
    and columns stay; columns called ``shard`` or ``slot`` are replaced.  The sorted rows are written to the shared
    checkpoint folder once.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    checkpoint_root(spark)
    levels = [
        sum((F.coalesce((F.col(c) if isinstance(docs.schema[c].dataType, (T.StringType, T.BinaryType)) else F.col(c).cast("double")) >= F.lit(v), F.lit(False)).cast("int") for v in cuts), F.lit(0))
        for c, cuts in zip(by, _cuts(docs, by, 1 << bits))
    ]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns]), bits))

    placed, order = docs.withColumn("_cell", curve(*levels)), ["_cell"]
    if together:
        path = work_dir(spark, "repeated-rows")
        groups = placed.groupBy(F.col(together).alias("_group")).agg(F.min("_cell").alias("_least"), F.count("*").alias("_n"))
        groups.where("_n > 1 and _group is not null").select("_group", "_least").write.parquet(path)
        placed = placed.join(maybe_broadcast(spark.read.parquet(path)), F.col(together) == F.col("_group"), "left")
        placed, order = placed.withColumn("_cell", F.coalesce("_least", "_cell")).drop("_group", "_least"), ["_cell", together]
    path = work_dir(spark, "curve-order")
    run = F.struct(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row"))
    placed.sort(*order, *within).withColumn("_run", run).drop("_cell").write.parquet(path)
    placed = spark.read.schema(T.StructType([*docs.schema, T.StructField("_run", T.StructType([T.StructField("part", T.IntegerType()), T.StructField("row", T.LongType())]))])).parquet(path)
    sizes = {r[0]: r[1] for r in placed.groupBy("_run.part").count().collect()}  # one number for each sorted run
    total, before, seen = sum(sizes.values()), {}, 0
    for part in sorted(sizes):
        before[part], seen = seen, seen + sizes[part]
    start = F.element_at(F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(max(before, default=0) + 1)]), F.col("_run.part") + 1)
    out = placed.withColumn("_place", start + F.col("_run.row")).withColumn("shard", F.expr(f"cast(_place * {shards} div {max(1, total)} as int)"))
    return out.withColumn("slot", F.expr(f"_place - (cast(shard as long) * {total} + {shards - 1}) div {shards}")).drop("_run", "_place")
