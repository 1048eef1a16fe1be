"""Mix sources to target weights by capped water-filling, then sample whole and fractional repetitions.

Each source gets words in proportion to its weight, but no more than a number of epochs over what it has; what a
clamped source cannot give is shared among the others by weight, until no source is above its cap.  All steps are
DataFrame operations; only sums over all sources reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import maybe_broadcast
from quarry.session import work_dir
from quarry.sources.sinks import with_row_index

#: Ranges of the sampling order whose sizes are summed before the one that holds the cut is looked at row by row.
RANGES = 4096


def word_count(text: Column | str) -> Column:
    """Number of words between white space (``\\x20``, ``\\x09-\\x0D``); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order and null last, the ``weights`` over and over."""
    placed = with_row_index(sources, [F.asc_nulls_last("source")], "place")
    return placed.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))).drop("place")


def fill_targets(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``).

    The targets add up to ``share`` times all sizes; none is above ``epochs`` times its source's size.  If all
    sources are clamped, the sum stays below.
    """
    cap, total = F.col("source_size") * float(epochs), None
    level, clamped = None, -1
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= cap
        row = sources.agg(
            F.sum("source_size").alias("size"), F.count_if(full).alias("clamped"),
            F.sum(F.when(full, cap)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        total = share * (row["size"] or 0)
        if row["clamped"] == clamped or not row["weight"]:
            break
        clamped, level = row["clamped"], max(0.0, total - (row["given"] or 0.0)) / row["weight"]
    return sources.withColumn("target", cap if level is None or not row["weight"] else F.least(cap, F.col("weight") * level))


def mix(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` (words wanted of the row's source) and ``taken`` (words taken of the row).

    A row is taken whole as often as its source's target asks of every row, and once more if it comes early in an
    order that ``seed`` and ``key`` decide; the row at the cut gives the part that is missing.  So ``taken`` adds up
    to the target of each source, no row gives more than ``epochs`` times its size (rounded to words), and reruns agree.
    Rows of size 0 give nothing.  Null sources form a source of their own.  Rows with the same key share their place in
    the order.  Columns called like the new ones are replaced.  ``docs`` is read several times: pass a stored table.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "taken")
    draw = F.xxhash64(F.lit(seed), key)
    rows = docs.select(F.col(source).alias("source"), F.col(size).alias("size"), draw.alias("draw")).withColumn("range", F.shiftrightunsigned("draw", 52).cast("int"))

    path = work_dir(spark, "mix-ranges")
    rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")).write.parquet(path)
    ranges = spark.read.parquet(path)
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    wanted = fill_targets(cyclic_weights(sources, weights), share, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = wanted.select("source", "source_size", "target", whole.alias("whole")).withColumn("more", F.col("target") - F.col("whole") * F.col("source_size"))

    # Of each source, the range in which the sizes add up to the missing words, and then the place in that range.
    upto = Window.partitionBy("source").orderBy("range")
    sums = ranges.withColumnRenamed("source", "s").join(wanted, F.col("s").eqNullSafe(F.col("source"))).withColumn("sum", F.sum("range_size").over(upto))
    at = sums.where("sum >= more and sum - range_size < more").select(F.col("source").alias("s"), F.col("range").alias("r"), (F.col("more") - F.col("sum") + F.col("range_size")).alias("left"))
    inside = rows.join(at, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))).groupBy("source", "left", "draw").agg(F.sum("size").alias("size"))
    order = Window.partitionBy("source").orderBy(_unsigned("draw"))
    cuts = inside.withColumn("sum", F.sum("size").over(order)).where("sum >= left and sum - size < left")
    cuts = cuts.select(F.col("source").alias("s"), F.col("draw").alias("cut"), ((F.col("left") - F.col("sum") + F.col("size")) / F.col("size")).alias("part"))
    plan = wanted.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(F.col("source").alias("_source"), "source_size", "target", "whole", "cut", "part")

    path = work_dir(spark, "mix-plan")
    plan.write.parquet(path)
    plan = maybe_broadcast(spark.read.parquet(path))

    again = F.when(F.col("cut").isNull(), 0.0).when(_unsigned(draw) < _unsigned("cut"), 1.0).when(draw == F.col("cut"), F.col("part")).otherwise(0.0)
    taken = (F.col("whole") * F.col(size) + F.round(again * F.col(size))).cast("long")
    out = docs.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn("taken", taken)
    return out.select(*docs.columns, "source_size", "target", "taken")


def _unsigned(value: Column | str) -> Column:
    """A key that orders signed 64-bit numbers as unsigned ones."""
    return (F.col(value) if isinstance(value, str) else value).bitwiseXOR(F.lit(-(1 << 63)))
