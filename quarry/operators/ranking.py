"""Windows, ranks and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], rn_col: str = "_rn") -> DataFrame:
    """Number the rows within each key by ``order`` (1 = kept row) in ``rn_col``.

    A full tie-break in ``order`` makes the choice among equal rows reproducible.
    """
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn(rn_col, F.row_number().over(w))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order``.  Spark plans this with a partial
    per-partition limit before the shuffle (``WindowGroupLimit``)."""
    return keep_first_per_key(df, keys, order).filter("_rn = 1").drop("_rn")


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """All rows except the first by ``order`` within each key."""
    return keep_first_per_key(df, keys, order).filter("_rn > 1").drop("_rn")


def rank_within(df: DataFrame, by: Sequence[str], metric: str, rank_col: str = "rk") -> DataFrame:
    """``RANK()`` of ``metric`` descending within ``by`` (ties share, then gaps)."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))


def top_per_group(df: DataFrame, by: Sequence[str], metric: str, k: int, rank_col: str = "rk") -> DataFrame:
    """Rows whose rank of ``metric`` (descending, ``RANK``) within ``by`` is at most ``k``."""
    return rank_within(df, by, metric, rank_col).filter(F.col(rank_col) <= k)


def rank_global(agg: DataFrame, metric: str, rank_col: str = "rk") -> DataFrame:
    """``RANK()`` over an already aggregated table (rows sized by groups, not facts).

    A rank over all rows needs one ordered pass; it is applied only to the
    reduced per-group table, never to fact rows.
    """
    ordered = agg.withColumn("_one", F.lit(1))
    w = Window.partitionBy("_one").orderBy(F.col(metric).desc())
    return ordered.withColumn(rank_col, F.rank().over(w).cast("int")).drop("_one")


def leaders(agg: DataFrame, metric: str) -> DataFrame:
    """Rows of an aggregated table whose ``metric`` equals its maximum (all ties kept)."""
    top = agg.agg(F.max(metric).alias("_top"))
    return agg.join(F.broadcast(top), F.col(metric) == F.col("_top"), "left_semi")


def top_n(df: DataFrame, metric: str, n: int, tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The ``n`` rows with the largest ``metric`` (``TakeOrderedAndProject``: a
    per-partition top-n, then a merge of ``n`` rows per partition)."""
    return df.orderBy(F.col(metric).desc(), *_orders(tiebreak)).limit(n)


def expand_counts(df: DataFrame, n_col: str, chunk: int = 1_000_000) -> DataFrame:
    """Repeat each row ``n_col`` times, spreading large counts over many tasks.

    A count is cut into chunks of at most ``chunk`` copies; chunks are shuffled
    apart before the copies are generated, so one huge count does not make one
    huge task.
    """
    n = F.col(n_col)
    parts = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)))
    parts = parts.withColumn("_take", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    parts = parts.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    out = parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_take").cast("int"))))
    return out.drop("_chunk", "_take", "_copy", n_col)


def duplicate_rows_counted(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """All rows except the first by ``order`` within each key, copies included.

    Rows are first narrowed to keys that occur more than once.  Copies collapse
    to (row, multiplicity) with a map-side combine; the kept row
    of each key comes from a per-key top-1 that Spark limits before its shuffle;
    the kept row's multiplicity drops by one (NULL-safe equality on every column)
    and the remaining copies are regenerated in chunks.
    """
    cols = df.columns
    # Only keys holding more than one row can have duplicates; finding them is a
    # partially combined count, and the semi-join keeps the work to those rows.
    # Adaptive execution broadcasts the repeated keys when their measured size is
    # small and otherwise joins by shuffle.
    multi = df.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select(*keys)
    df = df.join(multi, [df[k].eqNullSafe(multi[k]) for k in keys], "left_semi")
    counted = df.groupBy(*cols).agg(F.count("*").alias("_mult"))
    kept = dedup_keep_first(df, keys, order).withColumn("_kept", F.lit(1))
    cond = [counted[c].eqNullSafe(kept[c]) for c in cols]
    joined = counted.join(kept, cond, "left").select(*[counted[c] for c in cols], counted["_mult"], kept["_kept"])
    extra = F.col("_mult") - F.coalesce(F.col("_kept"), F.lit(0))
    rest = joined.withColumn("_extra", extra).filter(F.col("_extra") > 0).drop("_mult", "_kept")
    return expand_counts(rest, "_extra")
