"""Profiling aggregates: summaries, missing values, level counts, crosstabs, histograms.

Every operator here is one or two passes of ``agg`` over the input; the driver
only ever sees results sized by columns, levels or bins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles


def _long(df: DataFrame, cols: Sequence[str], value: Column | None = None, name: str = "column_name", as_string: bool = False) -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) rows, keeping the other columns."""
    others = [c for c in df.columns if c not in cols]
    entries = [
        F.struct(F.lit(c).alias("k"), (F.col(c).cast("string") if as_string else F.col(c).cast("double")).alias("v"))
        for c in cols
    ]
    out = df.select(*others, F.explode(F.array(*entries)).alias("_kv"))
    return out.select(*others, F.col("_kv.k").alias(name), F.col("_kv.v").alias("value"))


def numeric_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, min, quartiles (linear interpolation) and max per column, and per group of ``by``."""
    by = list(by)
    long = _long(df.select(*by, *cols), cols)
    moments = long.groupBy(*by, "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    keys = [*by, "column_name"]
    quartiles = exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75]).withColumnsRenamed({k: f"_{i}" for i, k in enumerate(keys)})
    joined = moments.join(quartiles, [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)], "left")
    return joined.select(*by, "column_name", "n", "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Spark type name and NULL count of each column, in table order, plus the row count."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    entries = [
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    out = counts.select(F.col("_rows").alias("n_rows"), F.explode(F.array(*entries)).alias("e"))
    return out.orderBy("e.i").select(
        "e.column_name", "e.data_type", F.col("e.null_count").cast("bigint").alias("null_count"), "n_rows"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows and share of each level of each column (levels as text)."""
    long = _long(df.select(*cols), cols, as_string=True)
    agg = long.groupBy("column_name", F.col("value").alias("level")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return agg.withColumn("share", F.col("n") / total)


def group_means(df: DataFrame, by: str, cols: Sequence[str], by_alias: str | None = None) -> DataFrame:
    """Mean and non-NULL count of each column per level of ``by``."""
    long = _long(df.select(by, *cols), cols)
    out = long.groupBy(by, "column_name").agg(F.avg("value").alias("mean"), F.count("value").alias("n"))
    return out.withColumnRenamed(by, by_alias or by)


def crosstab_long(df: DataFrame, cols: Sequence[str], target: str, target_alias: str | None = None) -> DataFrame:
    """Zero-filled contingency counts of each column's levels against ``target``.

    Counts come from one aggregation; the zero cells are added from the levels
    present (sized by levels x classes, never by rows).
    """
    long = _long(df.select(target, *cols), cols, as_string=True).withColumnRenamed("value", "level")
    counts = long.groupBy("column_name", "level", target).agg(F.count("*").alias("n"))
    classes = [r[0] for r in df.select(target).distinct().orderBy(target).collect()]
    levels = counts.select("column_name", "level").distinct()
    grid = levels.withColumn(target, F.explode(F.array(*[F.lit(v) for v in classes])))
    out = grid.join(counts, ["column_name", "level", target], "left").fillna(0, ["n"])
    return out.withColumnRenamed(target, target_alias or target)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column; the last bin holds the maximum.

    A constant column is widened to [x - 0.5, x + 0.5].  Empty bins give 0.
    """
    long = _long(df.select(*cols), cols).filter(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = long.join(F.broadcast(ranges), "column_name").groupBy("column_name", b.alias("bin")).agg(F.count("*").alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    grid = grid.select(
        "column_name", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").fillna(0, ["n"]).select("column_name", "bin", "lower", "upper", "n")


def trend_lines(df: DataFrame, x: Column, ys: Sequence[str], name: str = "vote_column") -> DataFrame:
    """Least-squares line of each ``y`` on ``x``: slope, intercept, r2, n."""
    aggs = []
    for y in ys:
        aggs.append(
            F.struct(
                F.lit(y).alias(name),
                F.regr_slope(F.col(y).cast("double"), x).alias("slope"),
                F.regr_intercept(F.col(y).cast("double"), x).alias("intercept"),
                F.regr_r2(F.col(y).cast("double"), x).alias("r2"),
                F.regr_count(F.col(y).cast("double"), x).alias("n"),
            )
        )
    return df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("t")).select("t.*")


def column_extremes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: whether all non-NULL values are equal (one pass of min/max as text)."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("string")
        aggs.append(F.struct(F.lit(c).alias("column_name"), (F.min(v).eqNullSafe(F.max(v))).alias("constant")))
    return df.agg(F.array(*aggs).alias("_a")).select(F.posexplode("_a").alias("pos", "t")).select("pos", "t.*")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups holding more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)


def singleton_values(df: DataFrame, col: str) -> DataFrame:
    """Values found in exactly one row."""
    return df.groupBy(col).agg(F.count("*").alias("_n")).filter(F.col("_n") == 1).drop("_n")


def reconcile_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of several stages side by side."""
    parts = [t.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows", F.lit(len(t.columns)).alias("n_columns")) for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_count(df: DataFrame, col: str, by: Sequence[str] = (), contains: tuple[str, str] | None = None) -> DataFrame:
    """Exact distinct count of ``col``, globally or per group, optionally where a text column contains a keyword."""
    if contains:
        df = df.filter(F.col(contains[0]).contains(contains[1]))
    agg = F.countDistinct(col).alias("n_distinct")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def calendar_mean(df: DataFrame, date: str, value: str, grain: str = "month") -> DataFrame:
    """Mean of ``value`` by English month name (pooled over years) or by day."""
    key = F.date_format(date, "MMMM").alias("month") if grain == "month" else F.col(date).alias("date")
    return df.groupBy(key).agg(F.avg(value).alias("mean"), F.count("*").alias("n"))


def distribution_by_group(df: DataFrame, cols: Sequence[str], by: str, points: int = 50, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel densities per column and group on an even grid (the data of violin plots).

    Returns (column_name, ``by`` as text, point, density).  The grid spans the column's whole range; the bandwidth
    defaults to Scott's rule per group.  One pass finds ranges and spreads; in a second, each task adds up its rows'
    kernels at the grid's points, and only these sums leave it.  A column without values gives no rows.
    """
    cols = list(cols)
    x = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)]
    rows = df.select(F.col(by).cast("string").alias("g"), *x).where("g is not null")
    found = rows.groupBy("g").agg(*[f(f"x{i}").alias(f"{name}{i}") for i in range(len(cols)) for name, f in (("n", F.count), ("sd", F.stddev_samp), ("lo", F.min), ("hi", F.max))]).collect()
    grids, widths = {}, {}
    for i in range(len(cols)):
        ends = [v for r in found for v in (r[f"lo{i}"], r[f"hi{i}"]) if v is not None]
        if ends:
            grids[i] = np.linspace(min(ends), max(ends), points) if max(ends) > min(ends) else np.array([min(ends)])
        for r in found:
            if r[f"n{i}"]:
                widths[i, r["g"]] = bandwidth or (r[f"sd{i}"] or 1.0) * r[f"n{i}"] ** -0.2, r[f"n{i}"]

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {key: np.zeros(len(grids[key[0]])) for key in widths}
        for batch in batches:
            group = batch.column(0).dictionary_encode()
            code = group.indices.to_numpy()
            for k, name in enumerate(group.dictionary.to_pylist()):
                mine = np.flatnonzero(code == k)
                for i, grid in grids.items():
                    value = batch.column(i + 1).take(pa.array(mine)).drop_null().to_numpy()
                    if len(value):
                        width, n = widths[i, name]
                        z = (grid[:, None] - value) / width
                        total[i, name] += np.exp(-0.5 * z * z).sum(1) / (n * width * np.sqrt(2 * np.pi))
        for (i, name), density in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([cols[i]] * len(density)), pa.array([name] * len(density)), pa.array(grids[i]), pa.array(density)], names=["column_name", "g", "point", "density"])

    out = rows.mapInArrow(kernels, "column_name string, g string, point double, density double")
    return out.groupBy("column_name", F.col("g").alias(by), "point").agg(F.sum("density").alias("density"))
