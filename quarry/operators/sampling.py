"""Reproducible splits, folds, resampling and positions within groups.

Randomness comes from hashes of the row key and a seed, never from row order or
partition layout, so reruns and task retries give the same rows.  Positions
within a group follow a global sort; they are assembled from per-partition
counts (one number per partition and group) instead of a single-partition
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import hash_uniform, hash_unit
from quarry.session import checkpoint_root

_LOCAL_BITS = 33


def hash_split(df: DataFrame, key: str, seed: int, modulus: int, test_below: int, name: str = "split") -> DataFrame:
    """'test' when hash(seed, key) mod ``modulus`` < ``test_below``, else 'train'."""
    test = (hash_unit(seed, key) % modulus) < test_below
    return df.withColumn(name, F.when(test, F.lit("test")).otherwise(F.lit("train")))


def group_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """0-based position of each row within its group, following ``order``.

    Rows are range-sorted by (groups, order) and numbered within partitions; each
    (partition, group) pair contributes its count to the offsets of later
    partitions.  The sorted rows are checkpointed once so numbering survives
    task retries.
    """
    checkpoint_root(df.sparkSession)
    groups = list(groups)
    ordered = df.sort(*groups, *order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    stats = ordered.groupBy(pid.alias("_pid"), *groups).agg(F.count("*").alias("_n"), F.min(local).alias("_first"))
    rows = stats.collect()
    running: dict[tuple, int] = {}
    offsets = []
    for r in sorted(rows, key=lambda r: r["_pid"]):
        g = tuple(r[c] for c in groups)
        offsets.append((r["_pid"], *g, running.get(g, 0), r["_first"]))
        running[g] = running.get(g, 0) + r["_n"]
    types = dict(df.dtypes)
    schema = ", ".join(["_pid long"] + [f"`_g{i}` {types[g]}" for i, g in enumerate(groups)] + ["_off long", "_first long"])
    off_df = df.sparkSession.createDataFrame(offsets, schema)
    same = [pid == F.col("_pid")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    pos = (F.col("_off") + local - F.col("_first")).cast("long")
    return ordered.join(F.broadcast(off_df), same, "left").select(*df.columns, pos.alias(name))


def group_running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], weights: Sequence[str], suffix: str = "_before") -> DataFrame:
    """Add ``<weight><suffix>``: the sum of each weight over the rows before a row
    within its group, following ``order`` (which should leave no ties in a group).

    Rows are range-sorted by (groups, order) and checkpointed once.  Per-partition
    totals (one row per partition and group) give each partition its offsets; the
    sums inside a partition come from a window over that partition's rows alone,
    so no task ever holds more than one sorted partition.
    """
    checkpoint_root(df.sparkSession)
    groups, weights = list(groups), list(weights)
    ordered = df.sort(*groups, *order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    totals = ordered.groupBy("_pid", *groups).agg(*[F.sum(w).alias(f"_t{i}") for i, w in enumerate(weights)]).collect()
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    zero = [0.0 if types[w] in ("double", "float") else 0 for w in weights]
    running: dict[tuple, list] = {}
    offsets = []
    for r in sorted(totals, key=lambda r: r["_pid"]):
        g = tuple(r[c] for c in groups)
        before = running.get(g, zero)
        offsets.append((r["_pid"], *g, *before))
        running[g] = [b + (r[f"_t{i}"] or z) for i, (b, z) in enumerate(zip(before, zero))]
    schema = ", ".join(["_pid long"] + [f"`{g}` {types[g]}" for g in groups] + [f"_o{i} {types[w]}" for i, w in enumerate(weights)])
    off_df = df.sparkSession.createDataFrame(offsets, schema)
    inside = Window.partitionBy("_pid", *groups).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    off = F.broadcast(off_df)
    cond = [ordered["_pid"] == off["_pid"]] + [ordered[g].eqNullSafe(off[g]) for g in groups]
    joined = ordered.join(off, cond, "left").select(ordered["*"], *[off[f"_o{i}"] for i in range(len(weights))])
    sums = {
        f"{w}{suffix}": (F.col(f"_o{i}") + F.coalesce(F.sum(w).over(inside), F.lit(0))).cast(types[w]) for i, w in enumerate(weights)
    }
    return joined.withColumns(sums).select(*df.columns, *sums)


def stratified_folds(df: DataFrame, label: str, order: Sequence[Column | str], k: int, name: str = "fold") -> DataFrame:
    """Fold = position within the label class (by ``order``) mod k."""
    p = group_positions(df, [label], order, "_pos")
    return p.withColumn(name, (F.col("_pos") % k).cast("int")).drop("_pos")


def contiguous_folds(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "fold") -> DataFrame:
    """k contiguous folds of size floor(n / k) in ``order``; the last takes the remainder."""
    n = df.count()
    size = max(n // k, 1)
    p = group_positions(df.withColumn("_all", F.lit(0)), ["_all"], order, "_pos")
    return p.withColumn(name, F.least(F.floor(F.col("_pos") / size), F.lit(k - 1)).cast("int")).drop("_pos", "_all")


def upsample_minority(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Every majority row once plus m minority rows drawn with replacement (m = majority count).

    Minority rows are numbered 0..r-1 (distributed positions); draw j picks row
    hash(seed, j) mod r, so the draws are reproducible and need no driver-side list.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        return df
    major = max(counts, key=lambda v: (counts[v], str(v)))
    minor = [v for v in counts if v != major]
    m = counts[major]
    out = df.filter(F.col(label) == F.lit(major))
    spark = df.sparkSession
    for j, v in enumerate(sorted(minor, key=str)):
        rows = df.filter(F.col(label) == F.lit(v))
        r = counts[v]
        numbered = group_positions(rows, [], [key], "_pos")
        draws = spark.range(m).select((hash_unit(f"{seed}:{j}", F.col("id")) % r).alias("_pos"))
        picked = draws.join(numbered, "_pos").drop("_pos")
        out = out.unionByName(picked.select(*df.columns))
    return out


def poisson_counts(seed: int | str, key: Column | str, mean: float, max_k: int = 60) -> Column:
    """A reproducible Poisson(mean) draw per row by inverting the CDF of a hashed uniform."""
    u = hash_uniform(seed, key)
    import math

    cdf, p = [], math.exp(-mean)
    total = 0.0
    for k in range(max_k):
        total += p
        cdf.append(total)
        p *= mean / (k + 1)
    expr = F.lit(max_k)
    for k in reversed(range(max_k)):
        expr = F.when(u <= F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap(df: DataFrame, key: str, factor: int, seed: int) -> DataFrame:
    """Resample with replacement: each row appears Poisson(factor) times (about factor x n rows)."""
    n = poisson_counts(seed, key, float(factor), max_k=max(60, 8 * factor + 40))
    return df.withColumn("_copies", n).filter(F.col("_copies") > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    ).drop("_copies", "_copy")
