"""Feature encoders fitted on training rows and applied to all rows.

Fitted state (minima, maxima, means, level lists) is a handful of numbers per
column, gathered with one aggregation; the transform is column arithmetic that
stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import maybe_broadcast
from quarry.operators.sampling import group_positions

#: Wide encoders make one column per level; a column with more levels is coded with ``level_codes`` instead.
MAX_LEVELS = 10_000


def _level_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null (column_name, level) pairs, levels as text; whole-number columns also have their ``value``."""
    whole = {f.name for f in df.schema.fields if f.dataType.typeName() in ("byte", "short", "integer", "long")}
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"), (F.col(c) if c in whole else F.lit(None)).cast("long").alias("value")) for c in cols]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("level is not null").distinct()


def level_codes(fit: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, code): 0-based place of each level among the sorted ones of its column.

    Whole numbers sort by value, text by code point.  The codes stay a table, so a column may have any number of levels.
    """
    placed = group_positions(_level_rows(fit, cols), ["column_name"], ["value", "level"], "code")
    return placed.select("column_name", "level", F.col("code").cast("int"))


def encode_labels(df: DataFrame, key: str, cols: Sequence[str], codes: DataFrame) -> DataFrame:
    """(key, column_name, code) of every row and column; levels that ``codes`` lacks, and nulls, have no code."""
    long = df.select(key, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(key, list(cols), "column_name", "level")
    return long.join(maybe_broadcast(codes), ["column_name", "level"], "left").select(key, "column_name", "code")


def levels(df: DataFrame, cols: Sequence[str], numeric_order: bool = False) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels of each column, as text.

    Text sorts by code point; with ``numeric_order`` whole-number columns sort by value.  A column with over
    ``MAX_LEVELS`` levels is an error; no more than that many per column are gathered.
    """
    out: dict[str, list] = {c: [] for c in cols}
    for r in _level_rows(df, cols).limit(len(out) * MAX_LEVELS + 1).collect() if out else []:
        out[r["column_name"]].append((r["value"] if numeric_order and r["value"] is not None else 0, r["level"]))
    for c, found in out.items():
        if len(found) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
    return {c: [level for _, level in sorted(found)] for c, found in out.items()}


def one_hot(col: str, lvls: Sequence[str], drop: str | None = "last", sep: str = "_") -> list[Column]:
    """0/1 columns named ``col_level`` for each level, dropping the last (or a named) level."""
    keep = list(lvls)
    if drop == "last" and keep:
        keep = keep[:-1]
    elif drop == "first" and keep:
        keep = keep[1:]
    elif drop not in (None, "last", "first"):
        if drop not in keep:
            raise ValueError(f"{drop!r} is not a level of {col}")
        keep = [v for v in keep if v != drop]
    return [F.when(F.col(col).cast("string") == F.lit(v), 1).otherwise(0).alias(f"{col}{sep}{v}") for v in keep]


def interactions(num: str, cat: str, lvls: Sequence[str]) -> list[Column]:
    """``cat_level_num``: the numeric value on rows with that level, else 0 (last level dropped)."""
    return [
        F.when(F.col(cat).cast("string") == F.lit(v), F.col(num).cast("double")).otherwise(F.lit(0.0)).alias(f"{cat}_{v}_{num}")
        for v in list(lvls)[:-1]
    ]


def minmax_params(fit: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = fit.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols], *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def min_max_columns(params: Mapping[str, tuple[float, float]], alias_suffix: str = "") -> list[Column]:
    """(x - lo) / (hi - lo) per column, 0 when hi = lo; values outside the fit range stay outside."""
    out = []
    for c, (lo, hi) in params.items():
        if lo is None or hi is None or hi == lo:
            e = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            e = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        out.append(e.alias(c + alias_suffix))
    return out


def zscore_params(fit: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = fit.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols], *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscore_columns(params: Mapping[str, tuple[float, float]]) -> list[Column]:
    """(x - mean) / population sd, 0 when sd = 0."""
    out = []
    for c, (m, s) in params.items():
        if not s:
            e = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            e = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out.append(e.alias(c))
    return out


def range_params(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    return minmax_params(df, cols)


def equal_width_bin(col: str, lo: float | None, hi: float | None, bins: int = 5) -> Column:
    """Bin 1..bins of equal width over [lo, hi]; the maximum goes to the last bin.

    A constant column puts every value in the middle bin.
    """
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit((bins + 1) // 2)).cast("int")
    w = (hi - lo) / bins
    b = F.floor((x - F.lit(lo)) / F.lit(w)) + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins)).cast("int")
