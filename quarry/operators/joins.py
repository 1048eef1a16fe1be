"""Equi-joins with a size-checked broadcast side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dimension is broadcast only when it has at most this many rows and its
# values take at most this many bytes; larger sides fall back to a shuffle join
# (sort-merge, with AQE splitting skewed partitions).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

_FIXED_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def _value_bytes(field: T.StructField):
    """Bytes of one value: fixed widths for numbers and dates, measured length otherwise."""
    for kind, width in _FIXED_BYTES.items():
        if isinstance(field.dataType, kind):
            return F.lit(width)
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, T.DecimalType):
        return F.lit(16)
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def bounded_size(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose values total at most ``max_bytes``.

    Reads at most ``max_rows + 1`` rows, so the check itself stays bounded even
    when the side turns out to be large.
    """
    size = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
    row = df.limit(max_rows + 1).agg(F.count("*").alias("n"), F.sum(size.cast("long")).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its row count and size are proven small, else leave it."""
    return F.broadcast(df) if bounded_size(df, max_rows, max_bytes) else df


def enrich_left(fact: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join keeping unmatched facts; the dimension is broadcast when small."""
    return fact.join(maybe_broadcast(dim), list(keys), "left")


def unmatched_keys(fact: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows with no dimension row on ``keys`` (a left anti join)."""
    return fact.join(maybe_broadcast(dim.select(*keys).distinct()), list(keys), "left_anti")
