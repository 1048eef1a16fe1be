"""Scans of staged files: CSV with NULL tokens, JSON documents, file manifests, typed CSV.

Files are picked by name pattern (``pathGlobFilter``, a glob), so a folder can
hold several kinds of staged files; the file name of each row comes from the
scan's ``_metadata`` column, not from a separate listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text that the staged CSV files use for a missing value.
NULL_TOKENS = ["\\N", "NULL", "NUL", ""]


def null_if_token(col: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens``, else the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def read_staged_csv(spark: SparkSession, folder: str, pattern: str, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """All matching header CSV files as text columns plus ``file_name``.

    Fields may be quoted with '"' (doubled inside) and span lines; every text
    equal to a NULL token becomes NULL.  Types are applied afterwards by
    :func:`cast_columns`, so a bad value never fails the scan.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", pattern)
        .csv(folder)
    )
    cols = [null_if_token(F.col(f"`{c}`"), tokens).alias(c) for c in raw.columns]
    return raw.select(*cols, F.col("_metadata.file_name").alias("file_name"))


def cast_columns(df: DataFrame, types: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Name and type columns; unreadable values become NULL (``try_cast``)."""
    return df.select(*[F.col(f"`{name}`").try_cast(t).alias(name) for name, t in types], *keep)


def read_staged_json(spark: SparkSession, folder: str, pattern: str, schema: StructType) -> DataFrame:
    """One JSON document per matching file, read with a declared schema, plus ``file_name``."""
    docs = spark.read.schema(schema).option("multiLine", True).option("pathGlobFilter", pattern).json(folder)
    return docs.select("*", F.col("_metadata.file_name").alias("file_name"))


def list_staged_files(spark: SparkSession, folder: str, patterns: dict[str, str]) -> DataFrame:
    """(file_name, format, size_bytes) of the files matching each format's pattern.

    Reads file metadata only (``binaryFile`` without its content column).
    """
    out = None
    for fmt, pattern in patterns.items():
        files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
        part = files.select(
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), F.lit(fmt).alias("format"), F.col("length").alias("size_bytes")
        )
        out = part if out is None else out.unionByName(part)
    return out


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with column types inferred from all values."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", 1.0)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
