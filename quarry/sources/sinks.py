"""Sinks: indexed CSV output and whole-table replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row within partition


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_number", start: int = 0) -> DataFrame:
    """Add a contiguous row number following ``order`` without a single-partition pass.

    The sorted rows are checkpointed once (to the shared checkpoint folder), so the
    numbering is stable if tasks rerun; per-partition row counts (one number per
    partition) give each partition its offset.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted_df.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n")).orderBy("_pid").collect()
    offsets, running = {}, start
    for r in counts:
        offsets[r["_pid"]] = running
        running += r["_n"]
    if not offsets:
        return sorted_df.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    idx = (offset_map[pid] + local).cast("long")
    return sorted_df.select(idx.alias(name), *[c for c in sorted_df.columns if c != "_mid"])


def write_csv(df: DataFrame, path: str, order: Sequence[Column | str], index_name: str = "", start: int = 0) -> str:
    """Write a header CSV with a leading row-number column (0- or 1-based by ``start``)."""
    out = with_row_index(df, order, index_name or "_c0", start)
    flat = out.select([F.col(c).cast("string") if dict(out.dtypes)[c].startswith(("array", "struct", "map")) else F.col(c) for c in out.columns])
    flat.write.mode("errorifexists").option("header", True).csv(path)
    return path


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str, tag: str = "v") -> DataFrame:
    """Create or replace table ``name`` under ``root`` from a query that may read it.

    Spark cannot overwrite a Parquet path it is reading, so each replacement is a
    new version folder; the pointer file names the current one and readers use
    :func:`read_table`.  Old versions are left for the caller's retention policy.
    ``tag`` starts the version's name (see :func:`current_version`).
    """
    import os
    import uuid

    version = f"{tag}-{uuid.uuid4().hex[:12]}"
    target = os.path.join(root, name, version)
    df.write.mode("errorifexists").parquet(target)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "_CURRENT"))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(jvm_path, True)
    stream.write(bytearray(version.encode("utf-8")))
    stream.close()
    return spark.read.parquet(target)


def current_version(spark: SparkSession, root: str, name: str) -> str:
    """Folder name of a table's current version."""
    import os

    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "_CURRENT"))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    import os

    return spark.read.parquet(os.path.join(root, name, current_version(spark, root, name)))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    import os

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "_CURRENT"))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
