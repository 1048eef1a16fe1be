"""Incremental trending table: upsert each micro-batch of trending rows by key.

The target table is Parquet partitioned by ``trending_date``.  Each batch is
cleaned and enriched like the batch build, reduced to one most-viewed row per
(video, day, country), merged with only the date partitions it touches, and
those partitions are overwritten (dynamic partition overwrite).  Late rows
therefore cost a rewrite of their own days, not of the table.

Restarts are exactly-once: the stream checkpoint records committed batches, and
a replayed batch recomputes the same merge (keeping the highest view count is
idempotent), staged under its batch id before it replaces the partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.scalars import utc_date
from quarry.operators.joins import maybe_broadcast
from quarry.plans.trending import KEY, dedup_order, enrich, normalise_text, valid_rows

TARGET_COLUMNS = [
    "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid", "category_title",
    "trending_date", "view_count", "likes", "dislikes", "comment_count", "comments_disabled", "country",
]


def _keep_best(df: DataFrame) -> DataFrame:
    from quarry.operators.ranking import dedup_keep_first

    return dedup_keep_first(df, KEY, dedup_order())


def _exists(spark: SparkSession, path: str) -> bool:
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jp))


def upsert_batch(batch: DataFrame, batch_id: int, lookup: DataFrame, target: str, staging: str) -> None:
    """Merge one micro-batch into the target's touched date partitions."""
    spark = batch.sparkSession
    rows = enrich(valid_rows(normalise_text(batch)), lookup)
    rows = rows.withColumn("publishedat", utc_date("publishedat")).select(*TARGET_COLUMNS)
    best = _keep_best(rows)
    days = [r[0] for r in best.select("trending_date").distinct().collect()]
    if not days:
        return
    merged = best
    if _exists(spark, target):
        current = spark.read.parquet(target).filter(F.col("trending_date").isin(days)).select(*TARGET_COLUMNS)
        merged = _keep_best(current.unionByName(best))
    stage = f"{staging}/batch={batch_id}"
    merged.write.mode("overwrite").parquet(stage)
    (
        spark.read.parquet(stage)
        .select(*TARGET_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trending_date")
        .parquet(target)
    )


def run_trending_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    lookup: DataFrame,
    target: str,
    checkpoint: str,
    staging: str,
    files_per_batch: int = 1,
) -> None:
    """Consume every file now in ``source_dir`` (``availableNow``) and stop.

    Call again with the same checkpoint to pick up files added since.
    """
    lk = maybe_broadcast(lookup)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda b, i: upsert_batch(b, i, lk, target, staging))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*TARGET_COLUMNS)
