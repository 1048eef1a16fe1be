"""Per-business review statistics kept current over a stream of reviews.

Re-sent reviews must not count twice, so the stream drops review ids it has
already seen with Spark's streaming deduplication (its state lives in the
checkpointed state store, one entry per review id, spread over the shuffle
partitions).  Each micro-batch's new reviews are merged into one table with a
row per business.  The table's version names the batch that it includes, so a
batch that is replayed after a stop changes nothing the second time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.sinks import current_version, read_table, replace_table, table_exists

TABLE = "business-stats"


def merge_batch(batch: DataFrame, batch_id: int, root: str) -> str | None:
    """Add a batch of new reviews to the table under ``root``; returns the version written, or None if it has the batch."""
    spark = batch.sparkSession
    new = batch.groupBy("business_id").agg(F.count("*").alias("n"), F.sum(F.col("stars").cast("double")).alias("star_sum"), F.max("date").alias("last_date"))
    if table_exists(spark, root, TABLE):
        if int(current_version(spark, root, TABLE).split("-")[1]) >= batch_id:
            return None
        both = read_table(spark, root, TABLE).unionByName(new)
        new = both.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("star_sum").alias("star_sum"), F.max("last_date").alias("last_date"))
    replace_table(spark, new, root, TABLE, tag=f"batch-{batch_id}")
    return current_version(spark, root, TABLE)


def run_review_stats(spark: SparkSession, source_dir: str, schema: StructType, root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Consume every file now in ``source_dir`` (``availableNow``) and stop.

    The table's current version and the one before it stay, so that readers can finish; older ones that this run wrote
    are removed.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    unique = stream.select("review_id", "business_id", "stars", "date").dropDuplicates(["review_id"])
    written: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        version = merge_batch(batch, batch_id, root)
        if version:
            written.append(version)
        if len(written) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, TABLE, written.pop(0)))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    query = unique.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def business_stats(spark: SparkSession, root: str) -> DataFrame:
    """(business_id, n_reviews, mean_stars, last_date) of all reviews merged so far."""
    mean = F.col("star_sum") / F.col("n")
    return read_table(spark, root, TABLE).select("business_id", F.col("n").cast("bigint").alias("n_reviews"), mean.alias("mean_stars"), "last_date")
