"""Turn raw documents into training shards: drop junk, near-copies and test items, then mix sources and shard.

``run`` applies the stages to the ``documents`` table of a data folder.  Each stage takes ``(spark, docs, base_dir)``;
its result is written as Parquet before the next stage reads it, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import mark_leaks
from quarry.llm.jobs import LEAST_QUALITY, held_out
from quarry.llm.mixing import mix, word_count
from quarry.llm.quality import fit_quality, with_quality
from quarry.llm.sharding import shard
from quarry.llm.simhash import near_duplicate_groups
from quarry.session import work_dir
from quarry.tables import table

def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that a network fitted on the labelled ones does not take for junk."""
    network = fit_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels").where(~held_out(4)))
    return with_quality(docs, network, name="_quality").where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the least id, null ids last.

    Documents are told apart by id and text, so that different texts under one id, or without an id, all count.
    """
    docs = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    groups = near_duplicate_groups(docs, id="_row", shingle=4, bits=4)
    kept = groups.where(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return docs.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def cut_test_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; documents that hold nothing else go."""
    found = mark_leaks(docs, table(spark, base_dir, "benchmark"), name="_leaks")
    hit = F.col("_leaks.n_hit") > 0
    found = found.where(~hit | (F.col("_leaks.n_hit") < F.col("_leaks.n_words"))).withColumn("text", F.when(hit, F.col("_leaks.clean")).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.when(hit, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their share of words; copies are rows of their own."""
    mixed = mix(docs.withColumn("_size", word_count("text")), size="_size")
    times = F.when(F.col("_size") > 0, F.round(F.col("taken") / F.col("_size"))).otherwise(0).cast("int")
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("_copy")).drop("_copy")


def cut_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``: 16 even shards that readers can skip by language, source or length."""
    return shard(docs.withColumn("_same", F.xxhash64("text")), by=["lang", "source", "n_chars"], within=["doc_id"], together="_same").drop("_same")


STAGES = [
    ("quality classifier", drop_junk),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", cut_test_items),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
