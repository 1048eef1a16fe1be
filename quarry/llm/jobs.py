"""The operators of this package on the tables of a data folder; each job takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import mark_leaks
from quarry.llm.filter_audit import audit_filters
from quarry.llm.importance import sample_like
from quarry.llm.language_model import score_texts
from quarry.llm.lattice import near_duplicate_vectors
from quarry.llm.mixing import mix, word_count
from quarry.llm.quality import fit_quality, with_quality
from quarry.llm.sharding import shard
from quarry.llm.simhash import near_duplicate_groups
from quarry.llm.substring_dedup import remove_repeats
from quarry.llm.token_count import read_vocabulary, token_counts
from quarry.llm.warc import look_up, read_records, write_archive
from quarry.session import work_dir
from quarry.tables import table


#: Documents with a lower score are junk.
LEAST_QUALITY = 0.7


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of 35 or more words that the corpus holds elsewhere, as a digest of what is left."""
    out = remove_repeats(table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "repeats")


def document_simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints (4-word shingles) are linked by at most 4 differing bits."""
    return near_duplicate_groups(table(spark, base_dir, "documents"), shingle=4, bits=4)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the words and benchmark items that 10-word phrases of the benchmark hit in them."""
    out = mark_leaks(table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
    found = F.col("leaks.items")
    return out.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size(found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document by greedy longest match.

    ``vocabulary`` is the path of a rank file; by default the byte-level one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(table(spark, base_dir, "documents"), read_vocabulary(path))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of each document, with sources weighted 5, 2, 1 in turn."""
    sized = table(spark, base_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    path = work_dir(spark, "document-sizes")
    sized.write.parquet(path)
    return mix(spark.read.parquet(path)).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 16 even shards along a Hilbert curve over language, source and length; equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, base_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"), "lang", "source")
    out = shard(rows, by=["lang", "source", "size"], within=["doc_id"], together="same")
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out(divisor: int, remainder: int = 2) -> Column:
    """Rows whose checksum of the document id leaves ``remainder``: no model learns from them."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a network fitted on labelled documents that are not held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    network = fit_quality(docs, table(spark, base_dir, "labels").where(~held_out(4)))
    return with_quality(docs, network).select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC records, look every URL up in the capture index, and read the records back."""
    pages = table(spark, base_dir, "pages")
    found = read_records(look_up(write_archive(pages), pages))
    number = pages.schema["page_id"].dataType
    return found.select(F.col("page").cast(number).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(number).alias("refers_to"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a Pitman-Yor model of the documents that are not held out."""
    scored = score_texts(table(spark, base_dir, "documents"), learn=~held_out(7))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs resemble those of the benchmark."""
    return sample_like(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of the same label that are linked by a cosine of at least 0.93."""
    return near_duplicate_vectors(table(spark, base_dir, "embeddings"), cosine=0.93)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five cleaning filters remove from each source, at every step of each order in which they can run."""
    return audit_filters(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
