"""Sample the documents that look most like a target collection.

Each text is a bag of hashed features: its words and pairs of neighbouring words, by CRC-32.  A bucket's gain is the
logarithm of how much likelier the target is to hold it than the corpus; a text's weight is the mean gain of its
features.  Adding Gumbel noise to the weights and taking the highest sums draws without replacement, in proportion to
the exponentials of the weights.

The checksums of a batch are computed together: distinct features of equal length form a matrix of bytes, and one step
for each column brings all their checksums forward.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import ALNUM, LOWER, sized, text_bytes, word_bounds, word_hashes
from quarry.operators.sampling import group_positions
from quarry.session import work_dir

_BATCH = 4 << 20
_CRC_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_STEP = np.where(_CRC_STEP & 1, (_CRC_STEP >> 1) ^ np.uint32(0xEDB88320), _CRC_STEP >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes at each start, in one matrix for all runs of the same size."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if not len(group):
            continue
        size = int(sizes[group[0]])
        if len(group) < size:  # a few long runs: fewer steps by row than by column
            out[group] = [zlib.crc32(data[starts[i] : starts[i] + size]) for i in group]
            continue
        columns = data[np.arange(size)[:, None] + starts[group]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = _CRC_STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[group] = ~crc
    return out


def feature_buckets(data: np.ndarray, at: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and of all word pairs of the texts, and how many of each stand before each text."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, at, ALNUM)
    pairs = np.ones(len(starts), bool)
    pairs[first[1:][first[1:] > 0] - 1] = False  # the last word of a text has no successor
    before = np.concatenate([[0], np.cumsum(pairs)])[first]
    if not len(starts):
        return np.zeros(0, np.int64), first, np.zeros(0, np.int64), before
    sizes = ends - starts
    number = np.repeat(np.arange(len(starts)), sizes)
    line = np.full(len(number) + len(starts), 0x20, np.uint8)  # all words, one space after each
    line[np.arange(len(number)) + number] = data[ALNUM[data]]
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])

    _, one, word = np.unique(word_hashes(line, starts, starts + sizes), return_index=True, return_inverse=True)
    left = np.flatnonzero(pairs)
    _, two, pair = np.unique(word[left] * len(one) + word[left + 1] if len(left) else left, return_index=True, return_inverse=True)
    two = left[two]
    crc = checksums(line, np.concatenate([starts[one], starts[two]]), np.concatenate([sizes[one], sizes[two] + 1 + sizes[np.minimum(two + 1, len(sizes) - 1)]]))
    found = (crc % np.uint32(buckets)).astype(np.int64)
    return found[: len(one)][word], first, found[len(one) :][pair], before


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for table in sized(batches, "text", _BATCH):
            words, _, pairs, _ = feature_buckets(*text_bytes(table["text"]), buckets)
            total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def sample_like(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, ... for those drawn, else null).

    Drawn are ``percent`` of the documents with at least ``least_words`` words, by the highest scores; ties go to the
    smaller id.  Weights and noise are in thousandths.  ``target`` has a column of texts with the same name.  Words are
    runs of letters, digits and characters beyond ASCII, A-Z lower-cased; a null text has none, and a text without
    features weighs 0.  The noise depends only on ``seed`` and the id (null: an empty one), so that reruns agree; null
    ids lose ties.  Other columns are not read.
    """
    spark = docs.sparkSession
    corpus, wanted = bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets)
    gains = np.floor(1000 * np.log((wanted + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (wanted.sum() + buckets)))).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sized(batches, "text", _BATCH):
            words, first, pairs, before = feature_buckets(*text_bytes(table["text"]), buckets)
            total = sum(np.diff(np.concatenate([[0], np.cumsum(gains[b])])[at]) for b, at in ((words, first), (pairs, before)))
            n = np.diff(first) + np.diff(before)
            yield pa.RecordBatch.from_arrays([table["id"].combine_chunks(), pa.array(np.diff(first)), pa.array(n), pa.array(total // np.maximum(n, 1))], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["id"], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight"))])
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    path = work_dir(spark, "importance")
    rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("fits", F.col("n_words") >= least_words)
    drawn = scored.where("fits").count() * percent // 100
    placed = group_positions(scored, [], [F.desc("fits"), F.desc("score"), F.asc_nulls_last("id"), "n_features", "weight"], "place")
    return placed.select(F.col("id").alias(id), "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
