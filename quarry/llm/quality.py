"""Score documents with a byte-level convolutional network fitted on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.byte_cnn import ByteCNN
from quarry.llm.words import sized

SCORED_BYTES = 1 << 20


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", each: int = 1500, longest: int = 1 << 16) -> ByteCNN:
    """Fit the network on at most ``each`` labelled rows per label, drawn by a hash of the key.

    The sample is bounded, so it is collected and fitted on the driver; texts over ``longest`` bytes are left out of
    it.  Null labels and labelled keys without a document are ignored; null texts are empty.  With one label only,
    every score says that label; with none, 1.
    """
    drawn = [labels.where(F.col(label) == k).select(key, F.col(label).cast("int").alias("_label")).orderBy(F.xxhash64(key), key).limit(each) for k in (0, 1)]
    chosen = F.broadcast(drawn[0].unionAll(drawn[1]))  # 2 * each rows at most
    body = F.coalesce(F.col(text), F.lit("")).alias("text")
    rows = docs.select(key, body).where(F.octet_length("text") <= longest).join(chosen, key).select(key, "text", "_label").toArrow().sort_by(key)
    return ByteCNN().fit([t.encode() for t in rows["text"].to_pylist()], rows["_label"].to_pylist())


def with_quality(docs: DataFrame, network: ByteCNN, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability (0 to 1) that a document has label 1, from its whole text and nothing else.

    Null and empty texts score alike.  All rows and columns stay; a column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.value.scorer()
        for rows in sized(batches, text, SCORED_BYTES):
            texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in rows[text]]
            yield from rows.append_column(name, pa.array(score(texts), pa.float64())).to_batches()

    return docs.mapInArrow(scored, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))
