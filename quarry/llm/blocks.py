"""Texts packed into blocks of a few megabytes, so that a corpus is exchanged by the block and not by the row.

Operators that ask the whole corpus about words or word sequences send, per block, each distinct question once;
the answers return to the block, whose texts are then finished together.  Blocks are written to the shared
checkpoint folder first: an executor that is lost later cannot change which texts a block holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import sized, text_bytes
from quarry.session import work_dir

BLOCK_BYTES = 4 << 20


def write_blocks(docs: DataFrame, columns: dict[str, str], text: str, name: str) -> DataFrame:
    """Pack ``docs`` into blocks: ``columns`` (SQL expressions by name) as arrays, the text compressed.

    The result has the columns ``block`` (unique), one array for each of ``columns``, ``starts`` (int64 offsets of
    the texts, as bytes) and ``body`` (the texts, zstd).  Null texts are packed as empty ones.
    """
    rows = docs.select(*[F.expr(e).alias(f"c{i}") for i, e in enumerate(columns.values())], F.col(text).alias("text"))
    schema = T.StructType([T.StructField("block", T.LongType())])
    for i, n in enumerate(columns):
        schema.add(n, T.ArrayType(rows.schema[f"c{i}"].dataType))
    schema.add("starts", T.BinaryType()).add("body", T.BinaryType())
    names = list(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        for k, rows in enumerate(sized(batches, "text", BLOCK_BYTES)):
            data, at = text_bytes(rows["text"])
            arrays = [pa.array([base + k], pa.int64())]
            for i in range(len(names)):
                values = rows[f"c{i}"].combine_chunks()
                arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
            arrays += [pa.array([at.tobytes()], pa.binary()), pa.array([pa.compress(np.ascontiguousarray(data), "zstd", asbytes=True)], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["block", *names, "starts", "body"])

    path = work_dir(docs.sparkSession, name)
    rows.mapInArrow(pack, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def unpack(starts: pa.Scalar, body: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block's texts, and where each starts and the last ends."""
    at = np.frombuffer(starts.as_py(), np.int64)
    return np.frombuffer(pa.decompress(body.as_buffer(), int(at[-1]), "zstd"), np.uint8) if at[-1] else np.zeros(0, np.uint8), at


def packed(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as bytes, the high bytes of all first: these hardly differ, which compresses well."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T[::-1]).tobytes()


def unpacked(raw: bytes | memoryview) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1)[::-1].T).view(np.uint64).ravel()
