"""SimHash near-duplicates, found exactly with pigeonhole blocks.

Cut a 64-bit fingerprint into ``k`` blocks.  Two fingerprints that differ in at most ``d`` bits agree on at least
``k - d`` of them, so a join on every choice of ``k - d`` blocks meets every close pair, and a count of the differing
bits confirms it.  More blocks mean longer join keys and fewer chance meetings; the number of blocks follows the
number of distinct fingerprints, and the result is the same for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components, least_linked
from quarry.llm.words import LOWER
from quarry.session import work_dir

_LOWER = LOWER.tobytes()
_LANES = np.uint64(0x0101010101010101)
#: Fingerprints that share a key by chance, at most, on average.
MEETINGS = 64
#: Fingerprints of one key that a task compares among themselves; larger groups are compared part by part.
PART = 4096


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their XXH64 values (seed 42) have it."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    ends = [*gaps[shingle - 1 :].tolist(), len(line)] if len(words) > shingle else [len(line)]
    of = xxhash.xxh64_intdigest
    hashes = np.fromiter((of(line[a:b], 42) for a, b in zip(starts, ends)), np.uint64, n)
    counts = np.zeros((8, 8), np.int64)  # by bit of a byte, by byte
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, n, 255))  # eight sums at a time, each in a byte of its own
        counts[bit] = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if 2 * counts[bit, byte] > n)


def with_fingerprints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """The ids of ``docs`` and the ``fingerprint`` of each text as a signed 64-bit number; null has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (fingerprint(x.as_buffer().to_pybytes(), shingle) if x.is_valid else 0 for x in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.fromiter(values, np.uint64, batch.num_rows).view(np.int64))], names=[id, "fingerprint"])

    rows = docs.select(id, text)
    return rows.mapInArrow(hashed, T.StructType([rows.schema[id], T.StructField("fingerprint", T.LongType())]))


def _block_keys(value: str, blocks: int, bits: int) -> list[str]:
    """SQL for the key of each choice of ``blocks - bits`` blocks: the number of the choice, and those bits."""
    edge = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for k, chosen in enumerate(combinations(range(blocks), blocks - bits)):
        mask = sum(((1 << edge[i + 1]) - (1 << edge[i])) for i in chosen)
        keys.append(f"named_struct('choice', {k}, 'bits', {value} & {mask - (1 << 64) if mask >> 63 else mask}L)".replace("-9223372036854775808L", "(-9223372036854775807L - 1L)"))
    return keys


def _close(values: np.ndarray, cell: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell (sorted) that differ in at most ``bits`` bits, as stars."""
    a, b, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    held = 0
    while step < len(values):
        same = np.flatnonzero(cell[step:] == cell[:-step])
        if not len(same):
            break
        near = same[np.bitwise_count((values[same] ^ values[same + step]).view(np.uint64)) <= bits]
        a.append(values[near])
        b.append(values[near + step])
        held, step = held + len(near), step + 1
        if held > 1 << 20:  # a dense group: keep what links it, not every pair
            node, root = least_linked(np.concatenate(a), np.concatenate(b))
            a, b, held = [node], [root], 0
    node, root = least_linked(np.concatenate(a), np.concatenate(b))
    return node[node != root], root[node != root]


def close_links(fingerprints: DataFrame, bits: int, blocks: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two of the distinct ``fingerprint`` values within ``bits`` bits."""
    keyed = fingerprints.select(F.explode(F.expr(f"array({', '.join(_block_keys('fingerprint', blocks, bits))})")).alias("k"), "fingerprint")
    crowded = keyed.groupBy("k").count().where(F.col("count") > PART).select("k", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    # A crowded key is cut into parts, and each two parts meet in a cell of their own.
    own = F.pmod(F.hash("fingerprint"), F.col("parts"))
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.least(own, o) * F.col("parts") + F.greatest(own, o)))
    members = keyed.join(crowded, "k", "left").select("k", "fingerprint", F.explode(cells).alias("part")).select(F.xxhash64("k", "part").alias("cell"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_cell, rest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is None:
                cell, value, upto = rest_cell, rest, len(rest)
            else:
                cell, value = np.concatenate([rest_cell, batch.column(0).to_numpy()]), np.concatenate([rest, batch.column(1).to_numpy()])
                upto = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            a, b = _close(value[:upto], cell[:upto], bits)
            rest_cell, rest = cell[upto:], value[upto:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts whose fingerprints differ in at most ``bits`` bits are linked, and ``component_id`` is the least id that
    links reach from a row, its own included.  Texts are lower-cased (A-Z) and split at white space; fewer words
    than a shingle count as one shingle; a text without words, null included, has fingerprint zero and is linked
    like any other.  Null ids are ignored when the least id is sought (a group of only null ids has none).  Copies
    share a fingerprint and are compared once.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    with_fingerprints(docs, id, text, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    least = marked.groupBy("fingerprint").agg(F.min(id).alias("least"))
    number = least.count()
    blocks = next(k for k in range(bits + 1, 65) if k == 16 or number >> (64 * (k - bits) // k) < MEETINGS)
    roots = connected_components(close_links(least.select("fingerprint"), bits, blocks)).withColumnRenamed("node", "fingerprint")
    grouped = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
