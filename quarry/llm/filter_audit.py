"""What each filter of a cleaning chain removes, for every order in which the filters can run.

Documents are reduced to one count for each combination of filters that they fail: a tensor with one axis of length two
(passes, fails) for each filter.  A step of an order is then a contraction: axes of earlier filters are cut at "passes",
the step's own axis at "fails", and the others are summed.  Neither the orders nor the steps read a document again.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import sized, text_bytes

#: The filters: too short, repetitive, too many capitals, code or markup signs, copy of a document with a lesser id.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5

#: A megabyte of text, and the rest of the word it ends in: long texts are split into words piece by piece.
_PIECE = re.compile(rb"(?s).{1,1048576}[^\x20\x09-\x0D]*")
_UPPER, _SIGNS = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_SIGNS[list(b"#$%&*|")] = True
#: What is counted for each combination: documents, good ones, toxic ones.
_COUNTS = ("n", "good", "toxic")


def text_failures(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, which of the filters A to D it fails, as a number with one bit for each."""
    def count(where: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(where, dtype=np.int64)])[at])

    words, distinct = np.zeros(len(at) - 1, np.int64), np.zeros(len(at) - 1, np.int64)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        different: set[bytes] = set()
        for part in _PIECE.findall(data[a:b].tobytes()):
            found = part.split()
            words[i] += len(found)
            different.update(found)
        distinct[i] = len(different)
    points = count((data & 0xC0) != 0x80)
    fails = [words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * count(_UPPER[data]) > MOST_CAPITALS * points, count(_SIGNS[data]) > 0]
    return sum(f.astype(np.int64) << k for k, f in enumerate(fails))


@functools.cache
def _orders() -> list[tuple[str, ...]]:
    return list(permutations(FILTERS))


def audit(counts: np.ndarray) -> dict[str, np.ndarray]:
    """All steps of all orders for a tensor of part x 2 x ... x 2 x (documents, good, toxic), axes in filter order.

    Each result has the shape parts x orders x steps.
    """
    ways = {"pass": np.array([1, 0]), "fail": np.array([0, 1]), "all": np.array([1, 1])}

    @functools.cache
    def contract(*choice: str) -> np.ndarray:
        return np.einsum("pabcdek,a,b,c,d,e->pk", counts, *(ways[c] for c in choice))

    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    out = {n: np.zeros((len(counts), len(_orders()), len(FILTERS)), np.int64) for n in names}
    for o, order in enumerate(_orders()):
        for s, own in enumerate(order):
            before = order[:s]
            removed = contract(*("fail" if f == own else "pass" if f in before else "all" for f in FILTERS))
            out["kept"][:, o, s] = contract(*("pass" if f == own or f in before else "all" for f in FILTERS))[:, 0]
            out["removed"][:, o, s], out["good_lost"][:, o, s], out["toxic_lost"][:, o, s] = removed.T
            out["redundant"][:, o, s] = contract(*("fail" if f == own else "all" for f in FILTERS))[:, 0] - removed[:, 0]
            out["unique_fails"][:, o, s] = contract(*("fail" if f == own else "pass" for f in FILTERS))[:, 0]
    for f in FILTERS:  # a filter stands once in every order
        here = np.array([[own == f for own in order] for order in _orders()])
        out["shapley"][:, here] = out["removed"][:, here].sum(1, keepdims=True)
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row for each ``part``, order of the five filters (``filter_order``) and ``step`` (1 to 5), zeros included.

    Columns: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but went earlier),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here; marked by ``quality`` and
    ``toxic`` of ``labels``), and ``shapley`` (removed by this filter, over all orders).

    A null text is empty and a null part is ''.  A document is a copy if any row with a lesser id has the same text, in
    whatever part; rows that share the least id are no copies, and a null id counts as the largest.  Labels that repeat
    an id are joined into one; a null id has none.  An empty table gives no rows.  Other columns are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sized(batches, "text", 4 << 20):
            data, at = text_bytes(table["text"])
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(at[:-1], at[1:])]
            fails = pa.array(text_failures(data, at))
            yield pa.RecordBatch.from_arrays([table["id"].combine_chunks(), table["part"].combine_chunks(), pa.array(digests, pa.binary()), fails], names=["id", "part", "digest", "fails"])

    judged = rows.mapInArrow(judge, T.StructType([rows.schema["id"], rows.schema["part"], T.StructField("digest", T.BinaryType()), T.StructField("fails", T.LongType())]))
    mark = lambda c: F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(c)
    marks = labels.where(F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(mark("quality"), mark("toxic"))
    seen = judged.join(marks, "id", "left").groupBy("id", "part", "digest", "fails").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("quality", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")
    )
    # Of the rows with one text, only those with the least id pass the copy filter; sums are enough for the others.
    order = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"))
    texts = seen.groupBy("digest", "part", "fails").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.min(F.struct(order.alias("id"), *_COUNTS)).alias("first"))
    least = texts.groupBy("digest").agg(F.min("first.id").alias("least"))
    split = texts.join(least, "digest").withColumn("own", F.col("first.id") == F.col("least"))
    passing = [F.when(F.col("own"), F.col(f"first.{c}")).otherwise(0).alias(c) for c in _COUNTS]
    failing = [(F.col(c) - F.when(F.col("own"), F.col(f"first.{c}")).otherwise(0)).alias(c) for c in _COUNTS]
    cells = split.select("part", F.explode(F.array(F.struct("fails", *passing), F.struct((F.col("fails") + 16).alias("fails"), *failing))).alias("cell"))
    tensors = cells.groupBy("part", "cell.fails").agg(*[F.sum(f"cell.{c}").alias(c) for c in _COUNTS]).groupBy("part").agg(F.collect_list(F.struct("fails", *_COUNTS)).alias("cells"))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["".join(o) for o in _orders()]
        for batch in batches:
            for begin in range(0, batch.num_rows, 64):
                rows = batch.slice(begin, 64).to_pylist()
                flat = np.zeros((len(rows), 32, 3), np.int64)
                for i, row in enumerate(rows):
                    for cell in row["cells"]:
                        flat[i, cell["fails"]] = [cell[c] for c in _COUNTS]
                counts = flat.reshape(-1, 2, 2, 2, 2, 2, 3).transpose(0, 5, 4, 3, 2, 1, 6)  # the first filter is the lowest bit
                found = audit(counts)
                each = len(names) * len(FILTERS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([r["part"] for r in rows], each), pa.string()), pa.array(np.tile(np.repeat(names, len(FILTERS)), len(rows)), pa.string()),
                        pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(rows) * len(names))), *(pa.array(v.ravel()) for v in found.values()),
                    ],
                    names=["part", "filter_order", "step", *found],
                )

    return tensors.mapInArrow(steps, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")
