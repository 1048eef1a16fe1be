"""Counts and moments by level, for many pairs of columns in one pass.

Each task turns its columns into level codes and counts all pairs with them, so a row is read once and never repeated
for each pair.  What leaves a task is one line for each pair of levels that it saw; Spark adds these up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task counts at a time.
CHUNK_ROWS = 1 << 18


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Level code of each row (-1 for null) and the levels."""
    coded = column.combine_chunks().dictionary_encode()
    return coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _cells(a: np.ndarray, b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of codes: both codes, the rows that count, and the pair that each of them has."""
    rows = np.flatnonzero((a >= 0) & (b >= 0))
    cells, pair = np.unique(a[rows] * width + b[rows], return_inverse=True)
    return cells // max(width, 1), cells % max(width, 1), rows, pair


def pair_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(col_a, col_b, la, lb, n) for every pair of columns: rows with each two levels, as text; nulls are skipped."""
    pairs = list(pairs)
    names = list(dict.fromkeys(c for p in pairs for c in p))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            coded = [_codes(c) for c in table.columns]
            for a, b in pairs:
                (x, xs), (y, ys) = coded[names.index(a)], coded[names.index(b)]
                i, j, _, pair = _cells(x, y, len(ys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a] * len(i), pa.string()), pa.array([b] * len(i), pa.string()), xs.take(pa.array(i)), ys.take(pa.array(j)), pa.array(np.bincount(pair, minlength=len(i)).astype(np.int64))],
                    names=["col_a", "col_b", "la", "lb", "n"],
                )

    rows = df.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(names)])
    return rows.mapInArrow(count, "col_a string, col_b string, la string, lb string, n long").groupBy("col_a", "col_b", "la", "lb").agg(F.sum("n").alias("n"))


def cell_moments(df: DataFrame, nums: Sequence[str], factors: Sequence[tuple[str, str]]) -> DataFrame:
    """(numeric_column, col_a, col_b, la, lb, n, mean, m2) of each numeric in each cell of each two factors.

    ``m2`` is the sum of squares around the cell's mean.  Rows count where the numeric is present; a null level is a
    level of its own.  Sums are taken around the numeric's overall mean, so that they do not cancel.
    """
    nums, factors = list(nums), list(factors)
    names = list(dict.fromkeys(c for p in factors for c in p))
    values = [F.col(x).cast("double").alias(f"x{i}") for i, x in enumerate(nums)]
    centre = [v or 0.0 for v in df.select(*values).agg(*[F.avg(f"x{i}") for i in range(len(nums))]).first()]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            x = [table[f"x{i}"].to_numpy().astype(np.float64) - c for i, c in enumerate(centre)]
            there = [~table[f"x{i}"].is_null().to_numpy() for i in range(len(nums))]
            coded = [_codes(table[f"c{i}"]) for i in range(len(names))]
            for a, b in factors:
                (u, us), (v, vs) = coded[names.index(a)], coded[names.index(b)]
                i, j, _, pair = _cells(u + 1, v + 1, len(vs) + 1)
                at = [pa.array(np.where(k > 0, k - 1, 0), mask=k == 0) for k in (i, j)]
                for name, value, ok in zip(nums, x, there):
                    part, w = pair[ok], value[ok]
                    moments = [np.bincount(part, weights=z, minlength=len(i)) for z in (None, w, w * w)]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([s] * len(i), pa.string()) for s in (name, a, b)), us.take(at[0]), vs.take(at[1]), pa.array(moments[0].astype(np.int64)), pa.array(moments[1]), pa.array(moments[2])],
                        names=["numeric_column", "col_a", "col_b", "la", "lb", "n", "s1", "s2"],
                    )

    rows = df.select(*values, *[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(names)])
    found = rows.mapInArrow(sums, "numeric_column string, col_a string, col_b string, la string, lb string, n long, s1 double, s2 double")
    keys = ["numeric_column", "col_a", "col_b", "la", "lb"]
    total = found.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2")).where("n > 0")
    offset = F.element_at(F.create_map(*[F.lit(v) for pair in zip(nums, centre) for v in pair]), F.col("numeric_column"))
    spread = F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")
    m2 = F.when(spread > 1e-12 * F.col("s2"), spread).otherwise(0.0)  # what is less is rounding: all values are equal
    return total.select(*keys, "n", (offset + F.col("s1") / F.col("n")).alias("mean"), m2.alias("m2"))
