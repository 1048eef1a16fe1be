"""Frequent sets of items up to a given size, and the rules they give.

Sets grow by one item at a time, from those that proved frequent.  Each task turns its rows into one bit string per item;
a set's count is then the number of bits left when the strings of its items are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets whose bits are combined at a time.
CHUNK = 4096


def _larger(sets: list[tuple[int, ...]]) -> np.ndarray:
    """Sets of one more item all of whose parts are in ``sets`` (sorted tuples)."""
    known, out = set(sets), []
    by_start: dict[tuple[int, ...], list[int]] = {}
    for s in sorted(sets):
        by_start.setdefault(s[:-1], []).append(s[-1])
    for start, ends in by_start.items():
        for a, b in combinations(ends, 2):
            new = (*start, a, b)
            if all(new[:i] + new[i + 1 :] in known for i in range(len(start))):
                out.append(new)
    return np.array(out, np.int32).reshape(len(out), len(sets[0]) + 1 if sets else 1)


def frequent_itemsets(rows: DataFrame, items: str, support: float, longest: int) -> tuple[dict[tuple[str, ...], int], int]:
    """Rows that hold each set of 1 to ``longest`` items, for sets in at least ``support`` of all rows, and all rows.

    ``items`` is an array of texts.  How many sets are frequent depends on ``support``, not on the number of rows.
    """
    rows = rows.select(F.coalesce(items, F.array().cast("array<string>")).alias("items")).cache()
    total = rows.count()
    least = support * total * (1 - 1e-12)
    single = rows.select(F.explode(F.array_distinct("items")).alias("item")).where("item is not null").groupBy("item").count().where(F.col("count") >= least).collect()
    names = sorted(r["item"] for r in single)
    found = {(names.index(r["item"]),): r["count"] for r in single}
    level = list(found)
    while level and len(level[0]) < longest:
        wanted = _larger(level)
        if not len(wanted):
            break

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, hits = pa.array(names, pa.string()), np.zeros(len(wanted), np.int64)
            for batch in batches:
                lists = batch.column(0)
                code = pc.index_in(lists.flatten(), known)
                row = pc.list_parent_indices(lists).filter(code.is_valid()).to_numpy()
                has = np.zeros((len(names), batch.num_rows), bool)
                has[code.drop_null().to_numpy(), row] = True
                bits = np.packbits(has, axis=1)
                for begin in range(0, len(wanted), CHUNK):
                    part = wanted[begin : begin + CHUNK]
                    both = bits[part[:, 0]]
                    for k in range(1, part.shape[1]):
                        both &= bits[part[:, k]]
                    hits[begin : begin + CHUNK] += np.bitwise_count(both).sum(1, dtype=np.int64)
            at = np.flatnonzero(hits)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(hits[at])], names=["at", "n"])

        counted = rows.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
        now = {tuple(wanted[r["at"]].tolist()): r["n"] for r in counted}
        found |= now
        level = list(now)
    rows.unpersist()
    return {tuple(names[i] for i in s): n for s, n in found.items()}, total


def association_rules(rows: DataFrame, items: str, support: float, confidence: float, lift: float, longest: int) -> DataFrame:
    """Rules with one item on the right: (antecedent, consequent, support, confidence, lift)."""
    counts, total = frequent_itemsets(rows, items, support, longest)
    out = []
    for s, n in counts.items():
        for i in range(len(s) if len(s) > 1 else 0):
            rest = s[:i] + s[i + 1 :]
            sure = n / counts[rest]
            gain = sure / (counts[s[i],] / total)
            if sure >= confidence and gain >= lift:
                out.append((list(rest), s[i], n / total, sure, gain))
    return rows.sparkSession.createDataFrame(out, "antecedent array<string>, consequent string, support double, confidence double, lift double")
