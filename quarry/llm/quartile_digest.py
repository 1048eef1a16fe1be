"""Fingerprints of documents that stay alike when the text is edited: quartile codes of hashed byte triplets.

Every three bytes in a row fall into one of 1,024 buckets.  A bucket's count is coded by the quartile it lies in among
all buckets of the text (two bits), which hardly changes when part of the text does; the length and the spread of
the quartiles are coded on a logarithmic scale.  Two fingerprints compare by a bounded difference score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import text_bytes

BUCKETS = 1024
HEAD = 3  # bytes for the length and the ratios of the first two quartiles to the third
_SLICE = 1 << 20
#: Difference of two quartile codes: opposite quartiles count more than their distance.
_STEP = np.array([0, 1, 2, 6])
#: The most that length and quartile ratios add to the difference of the buckets.
_HEAD_MOST = 12
_PAIRS = _STEP[np.abs(np.arange(4)[:, None] - np.arange(4))]
_BYTES = sum(_PAIRS[(np.arange(256)[:, None] >> s) & 3, (np.arange(256) >> s) & 3] for s in (0, 2, 4, 6)).astype(np.uint8)


def _counts(text: np.ndarray) -> np.ndarray:
    """How many byte triplets of a text fall into each bucket; works through slices of a long text."""
    total = np.zeros(BUCKETS, np.int64)
    for a in range(0, len(text) - 2, _SLICE):
        x = text[a : a + _SLICE + 2].astype(np.uint32)
        triplet = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
        total += np.bincount((triplet * np.uint32(2654435769)) >> np.uint32(22), minlength=BUCKETS)
    return total


def digests(column: pa.Array) -> pa.Array:
    """The fingerprint of each text, as lower-case hex; null is an empty text."""
    data, at = text_bytes(column)
    if len(at) == 1:
        return pa.array([], pa.string())
    counts = np.stack([_counts(data[a:b]) for a, b in zip(at[:-1], at[1:])])
    q1, q2, q3 = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]].T[:, :, None]
    code = ((counts > q1).astype(np.uint8) + (counts > q2) + (counts > q3)).reshape(len(counts), -1, 4)
    body = (code << np.array([0, 2, 4, 6], np.uint8)).sum(2, dtype=np.uint8)
    head = np.stack([np.minimum(np.round(8 * np.log2(1 + np.diff(at))), 255), *(np.round(255 * q[:, 0] / np.maximum(q3[:, 0], 1)) for q in (q1, q2))], axis=1).astype(np.uint8)
    raw = np.concatenate([head, body], axis=1)
    return pa.array([x.tobytes().hex() for x in raw], pa.string())


def with_digests(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each new column to the text column it is made from.

    The other columns stay, and every row does.  Null and empty texts, and texts under three bytes, have no triplets:
    their fingerprints differ in the length only.
    """
    texts = list(dict.fromkeys(columns.values()))
    rest = [c for c in rows.columns if c not in texts and c not in columns]
    schema = T.StructType([rows.schema[c] for c in rest] + [T.StructField(c, T.StringType()) for c in columns])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {t: digests(batch.column(t)) for t in texts}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *(made[t] for t in columns.values())], names=schema.names)

    return rows.select(*rest, *texts).mapInArrow(code, schema)


def similarity(a: str, b: str) -> float:
    """Likeness of two fingerprints, from 0 to 1; 1 if they are equal."""
    return float(_similarities(np.array([a]), np.array([b]))[0])


def _similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(s), -1) for s in (a, b))
    apart = _BYTES[x[:, HEAD:], y[:, HEAD:]].sum(1, dtype=np.int64)
    head = np.abs(x[:, :HEAD].astype(np.int64) - y[:, :HEAD]) / np.array([8, 32, 32])
    most = BUCKETS * _STEP[-1] / 4  # unlike texts stay below it: a quarter of the buckets lies in each quartile
    return np.clip(1 - (apart + np.minimum(head, _HEAD_MOST / HEAD).sum(1)) / (most + _HEAD_MOST), 0, 1)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness (0 to 1) of two fingerprint columns; null if either is null."""

    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=x.index, dtype="float64").astype(object)
        both = x.notna() & y.notna()
        if both.any():
            out[both] = _similarities(x[both].to_numpy(), y[both].to_numpy())
        return out.where(both, None)

    return compared(a, b)
