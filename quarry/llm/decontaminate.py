"""Find and remove benchmark text in training documents, with one FM-index for each shard of the corpus.

A shard is a few megabytes of documents.  Its index answers all test phrases at once by backward search; the places
found merge into the spans to remove.  Words that cannot belong to a phrase stay out of the index: only runs whose
neighbouring word pairs all occur in phrases, and that are as long as the shortest phrase, go in.  Documents never
leave their task, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.fm_index import FMIndex
from quarry.llm.words import ALNUM, LOWER, covered, runs, sized, text_bytes, text_column, word_bounds, word_hashes

SHARD_BYTES = 4 << 20
#: Bytes of test items whose phrases one pass over the documents looks for; more items take more passes.
ITEM_BYTES = 16 << 20

_FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,clean:string,hits:binary>"


@dataclass
class _Phrases:
    words: np.ndarray  # sorted hashes of the words of all items; a word's symbol is its place plus 2
    pairs: np.ndarray  # neighbours in some item, as symbol * (number of symbols) + symbol, sorted
    rows: np.ndarray  # distinct phrases of symbols, right-aligned, padded with -1
    lengths: np.ndarray
    owners: np.ndarray  # items of each phrase: the items of phrase i are owners[first[i]:first[i + 1]]
    first: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list[str | None], texts: pa.Array, window: int) -> _Phrases:
        data, at = text_bytes(texts)
        data = LOWER[data]
        starts, ends, first = word_bounds(data, at, ALNUM)
        words, symbols = np.unique(word_hashes(data, starts, ends), return_inverse=True)
        symbols = symbols + 2
        inner = np.ones(max(0, len(symbols) - 1), bool)
        inner[[x - 1 for x in first if 0 < x < len(symbols)]] = False
        pairs = np.unique((symbols[:-1] * (len(words) + 2) + symbols[1:])[inner])
        phrases: dict[tuple[int, ...], set[int]] = {}
        for item, (a, b) in enumerate(zip(first[:-1], first[1:])):
            line = symbols[a:b].tolist()
            for i in range(max(1, len(line) - window + 1) if line else 0):
                phrases.setdefault(tuple(line[i : i + window]), set()).add(item)
        rows = np.full((len(phrases), window), -1, np.int64)
        for row, phrase in zip(rows, phrases):
            row[window - len(phrase) :] = phrase
        return cls(words, pairs, rows, (rows >= 0).sum(1), np.array([x for s in phrases.values() for x in sorted(s)], np.int64), np.cumsum([0, *map(len, phrases.values())]), names)


def _member(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(known, values)
    place[place == len(known)] = 0
    return place, known[place] == values


def _search(phrases: _Phrases, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases in a shard: number of the phrase, its place among the words; and which words it covers."""
    nothing = np.zeros(0, np.int64)
    if not len(words) or not len(phrases.rows):
        return nothing, nothing, np.zeros(len(words), bool)
    place, known = _member(words, phrases.words)
    symbol = np.where(known, place + 2, 1)
    joined = known[:-1] & known[1:]
    joined[[x - 1 for x in first if 0 < x < len(words)]] = False
    at = np.flatnonzero(joined)
    if len(phrases.pairs):
        joined[at] = _member(symbol[at] * (len(phrases.words) + 2) + symbol[at + 1], phrases.pairs)[1]
    begin = np.flatnonzero(known & ~np.concatenate([[False], joined]))
    end = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
    long = end - begin >= phrases.lengths.min()
    begin, end = begin[long], end[long]
    if not len(begin):
        return nothing, nothing, np.zeros(len(words), bool)
    size = end - begin + 1  # each run is followed by a separator, symbol 1
    source = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    text = symbol[np.minimum(source, len(words) - 1)]
    text[np.cumsum(size) - 1] = 1
    phrase, where = FMIndex(text).find(phrases.rows)
    where = source[where]
    return phrase, where, covered(len(words), where, phrases.lengths[phrase])


def mark_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, name: str = "leaks") -> DataFrame:
    """Add a column ``name`` to ``docs`` that tells which test items each text contains.

    Its fields: ``n_words``; ``n_hit``, the words inside an occurrence of ``window`` consecutive words of an item (an
    item of fewer words counts as one phrase); ``items``, the ids of the items found, as sorted distinct strings; and
    ``clean``, the text without the hit words.  Words are runs of letters, digits and non-ASCII characters, and
    A-Z equals a-z.  A null or empty text has no words, and ``clean`` is then empty; empty items match nothing; hits
    of items without an id count, but have no name to list.  All rows and columns of ``docs`` stay (a column
    called ``name`` is replaced).
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    passes = -(-(tests.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) // ITEM_BYTES)
    out = docs.drop(name).withColumn(name, F.lit(None).cast(_FOUND))
    for k in range(passes):
        part = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow()
        phrases = spark.sparkContext.broadcast(_Phrases.of(part["id"].to_pylist(), part["text"].combine_chunks(), window))

        def scan(batches: Iterator[pa.RecordBatch], phrases=phrases, last=k == passes - 1) -> Iterator[pa.RecordBatch]:
            for shard in sized(batches, text, SHARD_BYTES):
                found = _scan(phrases.value, shard[text], shard[name].combine_chunks(), last)
                yield from shard.set_column(shard.column_names.index(name), name, found).to_batches()

        out = out.mapInArrow(scan, out.schema)
    return out.withColumn(name, F.col(name).dropFields("hits"))


def _scan(phrases: _Phrases, texts: pa.ChunkedArray, earlier: pa.StructArray, last: bool) -> pa.StructArray:
    """What one pass finds in a shard, joined with what ``earlier`` passes found; ``hits`` has a bit for each word."""
    data, at = text_bytes(texts)
    lower = LOWER[data]
    starts, ends, first = word_bounds(lower, at, ALNUM)
    phrase, where, hit = _search(phrases, word_hashes(lower, starts, ends), first)
    text = np.searchsorted(first, where, side="right") - 1
    count = np.diff(phrases.first)[phrase] if len(phrase) else np.zeros(0, np.int64)
    owner = phrases.owners[np.repeat(phrases.first[phrase] - np.cumsum(count) + count, count) + np.arange(count.sum())]
    listed: dict[int, set[str]] = {}
    for t, o in np.unique(np.stack([np.repeat(text, count), owner]), axis=1).T.tolist() if len(owner) else []:
        if phrases.names[o] is not None:
            listed.setdefault(t, set()).add(phrases.names[o])
    names = [sorted(listed.get(i, ())) for i in range(len(texts))]
    if earlier.null_count < len(earlier):
        names = [sorted({*x, *y}) for x, y in zip(names, earlier.field("items").to_pylist())]
        sizes = np.diff(first)
        hit = hit | np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(earlier.field("hits").to_pylist(), sizes)]).astype(bool)
    a, b, _ = runs(hit, first) if len(hit) else (np.zeros(0, np.int64),) * 3
    stop = np.minimum(np.append(starts, len(data))[b], at[np.searchsorted(at, starts[a], side="right")]) if len(a) else b
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts[a]] += 1
    np.add.at(steps, stop, -1)
    keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
    n_words, n_hit = np.diff(first), np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
    bits = [None] * len(texts) if last else [np.packbits(x).tobytes() for x in np.split(hit, first[1:-1])]
    clean = text_column(data[keep], np.concatenate([[0], np.cumsum(keep)])[at])
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string())), clean, pa.array(bits, pa.binary())], ["n_words", "n_hit", "items", "clean", "hits"])
