"""Score texts with a hierarchical Pitman-Yor language model learned from the whole corpus.

Every word has a restaurant that seats the words following it, and each of its tables sends one customer to the parent
restaurant, which all words share.  Restaurants, words and counts all grow with the corpus.  Seating is sampled by
Gibbs sweeps, and the number of tables is averaged over several sweeps.

Blocks of texts send each distinct pair (word before, word) once, with its count.  Pairs are dealt out on a grid of
cells, rows by the word before and columns by the word, so that even the pairs of a very frequent word are spread over
many cells.  The totals of a word are summed at one place, and blocks get the numbers of their pairs and words back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.blocks import packed, unpack, unpacked, write_blocks
from quarry.llm.words import LOWER, word_bounds, word_hashes
from quarry.session import work_dir

#: Bytes of text whose pairs make a cell, and the fewest cells: both follow from the texts alone, as scores do.
CELL_BYTES, LEAST_CELLS = 24 << 20, 64
SWEEPS, BURN_IN = 8, 3
STRENGTH = 1.0
#: 48 bits tell words apart: of a billion words, four in a million share theirs.  The zeros take no room when packed.
_KEPT = np.uint64(0xFFFFFFFFFFFF0000)
#: The end of a text, which is also what comes before the next one.
_END = np.uint64(0x5DEECE66D1234567) & _KEPT


def _tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token of a block, and the number of the first of each text; texts end with a token."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, at)
    return np.insert(word_hashes(data, starts, ends) & _KEPT, first[1:], _END), first + np.arange(len(first))


def _place(words: np.ndarray, places: int) -> np.ndarray:
    return ((words >> np.uint64(20)) % np.uint64(places)).astype(np.int64)


@dataclass
class _Pairs:
    """The distinct (word before, word) pairs of a block, sorted by cell, word before and word."""

    number: np.ndarray  # of each token, the number of its pair
    before: np.ndarray
    word: np.ndarray
    cell: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, grid: tuple[int, int]) -> _Pairs:
        before = np.append(_END, words[:-1])
        cell = _place(before, grid[0]) * grid[1] + _place(words, grid[1])
        order = np.lexsort((words, before, cell))
        b, w = before[order], words[order]
        new = np.ones(len(w), bool)
        new[1:] = (w[1:] != w[:-1]) | (b[1:] != b[:-1])
        number = np.empty(len(w), np.int64)
        number[order] = np.cumsum(new) - 1
        return cls(number, b[new], w[new], cell[order][new])


def _distinct(words: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, sorted by place and word; their places; and the number of each token's word."""
    found, number = np.unique(words, return_inverse=True)
    place = _place(found, places)
    order = np.argsort(place, kind="stable")
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], place[order], rank[number]


def _cuts(place: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal places."""
    cuts = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place)).tolist()
    return zip(cuts[:-1], cuts[1:])


def _discount(once: float, twice: float) -> float:
    return min(0.95, max(0.05, once / max(1.0, once + 2 * twice)))


def _sample_tables(count: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of every pair anew, given the weight of a new table: how many tables they take.

    All pairs are seated side by side.  The first customers come one by one; later ones in growing parties that see
    the same tables, since one table more hardly changes the odds of the next.
    """
    out = np.minimum(count, 1)
    at, seated = np.flatnonzero(count > 1), 1
    while len(at):
        party = np.minimum(max(1, seated // 8), count[at] - seated)
        old = np.maximum(seated - discount * out[at], 1e-9)
        out[at] += rng.binomial(party, new[at] / (new[at] + old))
        seated += max(1, seated // 8)
        at = at[count[at] > seated]
    return out


def _seat(before: np.ndarray, word: np.ndarray, count: np.ndarray, columns: int, seed: int) -> np.ndarray:
    """Average number of tables of each pair of a cell over Gibbs sweeps.

    A cell has one of ``columns`` parts of its restaurants, and its tables stand for all tables: a restaurant has
    ``columns`` times the tables seen here, and a word that many times less of the parent than of the cell.
    """
    rng = np.random.default_rng(seed)
    tables = np.minimum(count, 1)
    discount, kinds = _discount((count == 1).sum(), (count == 2).sum()), np.bincount(word, tables)
    root_discount = _discount((kinds == 1).sum(), (kinds == 2).sum())
    total = np.zeros(len(count))
    for sweep in range(SWEEPS):
        base = np.maximum(np.bincount(word, tables) - root_discount, 0) / (STRENGTH + tables.sum())
        new = (STRENGTH / columns + discount * np.bincount(before, tables)[before]) * base[word]
        tables = _sample_tables(count, new, discount, rng)
        if sweep >= BURN_IN:
            total += tables
    return total / (SWEEPS - BURN_IN)


@dataclass
class Model:
    """What all restaurants share."""

    discount: float
    root_discount: float
    tokens: int
    words: int
    tables: float

    def base(self, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the parent restaurant, by their tables; without any, that of all unknown words."""
        unknown = STRENGTH + self.root_discount * self.words
        return np.where(tables > 0, tables - self.root_discount, unknown) / (STRENGTH + self.tables)

    def chance(self, count: np.ndarray, tables: np.ndarray, customers: np.ndarray, all_tables: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Probability of a word after another, by the pair's customers and tables and those of the restaurant."""
        return (count - self.discount * tables + (STRENGTH + self.discount * all_tables) * base) / (STRENGTH + customers)


def _coarse(x: np.ndarray) -> np.ndarray:
    """Single-precision numbers rounded to 16 of their 24 digits: an error below 0.00001 of the value."""
    return ((x.astype(np.float32).view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)


def _planes(x: np.ndarray) -> bytes:
    """Four-byte numbers with their first bytes together, then their second ones, and so on, which compresses well."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, 4).T).tobytes()


def _floats(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.float32).ravel()


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch, with the columns of a Spark schema string."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])


def score_texts(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` is true.

    Returns the id, ``learned``, ``n_tokens`` (words between white space, with A-Z as a-z, and one end of text),
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (add-one unigrams), ``score`` and
    ``perplexity`` (of a token, under the model).  Results do not depend on how the work is spread.  Words never seen in learning count as one unknown word in both.  A null text is empty: it has its end only.  A null
    in ``learn`` is false; repeated rows count each time; if nothing is learned, every word is unknown.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col(id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    blocks = write_blocks(marked, {"ids": "id", "learned": "learned"}, "text", "model-blocks")
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(LEAST_CELLS, -(-size // CELL_BYTES))
    columns = math.isqrt(cells)
    grid = -(-cells // columns), columns
    places = grid[0] * grid[1]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of each block, to their cells."""
        for batch in batches:
            for row in range(batch.num_rows):
                words, first = _tokens(*unpack(batch["starts"][row], batch["body"][row]))
                pairs = _Pairs.of(words, grid)
                learned = np.repeat(np.asarray(batch["learned"][row].as_py(), bool), np.diff(first))
                count = np.bincount(pairs.number[learned], minlength=len(pairs.word))
                out = []
                for a, b in _cuts(pairs.cell):
                    new = np.flatnonzero(np.append(True, pairs.before[a + 1 : b] != pairs.before[a : b - 1]))
                    sizes = np.diff(np.append(new, b - a))
                    out.append((int(pairs.cell[a]), batch["block"][row].as_py(), packed(pairs.before[a:b][new]), packed(sizes), packed(pairs.word[a:b]), packed(count[a:b])))
                yield _rows(out, sent)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words of each block, to the places where their totals are summed."""
        for batch in batches:
            for row in range(batch.num_rows):
                words, place, _ = _distinct(_tokens(*unpack(batch["starts"][row], batch["body"][row]))[0], places)
                yield _rows([(int(place[a]), batch["block"][row].as_py(), packed(words[a:b])) for a, b in _cuts(place)], asked)

    def seat(table: pa.Table) -> pa.Table:
        """Of one cell: customers and tables of each pair, to the blocks that sent it, and its part of the totals."""
        sizes = [unpacked(x).astype(np.int64) for x in table["sizes"].to_pylist()]
        before = np.concatenate([np.repeat(unpacked(x), n) for x, n in zip(table["before"].to_pylist(), sizes)])
        word = np.concatenate([unpacked(x) for x in table["words"].to_pylist()])
        sent_count = np.concatenate([unpacked(x) for x in table["counts"].to_pylist()])
        names, number = np.unique(np.concatenate([before, word]), return_inverse=True)
        pairs, entry = np.unique(number[: len(word)] * len(names) + number[len(word) :], return_inverse=True)
        before, word = pairs // len(names), pairs % len(names)
        count = np.bincount(entry, sent_count, len(pairs)).astype(np.int64)
        cell = int(table["place"][0].as_py())
        tables = _coarse(_seat(before, word, count, columns, cell))
        ends = np.cumsum([n.sum() for n in sizes])
        out = [
            (cell, block, None, packed(count[entry[a:b]]), _planes(tables[entry[a:b]]), None, 0, 0)
            for block, a, b in zip(table["block"].to_pylist(), [0, *ends[:-1]], ends)
        ]
        customers, own, sent_up = (np.bincount(i, x, len(names)) for i, x in ((before, count), (before, tables), (word, tables)))
        known = np.flatnonzero((own > 0) | (sent_up > 0))
        place = _place(names[known], places)
        order = np.argsort(place, kind="stable")
        known, place = known[order], place[order]
        for a, b in _cuts(place):
            k = known[a:b]
            out.append((int(place[a]), None, packed(names[k]), packed(customers[k].astype(np.int64)), _planes(_coarse(own[k])), _planes(_coarse(sent_up[k])), 0, 0))
        out[0] = (*out[0][:-2], int((count == 1).sum()), int((count == 2).sum()))
        return pa.Table.from_batches([_rows(out, seated)])

    def tell(asked: pa.Table, parts: pa.Table) -> pa.Table:
        """Of one place: the totals of the words that each block asked for."""
        words = np.concatenate([np.zeros(0, np.uint64), *map(unpacked, parts["words"].to_pylist())])
        names, number = np.unique(words, return_inverse=True)
        columns = [np.concatenate([np.zeros(0), *(read(x) for x in parts[c].to_pylist())]) for c, read in (("customers", unpacked), ("tables", _floats), ("sent_up", _floats))]
        customers, own, sent_up = (np.append(np.bincount(number, x, len(names)), 0) for x in columns)
        out = []
        for place, block, raw in zip(*(asked[c].to_pylist() for c in ("place", "block", "words"))):
            wanted = unpacked(raw)
            k = np.searchsorted(names, wanted)
            k[np.append(names, np.uint64(0))[k] != wanted] = len(names)
            out.append((place, block, packed(customers[k].astype(np.int64)), _planes(_coarse(own[k])), _planes(_coarse(sent_up[k])), 0, 0, 0, 0, 0.0))
        if out:
            sums = int(customers.sum()), int((customers > 0).sum()), int(((sent_up > 0) & (sent_up < 1.5)).sum()), int(((sent_up >= 1.5) & (sent_up < 2.5)).sum()), float(sent_up.sum())
            out[0] = (*out[0][:5], *sums)
        return pa.Table.from_batches([_rows(out, told)])

    sent = "place long, block long, before binary, sizes binary, words binary, counts binary"
    asked = "place long, block long, words binary"
    seated = "place long, block long, words binary, customers binary, tables binary, sent_up binary, once long, twice long"
    told = "place long, block long, customers binary, tables binary, sent_up binary, tokens long, known long, once long, twice long, all_tables double"

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    texts = blocks.select("block", "learned", "starts", "body")
    pairs = kept(texts.mapInArrow(send, sent).groupBy("place").applyInArrow(seat, seated), "model-pairs")
    parts = pairs.filter("block is null").select("place", "words", "customers", "tables", "sent_up")
    words = kept(texts.mapInArrow(ask, asked).groupBy("place").cogroup(parts.groupBy("place")).applyInArrow(tell, told), "model-words")
    once, twice = (x or 0 for x in pairs.agg(F.sum("once"), F.sum("twice")).first())
    tokens, known, root_once, root_twice, tables = (x or 0 for x in words.agg(*[F.sum(c) for c in ("tokens", "known", "once", "twice", "all_tables")]).first())
    model = Model(_discount(once, twice), _discount(root_once, root_twice), tokens, known, tables)

    def total(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = _tokens(*unpack(block["starts"][0], block["body"][0]))
        pair, word = _Pairs.of(tokens, grid).number, _distinct(tokens, places)[2]
        before = np.append(word[-1], word[:-1])  # the last token is the end of a text
        answers = answers.sort_by("place")
        of_pairs, of_words = (answers.filter(x) for x in (pc.is_null(answers["sent_up"]), pc.is_valid(answers["sent_up"])))
        count, customers = (np.concatenate([unpacked(x) for x in t["customers"].to_pylist()]).astype(np.float64) for t in (of_pairs, of_words))
        tables, own, sent_up = (np.concatenate([_floats(x) for x in t[c].to_pylist()]).astype(np.float64) for t, c in ((of_pairs, "tables"), (of_words, "tables"), (of_words, "sent_up")))
        chance = np.log10(model.chance(count[pair], tables[pair], customers[before], own[before], model.base(sent_up)[word]))
        seen = customers[word]
        base = np.log10((seen + 1) / (model.tokens + 1 + model.words))
        n = len(first) - 1
        sums = [np.add.reduceat(x, first[:-1]) for x in ((seen > 0).astype(np.int64), base, chance)]
        return pa.table(
            [block["ids"].combine_chunks().flatten(), block["learned"].combine_chunks().flatten(), pa.array(np.diff(first)), pa.array(sums[0]), pa.array(np.full(n, model.tokens)), pa.array(sums[1]), pa.array(sums[2])],
            names=schema.names,
        )

    schema = T.StructType([T.StructField("id", marked.schema["id"].dataType), T.StructField("learned", T.BooleanType()), *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")), *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score"))])
    columns_back = ["place", "block", "customers", "tables", "sent_up"]
    answers = pairs.filter("block is not null").select(columns_back).unionAll(words.select(columns_back))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(total, schema).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("id", id)
