"""Remove passages that occur more than once anywhere in a corpus, with prefix-partitioned suffix trees.

Every word position starts a suffix.  A prefix of the suffix decides which group it belongs to.  Prefixes vary in length:
suffixes are counted by their first eight words, and where a group would be too large for one task's memory, its
suffixes are told apart by more words, until each group fits.  A group builds the part of the suffix tree that matters:
the nodes at the depth of ``min_words`` words.  A node there with two or more suffixes is a repeat.  Deeper nodes would
name longer repeats, but every run of ``min_words`` words in these has such a node of its own already.

A block of texts sends each of its distinct suffixes once, as a 64-bit key (the group adds further bits), so a passage
that fills a third of the corpus costs one key per block and never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.blocks import packed, unpack, unpacked, write_blocks
from quarry.llm.words import covered, full_windows, runs, sequence_hashes, text_column, word_bounds, word_hashes
from quarry.session import checkpoint_root

#: Words that decide a suffix's group, from the first choice to the last; after these, the whole depth decides.
PREFIX_WORDS = (8, 16, 24)
#: A group may hold so many times the suffixes of an average one.
CROWDED = 4
#: Bytes of text whose suffixes make a group: about a sixth as many words, eight bytes each.
GROUP_BYTES = 16 << 20


def _suffixes(words: np.ndarray, first: np.ndarray, depth: int, groups: int, crowded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where suffixes of at least ``depth`` words start, the group of each, and its key (the node at that depth).

    ``crowded`` lists, for each of the shorter prefixes, the groups that it must not be used for.
    """
    where = full_windows(first, depth)
    key = sequence_hashes(words, depth, where)
    group = _group(key, groups)
    left = np.arange(len(where))
    for length, full in zip(PREFIX_WORDS, crowded):
        short = _group(sequence_hashes(words, min(length, depth), where[left]), groups)
        fits = ~np.isin(short, full)
        group[left[fits]] = short[fits]
        left = left[~fits]
    return where, group, key


def _group(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> np.uint64(16)) % np.uint64(groups)).astype(np.int64)


def _crowded_groups(blocks: DataFrame, depth: int, groups: int) -> list[np.ndarray]:
    """For each prefix length, the groups that would hold too many suffixes if it decided."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIX_WORDS), groups), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                data, at = unpack(batch["starts"][row], batch["body"][row])
                starts, ends, first = word_bounds(data, at)
                words, where = word_hashes(data, starts, ends), full_windows(first, depth)
                _, once = np.unique(sequence_hashes(words, depth, where), return_index=True)
                for level, length in enumerate(PREFIX_WORDS):
                    total[level] += np.bincount(_group(sequence_hashes(words, min(length, depth), where[once]), groups), minlength=groups)
        level, group = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level.astype(np.int32)), pa.array(group), pa.array(total[level, group])], names=["level", "grp", "n"])

    counts = blocks.select("starts", "body").mapInArrow(count, "level int, grp long, n long").groupBy("level", "grp").agg(F.sum("n").alias("n")).checkpoint()
    most = CROWDED * (counts.where("level = 0").agg(F.sum("n")).first()[0] or 0) / groups
    found = counts.where(F.col("n") > most).select("level", "grp").collect()  # at most one group in CROWDED per level
    return [np.array([r.grp for r in found if r.level == level], np.int64) for level in range(len(PREFIX_WORDS))]


def _distinct(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes by group and key: the order of all, which of them begins a new one, and both values."""
    order = np.lexsort((key, group))
    g, k = group[order], key[order]
    new = np.ones(len(g), bool)
    new[1:] = (g[1:] != g[:-1]) | (k[1:] != k[:-1])
    return order, new, g[new], k[new]


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 35) -> DataFrame:
    """Drop every word that lies in a run of ``min_words`` words which also starts elsewhere in the corpus.

    Words are what white space (``\\x20``, ``\\x09-\\x0D``) separates, and count as written.  Returns one row per input
    row: the id, ``n_words``, ``n_removed``, ``repeats`` and ``kept`` (the other words, joined by one space).  ``repeats``
    are the longest passages of which every ``min_words`` consecutive words also start elsewhere, as word positions from
    ``start`` up to ``end``; two passages shared with different texts stay apart, also if they touch.  All runs are judged on the input:
    every copy of a passage goes, the first one too.  A null text has no words and an empty ``kept``; texts of
    fewer than ``min_words`` words stay as they are; repeated rows are copies of each other.  Other columns of
    ``docs`` are neither read nor returned.
    """
    spark = docs.sparkSession
    blocks = write_blocks(docs, {"ids": f"`{id}`"}, text, "suffix-blocks")
    size = blocks.agg(F.sum(F.length("body"))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-3 * size // GROUP_BYTES))

    checkpoint_root(spark)
    crowded = _crowded_groups(blocks, min_words, groups)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, at = unpack(batch["starts"][row], batch["body"][row])
                starts, ends, first = word_bounds(data, at)
                _, group, key = _suffixes(word_hashes(data, starts, ends), first, min_words, groups, crowded)
                _, _, g, k = _distinct(group, key)
                cuts = np.flatnonzero(np.diff(g, prepend=-1))
                parts = [packed(x) for x in np.split(k, cuts[1:])] if len(k) else []
                yield pa.RecordBatch.from_arrays([pa.array(g[cuts], pa.int64()), pa.array([batch["block"][row].as_py()] * len(parts), pa.int64()), pa.array(parts, pa.binary())], names=["grp", "block", "keys"])

    def subtree(table: pa.Table) -> pa.Table:
        keys = [unpacked(x) for x in table["keys"].to_pylist()]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        same = every[order[1:]] == every[order[:-1]]
        repeated = np.zeros(len(every), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        found = [np.packbits(x).tobytes() for x in np.split(repeated, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table([table["grp"], table["block"], pa.array(found, pa.binary())], names=["grp", "block", "bits"])

    answers = (
        blocks.select("block", "starts", "body").mapInArrow(send, "grp long, block long, keys binary")
        .groupBy("grp").applyInArrow(subtree, "grp long, block long, bits binary")
    )
    passage = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    id_type = docs.select(F.col(id).alias("i")).schema["i"].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("repeats", passage), T.StructField("kept", T.StringType())])

    def strip(block: pa.Table, answer: pa.Table) -> pa.Table:
        data, at = unpack(block["starts"][0], block["body"][0])
        starts, ends, first = word_bounds(data, at)
        where, group, key = _suffixes(word_hashes(data, starts, ends), first, min_words, groups, crowded)
        order, new, g, _ = _distinct(group, key)
        elsewhere = np.zeros(len(g), bool)
        for grp, bits in zip(answer["grp"].to_pylist(), answer["bits"].to_pylist()):
            a, b = np.searchsorted(g, [grp, grp + 1])
            elsewhere[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        node = np.cumsum(new) - 1
        elsewhere |= np.bincount(node, minlength=len(g)) > 1 if len(g) else False
        found = where[order[elsewhere[node]]]
        gone = covered(len(starts), found, min_words)
        removed = np.concatenate([[0], np.cumsum(gone)])[first]
        begins = np.zeros(len(starts), bool)
        begins[found] = True
        a, b, each = runs(begins, first)
        b = b + min_words - 1  # the run's last window ends so much later
        base = np.repeat(first[:-1], np.diff(each))
        spans = pa.StructArray.from_arrays([pa.array(a - base, pa.int32()), pa.array(b - base, pa.int32())], ["start", "end"])
        kept, kept_at = _join(data, at, starts, ends, first, ~gone)
        return pa.table(
            [block["ids"].combine_chunks().flatten(), pa.array(np.diff(first), pa.int64()), pa.array(np.diff(removed), pa.int64()), pa.ListArray.from_arrays(pa.array(each, pa.int32()), spans), text_column(kept, kept_at)],
            names=["id", "n_words", "n_removed", "repeats", "kept"],
        )

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(strip, schema).withColumnRenamed("id", id)


def _join(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text, joined by one space."""
    number = np.flatnonzero(keep)
    text = np.searchsorted(first, number, side="right")
    more = np.zeros(len(number), bool)  # another kept word of the text follows, so a separator stands after this one
    more[:-1] = text[1:] == text[:-1]
    steps = np.zeros(len(data) + 2, np.int8)
    steps[starts[number]] += 1
    stop = ends[number] + more
    np.add.at(steps, stop, -1)
    out = data.copy()
    out[ends[number[more]]] = 0x20
    mask = np.cumsum(steps[: len(data)], dtype=np.int8) > 0
    return out[mask], np.concatenate([[0], np.cumsum(mask)])[at]
