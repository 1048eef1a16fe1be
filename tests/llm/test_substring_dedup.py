from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import substring_dedup
from quarry.llm.blocks import write_blocks
from quarry.llm.substring_dedup import remove_repeats
from quarry.llm.words import text_bytes, word_bounds, word_hashes


def brute(texts, n):
    words = [[] if t is None else [w.decode() for w in t.encode().split()] for t in texts]
    seen = Counter(tuple(w[i : i + n]) for w in words for i in range(len(w) - n + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - n + 1) if seen[tuple(w[i : i + n])] > 1 for j in range(i, i + n)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_against_brute_force(spark):
    rnd = random.Random(5)
    vocab = ["a", "bb", "été", "x.", "日本", "long-word"]
    passage = " ".join(rnd.choices(vocab, k=20))
    texts = [None, "", "  ", "one", passage, passage + "\n", "pre " + passage + " post", "a " * 40, "nbsp is no  separator"]
    texts += ["\t".join(rnd.choices(vocab, k=rnd.randint(0, 60))) for _ in range(60)]
    rows = [(i % 60, t, "ignored") for i, t in enumerate(texts)]  # ids and rows repeat
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(4)
    for n in (3, 8, 12):
        got = remove_repeats(df, min_words=n).select("doc_id", "n_words", "n_removed", "kept").collect()
        want = [(r[0], *b) for r, b in zip(rows, brute(texts, n))]
        assert sorted(map(tuple, got)) == sorted(want)


def test_passages_are_maximal(spark):
    shared = " ".join(f"w{i}" for i in range(12))
    df = spark.createDataFrame([(1, f"x {shared} y"), (2, f"{shared} z")], "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.repeats] for r in remove_repeats(df, min_words=5).collect()}
    assert got == {1: [(1, 13)], 2: [(0, 12)]}


def test_touching_passages_of_different_texts_stay_apart(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(8)) for x in "ab")
    df = spark.createDataFrame([(1, f"x {a} {b} y"), (2, f"{a} u"), (3, f"v {b}")], "doc_id int, text string")
    got = {r.doc_id: ([tuple(s) for s in r.repeats], r.n_removed) for r in remove_repeats(df, min_words=5).collect()}
    assert got == {1: ([(1, 9), (9, 17)], 16), 2: ([(0, 8)], 8), 3: ([(1, 9)], 8)}


def test_a_common_opening_spreads_over_groups(spark):
    opening = " ".join(f"open{i}" for i in range(20))
    texts = [f"{opening} " + " ".join(f"w{i * 40 + j}" for j in range(20)) for i in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blocks = write_blocks(df, {"ids": "doc_id"}, "text", "test-blocks")
    crowded = substring_dedup._crowded_groups(blocks, 35, 64)
    data, at = text_bytes(pa.array(texts))
    starts, ends, first = word_bounds(data, at)
    _, group, _ = substring_dedup._suffixes(word_hashes(data, starts, ends), first, 35, 64, crowded)
    held = np.bincount(group, minlength=64)
    assert held.sum() == 1500 * 6 and held.max() < 5 * held.mean()
    assert all(r.n_removed == 0 for r in remove_repeats(df).collect())


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_of_any_type(spark):
    df = spark.createDataFrame([("k", "a b"), (None, "a b")], "key string, body string").withColumn("ids", F.lit(1))
    assert sorted(str(r.key) + r.kept for r in remove_repeats(df, "key", "body", 3).collect()) == ["Nonea b", "ka b"]
