from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from quarry.llm.sharding import hilbert_index, shard


@pytest.mark.parametrize("n,bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(n, bits):
    points = np.array(list(product(range(1 << bits), repeat=n))).T
    index = hilbert_index(points, bits)
    assert sorted(index) == list(range(1 << n * bits))
    path = points[:, np.argsort(index)]
    assert (np.abs(np.diff(path)).sum(0) == 1).all()


def test_even_gapless_shards_that_prune(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["de", "en", "fr", None]), rnd.choice([f"src{k}" for k in range(12)]), rnd.randint(0, 10**6), "old") for i in range(3000)] + [(7, "en", "src1", 5, "old")] * 40
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, size long, shard string").repartition(6)
    got = shard(df, ["lang", "source", "size"], ["doc_id"]).collect()
    assert sorted((str(r.lang), r.doc_id, r.source, r.size) for r in got) == sorted((str(r[1]), r[0], r[2], r[3]) for r in rows)
    slots = [sorted(r.slot for r in got if r.shard == k) for k in range(16)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    touched = sum(min(r.size for r in got if r.shard == k) <= 500000 < max(r.size for r in got if r.shard == k) for k in range(16))
    assert touched < 12  # a plain sort by language or source would leave all 16 files to be read
    few = shard(df.limit(3), ["size"], ["doc_id"]).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert shard(df.limit(0), ["size", "lang"], ["doc_id"]).count() == 0


def test_long_common_beginnings_and_equal_rows(spark):
    rnd = random.Random(2)
    hosts = [f"https://www.example.org/archive/{k}" for k in "abcdefgh"]
    rows = [(i, rnd.choice(hosts), f"text {i}") for i in range(1600)] + [(2000 + i, rnd.choice(hosts), f"copy {i % 90}") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    got = shard(df, ["source"], ["doc_id"], together="text").collect()
    held = {k: {r.source for r in got if r.shard == k and r.text.startswith("text")} for k in range(16)}
    assert max(map(len, held.values())) <= 3  # a reader of one source skips most shards
    groups = {}
    for r in got:
        groups.setdefault(r.text, []).append(r.shard)
    split = [g for g in groups.values() if len(set(g)) > 1]
    assert len(split) <= 15 and all(max(g) - min(g) == 1 for g in split)
