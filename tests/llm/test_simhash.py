from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.components import connected_components


def brute_fingerprint(text):
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, close):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if close(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_against_all_pairs(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n", "One", "one two", "a b c d", "A\tb c  D", "É é"]
    for _ in range(12):
        words = [f"w{rnd.randint(0, 999)}" for _ in range(rnd.randint(5, 600))]
        for _ in range(4):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = "edit"
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    roots = brute_components(prints, lambda x, y: (x ^ y).bit_count() <= 4)
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in range(len(texts))}
    assert len(set(roots)) < len(texts) - 10


@pytest.mark.parametrize("blocks,part", [(5, 4096), (6, 4096), (8, 4096), (5, 3)])
def test_links_for_any_number_of_blocks(spark, monkeypatch, blocks, part):
    monkeypatch.setattr(simhash, "PART", part)
    rnd = random.Random(blocks)
    values = {rnd.getrandbits(64) for _ in range(15)}
    for v in list(values):
        for _ in range(6):
            for b in rnd.sample(range(64), rnd.randint(1, 4)):
                v ^= 1 << b
            values.add(v)
    values = sorted(v - (v >> 63 << 64) for v in values)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.close_links(frame, 4, blocks)).collect()}
    want = brute_components(values, lambda x, y: ((x ^ y) & (1 << 64) - 1).bit_count() <= 4)
    assert [roots.get(v, v) for v in values] == [values[i] for i in want]


def test_chain_and_hub_components(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).count() == 0
    twice = spark.createDataFrame([(7, "x y"), (7, "x y"), (None, None)], "doc_id long, text string").withColumn("fingerprint", F.lit("other"))
    assert sorted(map(str, (r.component_id for r in simhash.near_duplicate_groups(twice).collect()))) == ["7", "7", "None"]
