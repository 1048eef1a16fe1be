from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.importance import checksums, sample_like

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, target, percent, least_words, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    held, wanted = Counter(b for _, t in rows for b in features(t)[1]), Counter(b for t in target for b in features(t)[1])
    s, t = sum(held.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((held[b] + 1) * (t + buckets)))) for b in range(buckets)]
    out = []
    for number, text in rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"{seed}:{'' if number is None else number}".encode()).hexdigest()[:8], 16)
        out.append([number, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None, n])
    fit = sorted((r for r in out if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, r in enumerate(fit[: len(fit) * percent // 100]):
        r[4] = place + 1
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_draw_against_a_plain_version(spark):
    rnd = random.Random(4)
    word = lambda: rnd.choice(["Fox", "quiz", "été", "日本", "a1", "x" * rnd.randint(1, 300), f"w{rnd.randint(0, 60)}"])
    texts = [rnd.choice([" ", "--", "\n."]).join(word() for _ in range(rnd.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "!?", "one", "Z" * 70_000, texts[0], texts[0], " ".join(texts) * 3]
    rows = [*enumerate(texts), (None, texts[1])]
    target = [texts[3], texts[7], None, ""]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("weight", F.lit("other")).withColumn("place", F.lit(1))
    got = sample_like(df.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=5, buckets=500, seed=3)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(rows, target, 30, 5, 500, 3)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert sample_like(none, some).count() == 0
    assert [r["rank"] for r in sample_like(some, none, percent=100, least_words=1).collect()] == [1]


def test_checksums():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts = np.arange(0, 4000, 7)
    sizes = np.where(starts % 2, 9, starts % 40)
    assert checksums(data, starts, sizes).tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(starts, sizes)]
