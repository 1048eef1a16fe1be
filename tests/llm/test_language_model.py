from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_model as lm


def tokens(text):
    return [*(text or "").lower().split(), None]


def test_counts_and_scores(spark):
    rnd = random.Random(7)
    follow = {w: rnd.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def walk(n):
        out = ["a"]
        while len(out) < n:
            out.append(rnd.choice(follow[out[-1]]))
        return " ".join(out)

    texts = [None, "", "NEW word", "a\tB"] + [walk(60) for _ in range(300)] + [f"rare{i}" for i in range(40)]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    got = {r.doc_id: r for r in lm.score_texts(df, F.col("doc_id") % 5 != 2).collect()}
    assert len(got) == len(texts)
    count = Counter(t for i, x in enumerate(texts) if i % 5 != 2 for t in tokens(x))
    total = sum(count.values())
    for i, text in enumerate(texts):
        t, r = tokens(text), got[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 != 2, len(t), sum(x in count for x in t), total)
        assert math.isclose(r.base_score, sum(math.log10((count[x] + 1) / (total + len(count) + 1)) for x in t), abs_tol=1e-6)
        assert r.score < 0
    held = [got[i] for i in range(4, 304) if i % 5 == 2]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)  # three followers each, not sixteen words


def test_every_word_has_its_own_followers(spark):
    follow = np.random.default_rng(5).permutation(3000)

    def walk(at):
        out = []
        for _ in range(40):
            out.append(f"w{at}")
            at = follow[at]
        return " ".join(out)

    df = spark.createDataFrame([(i, walk(i % 3000)) for i in range(3300)], "doc_id long, text string").repartition(3)
    held = lm.score_texts(df, F.col("doc_id") < 3000).filter("not learned").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert held[0] / held[1] > -0.2  # the next word is all but certain, among 3,000


def test_scores_do_not_follow_the_cluster(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(f"w{int(rnd.expovariate(0.05))}" for _ in range(80))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for tasks, partitions in ((2, 3), (7, 150)):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.doc_id: (r.score, r.perplexity) for r in lm.score_texts(df.repartition(tasks), F.col("doc_id") % 7 != 2).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, (score, perplexity) in found[0].items():
        assert math.isclose(score, found[1][i][0], rel_tol=1e-5) and math.isclose(perplexity, 10 ** (-score / 81))


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    before, word = (x.ravel() for x in np.meshgrid(np.arange(256), np.arange(60), indexing="ij"))
    count = rng.poisson(0.4, len(word)) * (word < 50) * rng.integers(1, 4, len(word))
    tables = lm._seat(before, word, count, 1, 1)
    assert (tables <= count).all() and (tables >= np.minimum(count, 1)).all()
    customers, own, sent_up = np.bincount(before, count), np.bincount(before, tables), np.bincount(word, tables)
    model = lm.Model(0.6, 0.5, int(count.sum()), 50, tables.sum())
    chance = model.chance(count, tables, customers[before], own[before], model.base(sent_up)[word])
    one = np.bincount(before, chance * (word <= 50))  # word 50 stands for all unknown ones
    assert abs(one - 1).max() < 1e-9


def test_nothing_learned_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id int, text string")
    got = lm.score_texts(df, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in got)
    assert lm.score_texts(df.limit(0), F.lit(True)).count() == 0
