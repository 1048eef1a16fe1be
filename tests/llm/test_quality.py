from __future__ import annotations

import random

import numpy as np

from quarry.llm.byte_cnn import STEP, ByteCNN
from quarry.llm.quality import fit_quality, with_quality


def made_up(rnd, good):
    """Text invented for the test: plain words, or words with symbols attached somewhere."""
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(rnd.randint(20, 300))]
    if not good:
        at = rnd.randrange(len(words) - 9)
        words[at : at + 9] = [w + "%%" for w in words[at : at + 9]]
    return " ".join(words)


def test_learns_a_pattern_anywhere_in_the_text(spark):
    rnd = random.Random(1)
    rows = [(i, made_up(rnd, i % 4 > 0), int(i % 4 > 0)) for i in range(500)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows] + [(900, None, None, 0.5), (901, "", None, 0.5), (902, "word " * 90000 + "ab%% " * 9, None, 0.5)], "doc_id long, text string, quality int, score double")
    labels = docs.select("doc_id", "quality").where("doc_id < 300")
    got = {r.doc_id: r for r in with_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 503 and all(0 <= r.score <= 1 for r in got.values())
    right = [(got[i].score >= 0.5) == bool(y) for i, _, y in rows[300:]]
    assert np.mean(right) > 0.95
    assert got[900].score == got[901].score


def test_scores_do_not_depend_on_the_batch():
    rnd = random.Random(2)
    texts = [made_up(rnd, True).encode() for _ in range(9)] + [b"", b"x" * (STEP * 70)]
    score = ByteCNN().scorer()
    assert np.allclose(score(texts), [score([t])[0] for t in texts], atol=1e-5)


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, quality int")
    assert with_quality(docs, fit_quality(docs, docs.select("doc_id", "quality"))).first().score > 0.9
    assert with_quality(docs.limit(0), fit_quality(docs.limit(0), docs.limit(0).select("doc_id", "quality"))).count() == 0
