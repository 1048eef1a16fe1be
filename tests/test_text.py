"""Tokens, term counts and naive Bayes against a direct Python calculation."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from quarry.operators.text import fit_naive_bayes, predict_naive_bayes, term_counts, tokens

def test_tokens_unicode_and_short_words(spark):
    df = spark.createDataFrame([("La crème brûlée, a b cd_2 x!",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got[0] == ["la", "crème", "brûlée", "cd_2"]
    assert got[1] == [] and got[2] == []


def test_term_counts_count_copies_once(spark):
    df = spark.createDataFrame([("r1", "aa bb aa"), ("r1", "aa bb aa"), ("r2", "cc")], "review_id string, text string")
    got = {(r["review_id"], r["token"]): r["n"] for r in term_counts(df, "review_id", "text").collect()}
    assert got == {("r1", "aa"): 2, ("r1", "bb"): 1, ("r2", "cc"): 1}


def test_naive_bayes_matches_direct_calculation(spark):
    # Made-up short reviews for the test.
    train = [("t1", 1, "bad awful bad"), ("t2", 1, "awful service"), ("t3", 5, "great food great"), ("t4", 5, "good great"), ("t5", 5, "good")]
    test = [("q1", 1, "bad great unknownword"), ("q2", 5, "good good service"), ("q3", 5, None)]
    tr = spark.createDataFrame(train, "review_id string, stars int, text string")
    te = spark.createDataFrame(test, "review_id string, stars int, text string")
    model = fit_naive_bayes(tr, "stars", "text", [1, 5])
    got = {r["review_id"]: r["predicted"] for r in predict_naive_bayes(model, te, "review_id", "text").collect()}

    vocab = {t for _, _, x in train for t in x.split()}
    counts = {c: Counter(t for _, y, x in train if y == c for t in x.split()) for c in (1, 5)}
    prior = {c: sum(1 for _, y, _ in train if y == c) / len(train) for c in (1, 5)}
    expected = {}
    for rid, _, text in test:
        scores = {}
        for c in (1, 5):
            total = sum(counts[c].values())
            s = math.log(prior[c])
            for t in (text or "").split():
                if t in vocab:
                    s += math.log((counts[c][t] + 1) / (total + len(vocab)))
            scores[c] = s
        expected[rid] = max(sorted(scores), key=lambda c: scores[c])
    assert got == expected
    assert model.vocab_size == len(vocab)
    assert model.log_prior[5] == pytest.approx(math.log(0.6))
