from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm import decontaminate
from quarry.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for name, item in items:
        v = words(item)
        for i in range(max(1, len(v) - window + 1) if v else 0):
            phrase = v[i : i + window]
            for j in range(len(w) - len(phrase) + 1):
                if w[j : j + len(phrase)] == phrase:
                    hit.update(range(j, j + len(phrase)))
                    found.add(name)
    return len(w), len(hit), sorted(x for x in found if x is not None), [x for j, x in enumerate(w) if j not in hit]


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 400)
    assert [text[i:].tolist() for i in suffix_order(text)] == sorted(text[i:].tolist() for i in range(400))
    phrases = np.array([[-1, -1, 1], [-1, 2, 3], [1, 1, 2], [3, 3, 9], [2, 2, 2]])
    got = sorted(zip(*(x.tolist() for x in FMIndex(text, sample=7).find(phrases))))
    want = [(i, j) for i, p in enumerate(phrases.tolist()) for q in [[x for x in p if x >= 0]] for j in range(400) if text[j : j + len(q)].tolist() == q]
    assert got == want


@pytest.mark.parametrize("item_bytes", [1 << 24, 400])  # all items at once, or in several passes
def test_against_brute_force(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", item_bytes)
    rnd = random.Random(2)
    vocab = ["The", "cat", "sat", "été", "x1", "9"]
    say = lambda n: "".join(rnd.choice(vocab) + rnd.choice([" ", ", ", "-\n"]) for _ in range(n))
    items = [(str(i), say(rnd.randint(3, 14))) for i in range(20)] + [("20", None), ("21", " ! "), (None, say(6)), ("3", "sat sat 9 9 x1")]
    texts = [None, "", "...", "cat"] + [say(rnd.randint(0, 80)) for _ in range(40)] + [f"intro {t} outro" for _, t in items]
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    got = [(r.doc_id, r.leaks.n_words, r.leaks.n_hit, r.leaks["items"], words(r.leaks.clean)) for r in decontaminate.mark_leaks(docs, tests, window=5).collect()]
    want = [(i % 50, *brute(t, items, 5)) for i, t in enumerate(texts)]
    assert sorted(got) == sorted(want)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r.leaks) for r in decontaminate.mark_leaks(docs, none).collect()] == [(2, 0, [], "a b")]
    assert decontaminate.mark_leaks(docs.limit(0), none).count() == 0
