from __future__ import annotations

import random

import pytest

from quarry.llm.mixing import mix, word_count


def plain_targets(sizes, weights, share, epochs):
    """Water-filling by bisection on the level."""
    total, low, high = share * sum(sizes), 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(epochs * s, w * level) for s, w in zip(sizes, weights)) < total else (low, level)
    return [min(epochs * s, w * high) for s, w in zip(sizes, weights)]


@pytest.mark.parametrize("share,epochs", [(1.5, 2), (0.3, 2), (3.0, 2), (2.5, 4)])
def test_targets_and_taken_words(spark, share, epochs):
    rnd = random.Random(8)
    names = ["b", "a", None, "Z", "é", "", "empty"]
    rows = [(i, rnd.choice(names[:-1]), rnd.choice([0, 1, 7, rnd.randint(1, 900)]), "x") for i in range(400)] + [(900, "empty", 0, "x"), (5, "a", 50, "x"), (5, "a", 50, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    got = mix(df, share=share, epochs=epochs).collect()
    assert len(got) == len(rows)
    order = sorted((n for n in names if n is not None), key=lambda n: n.encode()) + [None]
    sizes = [sum(r[2] for r in rows if r[1] == n) for n in order]
    want = plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(order))], share, epochs)
    for name, size, target in zip(order, sizes, want):
        of = [r for r in got if r.source == name]
        assert {r.source_size for r in of} == {size}
        assert all(abs(r.target - target) < 1e-3 for r in of)
        assert abs(sum(r.taken for r in of) - target) <= 2
        assert all(0 <= r.taken <= epochs * r.size for r in of)


def test_reruns_agree_and_empty_table(spark):
    df = spark.createDataFrame([(i, "s" if i % 3 else "t", i) for i in range(200)], "doc_id long, source string, size long")
    taken = lambda d: {r.doc_id: r.taken for r in mix(d).collect()}
    assert taken(df) == taken(df.repartition(7))
    assert mix(df.limit(0)).count() == 0


def test_word_count(spark):
    df = spark.createDataFrame([(None,), ("",), (" a\tb c\x0bd ",), ("x" * 9999 + " y",)], "text string")
    assert [r[0] for r in df.select(word_count("text")).collect()] == [0, 0, 3, 2]
