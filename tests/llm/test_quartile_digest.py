from __future__ import annotations

import random

from quarry.llm.quartile_digest import BUCKETS, HEAD, likeness, similarity, with_digests


def plain_digest_body(text):
    """The quartile codes, bucket by bucket."""
    raw, counts = text.encode(), [0] * BUCKETS
    for i in range(len(raw) - 2):
        counts[(int.from_bytes(raw[i : i + 3], "little") * 2654435769 & 0xFFFFFFFF) * BUCKETS >> 32] += 1
    ranked = sorted(counts)
    return [sum(c > ranked[BUCKETS * k // 4 - 1] for k in (1, 2, 3)) for c in counts]


def test_codes_and_likeness(spark):
    rnd = random.Random(4)
    say = lambda n: " ".join("".join(rnd.choices("abcdefgé", k=rnd.randint(2, 7))) for _ in range(n))
    a, b = say(900), say(900)
    rows = [(1, a, a), (2, a, a[:3000] + b[:1000]), (3, a, b), (4, None, ""), (5, "ab", "ab"), (6, "ab", None), (7, "é" * 400000, "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, other string")
    got = {r.doc_id: r for r in with_digests(df, {"x": "text", "other": "other"}).withColumn("near", likeness("x", "other")).collect()}
    assert got[1].near == got[4].near == got[5].near == 1 and got[1].x == got[1].other
    assert 1 > got[2].near > got[3].near >= 0
    assert 0 <= got[6].near < 1 and 0 <= got[7].near <= 1
    for text, code in ((a, got[1].x), (b, got[3].other), ("é" * 400000, got[7].x)):
        body = bytes.fromhex(code)[HEAD:]
        assert [v >> s & 3 for v in body for s in (0, 2, 4, 6)] == plain_digest_body(text)
    assert similarity(got[2].x, got[2].other) == similarity(got[2].other, got[2].x) == got[2].near


def test_empty_table_and_clashing_name(spark):
    df = spark.createDataFrame([("a", "old")], "text string, fingerprint string")
    assert with_digests(df, {"fingerprint": "text"}).columns == ["fingerprint"]
    assert with_digests(df.limit(0), {"fingerprint": "text"}).count() == 0
