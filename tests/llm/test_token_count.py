from __future__ import annotations

import base64
import random

from quarry.llm.token_count import LongestMatch, read_vocabulary, token_counts


def plain(word, tokens):
    n, i = 0, 0
    while i < len(word):
        j = next((j for j in range(len(word), i, -1) if word[i:j] in tokens), None)
        if j is None:
            return 1
        n, i = n + 1, j
    return n


def test_counts_equal_greedy_pieces():
    rnd = random.Random(6)
    for spelled in (True, False):
        for _ in range(60):
            tokens = {bytes(rnd.choices(b"abc", k=rnd.randint(1, 6))) for _ in range(rnd.randint(1, 25))} | ({b"a", b"b", b"c"} if spelled else set())
            automaton = LongestMatch(sorted(tokens))
            for _ in range(40):
                word = bytes(rnd.choices(b"abc", k=rnd.randint(1, 15)))
                assert automaton.count(word) == plain(word, tokens), (tokens, word)


def test_documents(spark, tmp_path):
    tokens = [bytes([b]) for b in range(256)] + [b" the", b" th", b"cat", " é".encode()]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    texts = [None, "", "\n ", "the cat", "é the", "the the\tthe", "x" * 100000]
    df = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int")
    want = [(i % 6, len(w), sum(plain(b" " + x, set(tokens)) for x in w)) for i, t in enumerate(texts[:-1]) for w in [(t or "").encode().split()]] + [(0, 1, 100001)]
    assert sorted(map(tuple, token_counts(df, read_vocabulary(str(path))).collect())) == sorted(want)
    assert token_counts(df.limit(0), tokens).count() == 0
