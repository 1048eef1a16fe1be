from __future__ import annotations

import random
import re
from itertools import permutations

from quarry.llm.filter_audit import audit_filters


def failures(number, text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        name
        for name, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": number != least,
        }.items()
        if bad
    }


def plain(rows, labels):
    """Run every order of the filters over the documents, one document at a time."""
    least = {}
    for number, text, _ in rows:
        if number is not None:
            least[text or ""] = min(least.get(text or "", number), number)
    docs = [((part or ""), failures(number, text or "", least.get(text or "")), number) for number, text, part in rows]
    good, toxic = ({n for n, *marks in labels if marks[i] == 1 and n is not None} for i in (0, 1))
    out = {}
    for part in {d[0] for d in docs}:
        removed = dict.fromkeys("ABCDE", 0)
        mine = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, own in enumerate(order, 1):
                gone = [d for d in left if own in d[1]]
                late = [d for d in mine if own in d[1] and d not in left]
                left = [d for d in left if own not in d[1]]
                removed[own] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(late), sum(d[1] == {own} for d in mine), sum(d[2] in good for d in gone), sum(d[2] in toxic for d in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed[order[step - 1]])
    return out


def test_every_order_against_running_it(spark):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choice(["a", "Word", "x%", *[f"w{i}" for i in range(90)]]) for _ in range(rnd.choice([3, 49, 50, 70, 200]))) for _ in range(60)]
    texts += [None, "", " \t", "É" * 40, "A" * 100, " ".join(f"w{i}" for i in range(80)) + " x" * 600_000]
    rows = [(i, t, rnd.choice(["web", "books", None, ""])) for i, t in enumerate(texts)]
    rows += [(100 + i, rnd.choice(texts), rnd.choice(["web", "books"])) for i in range(40)]
    rows += [rows[0], (None, texts[1], "web"), (None, texts[1], "web")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 140, 2)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'other' as fails", "0 as quality")
    got = audit_filters(df, spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain(rows, labels)
    assert len(got) == 3 * 600


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
    assert audit_filters(spark.createDataFrame([(1, "x", "s")], docs.schema), labels).count() == 600
