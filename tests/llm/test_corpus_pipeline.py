from __future__ import annotations

import os
import random

import corpus_pipeline


def test_small_corpus(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf_small)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.collect()
    assert {r.doc_id for r in rows} < {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = [sum(r.shard == k for r in rows) for k in range(16)]
    assert max(sizes) - min(sizes) <= 1


def test_stages_on_odd_rows(spark, tmp_path):
    rnd = random.Random(3)
    say = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))
    item, copy = say(12), say(50)
    rows = [(i, say(60), "en", "s", 360) for i in range(20)] + [(20, copy, "en", "s", 1), (21, copy, None, None, None), (21, copy, None, None, None)]
    rows += [(22, item, "en", "s", 1), (23, f"{say(30)} {item} end", "en", "s", 1), (24, None, None, None, None), (25, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    base = str(tmp_path)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    assert ids(stages["quality classifier"](spark, docs, base)) == sorted(r[0] for r in rows)
    assert ids(stages["near-duplicates"](spark, docs, base)) == [*range(21), 22, 23, 24]
    cut = stages["benchmark decontamination"](spark, docs, base)
    assert 22 not in ids(cut) and item not in next(r.text for r in cut.collect() if r.doc_id == 23)
    assert set(ids(stages["source mixing"](spark, docs, base))) <= set(range(24))
    assert len(ids(stages["sharding"](spark, docs, base))) == len(rows)


def test_different_texts_with_one_id_or_none_all_count(spark):
    rnd = random.Random(5)
    a, b, c, d = (" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(50)) for _ in range(4))
    rows = [(None, a), (None, b), (7, c), (7, d), (None, c), (7, c), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = dict(corpus_pipeline.STAGES)["near-duplicates"](spark, docs, "")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [(None, a), (None, b), (7, c), (3, d)]))


def test_stages_on_an_empty_table(spark, tmp_path):
    base = str(tmp_path)
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
