"""Splits, folds and resampling: reproducible, partition-independent, lawful."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.scalars import hash_unit
from quarry.operators.encoding import encode_labels, level_codes, levels
from quarry.operators.sampling import bootstrap, contiguous_folds, group_positions, stratified_folds, upsample_minority
from quarry.sources.sinks import with_row_index


def _frame(spark, n=300, parts=7):
    rows = [(i, "Yes" if i % 5 == 0 else "No", f"k{i:04d}") for i in range(n)]
    return spark.createDataFrame(rows, "id long, label string, key string").repartition(parts)


def test_hash_unit_matches_md5(spark):
    df = spark.createDataFrame([("abc",), ("42",)], "k string")
    got = [r[0] for r in df.select(hash_unit(40, "k")).collect()]
    assert got == [int(hashlib.md5(f"40:{k}".encode()).hexdigest()[:8], 16) for k in ("abc", "42")]


def test_positions_match_sorted_order_and_ignore_partitioning(spark):
    for parts in (1, 7):
        df = _frame(spark, parts=parts)
        pos = {r["key"]: (r["label"], r["position"]) for r in group_positions(df, ["label"], ["key"]).collect()}
        for label in ("Yes", "No"):
            keys = sorted(k for k, (lab, _) in pos.items() if lab == label)
            assert [pos[k][1] for k in keys] == list(range(len(keys)))


def test_row_index_is_contiguous(spark):
    df = _frame(spark)
    idx = sorted((r["row_number"], r["key"]) for r in with_row_index(df, ["key"], start=1).collect())
    assert [i for i, _ in idx] == list(range(1, 301))
    assert [k for _, k in idx] == sorted(k for _, k in idx)


def test_folds(spark):
    df = _frame(spark)
    strat = stratified_folds(df, "label", ["key"], 10).groupBy("label", "fold").count().collect()
    assert {r["fold"] for r in strat} == set(range(10))
    assert all(r["count"] in (6, 24) for r in strat)
    cont = {r["fold"]: r["count"] for r in contiguous_folds(df.limit(302 - 2), ["key"], 7).groupBy("fold").count().collect()}
    assert cont[6] == 300 - 6 * (300 // 7) and all(cont[f] == 300 // 7 for f in range(6))


def test_upsample_laws(spark):
    df = _frame(spark).select(F.col("key"), F.col("label"))
    out = upsample_minority(df, "label", "key", 3)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {"Yes": 240, "No": 240}
    minority = {r["key"] for r in df.filter("label = 'Yes'").collect()}
    assert {r["key"] for r in out.filter("label = 'Yes'").collect()} <= minority
    again = sorted(r["key"] for r in upsample_minority(df.repartition(3), "label", "key", 3).collect())
    assert again == sorted(r["key"] for r in out.collect())


def test_bootstrap_size_and_reproducibility(spark):
    df = _frame(spark, n=1000)
    for factor in (1, 10):
        out = bootstrap(df, "key", factor, 5)
        n = out.count()
        assert abs(n - factor * 1000) <= 4 * (factor * 1000) ** 0.5
    a = sorted(r["key"] for r in bootstrap(df, "key", 1, 5).collect())
    b = sorted(r["key"] for r in bootstrap(df.repartition(2), "key", 1, 5).collect())
    assert a == b


def test_running_sums_match_brute_force_across_partitions(spark):
    from quarry.operators.sampling import group_running_sums

    rng = np.random.default_rng(3)
    n = 1200
    rows = [(["a", "b", None][i % 3], int(v), int(w), float(x)) for i, (v, w, x) in enumerate(zip(rng.permutation(n), rng.integers(0, 5, n), rng.random(n)))]
    df = spark.createDataFrame(rows, "g string, v long, w long, x double").repartition(7)
    # Keep the sort's partitions apart so offsets between partitions are exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = group_running_sums(df, ["g"], [F.col("v").desc()], ["w", "x"])
        parts = out.select(F.spark_partition_id().alias("p")).distinct().count()
        got = {(r["g"], r["v"]): (r["w_before"], r["x_before"]) for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    assert len(got) == n
    for g, v, _, _ in rows:
        before = [(w, x) for g2, v2, w, x in rows if g2 == g and v2 > v]
        assert got[(g, v)][0] == sum(w for w, _ in before)
        assert got[(g, v)][1] == pytest.approx(sum(x for _, x in before))


def test_codes_of_a_column_with_many_levels(spark):
    df = spark.range(60_000).selectExpr("id", "cast(id * 7 % 50021 as string) as text", "id % 13 as number")
    codes = level_codes(df, ["text", "number"])
    got = {(r.id, r.column_name): r.code for r in encode_labels(df.where("id < 300"), "id", ["text", "number"], codes).collect()}
    order = {v: i for i, v in enumerate(sorted({str(i * 7 % 50021) for i in range(60_000)}))}
    assert got == {(i, "text"): order[str(i * 7 % 50021)] for i in range(300)} | {(i, "number"): i % 13 for i in range(300)}
    with pytest.raises(ValueError):
        levels(df, ["text"])
