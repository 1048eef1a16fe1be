"""Generic profiling and scalar operators on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.scalars import clean_text, compound_key, date_parts, key_part, parse_grouped_number, percent_half_up, softmax, vote_margin
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.profile import distribution_by_group, duplicate_keys, histogram, null_profile, singleton_values


def test_profile(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", 2.0), (2, "b", 3.0)], "k int, s string, x double")
    assert {r["k"]: r["n_rows"] for r in duplicate_keys(df, ["k"]).collect()} == {1: 2}
    assert [r["s"] for r in singleton_values(df, "s").collect()] == ["a"]
    prof = {r["column_name"]: (r["data_type"], r["null_count"], r["n_rows"]) for r in null_profile(df).collect()}
    assert prof == {"k": ("int", 0, 3), "s": ("string", 0, 3), "x": ("double", 1, 3)}
    h = {r["bin"]: r["n"] for r in histogram(df, ["x"], 10).collect()}
    assert h[0] == 1 and h[9] == 1 and sum(h.values()) == 2


def test_density_matches_direct_kernel_sum(spark):
    rows = [(float(i % 7), "a" if i % 2 else "b") for i in range(200)]
    df = spark.createDataFrame(rows, "x double, g string").selectExpr("*", "-x as y", "double(null) as none").repartition(3)
    both = distribution_by_group(df, ["x", "y", "none"], "g", points=25, bandwidth=0.5).collect()
    d = [r for r in both if r["column_name"] == "x"]
    assert sorted((r["g"], -r["point"], round(r["density"], 9)) for r in both if r["column_name"] == "y") == sorted((r["g"], r["point"], round(r["density"], 9)) for r in d)
    for r in d:
        xs = [x for x, g in rows if g == r["g"]]
        expected = sum(math.exp(-0.5 * ((r["point"] - x) / 0.5) ** 2) for x in xs) / (len(xs) * 0.5 * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(expected, rel=1e-9)
    assert len(d) == 50


def test_quantiles_against_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(rng.choice(["a", "b", None]), None if rng.random() < 0.1 else float(rng.choice([rng.integers(0, 9), rng.normal()]))) for _ in range(400)] + [("one", 2.5), ("none", None)]
    df = spark.createDataFrame([(None if g is None else str(g), x) for g, x in rows], "g string, x double").repartition(6)
    shares = [0, 0.1, 0.5, 0.77, 1]
    got = {r.g: r[1:] for r in exact_quantiles(df, ["g"], "x", shares).collect()}
    want = {g: [x for h, x in rows if h == g and x is not None] for g in ("a", "b", None, "one")}
    assert got == {g: pytest.approx(np.quantile(x, shares)) for g, x in want.items()}
    assert exact_quantiles(df, [], "x", [0.5]).first().q0 == pytest.approx(np.median([x for _, x in rows if x is not None]))


def test_scalars(spark):
    df = spark.createDataFrame([("\nNew York 100% in\n", "1,234", 0, 3)], "t string, n string, a int, b int")
    r = df.select(
        clean_text("t", remove="100% in", case="lower", strip_newlines=True).alias("c"),
        parse_grouped_number("n").alias("n"),
        compound_key(F.lit("north varena"), F.lit("st clair")).alias("k"),
        key_part(F.lit("a,b,c"), 2).alias("p2"),
        vote_margin("b", "a", "b").alias("m"),
        percent_half_up("b", "a").alias("pz"),
        percent_half_up("a", "b").alias("p0"),
        softmax(F.array(F.lit(1.0), F.lit(2.0))).alias("sm"),
        date_parts(F.lit("2021-03-05"))["month_name"].alias("mn"),
    ).first()
    assert r["c"] == "new york " and r["n"] == 1234.0 and r["k"] == "north varena,st clair"
    assert r["p2"] == "b,c" and r["m"] == 1.0 and r["pz"] is None and float(r["p0"]) == 0.0
    assert r["sm"] == pytest.approx([1 / (1 + math.e), math.e / (1 + math.e)])
    assert r["mn"] == "March"
    half = spark.createDataFrame([(1, 8), (1, 3)], "a long, b long").select(percent_half_up("a", "b").alias("p")).collect()
    assert [float(x["p"]) for x in half] == [12.5, 33.33]


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from quarry.operators.joins import bounded_size, maybe_broadcast

    # 8 bytes of key plus 100 of text per row.
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k long, s string")
    assert bounded_size(df, max_rows=50, max_bytes=50 * 108)
    assert not bounded_size(df, max_rows=49, max_bytes=10**9)
    assert not bounded_size(df, max_rows=50, max_bytes=50 * 108 - 1)
    # Nested values are measured by their JSON text.
    nested = spark.createDataFrame([({"a": 1},)], "m map<string,int>")
    assert bounded_size(nested, max_rows=1, max_bytes=len('{"m":{"a":1}}'))
    assert not bounded_size(nested, max_rows=1, max_bytes=len('{"m":{"a":1}}') - 1)
    assert maybe_broadcast(df, max_rows=10) is df
    small = maybe_broadcast(df)
    assert small is not df
    assert spark.range(100).withColumnRenamed("id", "k").join(small, "k").count() == 50
