from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import neighbours
from quarry.operators.impute import fill_usual


def digamma(n):
    return -np.euler_gamma + sum(1 / k for k in range(1, int(n)))


def plain_information(v, label, k):
    keep = [i for i in range(len(v)) if label[i] is not None and label.count(label[i]) > 1]
    terms = []
    for i in keep:
        own = [j for j in keep if j != i and label[j] == label[i]]
        d = sorted(abs(v[i] - v[j]) for j in own)[: k][-1]
        near = sum(abs(v[i] - v[j]) <= d for j in own)
        terms.append(digamma(near) - digamma(len(own) + 1) - digamma(sum(abs(v[i] - v[j]) <= d for j in keep if j != i)))
    return max(0.0, digamma(len(keep)) + np.mean(terms))


@pytest.mark.parametrize("stretch", [8, 1 << 16])
def test_information_against_all_distances(spark, monkeypatch, stretch):
    monkeypatch.setattr(neighbours, "STRETCH", stretch)
    rng = np.random.default_rng(stretch)
    label = [*rng.choice(["a", "b", "b", "b"], 90).tolist(), "c", "c", "alone", None]
    x = [int(5 * (v == "a") + rng.integers(0, 9)) for v in label]
    y = rng.integers(-50, 50, len(label)).tolist()
    h = rng.integers(0, 1 << 32, len(label)).tolist()
    h[1], x[1], label[1] = h[0], x[0], label[0]  # a repeated row
    rows = list(zip(label, x, y, h))
    df = spark.createDataFrame(rows, "label string, x long, y long, h long").repartition(5)
    got = {r.feature: r.mi for r in neighbours.neighbour_information(df, ["x", "y"], "label", F.col("h")).collect()}
    want = {n: plain_information([a * 2**32 + b for a, b in zip(c, h)], label, 3) for n, c in (("x", x), ("y", y))}
    assert got == pytest.approx(want, abs=1e-9) and got["x"] > 0.05


def test_usual_value_with_ties(spark):
    rows = [("k", "b"), ("k", "a"), ("k", None), ("m", "z"), ("m", "z"), ("m", "a"), ("m", None), ("none", None), (None, None)]
    df = spark.createDataFrame(rows, "key string, value string")
    got = fill_usual(df, df.where("value is null"), ["key"], "value").collect()
    assert sorted(map(str, got)) == sorted(["Row(key='k', value='a')", "Row(key='m', value='z')", "Row(key='none', value=None)", "Row(key=None, value=None)"])
