from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import cells, lattice


def brute_force(rows, cosine):
    """Links and least reachable ids from every cosine of every two rows."""
    def way(r):
        _, v, label = r
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    ok = [bool(way(r)) for r in rows]
    unit = [np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) if ok[i] else None for i, r in enumerate(rows)]
    links = [[j for j in range(len(rows)) if i != j and ok[i] and ok[j] and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]) and unit[i] @ unit[j] >= cosine] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((rows[i][0], len(links[i]), least, least == rows[i][0]))
    return out


def sample(seed, dims):
    rng = np.random.default_rng(seed)
    rows = []
    for label in (1, 2):
        for size in (1, 1, 1, 2, 5, 60):
            centre = rng.standard_normal(dims)
            for _ in range(size):
                rows.append([len(rows), (centre + rng.uniform(0, 0.4) * rng.standard_normal(dims)).astype(np.float32).tolist(), label])
    return rows


ODD = [[2000, None, 1], [2001, [], 1], [2002, [0.0, 0.0], 1], [2003, [1.0, None], 1], [2004, [float("nan"), 1.0], 1], [2005, [float("inf"), 1.0], 1], [2006, [1.0, 2.0], None], [2007, [1.0, 2.0], 3], [2008, [2.0, 4.0], 3]]


@pytest.mark.parametrize("part", [4096, 7])
def test_links_and_groups_against_all_cosines(spark, monkeypatch, part):
    monkeypatch.setattr(cells.in_cells, "__defaults__", (part,))
    rows = sample(part, 24)
    rows += [[1000, rows[20][1], rows[20][2]], [1001, rows[20][1], rows[20][2]], [1001, rows[20][1], rows[20][2]], [None, rows[20][1], rows[20][2]], *ODD]
    df = spark.createDataFrame([tuple(r) for r in rows], "vec_id long, embedding array<float>, label int").withColumn("row", F.lit("other")).withColumn("least", F.lit(0))
    key = lambda r: (r[0] is None, r)
    got = [tuple(r) for r in lattice.near_duplicate_vectors(df).collect()]
    assert sorted(got, key=key) == sorted(brute_force(rows, 0.93), key=key)
    assert max(r[1] for r in got) > 20


def test_empty_table(spark):
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_nearest_lattice_point():
    x = np.random.default_rng(2).uniform(-2, 2, (200, 8))
    got = lattice.nearest_point(x)
    whole = np.isclose(got % 1, 0).all(1)
    assert (whole | np.isclose(got % 1, 0.5).all(1)).all() and np.allclose(got.sum(1) % 2, 0)
    around = ((x[:, None] - got[:, None] - lattice.NEAREST) ** 2).sum(2)
    assert len(lattice.NEAREST) == 240 and (((x - got) ** 2).sum(1)[:, None] <= around + 1e-12).all()


def test_tables_catch_vectors_at_the_least_cosine():
    rng = np.random.default_rng(3)
    for most in (100, 100_000):
        groups, scale, tables = lattice.plan_tables(most, 0.93)
        a = rng.standard_normal((1500, 40))
        a /= np.linalg.norm(a, axis=1)[:, None]
        b = rng.standard_normal(a.shape)
        b -= (a * b).sum(1)[:, None] * a
        b = 0.93 * a + math.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1)[:, None]
        met = np.zeros(len(a), bool)
        for _ in range(tables):
            turn = scale * rng.standard_normal((40, 8 * groups))
            met |= [bool(set(x) & set(y)) for x, y in zip(lattice.lattice_keys(a @ turn).tolist(), lattice.lattice_keys(b @ turn).tolist())]
        assert met.mean() > 0.99
