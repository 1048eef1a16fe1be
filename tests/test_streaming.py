"""Incremental jobs: results after a stop and restart equal a one-pass batch answer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from quarry.plans.trending import category_lookup_from_docs
from quarry.streaming.review_stats import TABLE, business_stats, merge_batch, run_review_stats
from quarry.streaming.trending_ingest import read_target, run_trending_ingest

TRENDING_SCHEMA = (
    "video_id string, title string, publishedat timestamp, channelid string, channeltitle string, categoryid bigint, "
    "trending_date date, view_count bigint, likes bigint, dislikes bigint, comment_count bigint, comments_disabled boolean, country string"
)


def _row(vid, day, views, country="US", cat=10):
    ts = dt.datetime(2021, 6, 1, 12, 0, 0)
    return (vid, f"title {vid}", ts, "UCx", "chan", cat, dt.date(2021, 6, day), views, views // 10, 0, 1, False, country)


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i}")
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/b{i}")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().endswith(".parquet")][0]
        dest = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/src/batch-{i}.parquet")
        fs.mkdirs(dest.getParent())
        fs.rename(part, dest)
        fs.setTimes(dest, 1_600_000_000_000 + i * 1000, -1)


def test_trending_upsert_keeps_highest_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    docs = spark.createDataFrame(
        [("US_category_id.json", [("k", "e", "10", ("Music", True, "c"))])],
        "file_name string, items array<struct<kind string, etag string, id string, snippet struct<title string, assignable boolean, channelId string>>>",
    )
    lookup = category_lookup_from_docs(docs)
    batches = [
        [_row("a", 1, 100), _row("b", 1, 50), _row("#NAME?", 1, 9)],
        [_row("a", 2, 10), _row("c", 2, 5, cat=99)],
        [_row("a", 1, 300), _row("b", 1, 20)],  # late rows for day 1: one higher, one lower
        [_row("a", 1, 300), _row(None, 2, 1)],
    ]
    _write_batches(spark, root, batches[:2], TRENDING_SCHEMA)
    args = dict(target=f"{root}/target", checkpoint=f"{root}/ckpt", staging=f"{root}/staging")
    run_trending_ingest(spark, f"{root}/src", spark.createDataFrame([], TRENDING_SCHEMA).schema, lookup, **args)
    for i, rows in enumerate(batches[2:], start=2):
        _write_batches(spark, f"{root}/extra{i}", [rows], TRENDING_SCHEMA)
        src = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/extra{i}/src/batch-0.parquet")
        fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
        dest = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/src/batch-{i}.parquet")
        fs.rename(src, dest)
        fs.setTimes(dest, 1_600_000_000_000 + i * 1000, -1)
    run_trending_ingest(spark, f"{root}/src", spark.createDataFrame([], TRENDING_SCHEMA).schema, lookup, **args)
    out = {(r["video_id"], r["trending_date"].day): r for r in read_target(spark, args["target"]).collect()}
    assert set(out) == {("a", 1), ("b", 1), ("a", 2), ("c", 2)}
    assert out[("a", 1)]["view_count"] == 300
    assert out[("b", 1)]["view_count"] == 50
    assert out[("a", 1)]["category_title"] == "Music"
    assert out[("c", 2)]["category_title"] == "99"


def test_review_stats_count_each_review_once(spark):
    root = tempfile.mkdtemp(prefix="quarry-reviews-")
    schema = "review_id string, business_id string, stars int, date date"
    d = dt.date(2020, 1, 1)
    batches = [
        [("r1", "b1", 5, d), ("r2", "b1", 3, d), ("r1", "b1", 5, d)],
        [("r3", "b2", 4, d + dt.timedelta(days=3)), ("r2", "b1", 3, d)],
        [("r4", "b1", 1, d + dt.timedelta(days=9)), ("r3", "b2", 4, d + dt.timedelta(days=3))],
    ]
    _write_batches(spark, root, batches[:1], schema)
    stype = spark.createDataFrame([], schema).schema
    run_review_stats(spark, f"{root}/src", stype, f"{root}/tables", f"{root}/ckpt")
    for i, rows in enumerate(batches[1:], start=1):
        _write_batches(spark, f"{root}/x{i}", [rows], schema)
        src = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/x{i}/src/batch-0.parquet")
        fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
        dest = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/src/batch-{i}.parquet")
        fs.rename(src, dest)
        fs.setTimes(dest, 1_600_000_000_000 + i * 1000, -1)
        run_review_stats(spark, f"{root}/src", stype, f"{root}/tables", f"{root}/ckpt")
    got = {r["business_id"]: r for r in business_stats(spark, f"{root}/tables").collect()}
    assert got["b1"]["n_reviews"] == 3 and abs(got["b1"]["mean_stars"] - 3.0) < 1e-12
    assert got["b1"]["last_date"] == d + dt.timedelta(days=9)
    assert got["b2"]["n_reviews"] == 1
    assert os.path.isdir(f"{root}/ckpt")
    # One table is read, and a batch that comes again after a stop adds nothing.
    again = spark.createDataFrame(batches[2], schema)
    assert merge_batch(again, 2, f"{root}/tables") is None
    assert {r["business_id"]: r for r in business_stats(spark, f"{root}/tables").collect()} == got
    assert len([v for v in os.listdir(f"{root}/tables/{TABLE}") if v.startswith("batch-")]) == 3


def test_old_versions_of_a_run_are_removed(spark):
    root = tempfile.mkdtemp(prefix="quarry-reviews-")
    schema = "review_id string, business_id string, stars int, date date"
    _write_batches(spark, root, [[(f"r{i}", "b", i, dt.date(2020, 1, 1))] for i in range(1, 6)], schema)
    run_review_stats(spark, f"{root}/src", spark.createDataFrame([], schema).schema, f"{root}/tables", f"{root}/ckpt")
    assert [(r.n_reviews, r.mean_stars) for r in business_stats(spark, f"{root}/tables").collect()] == [(5, 3.0)]
    assert len([v for v in os.listdir(f"{root}/tables/{TABLE}") if v.startswith("batch-")]) == 2
