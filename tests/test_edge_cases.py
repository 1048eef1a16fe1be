"""Legal input that a formula or a look-up could trip over."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.distributions import corr_p
from quarry.operators.features import fit_yeo_johnson
from quarry.operators.text import class_token_ratios
from quarry.plans import trending
from quarry.plans.review_pages import manifest
from quarry.plans.trending import TRENDING_COLUMNS, TRENDING_FILES, trending_duplicates
from quarry.sources.staged import list_staged_files


def test_perfect_correlation_has_p_value_zero(spark):
    df = spark.createDataFrame([(1.0, 9), (-1.0, 9), (0.0, 9), (None, 9)], "r double, n long")
    assert [r[0] for r in df.select(corr_p(F.col("r"), F.col("n"))).collect()] == [0, 0, pytest.approx(1), None]


def test_page_without_banner_lists_nothing(spark):
    df = spark.createDataFrame([(1, "http://a/p?pageNumber=1", "<p>made up for the test</p>")], "page_id long, url string, html string")
    assert manifest(df).count() == 0


def test_class_without_rows_has_null_ratios(spark):
    df = spark.createDataFrame([(5, "good food")], "stars int, text string")
    assert {(r.a, r.b) for r in class_token_ratios(df, "stars", "text", 1, 5).collect()} == {(None, 2.0)}


def test_yeo_johnson_maximum_far_outside_the_first_grid(spark):
    x = np.random.default_rng(4).exponential(0.02, 3000)
    x = x[x < 1]
    grid = np.arange(-80, 0, 0.01)
    likelihood = [-len(x) / 2 * np.log(np.var(((x + 1) ** g - 1) / g)) + (g - 1) * np.log1p(x).sum() for g in grid]
    want = grid[int(np.argmax(likelihood))]
    assert want < -10
    got = fit_yeo_johnson(spark.createDataFrame([(float(v), 1.0) for v in x], "x double, flat double"), ["x", "flat"])
    assert got["x"][0] == pytest.approx(want, abs=0.02)


def test_only_data_files_and_their_numbered_parts_are_staged(spark, tmp_path):
    for name in ("US_trending_data.csv", "GB_trending_data-00002.csv", "US_trending_data_old.csv", "notes.csv"):
        (tmp_path / name).write_text("a\n")
    found = {r.file_name for r in list_staged_files(spark, str(tmp_path), {"csv": TRENDING_FILES}).collect()}
    assert found == {"US_trending_data.csv", "GB_trending_data-00002.csv"}


def test_duplicates_of_ids_that_look_like_null_tokens_count(spark, sf_small, tmp_path):
    row = spark.read.parquet(f"{sf_small}/trending_rows.parquet").select(*TRENDING_COLUMNS).limit(1)
    rows = row.withColumn("video_id", F.explode(F.array(*map(F.lit, ["NULL", "NULL", "#NAME?", "#NAME?"]))))
    rows.write.parquet(str(tmp_path / "trending_rows.parquet"))
    assert [r.video_id for r in trending_duplicates(spark, str(tmp_path)).collect()] == ["NULL"]


def test_trend_runs_of_large_tables_use_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(trending, "ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("concat('v', id div 4) video_id", "if(id div 4 % 2 = 0, 'US', 'GB') country", "date_add(date'2021-01-01', int(id % 4)) trending_date", "id view_count")
    runs = trending.trend_runs_of(rows)
    assert runs.rdd.getNumPartitions() == 40
    assert {r.n_days for r in runs.collect()} == {4} and runs.count() == 100
