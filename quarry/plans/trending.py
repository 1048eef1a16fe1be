"""Trending-video lakehouse: category lookup, clean trending table and ranking reports.

The clean table is the trending rows with bad ids removed, enriched with the
category title of their country and deduplicated to one most-viewed row per
(video, day, country).  Every report below is a declarative plan over it, so
Catalyst prunes columns down to what each report needs and pushes filters to
the Parquet scan.

Scale notes: the category lookup is a small, fixed dimension (countries x
categories) and is broadcast after a bounded row and byte check; the deduplication
window shuffles once on the high-cardinality key (video, day, country), which a
hot channel cannot skew; report aggregations combine partially before their
shuffles, and ranks run on the reduced per-group tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import file_prefix, not_sentinel, percent_half_up, ratio_percent, utc_date
from quarry.operators.impute import fill_usual
from quarry.operators.joins import maybe_broadcast
from quarry.operators.ranking import (
    duplicate_rows_counted,
    keep_first_per_key,
    leaders,
    rank_global,
    rank_within,
    top_per_group,
)
from quarry.session import work_dir
from quarry.sources.staged import NULL_TOKENS, null_if_token
from quarry.tables import table

KEY = ["video_id", "trending_date", "country"]

# The trending row columns in file order (the staged CSV files carry all but country).
TRENDING_COLUMNS = [
    "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid", "trending_date",
    "view_count", "likes", "dislikes", "comment_count", "comments_disabled", "country",
]

# Categories left out of the category reports.
EXCLUDED_CATEGORIES = ["Music", "Entertainment"]

BAD_VIDEO_ID = "#NAME?"


def dedup_order() -> list[Column]:
    """Most viewed first, then a full tie-break so the kept row is reproducible."""
    return [
        F.col("view_count").desc_nulls_last(),
        F.col("likes").desc_nulls_last(),
        F.col("comment_count").desc_nulls_last(),
        F.col("dislikes").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("channeltitle").asc_nulls_last(),
        F.col("channelid").asc_nulls_last(),
        F.col("publishedat").asc_nulls_last(),
        F.col("categoryid").asc_nulls_last(),
        F.col("comments_disabled").asc_nulls_last(),
    ]


# ---------------------------------------------------------------- lookup


def category_lookup_from_docs(docs: DataFrame) -> DataFrame:
    """One (country, categoryid, category_title) row per titled item of each document.

    ``country`` is the file name before the first underscore; the id is read as a
    whole number (NULL when it is not one).  Repeated items stay repeated.
    """
    items = docs.select(file_prefix("file_name").alias("country"), F.explode("items").alias("it"))
    return items.filter(F.col("it.snippet.title").isNotNull()).select(
        "country",
        F.col("it.id").try_cast("bigint").alias("categoryid"),
        F.col("it.snippet.title").alias("category_title"),
    )


def lookup_one_per_key(lookup: DataFrame) -> DataFrame:
    """At most one title per (country, categoryid), so enrichment never multiplies rows."""
    return (
        lookup.filter(F.col("categoryid").isNotNull())
        .groupBy("country", "categoryid")
        .agg(F.min("category_title").alias("category_title"))
    )


def category_duplicate_groups_of(lookup: DataFrame) -> DataFrame:
    """(country, title) groups holding more than one lookup row."""
    return (
        lookup.groupBy("country", "category_title")
        .agg(F.count("*").alias("n_rows"), F.countDistinct("categoryid").alias("n_ids"))
        .filter(F.col("n_rows") > 1)
    )


def title_key(title: Column) -> Column:
    """A category title compared without case and with runs of blanks read as one space."""
    return F.lower(F.trim(F.regexp_replace(title, r"[ \t\r\n]+", " ")))


def title_spelling_groups_of(lookup: DataFrame) -> DataFrame:
    """Spellings of one category title within a country that differ only in case or spacing.

    One row per spelling (with its lookup rows and distinct ids) of every
    (country, title_key) group holding more than one spelling.  Such groups
    would split one category across report rows, so they are audited before
    the reports run.  The lookup is a small dimension; the window runs on its
    per-spelling counts.
    """
    from pyspark.sql import Window

    spell = lookup.groupBy("country", title_key(F.col("category_title")).alias("title_key"), "category_title").agg(
        F.count("*").alias("n_rows"), F.countDistinct("categoryid").alias("n_ids")
    )
    w = Window.partitionBy("country", "title_key")
    return spell.withColumn("n_spellings", F.count("*").over(w)).filter(F.col("n_spellings") > 1)


def single_row_titles_of(lookup: DataFrame) -> DataFrame:
    """Titles found in exactly one lookup row, with that row's country and id."""
    return (
        lookup.groupBy("category_title")
        .agg(F.count("*").alias("_n"), F.first("country").alias("country"), F.first("categoryid").alias("categoryid"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


# ---------------------------------------------------------------- clean table


# Text columns in which the staged files' NULL tokens mean a missing value.
TEXT_COLUMNS = ["video_id", "title", "channelid", "channeltitle"]


def normalise_text(rows: DataFrame) -> DataFrame:
    """Text equal to a NULL token (\\N, NULL, NUL or empty) becomes NULL, as in the staged files."""
    return rows.withColumns({c: null_if_token(c) for c in TEXT_COLUMNS if c in rows.columns})


def valid_rows(rows: DataFrame) -> DataFrame:
    """Rows whose video_id is neither NULL (or a NULL token) nor the spreadsheet error text.

    Written on the raw column so the predicate reaches the Parquet scan.
    """
    vid = F.col("video_id")
    return rows.filter(vid.isNotNull() & ~vid.isin([BAD_VIDEO_ID, *NULL_TOKENS]))


def enrich(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the country's category title, else the category id as text."""
    lk = maybe_broadcast(lookup_one_per_key(lookup))
    joined = rows.join(lk, ["country", "categoryid"], "left")
    return joined.withColumn("category_title", F.coalesce("category_title", F.col("categoryid").cast("string")))


def clean_trending(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """The clean trending table (without the surrogate id).

    Bad ids are dropped before the join, the lookup is broadcast, and one window
    keyed by (video, day, country) keeps the most viewed row of each key.
    """
    ranked = keep_first_per_key(enrich(normalise_text(valid_rows(rows)), lookup), KEY, dedup_order())
    out = ranked.filter("_rn = 1").drop("_rn")
    return out.select(
        "video_id", "title", utc_date("publishedat").alias("publishedat"), "channelid", "channeltitle",
        "categoryid", "category_title", "trending_date", "view_count", "likes", "dislikes", "comment_count",
        "comments_disabled", "country",
    )


def with_surrogate_id(df: DataFrame) -> DataFrame:
    """Add ``id``: md5 of the unique key, so it is stable across task retries and reruns."""
    ident = F.md5(F.concat_ws("\u0001", "video_id", F.col("trending_date").cast("string"), "country"))
    return df.select(ident.alias("id"), *df.columns)


def load_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "trending_rows")
    lookup = category_lookup_from_docs(table(spark, base_dir, "category_docs"))
    return clean_trending(rows, lookup)


def without_excluded(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("category_title").isin(EXCLUDED_CATEGORIES))


# ---------------------------------------------------------------- reports (pure functions of DataFrames)


def category_leaders(clean: DataFrame, k: int = 3) -> DataFrame:
    """Per country, the top ``k`` categories by distinct videos (``RANK``, ties kept),
    with distinct channels per hundred videos."""
    agg = without_excluded(clean).groupBy("country", "category_title").agg(
        F.countDistinct("video_id").alias("category_cnt"),
        F.countDistinct("channeltitle").alias("channel_cnt"),
    )
    agg = agg.withColumn("perc", ratio_percent("channel_cnt", "category_cnt"))
    ranked = rank_within(agg, ["country"], "category_cnt")
    return ranked.filter(F.col("rk") <= k).orderBy("country", "rk", "category_title")


def category_channel_ratio_of(clean: DataFrame) -> DataFrame:
    agg = without_excluded(clean).groupBy("category_title").agg(
        F.countDistinct("video_id").alias("category_cnt"),
        F.countDistinct("channeltitle").alias("channel_cnt"),
    )
    agg = agg.withColumn("perc", ratio_percent("channel_cnt", "category_cnt"))
    return rank_global(agg, "category_cnt").orderBy("rk", "category_title")


def category_row_ranks_of(clean: DataFrame) -> DataFrame:
    agg = without_excluded(clean).groupBy("category_title").agg(F.count("*").alias("cnt"))
    return rank_global(agg, "cnt").orderBy("rk", "category_title")


def category_video_ranks_of(clean: DataFrame) -> DataFrame:
    agg = without_excluded(clean).groupBy("category_title").agg(F.countDistinct("video_id").alias("cnt"))
    return rank_global(agg, "cnt").orderBy("rk", "category_title")


def top_views_on_day(clean: DataFrame, category: str, day: str, k: int = 3) -> DataFrame:
    """Top ``k`` most viewed videos of a category per country on one day, ties kept."""
    day_rows = clean.filter((F.col("category_title") == category) & (F.col("trending_date") == F.lit(day).cast("date")))
    ranked = rank_within(day_rows, ["country"], "view_count")
    return ranked.filter(F.col("rk") <= k).select(
        "country", "video_id", "title", "channeltitle", "view_count", "rk"
    ).orderBy("country", "rk", "video_id")


def title_keyword_videos(clean: DataFrame, keyword: str) -> DataFrame:
    """Distinct videos per country whose title contains ``keyword`` (case-sensitive)."""
    hits = clean.filter(F.col("title").contains(keyword))
    return hits.groupBy("country").agg(F.countDistinct("video_id").alias("ct")).orderBy(F.col("ct").desc(), "country")


def peak_per_month(clean: DataFrame) -> DataFrame:
    """Every row holding the maximum views of its (country, month), with its likes percentage.

    Spark keeps only each partition's leading rows of a month before the shuffle
    (``WindowGroupLimit``), so no task has to hold a whole month.
    """
    rows = clean.filter(F.col("view_count").isNotNull()).withColumn("year_month", F.date_format("trending_date", "yyyy-MM-01"))
    return top_per_group(rows, ["country", "year_month"], "view_count", 1).select(
        "country", "year_month", "video_id", "trending_date", "title", "channeltitle", "category_title",
        "view_count", percent_half_up("likes", "view_count").alias("likes_ratio"),
    ).orderBy("country", "year_month", "video_id", "trending_date")


ROWS_PER_TASK = 500_000


def trend_runs_of(rows: DataFrame) -> DataFrame:
    """Unbroken series of trending days of each video in each country, numbered from its first.

    A video has at most one value a day (its highest view count), so all days of a video fit in one window.  A task sorts
    and groups the same rows several times over, so its share of them is kept small.
    """
    from pyspark.sql import Window

    video = ["country", "video_id"]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK)
    days = valid_rows(rows).repartition(tasks, *video).groupBy(*video, "trending_date").agg(F.max("view_count").alias("views"))
    by_day = Window.partitionBy(*video).orderBy("trending_date")
    days = days.withColumn("_run", F.date_sub("trending_date", F.row_number().over(by_day)))  # the same date throughout a run
    runs = days.groupBy(*video, "_run").agg(
        F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day"), F.count("*").cast("int").alias("n_days"),
        F.min_by("views", "trending_date").alias("first_views"), F.max_by("views", "trending_date").alias("last_views"), F.max("views").alias("peak_views"),
    )
    number = F.row_number().over(Window.partitionBy(*video).orderBy("first_day"))
    return runs.select(*video, number.alias("run_no"), "first_day", "last_day", "n_days", "first_views", "last_views", "peak_views")


def trending_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long videos stay on each country's list, whether they return, and how their views grow meanwhile."""
    return trend_runs_of(table(spark, base_dir, "trending_rows"))


def missing_channel_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trending rows without a channel title, with the title that the same channel bears most often."""
    rows = table(spark, base_dir, "trending_rows").select("video_id", "trending_date", "country", "channelid", null_if_token("channeltitle").alias("filled_title"))
    return fill_usual(rows, rows.where("filled_title is null"), ["channelid"], "filled_title")


def category_videos(clean: DataFrame) -> DataFrame:
    """Distinct (country, category_title, video_id), stored once so that reports on it do not repeat the deduplication."""
    out = work_dir(clean.sparkSession, "category-videos")
    clean.select("country", "category_title", "video_id").distinct().write.parquet(out)
    return clean.sparkSession.read.parquet(out)


def category_shares(videos: DataFrame) -> DataFrame:
    """Distinct videos of each category in each country and their share of the country's videos."""
    cat = videos.groupBy("country", "category_title").agg(F.countDistinct("video_id").alias("total_category_video"))
    country = videos.groupBy("country").agg(F.countDistinct("video_id").alias("total_country_video"))
    return cat.join(country, "country").select(
        "country", "category_title", "total_category_video", "total_country_video",
        percent_half_up("total_category_video", "total_country_video").alias("percentage"),
    )


def leader_share(videos: DataFrame) -> DataFrame:
    """Share of each country's distinct videos held by the globally leading category (ties all lead)."""
    per_title = videos.groupBy("category_title").agg(F.countDistinct("video_id").alias("_n"))
    lead = leaders(per_title, "_n").select("category_title")
    return category_shares(videos).join(F.broadcast(lead), "category_title", "left_semi").select(
        "country", "category_title", "total_category_video", "total_country_video", "percentage"
    ).orderBy("country", "category_title")


def own_leader_share(videos: DataFrame) -> DataFrame:
    """Share of each country's distinct videos held by the country's own leading category (ties all lead)."""
    titled = category_shares(videos).filter(F.col("category_title").isNotNull())
    return top_per_group(titled, ["country"], "total_category_video", 1).drop("rk").orderBy("country", "category_title")


def top_channels(clean: DataFrame) -> DataFrame:
    """Channel titles tied for the most distinct videos (NULL titles form one group)."""
    per = clean.groupBy("channeltitle").agg(F.countDistinct("video_id").alias("total_distinct_video"))
    return leaders(per, "total_distinct_video")


def stage_counts(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Row counts per build stage: loaded, enriched, valid_id, duplicates, final.

    ``enriched`` counts one row per matching lookup row; facts are first combined
    per (country, categoryid), so the join runs on group counts, not on rows.
    """
    per_cat = rows.groupBy("country", "categoryid", F.when(not_sentinel("video_id", BAD_VIDEO_ID), 1).otherwise(0).alias("ok")).agg(
        F.count("*").alias("n")
    )
    lk = lookup.groupBy("country", "categoryid").agg(F.count("*").alias("m"))
    joined = per_cat.join(maybe_broadcast(lk), ["country", "categoryid"], "left")
    mult = F.coalesce(F.col("m"), F.lit(1))
    totals = joined.agg(
        F.sum("n").alias("loaded"),
        F.sum(F.col("n") * mult).alias("enriched"),
        F.sum(F.when(F.col("ok") == 1, F.col("n") * mult).otherwise(0)).alias("valid_id"),
    )
    final = rows.filter(not_sentinel("video_id", BAD_VIDEO_ID)).select(*KEY).distinct().agg(F.count("*").alias("n"))
    long = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("loaded").alias("stage"), F.col("loaded").alias("n")),
                F.struct(F.lit("enriched").alias("stage"), F.col("enriched").alias("n")),
                F.struct(F.lit("valid_id").alias("stage"), F.col("valid_id").alias("n")),
            )
        ).alias("s")
    ).select("s.stage", "s.n")
    long = long.unionByName(final.select(F.lit("final").alias("stage"), "n"))
    dup = long.agg(
        (F.sum(F.when(F.col("stage") == "valid_id", F.col("n"))) - F.sum(F.when(F.col("stage") == "final", F.col("n")))).alias("n")
    ).select(F.lit("duplicates").alias("stage"), "n")
    return long.unionByName(dup).select("stage", F.col("n").cast("bigint").alias("n_rows"))


# ---------------------------------------------------------------- registered queries (spark, base_dir)


def country_category_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, top three categories by distinct videos, without Music and Entertainment."""
    return category_leaders(load_clean(spark, base_dir))


def category_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_lookup_from_docs(table(spark, base_dir, "category_docs"))


def category_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_duplicate_groups_of(category_lookup(spark, base_dir))


def category_title_case_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_spelling_groups_of(category_lookup(spark, base_dir))


def single_country_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return single_row_titles_of(category_lookup(spark, base_dir))


def unmatched_category_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category ids of trending rows with no titled category in their country."""
    rows = table(spark, base_dir, "trending_rows")
    lk = category_lookup(spark, base_dir).select("country", "categoryid").filter(F.col("categoryid").isNotNull()).distinct()
    miss = rows.join(maybe_broadcast(lk), ["country", "categoryid"], "left_anti")
    return miss.groupBy("categoryid").agg(F.count("*").alias("n_rows"), F.countDistinct("country").alias("n_countries"))


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_counts(table(spark, base_dir, "trending_rows"), category_lookup(spark, base_dir))


def removed_duplicates(rows: DataFrame) -> DataFrame:
    """All rows of each key except the one kept (copies included).

    Exact copies are first collapsed to (row, multiplicity) with a map-side
    combine, and the kept row comes from the per-key top-1 (limited before its
    shuffle), so neither a hot key nor a huge group of copies lands in one task.
    """
    return duplicate_rows_counted(rows.select(*TRENDING_COLUMNS), KEY, dedup_order())


def trending_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the deduplication removes: all but one most viewed row per key."""
    return removed_duplicates(table(spark, base_dir, "trending_rows").filter(not_sentinel("video_id", "#NAME?")))


def top3_sports_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_views_on_day(load_clean(spark, base_dir), "Sports", "2021-10-17", 3)


def bts_title_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_keyword_videos(load_clean(spark, base_dir), "BTS")


def monthly_top_video(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_per_month(load_clean(spark, base_dir))


def top_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return leader_share(category_videos(load_clean(spark, base_dir)))


def country_leading_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's own leading category with its share of the country's distinct videos."""
    return own_leader_share(category_videos(load_clean(spark, base_dir)))


def top_channel_by_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_channels(load_clean(spark, base_dir))


def category_row_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_row_ranks_of(load_clean(spark, base_dir))


def category_video_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_video_ranks_of(load_clean(spark, base_dir))


def category_channel_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_channel_ratio_of(load_clean(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB), one per report

CLEAN_TRENDING_SQL = """
WITH lookup AS (
  SELECT split_part(file_name, '_', 1) AS country, TRY_CAST(it.id AS BIGINT) AS categoryid,
         it.snippet.title AS category_title
  FROM (SELECT file_name, unnest(items) AS it FROM category_docs) d
  WHERE it.snippet.title IS NOT NULL
),
lk AS (
  SELECT country, categoryid, min(category_title) AS category_title
  FROM lookup WHERE categoryid IS NOT NULL GROUP BY country, categoryid
),
norm AS (
  SELECT * REPLACE (
    CASE WHEN video_id IN ('\\N', 'NULL', 'NUL', '') THEN NULL ELSE video_id END AS video_id,
    CASE WHEN title IN ('\\N', 'NULL', 'NUL', '') THEN NULL ELSE title END AS title,
    CASE WHEN channelid IN ('\\N', 'NULL', 'NUL', '') THEN NULL ELSE channelid END AS channelid,
    CASE WHEN channeltitle IN ('\\N', 'NULL', 'NUL', '') THEN NULL ELSE channeltitle END AS channeltitle)
  FROM trending_rows
),
ranked AS (
  SELECT r.*, coalesce(lk.category_title, CAST(r.categoryid AS VARCHAR)) AS cat_title,
         row_number() OVER (PARTITION BY r.video_id, r.trending_date, r.country
           ORDER BY r.view_count DESC NULLS LAST, r.likes DESC NULLS LAST, r.comment_count DESC NULLS LAST,
                    r.dislikes DESC NULLS LAST, r.title ASC NULLS LAST, r.channeltitle ASC NULLS LAST,
                    r.channelid ASC NULLS LAST, r.publishedat ASC NULLS LAST, r.categoryid ASC NULLS LAST,
                    r.comments_disabled ASC NULLS LAST) AS rn
  FROM norm r LEFT JOIN lk ON r.country = lk.country AND r.categoryid = lk.categoryid
  WHERE r.video_id IS NOT NULL AND r.video_id <> '#NAME?'
),
clean AS (
  SELECT video_id, title, DATE '1970-01-01' + CAST(floor(epoch(publishedat) / 86400) AS INTEGER) AS publishedat,
         channelid, channeltitle, categoryid, cat_title AS category_title, trending_date, view_count, likes,
         dislikes, comment_count, comments_disabled, country
  FROM ranked WHERE rn = 1
)
"""

COUNTRY_CATEGORY_LEADERS_SQL = CLEAN_TRENDING_SQL + """
, agg AS (
  SELECT country, category_title, count(DISTINCT video_id) AS category_cnt, count(DISTINCT channeltitle) AS channel_cnt
  FROM clean WHERE category_title NOT IN ('Music', 'Entertainment') GROUP BY country, category_title
)
SELECT country, category_title, category_cnt, channel_cnt,
       CAST(channel_cnt AS DOUBLE) / category_cnt * 100 AS perc, rk
FROM (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY category_cnt DESC) AS INTEGER) AS rk FROM agg)
WHERE rk <= 3 ORDER BY country, rk, category_title
"""

CATEGORY_CHANNEL_RATIO_SQL = CLEAN_TRENDING_SQL + """
, agg AS (
  SELECT category_title, count(DISTINCT video_id) AS category_cnt, count(DISTINCT channeltitle) AS channel_cnt
  FROM clean WHERE category_title NOT IN ('Music', 'Entertainment') GROUP BY category_title
)
SELECT category_title, category_cnt, channel_cnt, CAST(channel_cnt AS DOUBLE) / category_cnt * 100 AS perc,
       CAST(rank() OVER (ORDER BY category_cnt DESC) AS INTEGER) AS rk
FROM agg
"""

CATEGORY_ROW_RANKS_SQL = CLEAN_TRENDING_SQL + """
SELECT category_title, cnt, CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rk
FROM (SELECT category_title, count(*) AS cnt FROM clean
      WHERE category_title NOT IN ('Music', 'Entertainment') GROUP BY category_title)
"""

CATEGORY_VIDEO_RANKS_SQL = CLEAN_TRENDING_SQL + """
SELECT category_title, cnt, CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rk
FROM (SELECT category_title, count(DISTINCT video_id) AS cnt FROM clean
      WHERE category_title NOT IN ('Music', 'Entertainment') GROUP BY category_title)
"""

TOP3_SPORTS_VIEWS_SQL = CLEAN_TRENDING_SQL + """
SELECT country, video_id, title, channeltitle, view_count, rk FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY view_count DESC) AS INTEGER) AS rk
  FROM clean WHERE category_title = 'Sports' AND trending_date = DATE '2021-10-17')
WHERE rk <= 3
"""

BTS_TITLE_VIDEOS_SQL = CLEAN_TRENDING_SQL + """
SELECT country, count(DISTINCT video_id) AS ct FROM clean
WHERE contains(title, 'BTS') GROUP BY country ORDER BY ct DESC
"""

MONTHLY_TOP_VIDEO_SQL = CLEAN_TRENDING_SQL + """
, m AS (SELECT *, strftime(trending_date, '%Y-%m-01') AS year_month FROM clean),
mx AS (SELECT *, max(view_count) OVER (PARTITION BY country, year_month) AS top FROM m)
SELECT country, year_month, video_id, trending_date, title, channeltitle, category_title, view_count,
       CASE WHEN view_count = 0 OR likes IS NULL THEN NULL
            ELSE CAST(CAST((2 * likes * 10000 + view_count) // (2 * view_count) AS DECIMAL(9, 0)) / 100 AS DECIMAL(7, 2))
       END AS likes_ratio
FROM mx WHERE view_count = top
"""

TOP_CATEGORY_SHARE_SQL = CLEAN_TRENDING_SQL + """
, per_title AS (SELECT category_title, count(DISTINCT video_id) AS n FROM clean GROUP BY category_title),
lead AS (SELECT category_title FROM per_title WHERE n = (SELECT max(n) FROM per_title)),
cat AS (SELECT country, category_title, count(DISTINCT video_id) AS total_category_video
        FROM clean WHERE category_title IN (SELECT category_title FROM lead) GROUP BY country, category_title),
ctry AS (SELECT country, count(DISTINCT video_id) AS total_country_video FROM clean GROUP BY country)
SELECT cat.country, category_title, total_category_video, total_country_video,
       CAST(CAST((2 * total_category_video * 10000 + total_country_video) // (2 * total_country_video) AS DECIMAL(9, 0))
            / 100 AS DECIMAL(7, 2)) AS percentage
FROM cat JOIN ctry ON cat.country = ctry.country
"""

COUNTRY_LEADING_CATEGORY_SQL = CLEAN_TRENDING_SQL + """
, cat AS (SELECT country, category_title, count(DISTINCT video_id) AS total_category_video FROM clean GROUP BY ALL),
ctry AS (SELECT country, count(DISTINCT video_id) AS total_country_video FROM clean GROUP BY country)
SELECT cat.country, category_title, total_category_video, total_country_video,
       CAST(CAST((2 * total_category_video * 10000 + total_country_video) // (2 * total_country_video) AS DECIMAL(9, 0))
            / 100 AS DECIMAL(7, 2)) AS percentage
FROM cat JOIN ctry ON cat.country = ctry.country
WHERE category_title IS NOT NULL AND total_category_video =
      (SELECT max(total_category_video) FROM cat c WHERE c.country = cat.country AND c.category_title IS NOT NULL)
"""

TOP_CHANNEL_BY_VIDEOS_SQL = CLEAN_TRENDING_SQL + """
, per AS (SELECT channeltitle, count(DISTINCT video_id) AS total_distinct_video FROM clean GROUP BY channeltitle)
SELECT * FROM per WHERE total_distinct_video = (SELECT max(total_distinct_video) FROM per)
"""

CATEGORY_LOOKUP_SQL = """
SELECT split_part(file_name, '_', 1) AS country, TRY_CAST(it.id AS BIGINT) AS categoryid,
       it.snippet.title AS category_title
FROM (SELECT file_name, unnest(items) AS it FROM category_docs) d
WHERE it.snippet.title IS NOT NULL
"""

CATEGORY_DUPLICATE_GROUPS_SQL = """
WITH lookup AS (""" + CATEGORY_LOOKUP_SQL + """)
SELECT country, category_title, count(*) AS n_rows, count(DISTINCT categoryid) AS n_ids
FROM lookup GROUP BY country, category_title HAVING count(*) > 1
"""

# Title spellings that differ only in case or blank runs, per country.
CATEGORY_TITLE_CASE_GROUPS_SQL = """
WITH lookup AS (""" + CATEGORY_LOOKUP_SQL + """),
spell AS (
  SELECT country, lower(trim(regexp_replace(category_title, '[ \t\r\n]+', ' ', 'g'))) AS title_key, category_title,
         count(*) AS n_rows, count(DISTINCT categoryid) AS n_ids
  FROM lookup GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY country, title_key) AS n_spellings FROM spell
QUALIFY n_spellings > 1
"""

SINGLE_COUNTRY_TITLES_SQL = """
WITH lookup AS (""" + CATEGORY_LOOKUP_SQL + """)
SELECT category_title, min(country) AS country, min(categoryid) AS categoryid
FROM lookup GROUP BY category_title HAVING count(*) = 1
"""

UNMATCHED_CATEGORY_IDS_SQL = """
WITH lookup AS (""" + CATEGORY_LOOKUP_SQL + """)
SELECT categoryid, count(*) AS n_rows, count(DISTINCT country) AS n_countries
FROM trending_rows r
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.country = r.country AND l.categoryid = r.categoryid)
GROUP BY categoryid
"""

STAGE_ROW_COUNTS_SQL = """
WITH lookup AS (""" + CATEGORY_LOOKUP_SQL + """),
enriched AS (SELECT r.* FROM trending_rows r LEFT JOIN lookup l ON r.country = l.country AND r.categoryid = l.categoryid),
valid AS (SELECT * FROM enriched WHERE video_id IS NOT NULL AND video_id <> '#NAME?'),
k AS (SELECT count(*) AS n FROM (SELECT DISTINCT video_id, trending_date, country FROM valid))
SELECT 'loaded' AS stage, (SELECT count(*) FROM trending_rows) AS n_rows
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'valid_id', (SELECT count(*) FROM valid)
UNION ALL SELECT 'duplicates', (SELECT count(*) FROM valid) - (SELECT n FROM k)
UNION ALL SELECT 'final', (SELECT n FROM k)
"""

TRENDING_DUPLICATES_SQL = """
SELECT video_id, title, make_timestamp(epoch_us(publishedat)) AS publishedat, channelid, channeltitle, categoryid,
       trending_date, view_count, likes, dislikes, comment_count, comments_disabled, country
FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, trending_date, country
    ORDER BY view_count DESC NULLS LAST, likes DESC NULLS LAST, comment_count DESC NULLS LAST,
             dislikes DESC NULLS LAST, title ASC NULLS LAST, channeltitle ASC NULLS LAST,
             channelid ASC NULLS LAST, publishedat ASC NULLS LAST, categoryid ASC NULLS LAST,
             comments_disabled ASC NULLS LAST) AS rn
  FROM trending_rows WHERE video_id IS NOT NULL AND video_id <> '#NAME?')
WHERE rn > 1
"""


# ---------------------------------------------------------------- the build from staged files

# A country lands as one CSV file (US_trending_data.csv) or as numbered parts
# (US_trending_data-00001.csv, ...).  Quoted titles may hold line breaks, so each
# file is parsed whole by one task; large countries are landed as many parts so
# the scan spreads over as many tasks.
TRENDING_FILES = "*_trending_data{,-[0-9]*}.csv"
CATEGORY_FILES = "*_category_id.json"

# Column types of the staged trending CSV files, in file order.
TRENDING_CSV_TYPES = [
    ("video_id", "string"), ("title", "string"), ("publishedat", "timestamp"), ("channelid", "string"),
    ("channeltitle", "string"), ("categoryid", "bigint"), ("trending_date", "date"), ("view_count", "bigint"),
    ("likes", "bigint"), ("dislikes", "bigint"), ("comment_count", "bigint"), ("comments_disabled", "boolean"),
]

FINAL_COLUMNS = [
    "id", "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid", "category_title",
    "trending_date", "view_count", "likes", "dislikes", "comment_count", "comments_disabled", "country",
]


def category_doc_schema():
    from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

    snippet = StructType([StructField("title", StringType()), StructField("assignable", BooleanType()), StructField("channelId", StringType())])
    item = StructType([StructField("kind", StringType()), StructField("etag", StringType()), StructField("id", StringType()), StructField("snippet", snippet)])
    return StructType([StructField("kind", StringType()), StructField("etag", StringType()), StructField("items", ArrayType(item))])


def staged_trending_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Typed trending rows of every staged CSV file, with country from the file name."""
    from quarry.sources.staged import cast_columns, read_staged_csv

    raw = read_staged_csv(spark, staging_dir, TRENDING_FILES)
    typed = cast_columns(raw, TRENDING_CSV_TYPES, keep=[file_prefix("file_name").alias("country")])
    return typed


def staged_category_docs(spark: SparkSession, staging_dir: str) -> DataFrame:
    from quarry.sources.staged import read_staged_json

    return read_staged_json(spark, staging_dir, CATEGORY_FILES, category_doc_schema())


def build_trending(spark: SparkSession, staging_dir: str, out_root: str) -> DataFrame:
    """Ingest, type, enrich, clean and deduplicate the staged files into the final table.

    Writes under ``out_root``: the typed raw rows, the category lookup, the
    duplicates removed, the final table (a new version replaces the old one whole; the previous version
    is read to report how many rows it held) and the stage row counts.
    """
    from quarry.sources.sinks import read_table, replace_table, table_exists

    # The staged text is parsed once into a typed raw table; every later step reads Parquet.
    rows = replace_table(spark, staged_trending_rows(spark, staging_dir), out_root, "trending_raw")
    docs = staged_category_docs(spark, staging_dir)
    lookup = replace_table(spark, category_lookup_from_docs(docs), out_root, "category_lookup")
    dupes = removed_duplicates(normalise_text(valid_rows(rows)))
    replace_table(spark, dupes, out_root, "trending_duplicates")
    previous = read_table(spark, out_root, "trending").count() if table_exists(spark, out_root, "trending") else None
    final = with_surrogate_id(clean_trending(rows, lookup)).select(*FINAL_COLUMNS)
    final = replace_table(spark, final, out_root, "trending")
    counts = stage_counts(rows, lookup)
    if previous is not None:
        counts = counts.unionByName(spark.createDataFrame([("previous_final", previous)], "stage string, n_rows bigint"))
    replace_table(spark, counts, out_root, "stage_row_counts")
    return final


def staged_file_manifest(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The staged files the build would read, with format, country and size."""
    from quarry.sources.staged import list_staged_files

    files = list_staged_files(spark, staging_dir, {"csv": TRENDING_FILES, "json": CATEGORY_FILES})
    return files.select("file_name", "format", file_prefix("file_name").alias("country"), "size_bytes")


def _build_oracle_sql() -> str:
    return CLEAN_TRENDING_SQL + """
SELECT md5(video_id || chr(1) || CAST(trending_date AS VARCHAR) || chr(1) || country) AS id, video_id, title, publishedat,
       channelid, channeltitle, categoryid, category_title, trending_date, view_count, likes, dislikes, comment_count,
       comments_disabled, country
FROM clean
"""


TRENDING_LAKEHOUSE_BUILD_SQL = _build_oracle_sql()

TRENDING_RUNS_SQL = """
WITH d AS (
  SELECT country, video_id, trending_date, max(view_count) AS views FROM trending_rows
  WHERE video_id IS NOT NULL AND video_id NOT IN ('#NAME?', '\\N', 'NULL', 'NUL', '') GROUP BY ALL),
g AS (SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date) AS INTEGER) AS run FROM d)
SELECT country, video_id, CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY min(trending_date)) AS INTEGER) AS run_no,
       min(trending_date) AS first_day, max(trending_date) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       arg_min(views, trending_date) AS first_views, arg_max(views, trending_date) AS last_views, max(views) AS peak_views
FROM g GROUP BY country, video_id, run
"""

MISSING_CHANNEL_TITLES_SQL = """
WITH t AS (SELECT *, CASE WHEN channeltitle NOT IN ('\\N', 'NULL', 'NUL', '') THEN channeltitle END AS shown FROM trending_rows),
c AS (SELECT channelid, shown, count(*) AS n FROM t WHERE shown IS NOT NULL GROUP BY ALL),
u AS (SELECT channelid, shown FROM c QUALIFY row_number() OVER (PARTITION BY channelid ORDER BY n DESC, encode(shown)) = 1)
SELECT video_id, trending_date, country, t.channelid, u.shown AS filled_title FROM t LEFT JOIN u ON u.channelid = t.channelid WHERE t.shown IS NULL
"""
