"""Stored product review pages: page manifests, review extraction and alignment checks.

Pages are parsed on the executors (see :mod:`quarry.operators.pages`); the lists
of names, ratings, titles and bodies are aligned within each page only, so a
missing title shifts nothing on other pages, and pages whose lists differ in
length are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.pages import select_text
from quarry.sources.sinks import write_csv
from quarry.session import work_dir
from quarry.tables import table

REVIEW_SELECTORS = {
    "banner": "#filter-info-section",
    "names": "span.a-profile-name",
    "titles": "a.review-title-content",
    "ratings": "i.review-rating",
    "bodies": "span[data-hook=review-body]",
}
# Names and ratings shown outside the reviews at the top of every page.
LEADING_EXTRAS = 2
REVIEWS_PER_PAGE = 10


def strip_newlines(col: F.Column) -> F.Column:
    """Remove leading and trailing newline characters only (spaces stay)."""
    return F.regexp_replace(col, r"^\n+|\n+$", "")


def review_lists(pages: DataFrame) -> DataFrame:
    """Per page: names and ratings without the leading extras, titles and bodies."""
    t = select_text(pages, REVIEW_SELECTORS, keep=("page_id", "url"))
    drop = LEADING_EXTRAS + 1
    return t.select(
        "page_id",
        "url",
        "banner",
        F.slice("names", drop, 1 << 30).alias("names"),
        F.transform("titles", strip_newlines).alias("titles"),
        F.slice("ratings", drop, 1 << 30).alias("ratings"),
        F.transform("bodies", strip_newlines).alias("bodies"),
    )


def aligned_reviews(lists: DataFrame) -> DataFrame:
    """Row i of a page takes the i-th item of each list, NULL where a list is shorter."""
    z = lists.select("page_id", F.posexplode(F.arrays_zip("names", "titles", "ratings", "bodies")).alias("position", "r"))
    return z.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.names").alias("customer_name"),
        F.col("r.titles").alias("review_title"),
        F.col("r.ratings").alias("rating"),
        F.col("r.bodies").alias("review_body"),
    )


def alignment(lists: DataFrame) -> DataFrame:
    sizes = [F.size(c).cast("int") for c in ("names", "titles", "ratings", "bodies")]
    return lists.select(
        "page_id",
        sizes[0].alias("n_names"),
        sizes[1].alias("n_titles"),
        sizes[2].alias("n_ratings"),
        sizes[3].alias("n_bodies"),
        (F.least(*sizes) == F.greatest(*sizes)).alias("aligned"),
    )


def banner_count(banner: str) -> F.Column:
    """The number of reviews that a page's banner states: its last all-digit token, commas removed; else NULL."""
    text = F.coalesce(F.try_element_at(banner, F.lit(1)), F.lit(""))
    tokens = F.transform(F.split(F.trim(text), r"\s+"), lambda t: F.replace(t, F.lit(","), F.lit("")))
    digits = F.filter(tokens, lambda t: t.rlike(r"^[0-9]+$"))
    return F.when(F.size(digits) > 0, F.element_at(digits, -1).cast("long"))


def manifest(pages: DataFrame, per_page: int = REVIEWS_PER_PAGE) -> DataFrame:
    """All review-page URLs of each product, from the count on its first page: pages 1 to n // per_page + 1."""
    first = pages.filter(F.col("url").endswith("pageNumber=1"))
    lists = select_text(first, {"banner": REVIEW_SELECTORS["banner"]}, keep=("page_id", "url"))
    base = lists.select(F.substring_index("url", "?", 1).alias("product_url"), banner_count("banner").alias("n")).filter(F.col("n").isNotNull())
    pages_out = base.select("product_url", F.explode(F.sequence(F.lit(1).cast("long"), F.floor(F.col("n") / per_page).cast("long") + 1)).alias("page_number"))
    out = pages_out.select("product_url", F.col("page_number").cast("int").alias("page_number")).distinct()
    return out.withColumn("url", F.concat("product_url", F.lit("?pageNumber="), F.col("page_number").cast("string")))


def product_ratings(pages: DataFrame) -> DataFrame:
    """Mean rating of each product, and whether all reviews that its banners announce were read.

    Of a page stored more than once only the latest copy counts.  The copies are chosen before any page is parsed.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_last")).select("url", "_last.page_id", "_last.fetched_at")
    chosen = pages.join(latest, ["url", "page_id", "fetched_at"]).dropDuplicates(["url", "page_id", "fetched_at"])
    stars = F.transform("ratings", lambda r: F.regexp_extract(F.trim(F.translate(r, "\t\r\n", "   ")), r"^([0-9]+(?:\.[0-9]+)?) out of 5 stars$", 1).try_cast("double"))
    known = F.filter(stars, lambda x: x.isNotNull())
    read = review_lists(chosen).select(
        F.substring_index("url", "?", 1).alias("product_url"), banner_count("banner").alias("expected"),
        F.size(known).cast("long").alias("n"), F.aggregate(known, F.lit(0.0), lambda a, x: a + x).alias("total"),
    )
    out = read.groupBy("product_url").agg(F.count("*").alias("n_pages"), F.sum("n").alias("n_reviews"), F.sum("total").alias("_total"), F.max("expected").alias("expected_reviews"))
    complete = F.coalesce(F.col("n_reviews") == F.col("expected_reviews"), F.lit(False))
    return out.select("product_url", "n_pages", "n_reviews", F.try_divide("_total", "n_reviews").alias("mean_stars"), "expected_reviews", complete.alias("complete"))


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ratings(table(spark, base_dir, "review_pages"))


def review_page_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest(table(spark, base_dir, "review_pages"))


def page_alignment_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return alignment(review_lists(table(spark, base_dir, "review_pages")))


def review_page_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews of every page; the alignment flags and a 0-based indexed CSV are written too."""
    out_root = work_dir(spark, "review-pages")
    lists = review_lists(table(spark, base_dir, "review_pages"))
    lists.write.parquet(f"{out_root}/lists")
    stored = spark.read.parquet(f"{out_root}/lists")
    alignment(stored).write.parquet(f"{out_root}/alignment")
    rows = aligned_reviews(stored)
    write_csv(rows, f"{out_root}/reviews_csv", ["page_id", "position"], "row", start=0)
    return rows
