"""Election reshaping: harmonise county keys, join two vintages, totals, margins, pages.

Two county tables use different spellings for a few counties; the 2020 side is
harmonised before an inner join on the ``state,county`` key.  State totals and
margins are long tables (party x year), and margins are attached to map polygon
vertices for drawing.  The 2020 numbers can also be extracted from stored results
pages, whose number cells come in blocks of one header plus one cell per county.

All tables here are small per state, but nothing assumes it: joins are plain
equi-joins that Catalyst plans (broadcast under its size threshold, shuffle
otherwise), and page parsing runs per Arrow batch on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import parse_grouped_number, title_case, vote_margin
from quarry.operators.pages import select_text
from quarry.sources.sinks import write_csv
from quarry.session import work_dir
from quarry.tables import table

STATES = ["aldora", "kestrel", "north varena", "pellin", "yarrow"]

# County spellings of the 2020 sources mapped to the crosswalk's spelling.
COUNTY_FIXES = {"dekalb": "de kalb"}
# Prefixes rewritten the same way ('st. clair' is 'st clair' in the crosswalk).
PREFIX_FIXES = {"st. ": "st "}

RESULTS_URL = "https://results.example.invalid/politics/{}-results"

# Markup of the stored results pages.
RESULTS_SELECTORS = {
    "names": "div.jsx-1858457747 .jsx-1505179373 div.publico-txt",
    "cells": "div.jsx-1858457747 div.jsx-3437879980",
    "candidates": "div.jsx-1858457747 span.jsx-4189516194",
}
# Trailing names that are not counties (totals rows), per state page.
TRAILING_NON_COUNTIES = {"kestrel": 2, "yarrow": 3}


def state_of(key: Column | str) -> Column:
    """Text before the first comma of a 'state,county' key."""
    c = F.col(key) if isinstance(key, str) else key
    return F.substring_index(c, ",", 1)


def harmonise_county(key: Column | str, fixes: Mapping[str, str] = COUNTY_FIXES, prefixes: Mapping[str, str] = PREFIX_FIXES) -> Column:
    """Rewrite the county part of a 'state,county' key to the crosswalk's spelling."""
    c = F.col(key) if isinstance(key, str) else key
    state = F.substring_index(c, ",", 1)
    county = F.regexp_extract(c, r"^[^,]*,(.*)$", 1)
    fixed = county
    for old, new in prefixes.items():
        fixed = F.when(fixed.startswith(old), F.concat(F.lit(new), fixed.substr(F.lit(len(old) + 1), F.length(fixed)))).otherwise(fixed)
    mapping = F.create_map(*[x for k, v in fixes.items() for x in (F.lit(k), F.lit(v))])
    fixed = F.coalesce(F.try_element_at(mapping, fixed), fixed)
    return F.when(F.instr(c, ",") > 0, F.concat(state, F.lit(","), fixed)).otherwise(c)


def votes_2016_by_key(v2016: DataFrame, fips: DataFrame) -> DataFrame:
    """2016 results keyed by the crosswalk's 'state,county' name."""
    return v2016.join(fips, v2016["fips_code"].try_cast("int") == fips["fips"]).select(
        F.col("polyname").alias("state_county"), "total_2016", "dem_2016", "gop_2016"
    )


def join_vintages(v2016_keyed: DataFrame, v2020: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Inner join of both years on the harmonised key, for the chosen states."""
    right = v2020.select(
        harmonise_county("state_county").alias("state_county"),
        (F.col("gop_2020") + F.col("dem_2020") + F.col("others_2020")).alias("total_2020"),
        "dem_2020",
        "gop_2020",
    ).filter(state_of("state_county").isin(list(states)))
    left = v2016_keyed.filter(state_of("state_county").isin(list(states)))
    out = left.join(right, "state_county")
    return out.select("state_county", "total_2016", "dem_2016", "gop_2016", "total_2020", "dem_2020", "gop_2020").orderBy(
        "state_county"
    )


def state_totals(joined: DataFrame) -> DataFrame:
    """Long (state, party, year, vote) sums of the county table."""
    sums = joined.groupBy(title_case(state_of("state_county")).alias("state")).agg(
        *[F.sum(F.col(f"{p}_{y}").cast("double")).alias(f"{p}_{y}") for p in ("dem", "gop") for y in (2016, 2020)]
    )
    return sums.unpivot("state", [f"{p}_{y}" for p in ("dem", "gop") for y in (2016, 2020)], "party_year", "vote").select(
        "state",
        F.regexp_extract("party_year", r"^([a-z]+)_", 1).alias("party"),
        F.regexp_extract("party_year", r"_([0-9]+)$", 1).cast("int").alias("year"),
        "vote",
    )


def leading_party(dem: str, gop: str) -> Column:
    return F.when(F.col(dem) > F.col(gop), "dem").when(F.col(dem) < F.col(gop), "gop").when(F.col(dem) == F.col(gop), "tie")


def flips(votes_2016: DataFrame, votes_2020: DataFrame) -> DataFrame:
    """Margins, swing and winners of every state and county that voted in both years; ``flipped`` if the winners differ.

    Both inputs have a harmonised ``state_county``.  A state's votes include counties that the other year lacks.
    """
    years = {2016: votes_2016, 2020: votes_2020}
    levels = []
    for level, area in (("county", F.col("state_county")), ("state", state_of("state_county"))):
        sums = [df.groupBy(area.alias("area")).agg(*[F.sum(f"{c}_{y}").alias(f"{c}_{y}") for c in ("total", "dem", "gop")]) for y, df in years.items()]
        levels.append(sums[0].join(sums[1], "area").withColumn("level", F.lit(level)))
    margins = {f"margin_{y}": vote_margin(f"dem_{y}", f"gop_{y}", f"total_{y}") for y in years}
    winners = {f"winner_{y}": leading_party(f"dem_{y}", f"gop_{y}") for y in years}
    out = levels[0].unionByName(levels[1]).withColumns(margins | winners)
    return out.select(
        "level", "area", *margins, (F.col("margin_2020") - F.col("margin_2016")).alias("swing"), *winners,
        (F.col("winner_2016") != F.col("winner_2020")).alias("flipped"),
    )


def election_flip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """States and counties whose leading party changed between the elections, and how far the vote swung."""
    v2020 = table(spark, base_dir, "county_votes_2020").select(
        harmonise_county("state_county").alias("state_county"), "dem_2020", "gop_2020", (F.col("gop_2020") + F.col("dem_2020") + F.col("others_2020")).alias("total_2020")
    )
    return flips(votes_2016_by_key(table(spark, base_dir, "county_votes_2016"), table(spark, base_dir, "county_fips")), v2020)


def margins_on_vertices(joined: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each county's (dem - gop) / total per year on its polygon vertices, long by year."""
    m = joined.select(
        "state_county",
        vote_margin("dem_2016", "gop_2016", "total_2016").alias("m2016"),
        vote_margin("dem_2020", "gop_2020", "total_2020").alias("m2020"),
    )
    verts = shapes.select(F.concat_ws(",", "region", "subregion").alias("state_county"), "long", "lat", "poly_group", "point_order")
    j = m.join(verts, "state_county")
    long = j.unpivot(["state_county", "long", "lat", "poly_group", "point_order"], ["m2016", "m2020"], "_y", "margin")
    return long.select(
        "state_county", "long", "lat", "poly_group", "point_order",
        F.substring("_y", 2, 4).cast("int").alias("year"), F.col("margin").cast("double").alias("margin"),
    )


def page_urls(shapes: DataFrame, template: str = RESULTS_URL) -> DataFrame:
    """One results-page URL per distinct region, spaces turned into hyphens."""
    regions = shapes.select("region").distinct()
    prefix, suffix = template.split("{}")
    return regions.select("region", F.concat(F.lit(prefix), F.replace("region", F.lit(" "), F.lit("-")), F.lit(suffix)).alias("url"))


def extract_results(pages: DataFrame, trim_tail: Mapping[str, int] = TRAILING_NON_COUNTIES) -> DataFrame:
    """County vote counts from stored results pages: one row per page and county.

    With n counties the number cells come in blocks of n + 1 (a header, then one
    cell per county); block 0 and 1 are the two main candidates and blocks 2 to
    candidates - 1 sum to ``others``.
    """
    texts = select_text(pages, RESULTS_SELECTORS, keep=("page_id", "url"))
    state = F.replace(F.regexp_extract("url", r"/politics/(.*)-results", 1), F.lit("-"), F.lit(" "))
    trim_map = F.create_map(*[x for k, v in trim_tail.items() for x in (F.lit(k), F.lit(v))]) if trim_tail else None
    trim = F.coalesce(F.try_element_at(trim_map, state), F.lit(0)) if trim_map is not None else F.lit(0)
    t = texts.select(
        "page_id", state.alias("state"), "names", "cells", (F.size("candidates") / 2).cast("int").alias("n_cand"), trim.alias("_trim")
    )
    t = t.withColumn("n", F.greatest(F.size("names") - F.col("_trim"), F.lit(0)))
    t = t.withColumn("kept", F.slice("names", 1, F.col("n")))
    rows = t.select("page_id", "state", "cells", "n", "n_cand", F.posexplode("kept").alias("i", "name"))

    def cell(block: Column) -> Column:
        return parse_grouped_number(F.try_element_at(F.col("cells"), block * (F.col("n") + 1) + F.col("i") + 2))

    others = F.when(F.col("n_cand") <= 2, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(2), F.col("n_cand") - 1), F.lit(0.0), lambda acc, b: acc + F.coalesce(cell(b), F.lit(0.0)))
    )
    name = F.lower(F.replace("name", F.lit("100% in"), F.lit("")))
    return rows.select(
        "page_id",
        F.concat(F.col("state"), F.lit(","), name).alias("state_county"),
        cell(F.lit(0)).alias("votes_1"),
        cell(F.lit(1)).alias("votes_2"),
        others.alias("others"),
    )


def latest_page_rows(extracted: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of the latest fetch of each page url (ties: the larger page id)."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = pages.select("page_id", "url", "fetched_at").withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("page_id")
    return extracted.join(latest, "page_id", "left_semi")


# ---------------------------------------------------------------- registered queries


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    keyed = votes_2016_by_key(table(spark, base_dir, "county_votes_2016"), table(spark, base_dir, "county_fips"))
    return join_vintages(keyed, table(spark, base_dir, "county_votes_2020"))


def county_vote_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined county table, written together with its state totals and map table."""
    out_root = work_dir(spark, "election")
    joined = _joined(spark, base_dir)
    joined.write.parquet(f"{out_root}/county_votes")
    stored = spark.read.parquet(f"{out_root}/county_votes")
    state_totals(stored).write.parquet(f"{out_root}/state_totals")
    margins_on_vertices(stored, table(spark, base_dir, "county_shapes")).write.parquet(f"{out_root}/margin_vertices")
    return stored.orderBy("state_county")


def state_vote_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_totals(_joined(spark, base_dir))


def county_margin_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return margins_on_vertices(_joined(spark, base_dir), table(spark, base_dir, "county_shapes"))


def results_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_urls(table(spark, base_dir, "county_shapes"))


def results_page_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of all pages stacked; also written as a header CSV with a 1-based row number."""
    out_root = work_dir(spark, "results-2020")
    extract_results(table(spark, base_dir, "results_pages")).write.parquet(f"{out_root}/rows")  # pages are parsed once
    rows = spark.read.parquet(f"{out_root}/rows")
    write_csv(rows, f"{out_root}/csv", ["page_id", "state_county"], "row", start=1)
    return rows


def results_pages_county_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """2020 counts from the latest fetch of each results page, joined to the 2016 side."""
    pages = table(spark, base_dir, "results_pages")
    latest = latest_page_rows(extract_results(pages), pages)
    v2020 = latest.select("state_county", F.col("votes_1").alias("gop_2020"), F.col("votes_2").alias("dem_2020"), F.col("others").alias("others_2020"))
    out_root = work_dir(spark, "results-join")
    write_csv(v2020, f"{out_root}/county_2020_csv", ["state_county"], "row", start=1)
    keyed = votes_2016_by_key(table(spark, base_dir, "county_votes_2016"), table(spark, base_dir, "county_fips"))
    joined = join_vintages(keyed, v2020)
    joined.write.parquet(f"{out_root}/county_votes")
    return spark.read.parquet(f"{out_root}/county_votes").orderBy("state_county")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HARMONISED_2020 = """
SELECT CASE WHEN strpos(state_county, ',') > 0 THEN
         split_part(state_county, ',', 1) || ',' ||
         CASE WHEN regexp_extract(state_county, '^[^,]*,(.*)$', 1) = 'dekalb' THEN 'de kalb'
              WHEN starts_with(regexp_extract(state_county, '^[^,]*,(.*)$', 1), 'st. ')
                THEN 'st ' || substr(regexp_extract(state_county, '^[^,]*,(.*)$', 1), 5)
              ELSE regexp_extract(state_county, '^[^,]*,(.*)$', 1) END
       ELSE state_county END AS state_county,
       gop_2020 + dem_2020 + others_2020 AS total_2020, dem_2020, gop_2020
FROM county_votes_2020
"""

COUNTY_VOTE_JOIN_SQL = """
WITH l AS (
  SELECT f.polyname AS state_county, total_2016, dem_2016, gop_2016
  FROM county_votes_2016 v JOIN county_fips f ON TRY_CAST(v.fips_code AS INTEGER) = f.fips),
r AS (""" + _HARMONISED_2020 + """)
SELECT l.state_county, total_2016, dem_2016, gop_2016, total_2020, dem_2020, gop_2020
FROM l JOIN r ON l.state_county = r.state_county
WHERE split_part(l.state_county, ',', 1) IN ('aldora', 'kestrel', 'north varena', 'pellin', 'yarrow')
ORDER BY l.state_county
"""

STATE_VOTE_TOTALS_SQL = """
WITH j AS (""" + COUNTY_VOTE_JOIN_SQL + """),
s AS (SELECT split_part(state_county, ',', 1) AS st, sum(dem_2016)::DOUBLE AS dem_2016, sum(gop_2016)::DOUBLE AS gop_2016,
             sum(dem_2020)::DOUBLE AS dem_2020, sum(gop_2020)::DOUBLE AS gop_2020 FROM j GROUP BY 1)
SELECT array_to_string(list_transform(string_split(st, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS state,
       party, year, vote
FROM (
  SELECT st, 'dem' AS party, 2016 AS year, dem_2016 AS vote FROM s
  UNION ALL SELECT st, 'gop', 2016, gop_2016 FROM s
  UNION ALL SELECT st, 'dem', 2020, dem_2020 FROM s
  UNION ALL SELECT st, 'gop', 2020, gop_2020 FROM s)
"""

COUNTY_MARGIN_MAP_SQL = """
WITH j AS (""" + COUNTY_VOTE_JOIN_SQL + """),
m AS (SELECT state_county,
             CASE WHEN total_2016 = 0 THEN NULL ELSE (dem_2016 - gop_2016) / total_2016::DOUBLE END AS m2016,
             CASE WHEN total_2020 = 0 THEN NULL ELSE (dem_2020 - gop_2020) / total_2020 END AS m2020 FROM j),
v AS (SELECT region || ',' || subregion AS state_county, long, lat, poly_group, point_order FROM county_shapes)
SELECT m.state_county, long, lat, poly_group, point_order, 2016 AS year, m2016 AS margin FROM m JOIN v USING (state_county)
UNION ALL
SELECT m.state_county, long, lat, poly_group, point_order, 2020 AS year, m2020 AS margin FROM m JOIN v USING (state_county)
"""

RESULTS_PAGE_URLS_SQL = """
SELECT DISTINCT region, 'https://results.example.invalid/politics/' || replace(region, ' ', '-') || '-results' AS url
FROM county_shapes
"""

ELECTION_FLIP_REPORT_SQL = """
WITH a AS (SELECT polyname AS k, total_2016 AS t, dem_2016 AS d, gop_2016 AS g FROM county_votes_2016 JOIN county_fips ON TRY_CAST(fips_code AS INTEGER) = fips),
b AS (
  SELECT split_part(state_county, ',', 1) || ',' || CASE WHEN c = 'dekalb' THEN 'de kalb' ELSE regexp_replace(c, '^st\\. ', 'st ') END AS k,
         gop_2020 + dem_2020 + others_2020 AS t, dem_2020 AS d, gop_2020 AS g
  FROM (SELECT *, substr(state_county, strpos(state_county, ',') + 1) AS c FROM county_votes_2020)),
x AS (SELECT 'county' AS level, k AS area, t, d, g FROM a UNION ALL SELECT 'state', split_part(k, ',', 1), t, d, g FROM a),
y AS (SELECT 'county' AS level, k AS area, t, d, g FROM b UNION ALL SELECT 'state', split_part(k, ',', 1), t, d, g FROM b),
p AS (SELECT level, area, sum(t) AS t, sum(d) AS d, sum(g) AS g FROM x GROUP BY ALL),
q AS (SELECT level, area, sum(t) AS t, sum(d) AS d, sum(g) AS g FROM y GROUP BY ALL),
m AS (SELECT level, area, (p.d - p.g) / nullif(p.t, 0) AS margin_2016, (q.d - q.g) / nullif(q.t, 0) AS margin_2020,
             CASE WHEN p.d > p.g THEN 'dem' WHEN p.d < p.g THEN 'gop' ELSE 'tie' END AS winner_2016,
             CASE WHEN q.d > q.g THEN 'dem' WHEN q.d < q.g THEN 'gop' ELSE 'tie' END AS winner_2020
      FROM p JOIN q USING (level, area))
SELECT level, area, margin_2016, margin_2020, margin_2020 - margin_2016 AS swing, winner_2016, winner_2020, winner_2016 <> winner_2020 AS flipped FROM m
"""
