"""Page extraction on small pages written for the test (made-up markup, not real sites)."""

from __future__ import annotations

import datetime as dt

from quarry.operators.pages import extract_texts, parse_selector, select_text
from quarry.plans.review_pages import aligned_reviews, alignment, manifest, product_ratings, review_lists

PAGE = """<html><head><script>var x = '</p><span class="a">not text</span>';</script></head>
<body><div class="box"><span class="a b">one &amp; <b>bold</b></span>
<span class="a">two</span><p>para <b>unclosed</p>
<div id="x"><span data-hook="body">
in body
</span></div></div><span class="a">outside</span></body></html>"""


def test_selectors_parse():
    steps = parse_selector("div.box span[data-hook=body]")
    assert steps[0] == {"tag": "div", "id": None, "classes": ["box"], "attrs": {}}
    assert steps[1]["attrs"] == {"data-hook": "body"}


def test_extract_texts_document_order_and_descendants():
    out = extract_texts(PAGE, {"a": "span.a", "in_box": "div.box span.a", "body": "#x span[data-hook=body]", "b": "b"})
    assert out["a"] == ["one & bold", "two", "outside"]
    assert out["in_box"] == ["one & bold", "two"]
    assert out["body"] == ["\nin body\n"]
    # The unclosed <b> runs to where its parent paragraph closes.
    assert out["b"] == ["bold", "unclosed"]


def test_extract_texts_empty_page():
    assert extract_texts(None, {"a": "span"}) == {"a": []}


REVIEW_PAGE = """<div id="filter-info-section"><span>Showing 1-10 of 1,234 reviews</span></div>
<span class='a-profile-name'>Side A</span><i class='review-rating'><span>5.0 out of 5 stars</span></i>
<span class='a-profile-name'>Side B</span><i class='review-rating'><span>4.0 out of 5 stars</span></i>
<span class='a-profile-name'>Rev One</span><i class='review-rating'><span>1.0 out of 5 stars</span></i>
<a class='review-title-content'>
<span>Bad</span>
</a><span data-hook="review-body">
<span>it broke &amp; leaked</span>
</span>
<span class='a-profile-name'>Rev Two</span><i class='review-rating'><span>2.0 out of 5 stars</span></i>
<span data-hook="review-body">
<span> spaced </span>
</span>"""


def test_review_lists_alignment_and_manifest(spark):
    pages = spark.createDataFrame(
        [(1, "https://shop.invalid/r/P1?pageNumber=1", REVIEW_PAGE), (2, "https://shop.invalid/r/P1?pageNumber=2", "<html></html>")],
        "page_id long, url string, html string",
    )
    lists = review_lists(pages)
    rows = {(r["page_id"], r["position"]): r for r in aligned_reviews(lists).collect()}
    assert rows[(1, 0)]["customer_name"] == "Rev One"
    assert rows[(1, 0)]["review_title"] == "Bad"
    assert rows[(1, 0)]["review_body"] == "it broke & leaked"
    assert rows[(1, 1)]["review_title"] is None
    assert rows[(1, 1)]["review_body"] == " spaced "
    flags = {r["page_id"]: r for r in alignment(lists).collect()}
    assert (flags[1]["n_names"], flags[1]["n_titles"], flags[1]["aligned"]) == (2, 1, False)
    assert flags[2]["aligned"] is True
    urls = manifest(pages).collect()
    assert len(urls) == 1234 // 10 + 1
    assert {r["page_number"] for r in urls} == set(range(1, 125))


def test_select_text_keeps_rows_without_matches(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>"), (2, None)], "page_id long, html string")
    out = {r["page_id"]: r["hits"] for r in select_text(pages, {"hits": "span"}).collect()}
    assert out == {1: [], 2: []}


def test_product_ratings_use_the_latest_copy_of_each_page(spark):
    def page(stars, banner="Showing 1-2 of 1,003 reviews"):  # made-up markup
        ratings = "".join(f'<i class="review-rating">{s}</i>' for s in ["5.0 out of 5 stars"] * 2 + stars)
        return f'<div id="filter-info-section">{banner}</div>{ratings}'

    day = dt.datetime(2024, 1, 1)
    rows = [
        (1, "s/a?pageNumber=1", page(["1.0 out of 5 stars"]), day),
        (2, "s/a?pageNumber=1", page(["4.0 out of 5 stars", "\n 3.0 out of 5 stars "]), day),
        (3, "s/a?pageNumber=2", page(["2.0 out of 5 stars", "no stars"], "Showing 3 of 3 reviews"), day),
        (3, "s/a?pageNumber=2", page(["2.0 out of 5 stars", "no stars"], "Showing 3 of 3 reviews"), day),
        (4, "s/b", page([], "none"), day),
        (5, "s/c?x", page(["5.0 out of 5 stars"], "1 review"), day),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp")
    got = {r.product_url: tuple(r)[1:] for r in product_ratings(df).collect()}
    assert got == {"s/a": (2, 3, 3.0, 1003, False), "s/b": (1, 0, None, None, False), "s/c": (1, 1, 5.0, 1, True)}
