from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from quarry.llm import warc


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ROWS", 4)  # so that one URL's captures span blocks
    long, rows = "<p>é</p>" * 30, []
    for i in range(40):
        url = [None, "http://a.b.com/x?q=1#top", "https://A.b.com/x?q=1", "http://b.com/ü \n", "odd"][i % 5] if i % 3 else f"http://h{i}.org/"
        rows.append((100 - i, url, [None, "", "short", long, f"page {i}" * 40, "a\r\n\r\nb" * 50][i % 6]))
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x")).repartition(3)
    archive = warc.write_archive(df)
    assert len(archive.directory) > 5
    got = {int(r.page): r for r in warc.read_records(warc.look_up(archive, df)).collect()}
    assert len(got) == 40
    least = {}
    for page, _, html in rows:
        least[html] = min(page, least.get(html, page))
    for page, _, html in rows:
        raw, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        first = len(raw) < 100 or least[html] == page
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", str(least[html])))
        assert bytes(r.payload) == (raw if first else b"")
    one = spark.createDataFrame([("http://a.b.com/x?q=1",), ("http://absent.com/",)], "url string")
    pages = {int(r.page) for r in warc.read_records(warc.look_up(archive, one)).collect()}
    assert pages == {p for p, u, _ in rows if u and "b.com/x" in u}


def test_empty_table_and_keys(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.look_up(warc.write_archive(none), none)).count() == 0
    urls = spark.createDataFrame([("http://me@Blog.Example.com:80/A?b#c",), ("http://x.org",), (None,)], "url string")
    assert [r[0] for r in urls.select(warc.url_key("url")).collect()] == ["com,example,blog)/A?b", "org,x)", ""]


def test_reading_is_shared_and_repeated_rows_are_kept(spark, monkeypatch):
    monkeypatch.setattr(warc, "STRETCH", 1000)
    rows = [(i, f"http://a.org/{i}", f"page {i} " * 50) for i in range(60)] + [(0, "http://a.org/0", "page 0 " * 50)] * 2
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    records = warc.read_records(warc.look_up(warc.write_archive(df), df), tasks=6)
    shares = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 62 and len(shares) > 3
    assert [r.record_type for r in records.where("page = '0'").collect()] == ["response"] * 3
