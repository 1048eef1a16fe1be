"""Web archives with a two-level capture index.

Pages become WARC files, one gzip member per record, written by the tasks that hold the pages.  The index sorts all
captures by URL key (host reversed, so that a domain's pages lie together) and packs them into compressed blocks; a
sparse directory has the first and last key of each block.  A look-up searches the directory, opens the blocks that can
hold a key, and reads only the byte ranges of the records found.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import maybe_broadcast
from quarry.session import work_dir

BLOCK_ROWS = 3000
#: The directory has about this many blocks at most: they grow with the archive, so that the directory need not.
MOST_BLOCKS = 50_000
#: Payloads from this size on are stored once; equal ones refer to the first.
LEAST_REVISIT = 100
#: Bytes of an archive file that one task reads in a row.
STRETCH = 4 << 20


def url_key(url: Column | str) -> Column:
    """Sort key of a URL: lower-case host with its labels reversed, then path and query; '' for null."""
    c = F.col(url) if isinstance(url, str) else url
    host = F.lower(F.regexp_extract(c, r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(c, r"^[^:/?#]*://[^/?#]*", ""), r"(?s)#.*$", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


@dataclass
class Archive:
    """A written archive: its ``blocks`` of captures, and the directory as (first key, last key, block), sorted."""

    blocks: DataFrame
    directory: list[tuple[str, str, int]]


def _record(page: str, url: str | None, payload: bytes, digest: str, refers: str | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(page, safe='')}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{quote(refers, safe='')}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parsed(raw: bytes) -> tuple[str, str, str | None, bytes, int, str]:
    """Page, type, page referred to, stored payload, size and digest of the full payload."""
    head, _, body = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page, refers = (unquote(fields[k][10:-1]) if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if refers is None and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record of page {page} is damaged")
    return page, fields["WARC-Type"], refers, payload, size, digest


def write_archive(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> Archive:
    """Write ``pages`` as WARC files under the shared checkpoint folder, and index them.

    Of pages with equal payloads of at least 100 bytes, the one with the least id is a response and the others revisit
    it.  A null payload is empty; null URLs share the key ''.  Ids should be unique (rows that repeat the
    least id are responses too) and not null.  Other columns are not stored.
    """
    spark, root = pages.sparkSession, work_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id).alias("page"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated.write.parquet(f"{root}/repeated")
    rows = rows.join(maybe_broadcast(spark.read.parquet(f"{root}/repeated")), "digest", "left")
    rows = rows.select(F.col("page").cast("string"), "url", url_key("url").alias("key"), "payload", "digest", F.when(F.col("origin") != F.col("page"), F.col("origin")).cast("string").alias("refers"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(root)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0  # a task that runs again writes a file of its own
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for row in batch.select(["page", "url", "payload", "digest", "refers"]).to_pylist():
                    pack = zlib.compressobj(4, wbits=31)
                    member = pack.compress(_record(row["page"], row["url"], row["payload"].encode(), row["digest"], row["refers"])) + pack.flush()
                    out.write(member)
                    found.append((at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([name] * len(found), pa.string()), pa.array([x for x, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())], names=["key", "file", "start", "size"])

    rows.mapInArrow(store, "key string, file string, start long, size long").write.parquet(f"{root}/captures")
    return _indexed(spark.read.parquet(f"{root}/captures"), root)


def _indexed(captures: DataFrame, root: str) -> Archive:
    block_rows = max(BLOCK_ROWS, captures.count() // MOST_BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while block := list(islice(lines, block_rows)):
            body = zlib.compress("\n".join(map(json.dumps, block)).encode())
            yield pa.RecordBatch.from_pylist([{"first": block[0][0], "last": block[-1][0], "body": body}])

    blocks = captures.sort("key", "file", "start").select("key", "file", "start", "size").mapInArrow(pack, "first string, last string, body binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).withColumn("root", F.lit(root)).write.parquet(f"{root}/index")
    stored = captures.sparkSession.read.parquet(f"{root}/index")
    return Archive(stored, sorted(tuple(r) for r in stored.select("first", "last", "block").collect()))


def look_up(archive: Archive, urls: DataFrame, url: str = "url") -> DataFrame:
    """Where the captures of ``urls`` lie: ``key``, ``root``, ``file``, ``start`` and ``size`` for each capture.

    URLs with the same key count once; those without a capture give no row.  Only index blocks that may hold a wanted key
    are read.
    """
    spark = urls.sparkSession
    places = spark.sparkContext.broadcast(archive.directory)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = places.value
        first, last = [x[0] for x in directory], [x[1] for x in directory]
        for batch in batches:
            hits = [(directory[i][2], key) for key in batch.column(0).to_pylist() for i in range(bisect_left(last, key), bisect_right(first, key))]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in hits], pa.int64()), pa.array([k for _, k in hits], pa.string())], names=["block", "key"])

    def read(block: pa.Table, keys: pa.Table) -> pa.Table:
        found: list[list] = [[], [], [], [], []]
        if block.num_rows and keys.num_rows:
            lines = [json.loads(x) for x in zlib.decompress(block["body"][0].as_py()).split(b"\n")]
            sorted_keys = [x[0] for x in lines]
            for key in keys["key"].to_pylist():
                for line in lines[bisect_left(sorted_keys, key) : bisect_right(sorted_keys, key)]:
                    for column, value in zip(found, (key, block["root"][0].as_py(), *line[1:])):
                        column.append(value)
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(found, kinds)], names=["key", "root", "file", "start", "size"])

    path = work_dir(spark, "wanted-keys")
    urls.select(url_key(url).alias("key")).distinct().mapInArrow(search, "block long, key string").write.parquet(path)
    wanted = spark.read.parquet(path)
    named = F.broadcast(wanted.select("block").distinct())  # no more than the directory has
    return archive.blocks.join(named, "block", "left_semi").groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(read, "key string, root string, file string, start long, size long")


def read_records(captures: DataFrame, tasks: int | None = None) -> DataFrame:
    """Read the records at the places that :func:`look_up` found; only their byte ranges are read.

    ``tasks`` share the work, stretches of ``STRETCH`` bytes of a file at a time; by default as many as the session has
    shuffle partitions.

    Returns ``page`` (the id as text), ``record_type``, ``refers_to`` (for revisits), ``payload`` (as stored: empty for
    revisits), ``payload_bytes`` and ``payload_digest`` (SHA-256), both of the full payload.  A damaged record is an error.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source, files = None, None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if (row["root"], row["file"]) != name:
                    if source:
                        source.close()
                    name = row["root"], row["file"]
                    files, folder = fs.FileSystem.from_uri(row["root"])
                    source = files.open_input_file(f"{folder}/{row['file']}")
                source.seek(row["start"])
                rows.append(_parsed(zlib.decompress(source.read(row["size"]), wbits=31)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["page", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])
        if source:
            source.close()

    tasks = tasks or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.select("root", "file", "start", "size").repartition(tasks, "file", F.floor(F.col("start") / STRETCH)).sortWithinPartitions("file", "start")
    return ordered.mapInArrow(fetch, "page string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")
