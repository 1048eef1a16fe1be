"""Near-duplicate embeddings by lattice hashing.

Each vector is projected at random to eight dimensions and rounded to the nearest point of the E8 lattice, in several
tables.  Vectors that point the same way land on the same point or on neighbouring ones, so a vector is filed under its
own point and under its nearest neighbours.  Vectors that share a point and have similar signs form candidate groups;
within a group every cosine is computed.

The lattice gets finer as the largest label grows, so that chance meetings stay few; the number of tables follows from a
simulation of vectors at exactly the wanted cosine, so that the share of links found does not change with the size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.cells import in_cells, whole_cells
from quarry.llm.components import connected_components, least_linked
from quarry.llm.words import mixed
from quarry.session import work_dir

#: Neighbouring lattice points that a vector is filed under, beside its own.
PROBES = 8
#: Vectors of a label that share a lattice point by chance, on average.
MEETINGS = 4
#: Share of links at exactly the least cosine that may be missed by the tables.
MISSED = 0.001

#: The 240 shortest vectors of the E8 lattice: two coordinates of 1 or -1, or eight halves with an even number of minuses.
NEAREST = np.array(
    [[s if k == i else t if k == j else 0.0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [h for h in product((0.5, -0.5), repeat=8) if np.prod(h) > 0]
)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole coordinates with an even sum: if the sum is odd, the worst rounding goes the other way."""
    whole = np.rint(x)
    rest = x - whole
    odd = np.flatnonzero(whole.sum(1) % 2)
    worst = np.abs(rest[odd]).argmax(1)
    whole[odd, worst] += np.where(rest[odd, worst] < 0, -1, 1)
    return whole


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight coordinates."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def lattice_keys(x: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """A 64-bit key for the lattice point of each row, and for the ``probes`` points next nearest to it.

    Rows of more than eight coordinates are rounded eight at a time; their neighbours differ in one of these groups.
    """
    n, groups = len(x), x.shape[1] // 8
    parts = x.reshape(-1, 8)
    points = nearest_point(parts)
    weights = np.random.default_rng(8).integers(0, 1 << 63, (groups, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    twice = (2 * points).astype(np.int64).view(np.uint64).reshape(n, groups, 8)
    home = (twice * weights).sum((1, 2), dtype=np.uint64)
    nearness = ((parts - points) @ NEAREST.T).reshape(n, -1)
    steps = np.argpartition(-nearness, probes - 1, axis=1)[:, :probes]
    moves = ((2 * NEAREST).astype(np.int64).view(np.uint64)[None] * weights[:, None]).sum(2, dtype=np.uint64).ravel()
    return mixed(np.concatenate([home[:, None], home[:, None] + moves[steps]], axis=1))


def plan_tables(most: int, cosine: float) -> tuple[int, float, int]:
    """Lattices per key, their scale, and the number of tables, for labels of up to ``most`` vectors."""
    rng = np.random.default_rng(5)
    best = None
    for groups in (1, 2, 3, 4):
        # Two random directions meet at scale s with a chance of 1 / ((4 pi)^4 s^8) for each lattice.
        scale = (max(4.0, most / MEETINGS) ** (1 / groups) / (4 * math.pi) ** 4) ** 0.125
        a = rng.standard_normal((2000, 8 * groups))
        b = cosine * a + math.sqrt(max(0.0, 1 - cosine**2)) * rng.standard_normal(a.shape)
        one, two = lattice_keys(a * scale), lattice_keys(b * scale)
        caught = np.mean([bool(set(x) & set(y)) for x, y in zip(one.tolist(), two.tolist())])
        tables = max(1, math.ceil(math.log(MISSED) / math.log(1 - min(max(caught, 1e-4), 0.999))))
        if best is None or tables < best[2]:
            best = groups, scale, tables
    return best


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for each length of vector; rows without a direction are left out."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    at = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)  # null components become NaN
    sizes = np.where(column.is_null().to_numpy(zero_copy_only=False), 0, np.diff(at))
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        x = values[at[rows][:, None] + np.arange(size)]
        top = np.abs(x).max(1)
        good = np.isfinite(top) & (top > 0)
        x = x[good] / top[good][:, None]
        yield rows[good], x / np.sqrt((x * x).sum(1))[:, None]


def _links(cells: np.ndarray, side: np.ndarray, close) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same (sorted) cell for which ``close(i, j)`` holds, by their distance in the table."""
    left, step = np.arange(len(cells)), 1
    while True:
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            return
        pair = left[(side[left] < 0) | (side[left] != side[left + step])]
        pair = pair[close(pair, pair + step)]
        yield pair, pair + step
        step += 1


def _stars(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs connect, without holding all pairs at once."""
    a, b, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for x, y in pairs:
        a.append(x)
        b.append(y)
        held += len(x)
        if held > 1 << 20:
            node, root = least_linked(np.concatenate(a), np.concatenate(b))
            a, b, held = [node], [root], 0
    node, root = least_linked(np.concatenate(a), np.concatenate(b))
    return node[node != root], root[node != root]


def _candidates(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links (``a``, ``b``) between the ``row`` numbers of vectors that share a lattice point and most of 128 signs."""
    most = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    groups, scale, tables = plan_tables(most, cosine)
    angle = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    apart = 128 * angle + 5 * math.sqrt(128 * angle * (1 - angle))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, label = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for rows, x in unit_vectors(batch.column(2)):
                random = np.random.default_rng([12, x.shape[1]])
                signs = np.packbits(x @ random.standard_normal((x.shape[1], 128)) > 0, axis=1).view(np.int64)
                for table in range(tables):
                    found = lattice_keys(scale * (x @ random.standard_normal((x.shape[1], 8 * groups))))
                    found = mixed(found + (label[rows] ^ np.uint64(table << 32))[:, None]).view(np.int64)
                    each = found.shape[1]
                    yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), *(pa.array(np.repeat(c, each)) for c in (number[rows], signs[:, 0], signs[:, 1]))], names=["point", "row", "s0", "s1"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            cell, side, row, s0, s1 = (c.to_numpy() for c in cells.columns)
            alike = lambda i, j: np.bitwise_count((s0[i] ^ s0[j]).view(np.uint64)) + np.bitwise_count((s1[i] ^ s1[j]).view(np.uint64)).astype(np.int64) <= apart
            a, b = _stars((row[i], row[j]) for i, j in _links(cell, side, alike))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    filed = vectors.select("row", "label", "vector").mapInArrow(keys, "point long, row long, s0 long, s1 long")
    return in_cells(filed, "point", "row").select("cell", "side", "row", "s0", "s1").mapInArrow(compare, "a long, b long")


def near_duplicate_vectors(docs: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93) -> DataFrame:
    """One row per input row: id, ``n_links`` (other vectors linked to it), ``component_id`` and ``kept``.

    Vectors of the same label and length are linked when their cosine, in double precision, is at least ``cosine``.
    ``component_id`` is the least id that links reach from a row, its own included, and ``kept`` marks the row that
    bears it.  Rows without a label, and vectors that are null, empty, zero or hold a null or non-finite component, link
    with nothing and are kept.  Copies of a vector are compared once and count as links of each other.  A null id is
    never the least one; rows with a null id are kept when their group has no other id.  Other columns are not read.
    """
    spark = docs.sparkSession
    # Two hashes name a vector, so that its copies need not carry it along.
    rows = docs.select(F.col(id).alias("id"), F.col(label).alias("tag"), F.col(vector).alias("vector"))
    name = [F.xxhash64("tag", "vector").alias("h0"), F.xxhash64(F.lit("second"), "vector", "tag").alias("h1")]
    path = work_dir(spark, "distinct-vectors")
    distinct = rows.where("tag is not null and vector is not null").groupBy("tag", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    distinct.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("tag").alias("label"), "vector", "least", "copies", *name).write.parquet(path)
    vectors = spark.read.parquet(path)

    groups = connected_components(_candidates(vectors, cosine)).withColumnRenamed("node", "row")
    members = vectors.select("row", "vector", "copies").join(groups, "row")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cell, side, row, copies = (table[c].to_numpy() for c in ("cell", "side", "row", "copies"))
            for at, x in unit_vectors(table["vector"]):
                edges = np.flatnonzero(np.diff(cell[at], prepend=cell[at[0]] - 1 if len(at) else 0, append=cell[at[-1]] + 1 if len(at) else 0))
                for begin, end in zip(edges[:-1], edges[1:]):
                    here, y, linked = at[begin:end], x[begin:end], np.zeros(end - begin, np.int64)

                    def close() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                        for low in range(0, len(y), 512):
                            part = slice(low, low + 512)
                            near = (y[part] @ y.T >= cosine) & ((side[here[part], None] < 0) | (side[here[part], None] != side[here]))
                            near[np.arange(len(near)), np.arange(low, low + len(near))] = False
                            linked[part] = near @ copies[here]
                            i, j = np.nonzero(near)
                            yield row[here[low + i]], row[here[j]]

                    a, b = _stars(close())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([row[here], a])), pa.array(np.concatenate([row[here], b])), pa.array(np.concatenate([linked, np.zeros(len(a), np.int64)]))],
                        names=["a", "b", "links"],
                    )

    path = work_dir(spark, "vector-links")
    in_cells(members, "root", "row").select("cell", "side", "row", "copies", "vector").mapInArrow(verify, "a long, b long, links long").write.parquet(path)
    links = spark.read.parquet(path)
    counts = links.where("a = b").groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "row")
    roots = connected_components(links.where("a <> b")).withColumnRenamed("node", "row")

    grouped = vectors.select("row", "least", "copies", "h0", "h1").join(roots, "row", "left").join(counts, "row", "left").withColumn("root", F.coalesce("root", "row"))
    lowest = grouped.groupBy("root").agg(F.min("least").alias("component"))
    known = grouped.join(lowest, "root").select("h0", "h1", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    has_way = F.col("tag").isNotNull() & F.exists("vector", lambda v: v != 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    marked = rows.select("id", F.coalesce(has_way, F.lit(False)).alias("has_way"), *name)
    found = marked.join(known, ["h0", "h1"], "left")
    component = F.when(F.col("has_way"), F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id), F.when(F.col("has_way"), F.col("links")).otherwise(0).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
