"""Comparing all rows that share a key, in cells of bounded size.

Rows with a common key must all meet, and one key may hold a third of a table.  Such a key is cut into parts, and each
two parts meet in a cell of their own, so no task holds more than two parts and each two rows meet exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import maybe_broadcast
from quarry.session import work_dir

PART = 4096


def in_cells(rows: DataFrame, key: str, id: str, part: int = PART) -> DataFrame:
    """``rows`` sorted by ``cell``, with a ``side``: rows of a cell are a pair unless they share a side of 0 or 1.

    Keys with over ``part`` rows are dealt by ``id``; each of their rows goes to one cell for each part.  Keys are
    never null.
    """
    path = work_dir(rows.sparkSession, "crowded-keys")
    counted = rows.groupBy(F.col(key).alias(key)).count().where(F.col("count") > part)
    counted.select(key, F.ceil(F.col("count") / part).cast("int").alias("_parts")).write.parquet(path)
    crowded = maybe_broadcast(rows.sparkSession.read.parquet(path))
    own = F.pmod(F.hash(id), F.col("_parts"))
    places = F.transform(
        F.sequence(F.lit(0), F.col("_parts") - 1),
        lambda o: F.struct((F.least(own, o) * F.col("_parts") + F.greatest(own, o)).alias("at"), F.when(o == own, -1).when(o > own, 0).otherwise(1).alias("side")),
    )
    single = F.array(F.struct(F.lit(0).alias("at"), F.lit(-1).alias("side")))
    dealt = rows.join(crowded, key, "left").withColumn("_place", F.explode(F.when(F.col("_parts").isNull(), single).otherwise(places)))
    dealt = dealt.select(F.xxhash64(key, "_place.at").alias("cell"), F.col("_place.side").alias("side"), *rows.columns)
    return dealt.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches, so that all rows of a cell (the first column) lie in the same table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() != cells[0]:
            yield pa.Table.from_batches(held)
            held = []
        upto = int(cells.searchsorted(cells[-1]))
        if upto:
            yield pa.Table.from_batches([*held, batch.slice(0, upto)])
            held = []
        held.append(batch.slice(upto))
    if held:
        yield pa.Table.from_batches(held)
