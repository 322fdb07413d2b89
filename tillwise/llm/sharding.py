"""Shards of near-equal size from a consistent-hash ring with bounded loads."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.common import table

SHARDS = 24
#: Points of each shard on the ring.
VIRTUAL_NODES = 128
#: log2 of the number of equal arcs that keys are placed by; bounds the table of loads.
CELL_BITS = 17
#: A shard is full at the mean load plus this share.
SLACK = 0.002


def ring(shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted points of the ring and the shard of each; a shard's points don't depend on the others."""
    from hashlib import blake2b

    point = lambda s, v: int.from_bytes(blake2b(f"{s}:{v}".encode(), digest_size=8).digest(), "big")
    points = sorted((point(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))
    return np.array([p for p, _ in points], np.uint64), np.array([s for _, s in points])


def place_cells(cells: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Give each cell a shard and its rows a first slot there.

    A cell belongs to the next point clockwise; if that shard has no room left, it goes on clockwise to
    the first that has.  Large cells are placed first.  One that fits nowhere goes
    to the least loaded shard.
    """
    points, owners = ring(shards)
    cells = cells.sort_values(["bytes", "cell"], ascending=[False, True], ignore_index=True)
    start = np.searchsorted(points, cells["cell"].to_numpy(np.uint64) << np.uint64(64 - CELL_BITS)) % len(points)
    orders: dict[int, list[int]] = {}
    full = cells["bytes"].sum() / shards * (1 + SLACK)
    load, chosen = [0] * shards, []
    for at, size in zip(start.tolist(), cells["bytes"].tolist()):
        if at not in orders:
            orders[at] = list(dict.fromkeys(np.roll(owners, -at).tolist()))
        shard = next((s for s in orders[at] if load[s] + size <= full), None)
        if shard is None:
            shard = min(orders[at], key=load.__getitem__)
        load[shard] += size
        chosen.append(shard)
    cells = cells.assign(shard=np.array(chosen, np.int32)).sort_values("cell", ignore_index=True)
    cells["first_slot"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    return cells[["cell", "shard", "first_slot"]]


def assign_shards(docs: DataFrame, size: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` to every row; columns of these names are replaced.

    The ring is cut into equal cells.  Rows fall into cells by a hash of ``doc_id``; only the cells' total
    sizes, a table of fixed length, are gathered to place them.  Rows with the same
    doc_id share a cell; those without one are spread by their other columns.  Reruns give the same shards; slots of rows that are equal
    in doc_id and size may change places.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(*names))
    cell = F.shiftrightunsigned(F.xxhash64("doc_id", key, F.lit("shard")), 64 - CELL_BITS)
    rows = docs.select(*names, cell.alias("__cell"), size.alias("__size"))
    loads = rows.groupBy("__cell").agg(F.sum("__size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    placed = place_cells(loads.withColumnRenamed("__cell", "cell").toPandas(), shards)
    schema = "__cell long, __shard int, __first long"
    lookup = docs.sparkSession.createDataFrame(placed.set_axis(["__cell", "__shard", "__first"], axis=1), schema)
    number = F.row_number().over(Window.partitionBy("__cell").orderBy("doc_id", "__size"))
    numbered = rows.withColumn("__number", number).join(F.broadcast(lookup), "__cell")
    return numbered.select(
        *names, F.col("__shard").alias("shard"), (F.col("__first") + F.col("__number") - 1).cast("long").alias("slot")
    )


def text_size(text: str = "text") -> Column:
    """Bytes that a document takes in a shard: its text and eight for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return assign_shards(docs, F.col("size")).withColumn("grown_shard", F.lit(None).cast("int"))
