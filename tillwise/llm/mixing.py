"""Mixing of text sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.common import WORD_PATTERN, stored, table, through_pandas

BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
#: No source gives more than this many times its own words.
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: int = MOST_REPEATS) -> np.ndarray:
    """Share the total of ``sizes`` by weight, none above ``most`` times its own size.

    What a capped source can't take is shared again by weight among the others.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_, left = np.zeros(len(sizes)), sizes > 0, sizes.sum()
    while open_.any():
        share = np.where(open_, weights * left / weights[open_].sum(), 0)
        over = open_ & (share > most * sizes)
        if not over.any():
            return target + share
        target[over] = most * sizes[over]
        left -= target[over].sum()
        open_ &= ~over
    return target


def draw_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) in each output shard (row).

    Shards are near equal in blocks.  Each draws its sources from a multinomial over what is
    left of the quotas, so every source's draws add up to its quota.
    """
    rng, left = np.random.default_rng(seed), quotas.copy()
    out = np.zeros((shards, len(quotas)), np.int64)
    for shard in range(shards):
        open_ = -(-int(left.sum()) // (shards - shard))
        while open_:
            drawn = np.minimum(rng.multinomial(open_, left / left.sum()), left)
            out[shard] += drawn
            left -= drawn
            open_ -= int(drawn.sum())
    return out


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, sends each index.

    Four Feistel rounds permute the next power of four; results beyond ``size`` are permuted again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, beyond = index.astype(np.uint64), np.arange(len(index))
    while beyond.size:
        left, right = out[beyond] >> half, out[beyond] & mask
        for turn in range(4):
            noise = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
            noise = (noise ^ (noise >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((noise >> np.uint64(32)) & mask)
        out[beyond] = (left << half) | right
        beyond = beyond[out[beyond] >= size]
    return out.astype(np.int64)


def source_plan(sized: DataFrame) -> pd.DataFrame:
    """One row per source by code point, null last: ``number``, ``source_size``, ``target`` and packing ``lanes``."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source")).toPandas()
    sizes["number"] = np.arange(len(sizes), dtype=np.int32)
    weights = np.resize(np.array(WEIGHTS, float), len(sizes))
    sizes["target"] = target_sizes(sizes["source_size"], weights)
    sizes["lanes"] = np.maximum(1, np.sqrt(sizes["source_size"] / BLOCK_WORDS) / 8).astype(np.int32)
    return sizes


SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_starts(text: bytes) -> np.ndarray:
    """Where each word of a text begins."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]])[: len(space)])


def packed(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Lay the documents of each ``number`` and ``lane`` end to end and cut them into blocks of words.

    Returns the part of each document in each block: ``number``, ``lane``, ``lane_block``, ``row`` (the document's
    place in its lane), ``part`` (counted in the document), ``doc_id``, ``words``, ``text`` and the columns of
    ``keep``.  Texts are cut before words and otherwise unchanged, so all parts joined give the whole text.
    Only the last block of a lane can be short.
    """
    names = ["number", "lane", "doc_id", *keep]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lane, used, row = None, 0, 0
        for batch in batches:
            owner, block, size, parts, rows, turns = [], [], [], [], [], []
            for at, (number, where, text) in enumerate(zip(batch["number"], batch["lane"], batch["text"])):
                if (number, where) != lane:
                    lane, used, row = (number, where), 0, 0
                text = (text or "").encode("utf-8")
                starts = word_starts(text)
                if len(starts):
                    # The first block takes what is left of the lane's last one.
                    cuts = np.append(np.arange(-(used % BLOCK_WORDS), len(starts), BLOCK_WORDS), len(starts))
                    cuts[0] = 0
                    ends = np.append(starts, len(text))[cuts]
                    ends[0] = 0
                    count = len(cuts) - 1
                    owner += [at] * count
                    block += range(used // BLOCK_WORDS, used // BLOCK_WORDS + count)
                    size += np.diff(cuts).tolist()
                    parts += [text[i:j].decode("utf-8") for i, j in zip(ends, ends[1:])]
                    rows += [row] * count
                    turns += range(count)
                used, row = used + len(starts), row + 1
            yield batch[names].iloc[owner].assign(lane_block=block, row=rows, part=turns, words=size, text=parts)

    types = {f.name: f.dataType.simpleString() for f in docs.schema} | {"doc_id": "string"}
    schema = ", ".join(f"`{n}` {types[n]}" for n in names) + ", lane_block long, row long, part long, words long, text string"
    dealt = docs.repartition("number", "lane").sortWithinPartitions("number", "lane", "doc_id", F.xxhash64("text"))
    parts = dealt.withColumn("doc_id", through_pandas("doc_id")).select(*names, "text").mapInPandas(cut, schema)
    return parts.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def in_lanes(docs: DataFrame, plan: pd.DataFrame, text_key: Column) -> DataFrame:
    """Add each row's source ``number`` and packing ``lane``; copies of one row share a lane."""
    sources = docs.sparkSession.createDataFrame(plan[["source", "number", "lanes"]], "source string, number int, lanes int")
    lane = F.pmod(F.xxhash64("doc_id", text_key, F.lit("lane")), F.col("lanes")).cast("int")
    rows = docs.alias("d").join(F.broadcast(sources).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    return rows.select("d.*", "number", lane.alias("lane"))


def mix_sources(docs: DataFrame, plan: pd.DataFrame, keep: Sequence[str] = (), shards: int = OUTPUT_SHARDS, seed: int = 0) -> DataFrame:
    """Draw a mix of all sources at the plan's targets, as parts of documents in blocks.

    Reads ``doc_id``, ``text`` and ``source``; ``keep`` names further columns to carry along.
    Returns one row per document part in each output block: ``shard``, ``slot`` (block number within its
    source's draws), ``turn`` (how often all of the source was drawn before), ``source``, the columns of ``packed``
    that place the part in its document, ``doc_id``, ``words``, ``text`` and ``keep``.  Slots are mapped to blocks by
    a permutation of the source's blocks, a new one for each turn, so no block is taken twice before all have been
    taken once.  Texts without words add nothing.  The same rows give the same mix.
    """
    spark = docs.sparkSession
    laned = in_lanes(docs.select("doc_id", "text", "source", *keep), plan, F.xxhash64("text"))

    count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    lanes = laned.groupBy("number", "lane").agg(F.sum(count).alias("size")).orderBy("number", "lane").toPandas()
    lanes["blocks"] = -(-lanes["size"] // BLOCK_WORDS)
    lanes["first"] = lanes.groupby("number")["blocks"].cumsum() - lanes["blocks"]
    blocks = lanes.groupby("number")["blocks"].sum().reindex(plan["number"], fill_value=0).to_numpy(np.int64)
    share = plan["target"] / plan["source_size"].clip(lower=1)
    quotas = np.rint(share.to_numpy() * blocks).astype(np.int64)
    counts = draw_counts(quotas, shards, seed)
    firsts = np.cumsum(counts, axis=0) - counts
    shard, number = np.nonzero(counts)
    drawn = pd.DataFrame({"shard": shard, "number": number, "first": firsts[shard, number], "count": counts[shard, number], "blocks": blocks[number]})

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for at in range(row.first, row.first + row.count, 1 << 16):
                    slot = np.arange(at, min(at + (1 << 16), row.first + row.count))
                    turn = slot // row.blocks
                    block = np.zeros(len(slot), np.int64)
                    for t in np.unique(turn):
                        key = (seed * 1_000_003 + row.number) * (MOST_REPEATS + 1) + int(t)
                        block[turn == t] = permuted(slot[turn == t] % row.blocks, row.blocks, key)
                    yield pd.DataFrame({"shard": row.shard, "number": row.number, "slot": slot, "turn": turn, "block": block})

    drawn = spark.createDataFrame(drawn, "shard int, number int, first long, count long, blocks long").repartition("shard", "number")
    wanted = drawn.mapInPandas(slots, "shard int, number int, slot long, turn long, block long")
    offsets = spark.createDataFrame(lanes[["number", "lane", "first"]], "number int, lane int, first long")
    pieces = packed(laned, ["source", *keep]).join(offsets, ["number", "lane"])
    pieces = pieces.withColumn("block", F.col("first") + F.col("lane_block"))
    # Spark takes the slots for as few as the rows they are made from, and would broadcast them.
    places = ["number", "lane", "row", "part"]
    return wanted.hint("merge").join(pieces, ["number", "block"]).select("shard", "slot", "turn", "source", *places, "doc_id", "words", "text", *keep)


def rejoined(parts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Put the drawn parts of each document back together: ``doc_id``, ``source``, ``text`` and ``keep``.

    A turn that draws a whole document gives its exact text, line breaks and indents included.  Where a turn
    draws only some blocks, each unbroken stretch of parts is a row of its own.
    """
    row = ["number", "lane", "row", "turn"]
    stretch = F.col("part") - F.row_number().over(Window.partitionBy(*row).orderBy("part"))
    named = [F.first(c).alias(c) for c in ("doc_id", "source", *keep)]
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("part", "text"))), lambda x: x["text"])
    joined = parts.withColumn("stretch", stretch).groupBy(*row, "stretch").agg(*named, F.array_join(ordered, "").alias("text"))
    return joined.select("doc_id", "source", "text", *keep)


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``text_key``, a hash of the text, stored for several uses."""
    count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", count.alias("size"), F.xxhash64("text").alias("text_key")), "mixing")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    return words_taken(table(spark, folder, "documents"))


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every row; rows may share an id."""
    sized = word_sizes(docs)
    plan = source_plan(sized)
    place = ["number", "lane", "row"]
    taken = mix_sources(docs, plan).groupBy(*place).agg(F.sum("words").alias("taken"))
    # The same order as in the packed lanes; rows that tie are equal.
    order = Window.partitionBy("number", "lane").orderBy("doc_id", "text_key")
    placed = in_lanes(sized, plan, F.col("text_key")).withColumn("row", F.row_number().over(order).cast("long") - 1)
    totals = docs.sparkSession.createDataFrame(plan[["number", "source_size", "target"]], "number int, source_size long, target double")
    return placed.join(F.broadcast(totals), "number").join(taken, place, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
