"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import stored, table, whole_runs
from tillwise.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Reference fingerprints whose distances to every fingerprint are tabulated.
PIVOTS = 16
#: A cell of fingerprints to compare holds about this many at most; larger ones are cut into blocks.
CELL_ROWS = 4096


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    A-Z are lower-cased; shingles are runs of ``shingle_words`` words joined by one space, repeats
    included (the whole sequence if the text has fewer words), hashed by XXH64 with seed 42.
    A text without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones, step = np.zeros(64, np.int64), 1 << 16
    for at in range(0, n, step):
        cut = zip(starts[at : min(n, at + step)].tolist(), last[at : at + step].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in cut], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([text_fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; a group's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label != label[label]).any():
            label = label[label]


def linked_groups(cell: np.ndarray, prints: np.ndarray, max_bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered for comparison, and for each the first position that it is linked with.

    Within a cell, two fingerprints whose distances to one pivot differ by more than
    ``max_bits`` are further apart than that.  Rows are ordered by the first pivot's distance, so
    a row is compared only with the next ones up to that difference; the other pivots
    discard most of these, and the rest are verified bit by bit.
    """
    first = np.bitwise_count(prints ^ pivots[0]).astype(np.int16)
    order = np.lexsort((first, cell))
    cell, prints = cell[order], prints[order]
    distances = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int16)
    label, left, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while left.size:
        step += 1
        left = left[left + step < len(prints)]
        near = (cell[left] == cell[left + step]) & (distances[left + step, 0] - distances[left, 0] <= max_bits)
        left = left[near]
        pairs = left[label[left] != label[left + step]]
        pairs = pairs[np.abs(distances[pairs] - distances[pairs + step]).max(axis=1, initial=0) <= max_bits]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= max_bits]
        if pairs.size:
            label = merge_labels(label, pairs, pairs + step)
    return order, label


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with an ``id``.  Cut into ``max_bits + 2``
    blocks, two such fingerprints agree in at least two blocks, so each fingerprint goes to one
    cell for every two blocks.  A cell returns links that connect its groups, never all its
    pairs.  A cell with more than ``CELL_ROWS`` rows is cut into blocks, and each two of its
    blocks are compared in a task of their own.  Returns ``node`` and ``parent``, parent < node.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts[:-1], cuts[1:])]
    signed = [x - (1 << 64) if x >= 1 << 63 else x for x in (p | q for p, q in combinations(masks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = prints.select("fingerprint", "id", F.explode(keys).alias("cell"))
    large = keyed.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    large = large.select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", "cell"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)),
    )
    dealt = keyed.join(large, "cell", "left").select(
        "fingerprint", "id", F.explode(F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(others)).alias("cell")
    )
    pivots = np.random.default_rng(0).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "cell"):
            values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
            order, label = linked_groups(rows["cell"].to_numpy(np.int64), values, max_bits, pivots)
            ids = rows["id"].to_numpy(np.int64)[order]
            x, y = ids, ids[label]
            linked = x != y
            yield pd.DataFrame({"node": np.maximum(x, y)[linked], "parent": np.minimum(x, y)[linked]})

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(compared, "node long, parent long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` (long) and ``text``.  Returns ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest doc_id of the group.  Documents with equal fingerprints are
    one node, whatever their number.  Texts without words share fingerprint 0 and are one group.
    Rows without a doc_id are left out; repeated rows are returned as often as they occur.
    """
    prints = stored(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash")
    tree = components(fingerprint_links(distinct, max_bits))
    named = distinct.join(tree, distinct["id"] == tree["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(stored(named, "simhash"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest doc_id, rows without one last.

    Groups are made of fingerprints alone, so neither rows without a doc_id nor different texts
    that share one are lost.  Returns the columns of ``docs``.
    """
    text = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    row = F.md5(text.cast("binary"))

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = docs.select("doc_id", row.alias("row"), fingerprint("text").alias("fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    distinct = stored(distinct, "simhash")
    tree = components(fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    group = F.coalesce("component", "fingerprint").alias("group")
    kept = distinct.join(tree, distinct["fingerprint"] == tree["node"], "left").groupBy(group).agg(F.min("first").alias("first"))
    kept = stored(kept.select(F.col("first.row").alias("row")), "simhash")
    return docs.withColumn("row", row).join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and its near-duplicate group."""
    groups = near_duplicates(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
