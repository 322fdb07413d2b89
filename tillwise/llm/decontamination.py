"""Detection of benchmark items inside training texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import table
from tillwise.llm.winnowing import chained, mixed

GRAM = 12
#: Items are searched in passages of this many characters, one every ``STEP``.  So any verbatim
#: excerpt of PASSAGE + STEP - 1 characters holds a whole passage and is found.
PASSAGE = 100
STEP = 10
#: Edits allowed per character of a passage.
EDIT_RATE = 0.05
#: Characters of benchmark text that one scan searches for; more items take more scans.
INDEX_CHARS = 4_000_000
PIECE_CHARS = 1 << 18
TABLE_BITS = 22


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: as many as leave at least one shared gram, up to the rate."""
    return max(0, min(int(EDIT_RATE * length), (length - GRAM) // GRAM))


class PassageIndex:
    """Sorted gram hashes of lower-cased benchmark items, each with its offset and the passages that hold it."""

    def __init__(self, items: pd.DataFrame):
        empty = np.zeros(0, np.int64)
        texts, keys, offset, first, covering, base, length, self.items = [np.zeros(0, np.uint32)], [empty.view(np.uint64)], [empty], [empty], [empty], [empty], [empty], []
        at = 0
        for item, text in zip(items["item_id"], items["text"]):
            codes = code_points((text or "").lower())
            if len(codes) < GRAM:
                continue
            last = max(0, len(codes) - PASSAGE)
            starts = np.unique(np.append(np.arange(0, last, STEP), last))
            grams = mixed(chained(codes.astype(np.uint64), GRAM))
            place = np.arange(len(grams))
            low = np.searchsorted(starts, place + GRAM - min(PASSAGE, len(codes)), "left")
            texts.append(codes)
            keys.append(grams)
            offset.append(at + place)
            first.append(len(self.items) + low)
            covering.append(np.searchsorted(starts, place, "right") - low)
            base.append(at + starts)
            length.append(np.full(len(starts), min(PASSAGE, len(codes))))
            self.items += [item] * len(starts)
            at += len(codes)
        self.text, self.base, self.length = np.concatenate([*texts, np.zeros(PASSAGE, np.uint32)]), np.concatenate(base), np.concatenate(length)
        self.budget = np.array([edit_budget(n) for n in self.length], np.int64)
        self.needed = self.length - GRAM + 1 - GRAM * self.budget
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.offset = keys[order], np.concatenate(offset)[order]
        #: The passages that hold a gram: the first one and how many.
        self.first, self.covering = np.concatenate(first)[order], np.concatenate(covering)[order]
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - TABLE_BITS)] = True

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and first diagonals of the bands that share enough grams with a text.

        With at most k edits an alignment stays within k + 1 neighbouring diagonals, and each edit
        spoils at most ``GRAM`` grams.  Bands are 2(k + 1) diagonals wide and overlap by half, so
        one of them holds all the shared grams.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        grams = mixed(chained(codes.astype(np.uint64), GRAM))
        hits = np.flatnonzero(self.seen[grams >> np.uint64(64 - TABLE_BITS)])
        least = int(self.needed.min(initial=1))
        if len(hits) < least:
            return none
        dense = hits[least - 1 :] - hits[: len(hits) - least + 1] <= PASSAGE + edit_budget(PASSAGE)
        cover = np.zeros(len(hits) + 1, np.int64)
        cover[: len(dense)] += dense
        cover[least : least + len(dense)] -= dense
        hits = hits[np.cumsum(cover)[:-1] > 0]
        low, high = np.searchsorted(self.keys, grams[hits], "left"), np.searchsorted(self.keys, grams[hits], "right")
        many = high - low
        entry = np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())
        hits, many = np.repeat(hits, many), self.covering[entry]
        passage = np.repeat(self.first[entry] + many - np.cumsum(many), many) + np.arange(many.sum())
        diagonal = np.repeat(hits - self.offset[entry], many) + self.base[passage] + PASSAGE
        width = self.budget[passage] + 1
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        passage = np.concatenate([passage, passage])
        key, count = np.unique(passage * (len(codes) + 2 * PASSAGE + 2) + band + 1, return_counts=True)
        passage, band = np.divmod(key, len(codes) + 2 * PASSAGE + 2)
        enough = count >= self.needed[passage]
        passage, band = passage[enough], band[enough] - 1
        return passage, band * (self.budget[passage] + 1) - PASSAGE

    def verified(self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edits of the best alignment inside each band, and where in the text it ends."""
        width = 2 * (int(self.budget.max(initial=0)) + 1)
        pad = width + PASSAGE
        text = np.concatenate([np.zeros(pad, np.uint32), codes, np.zeros(2 * pad, np.uint32)])
        wanted = self.text[self.base[passage][:, None] + np.arange(PASSAGE)]
        across = np.arange(width)
        inside = across < 2 * (self.budget[passage][:, None] + 1)
        far = PASSAGE * 2
        cost = np.where(inside, 0, far)
        edits, end = np.full(len(passage), far), np.zeros(len(passage), np.int64)
        for i in range(PASSAGE):
            same = text[diagonal[:, None] + across + i + pad] == wanted[:, i : i + 1]
            skipped = np.concatenate([cost[:, 1:], np.full((len(cost), 1), far)], axis=1) + 1
            cost = np.where(inside, np.minimum(cost + ~same, skipped), far)
            cost = np.minimum.accumulate(cost - across, axis=1) + across
            over = self.length[passage] == i + 1
            edits[over] = cost[over].min(axis=1)
            end[over] = diagonal[over] + cost[over].argmin(axis=1) + i + 1
        return edits, end

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Passages found in a text: item, passage, edits, and where it ends in the lower-cased text."""
        found = []
        lowered = (text or "").lower()
        overlap = 2 * PASSAGE
        for at in range(0, max(1, len(lowered) - overlap), PIECE_CHARS):
            codes = code_points(lowered[at : at + PIECE_CHARS + overlap])
            passage, diagonal = self.regions(codes)
            if passage.size:
                edits, end = self.verified(codes, passage, diagonal)
                ok = edits <= self.budget[passage]
                found += [(self.items[p], p, e, x) for p, e, x in zip(passage[ok], edits[ok], end[ok] + at)]
        return found


def indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over all items of a benchmark, each over a bounded share of its text."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // INDEX_CHARS)
    for part in range(parts):
        yield PassageIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of benchmark items, whatever their case, within the edit budget.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text``.  Returns one row per document and
    item: ``doc_id``, ``item_id``, ``passages`` (how many different ones), ``edits`` (of the best) and
    ``end``, where the first one ends in the lower-cased text.  Items shorter than
    ``GRAM`` characters are not searched for; shorter ones than ``PASSAGE`` must be there as a whole.
    Repeated rows are reported once.
    """
    schema = "doc_id long, item_id long, passage int, edits int, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark):

        def searched(batches: Iterator[pd.DataFrame], index: PassageIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(d, *hit) for d, text in zip(batch["doc_id"], batch["text"]) for hit in index.search(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "passage", "edits", "end"])

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(searched, schema))
    return found.groupBy("doc_id", "item_id").agg(
        F.count_distinct("passage").alias("passages"), F.min("edits").alias("edits"), F.min("end").alias("end")
    )


def free_of(index: PassageIndex, text: Column) -> Column:
    """Whether a text holds none of the index's passages; true for a null text."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: not index.search(t)).astype(bool)

    return clean.asNondeterministic()(text)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of any benchmark item, with all their columns."""
    for index in indexes(benchmark):
        docs = docs.where(free_of(index, F.col("text")))
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
