"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import stored, table, through_pandas
from tillwise.llm.winnowing import chained, mixed, runs_of_minima

WINDOW_WORDS = 35
#: Words of the grams whose window minima mark places worth comparing.
GRAM_WORDS = 8
#: log2 of the bits of the filter of repeated minima: 8 MB, whatever the corpus holds.
FILTER_BITS = 26
#: A window's place.  Rows may share an id or lack one, so ``row`` is a hash of id and text.
PLACE = ["row", "start"]


def word_hashes(text: str | None) -> np.ndarray:
    import xxhash

    words = (text or "").encode("utf-8").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def minima(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of a text, and its runs of windows with an equal gram minimum."""
    hashes = word_hashes(text)
    gram = min(GRAM_WORDS, window)
    starts, values = runs_of_minima(mixed(chained(hashes, gram)), window - gram + 1)
    return chained(hashes, window), starts, values


def repeated_minima(docs: DataFrame, window: int) -> np.ndarray:
    """Bit filter of the minima that occur at least twice; its size is fixed.

    The filter only spares work: a minimum that passes it by chance is found to be unique later.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = []
                for text in batch["text"].iloc[at : at + 256]:
                    hashes, _, values = minima(text, window)
                    # A text that repeats itself can hold both windows in one run.
                    found.append(values if len(np.unique(hashes)) == len(hashes) else np.tile(values, 2))
                yield pd.DataFrame({"minimum": np.concatenate(found).view(np.int64)})

    values = docs.select("text").mapInPandas(listed, "minimum long").groupBy("minimum").count().where("count > 1")
    slot = F.col("minimum").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(minimum & 63 as int))")
    words = values.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    filled = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    filled[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return filled.view(np.uint64)


def repeated_contexts(docs: DataFrame, window: int, passing: np.ndarray) -> DataFrame:
    """Runs of windows around a repeated minimum.

    ``context`` identifies all words of the run, ``start`` is its first window and ``windows``
    holds each window's whole hash: many different windows share a minimum around a frequent
    phrase, so the minimum doesn't help to tell those apart.
    ``loops`` says whether the document repeats a window itself.
    """
    low, high = np.uint64((1 << FILTER_BITS) - 1), np.uint64(63)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column(0), batch.column(1)
            for at in range(0, batch.num_rows, 256):
                rows = [[], [], [], [], [], [], []]
                for k in range(at, min(at + 256, batch.num_rows)):
                    hashes, starts, values = minima(texts[k].as_py(), window)
                    ends = np.append(starts[1:], len(hashes))
                    slot = values & low
                    ok = np.flatnonzero((passing[slot >> np.uint64(6)] >> (slot & high)) & np.uint64(1))
                    if not ok.size:
                        continue
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes))])
                    sizes = ends[ok] - starts[ok]
                    total = sums[ends[ok]] - sums[starts[ok]]
                    first, last = hashes[starts[ok]], hashes[ends[ok] - 1]
                    context = mixed(mixed(mixed(total + sizes.astype(np.uint64)) ^ first) + last)
                    inside = np.repeat(ends[ok] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
                    own = np.full(len(ok), keys[k].as_py())
                    loops = np.full(len(ok), len(np.unique(hashes)) < len(hashes))
                    for column, part in zip(rows, (context, values[ok], own, starts[ok], sizes, hashes[inside], loops)):
                        column.append(part)
                if rows[0]:
                    context, minimum, own, start, sizes, inner, loops = map(np.concatenate, rows)
                    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                    columns = [context.view(np.int64), minimum.view(np.int64), own, start.astype(np.int32)]
                    arrays = [*map(pa.array, columns), pa.ListArray.from_arrays(offsets, pa.array(inner.view(np.int64))), pa.array(loops)]
                    yield pa.RecordBatch.from_arrays(arrays, ["context", "minimum", "row", "start", "windows", "loops"])

    schema = "context long, minimum long, row long, start int, windows array<long>, loops boolean"
    return docs.select("text", F.xxhash64("doc_id", "text")).mapInArrow(found, schema)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``row``, ``start`` and ``end`` (exclusive) in words of passages made of repeated windows.

    Equal windows have equal gram minima, so only windows with a minimum that occurs twice are
    looked at.  They are compared run by run first: a run found twice is repeated as a whole.  Only
    where different runs share a minimum, at the edges of shared passages, one copy of each is
    compared window by window.
    """
    runs = stored(repeated_contexts(docs, window, repeated_minima(docs, window)), "passages")
    places = runs.groupBy("context", "minimum").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("first"), F.max("loops").alias("loops")
    )
    places = stored(places, "passages")
    length = F.size("windows") - 1 + window
    whole = runs.select("context", *PLACE, (F.col("start") + length).alias("end"))
    whole = whole.join(places.where("n > 1").select("context"), "context", "left_semi").drop("context")

    shared = places.groupBy("minimum").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1").select("minimum")
    edges = places.join(stored(shared, "passages").withColumn("shared", F.lit(True)), "minimum", "left")
    edges = edges.where("shared or (loops and n = 1)").select("context", "n", "first")
    edges = runs.join(edges, "context").where(F.struct(*PLACE) == F.col("first"))
    edges = stored(edges.select("minimum", *PLACE, "n", "windows"), "passages")
    parts = edges.select("minimum", F.least("n", F.lit(2)).alias("weight"), F.explode("windows").alias("window"))
    often = parts.groupBy("minimum", "window").agg(F.sum("weight").alias("n")).where("n > 1").select("minimum", "window")
    single = edges.where("n = 1").select("minimum", *PLACE, F.posexplode("windows").alias("at", "window"))
    single = single.select("minimum", "window", "row", (F.col("start") + F.col("at")).alias("start"))
    single = single.join(stored(often, "passages"), ["minimum", "window"], "left_semi")
    return whole.unionByName(single.select(*PLACE, (F.col("start") + window).alias("end")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start anywhere else.

    Reads ``doc_id`` (long) and ``text``.  Another place in the same document counts, and windows
    are judged on the input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by one space.  A null text has no words.  Repeated rows are copies of each other,
    so both lose their passages; different texts may share a doc_id or have none.
    """
    spans = repeated_spans(docs, window).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select("row", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                words = (text or "").encode("utf-8").split()
                n = len(words)
                if starts is not None and len(starts):
                    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:n] == 0)]
                rows.append((n, n - len(words), b" ".join(words).decode("utf-8")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    joined = docs.select("doc_id", "text").join(spans, F.xxhash64("doc_id", "text") == F.col("row"), "left")
    joined = joined.select(through_pandas("doc_id"), "text", "starts", "ends")
    kept = joined.mapInPandas(cut, "doc_id string, n_words long, n_removed long, text string")
    return kept.withColumn("doc_id", F.col("doc_id").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, removed words and the SHA-256 of the text that is kept."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
