"""Removal of runs of lines that occurred earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import stored, table, through_pandas
from tillwise.llm.winnowing import chained, mixed

RUN_LINES = 3
#: Characters from which on fewer lines count as a run too, even one.
RUN_CHARS = 30
#: A line's place, in the order that makes one earlier than another.
PLACE = ["doc_id", "text_key", "start"]


def runs_to_compare(text: str | None, run: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Smallest line hash, hash of all lines, first line and number of lines of a text's runs, by length.

    Runs of long lines alone are left out, since each of their lines is a run itself.
    """
    import xxhash

    lines = [x.strip() for x in (text or "").split("\n")]
    hashes = np.array([xxhash.xxh64_intdigest(x.encode("utf-8")) for x in lines], np.uint64)
    chars = np.array([len(x) for x in lines])
    sums, short = np.append(0, np.cumsum(chars)), np.append(0, np.cumsum(chars < RUN_CHARS))
    least, found = mixed(hashes), []
    for size in range(1, min(run, len(lines)) + 1):
        if size > 1:
            least = np.minimum(least[:-1], mixed(hashes[size - 1 :]))
        if size == run:
            wanted = np.ones(len(least), bool)
        elif size == len(lines):
            wanted = sums[size:] > 0
        else:
            wanted = (sums[size:] - sums[:-size] >= RUN_CHARS) & (chars[: len(least)] > 0) & (chars[size - 1 :] > 0)
        if size > 1:
            wanted &= short[size:] > short[:-size]
        start = np.flatnonzero(wanted)
        found.append((least[start], mixed(chained(hashes, size))[start], start, np.full(len(start), size)))
    return found


def line_windows(docs: DataFrame, run: int) -> DataFrame:
    """All runs of lines to compare: ``run`` lines, fewer with enough characters, and whole shorter texts.

    ``fingerprint`` is the smallest line hash, ``window`` a hash of all the lines, ``start`` the
    first line's number and ``size`` the number of lines.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                runs = [runs_to_compare(text, run) for text in part["text"]]
                least, windows, starts, sizes = (np.concatenate(column) for column in zip(*(r for own in runs for r in own)))
                count = [sum(len(r[0]) for r in own) for own in runs]
                yield pd.DataFrame(
                    {
                        "fingerprint": least.view(np.int64),
                        "window": windows.view(np.int64),
                        "doc_id": np.repeat(part["doc_id"].to_numpy(), count),
                        "text_key": np.repeat(part["text_key"].to_numpy(), count),
                        "start": starts.astype(np.int32),
                        "size": sizes.astype(np.int32),
                    }
                )

    keyed = docs.select(through_pandas("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    places = keyed.mapInPandas(found, "fingerprint long, window long, doc_id string, text_key long, start int, size int")
    return places.withColumn("doc_id", F.col("doc_id").cast("long"))


def remove_repeated_lines(docs: DataFrame, run: int = RUN_LINES) -> DataFrame:
    """Delete runs of lines that already occurred at an earlier place.

    A run has at least ``run`` lines or ``RUN_CHARS`` characters; a text with less is one run as a
    whole, compared with other such texts.  Shorter repeats between other lines stay.

    Reads ``doc_id`` (long) and ``text``; places are ordered by doc_id (null first), then a hash of the text,
    then line number, and the first occurrence stays.  Lines are compared without the white space around them.  A run of more than
    ``run`` lines is the union of its windows.  Returns ``doc_id``, ``n_lines``, ``n_removed`` and ``text``, the kept lines.
    A null text stays null and has no lines.  Of rows with the same doc_id and text
    none is earlier than the other.  Different texts may share a doc_id or have none.
    """
    places = stored(line_windows(docs, run), "lines")
    first = places.groupBy("fingerprint", "window").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("first")
    )
    first = stored(first.where("n > 1").drop("n"), "lines")
    later = places.join(first, ["fingerprint", "window"]).where(F.struct(*PLACE) > F.col("first"))
    later = later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    later = later.select(F.col("doc_id").alias("id"), "text_key", F.col("runs.start").alias("starts"), F.col("runs.size").alias("sizes"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, sizes in zip(batch["text"], batch["starts"], batch["sizes"]):
                lines = [] if text is None else text.split("\n")
                gone = set() if starts is None else {s + i for s, n in zip(starts, sizes) for i in range(n)}
                kept = [x for i, x in enumerate(lines) if i not in gone]
                rows.append((len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
            out = pd.DataFrame(rows, columns=["n_lines", "n_removed", "text"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    joined = docs.select("doc_id", "text").join(later, same, "left").select(through_pandas("doc_id"), "text", "starts", "sizes")
    kept = joined.mapInPandas(cut, "doc_id string, n_lines long, n_removed long, text string")
    return kept.withColumn("doc_id", F.col("doc_id").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already holds."""
    return remove_repeated_lines(table(spark, folder, "documents"))
