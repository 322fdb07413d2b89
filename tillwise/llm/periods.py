"""Stretches of a text in which the same words come round again and again."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.winnowing import chained, mixed

LEAST_WORDS = 12


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and how many words each shares with the one before it.

    Suffixes are ranked by their first 1, 2, 4, ... words until all ranks differ.  The ranks of each
    length then tell how far two neighbours agree.
    """
    n = len(numbers)
    rank, ranks, size = numbers.astype(np.int32), [], 1
    while True:
        ranks.append(rank)
        after = np.zeros(n, np.int64)
        after[: max(n - size, 0)] = rank[size:] + 1
        key = rank.astype(np.int64) * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int32)
        rank[order] = steps
        size *= 2
        if steps[-1] == n - 1:
            break
    one, other, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        fits = np.flatnonzero(np.maximum(one, other) + (1 << level) <= n)
        fits = fits[ranks[level][one[fits]] == ranks[level][other[fits]]]
        for moved in (one, other, shared):
            moved[fits] += 1 << level
    return order, shared


def periodic_runs(numbers: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All maximal periodic stretches as (start, length, smallest period), in this order.

    A run is at least ``least`` long and at least twice its period.  Classes of suffixes are united
    by falling length of their common prefix, each with its positions in order.  When a union makes two
    positions neighbours whose distance is no more than their common prefix, the words between them
    come round: they start a run, unless the word before them fits too.  At the moment of union a
    run's first two periods are neighbours, so none is missed, and no multiple of a period is taken for one.
    """
    # A run's first two periods share at least half of the run, so rarer passages can't hold one.
    needed = (least + 1) // 2
    grams = np.sort(mixed(chained(numbers.astype(np.uint64) + np.uint64(1), needed)))
    if len(numbers) < least or not (grams[1:] == grams[:-1]).any():
        return []
    order, shared = sorted_suffixes(numbers)
    edges = np.flatnonzero(shared >= needed)
    edges = edges[np.argsort(-shared[edges], kind="stable")].tolist()
    order, shared, words = order.tolist(), shared.tolist(), numbers.tolist()
    parent = {i: i for e in edges for i in (e, e + 1)}
    members = {i: [order[i]] for i in parent}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    runs = []
    for edge in edges:
        prefix, large, small = shared[edge], root(edge), root(edge + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        into, new = members[large], members.pop(small)
        places = [bisect_left(into, x) for x in new]
        for k, (x, at) in enumerate(zip(new, places)):
            pairs = []
            if at and (not k or places[k - 1] < at):
                pairs.append((into[at - 1], x))
            if at < len(into) and (k + 1 == len(new) or places[k + 1] > at):
                pairs.append((x, into[at]))
            for i, j in pairs:
                length = prefix + j - i
                if j - i <= prefix and length >= least and (not i or words[i - 1] != words[j - 1]):
                    runs.append((i, length, j - i))
        if len(new) < 16:
            for x, at in zip(reversed(new), reversed(places)):
                into.insert(at, x)
        else:
            into += new
            into.sort()
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find each text's periodic runs of words and keep only the first period of each.

    Reads ``text`` and replaces it by the kept words, joined by one space; adds ``runs``, an array of
    (start, length, period) in words by start, then period.  Other columns stay, but for one of that name.
    Words are compared exactly.  Where runs overlap, a word goes if any of them repeats it.  A text without
    words, or a null one, has no runs and becomes empty.  Rows are judged on their own, so repeated rows agree.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode("utf-8").split()
                runs = periodic_runs(word_numbers(words), least) if len(words) >= least else []
                if runs:
                    depth = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        depth[start + period] += 1
                        depth[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                texts.append(b" ".join(words).decode("utf-8"))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            runs = pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))
            kept = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in others]
            yield pa.RecordBatch.from_arrays([*kept, runs], [*others, "runs"])

    rows = docs.drop("runs")
    others = rows.columns
    schema = rows.withColumn("runs", F.lit(None).cast("array<struct<start:long,length:long,period:long>>")).schema
    return rows.mapInArrow(collapsed, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest run and digests of all runs and of the collapsed text.

    The longest run has the greatest length, then the smallest start and period; ``exponent_milli`` is
    a thousand times its length over its period, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", length * 1000, period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
