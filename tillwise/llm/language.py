"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import table

UNKNOWN = "und"
ORDER = 5
#: Characters of labelled text that the counts of one language are fitted on, about; a quarter
#: as much calibrates the rejection.  This bounds the models, whatever the corpus holds.
SAMPLE_CHARS = 1_000_000
#: Texts are scored in pieces of at most this many characters, so memory does not follow their length.
PIECE_CHARS = 1 << 18
HELD_OUT_PARTS = 5
#: Nats per symbol by which a text in two known languages may exceed the usual cross-entropy; never rejected.
MIXED_ABOVE = 1.2
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def letter_bits() -> np.ndarray:
    """One bit per code point: whether it is a letter."""
    return np.packbits(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))


def symbols(pieces: list[str], letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters as code points, each other run as one 0, and the piece each came from.

    ``ORDER - 1`` zeros stand before every piece (their piece number is -1), so that no
    piece gives another one context.
    """
    lowered = [p.lower() for p in pieces]
    gap = " " * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join(lowered)).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    owner = np.full(len(codes), -1, np.int32)
    at = ORDER - 1
    for i, text in enumerate(lowered):
        owner[at : at + len(text)] = i
        at += len(text) + ORDER - 1
    is_letter = letter[codes]
    codes[~is_letter] = 0
    keep = is_letter | (owner < 0)
    keep[1:] |= is_letter[:-1]
    return codes[keep].astype(np.uint64), owner[keep]


def rolling_keys(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` symbols that end at each position from ``n - 1`` on."""
    mixed = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    keys = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for j in range(n):
        keys = keys * MULTIPLIER + mixed[j : j + len(keys)]
    return keys


def gram_keys(grams: np.ndarray) -> np.ndarray:
    """The same hash for n-grams given as rows of code points."""
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T.astype(np.uint64):
        mixed = (column + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        keys = keys * MULTIPLIER + (mixed ^ (mixed >> np.uint64(32)))
    return keys


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Counts of one language, by order; lower orders count distinct left neighbours."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = {}
        for n in range(ORDER, 0, -1):
            keys, first, group = np.unique(gram_keys(grams), return_index=True, return_inverse=True)
            counts = np.bincount(group, counts)
            grams = grams[first]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, group = np.unique(gram_keys(grams[:, :-1]), return_inverse=True)
            self.levels[n] = (keys, counts, discount, contexts, np.bincount(group, counts), np.bincount(group))
            grams, counts = grams[:, 1:], np.ones(len(grams))

    def left_over(self, n: int, contexts: np.ndarray) -> np.ndarray:
        """The share that order ``n`` leaves to the lower order after each context; 1 after an unseen one."""
        _, _, discount, known, total, distinct = self.levels[n]
        at, seen = find(known, contexts)
        return np.where(seen, discount * distinct[at] / total[at], 1.0)

    def probability(self, grams: np.ndarray, alphabet: int) -> np.ndarray:
        """Interpolated probability of each n-gram's last symbol after the others."""
        n = grams.shape[1]
        if n == 0:
            return np.full(len(grams), 1.0 / alphabet)
        keys, counts, discount, known, total, _ = self.levels[n]
        contexts = gram_keys(grams[:, :-1])
        at, seen = find(known, contexts)
        place, found = find(keys, gram_keys(grams))
        own = np.where(found & seen, np.maximum(counts[place] - discount, 0) / total[at], 0.0)
        return own + self.left_over(n, contexts) * self.probability(grams[:, 1:], alphabet)


@dataclass
class LanguageModels:
    """All languages' models in shared sorted hash arrays, one column per language.

    ``tables[n]`` holds the n-grams seen in any language with their log probabilities, and the
    contexts with the log shares left to order n - 1.  ``limits`` has, per language, the usual
    cross-entropy and how far above it a text may lie (a fixed part, and one over the root of its length).
    """

    names: list[str]
    alphabet: int
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    letters: np.ndarray
    limits: np.ndarray | None = None

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each symbol from position ``ORDER - 1`` on, per language."""
        total = np.zeros((len(codes) - ORDER + 1, len(self.names)), np.float32)
        left = np.arange(len(total))
        for n in range(ORDER, 0, -1):
            keys, logs, contexts, shares = self.tables[n]
            ends = rolling_keys(codes, n)[ORDER - n :]
            at, seen = find(keys, ends[left] if n < ORDER else ends)
            total[left[seen]] += logs[at[seen]]
            left = left[~seen]
            if not left.size:
                return total
            before = rolling_keys(codes, n - 1)[ORDER - n :]
            at, seen = find(contexts, before[left])
            total[left[seen]] += shares[at[seen]]
        total[left] -= np.float32(np.log(self.alphabet))
        return total

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each text under each language, and its number of symbols (0: no letter)."""
        letter = np.unpackbits(self.letters).view(bool)
        sums, lengths, letters = np.zeros((len(texts), len(self.names))), np.zeros(len(texts)), np.zeros(len(texts))
        pieces = [(i, t[a : a + PIECE_CHARS]) for i, t in enumerate(texts) if t for a in range(0, len(t), PIECE_CHARS)]
        while pieces:
            take, size = 0, 0
            while take < len(pieces) and (not take or size + len(pieces[take][1]) <= PIECE_CHARS):
                size += len(pieces[take][1])
                take += 1
            part, pieces = pieces[:take], pieces[take:]
            codes, owner = symbols([p for _, p in part], letter)
            logs, owner, codes = self.log_probabilities(codes), owner[ORDER - 1 :], codes[ORDER - 1 :]
            own = owner >= 0
            row = np.array([i for i, _ in part])[owner[own]]
            for k in range(len(self.names)):
                sums[:, k] += np.bincount(row, logs[own, k], len(texts))
            lengths += np.bincount(row, minlength=len(texts))
            letters += np.bincount(row, codes[own] > 0, len(texts))
        return -sums / np.maximum(lengths, 1)[:, None], np.where(letters > 0, lengths, 0)


def merged(models: dict[str, KneserNey], grams: np.ndarray) -> LanguageModels:
    """Put the languages' models into shared arrays over the n-grams of all of them."""
    alphabet = len(np.unique(grams)) + 1
    tables = {}
    for n in range(ORDER, 0, -1):
        keys, first = np.unique(gram_keys(grams), return_index=True)
        grams = grams[first]
        logs = np.stack([np.log(m.probability(grams, alphabet)) for m in models.values()], axis=1)
        contexts = np.unique(gram_keys(grams[:, :-1]))
        shares = np.stack([np.log(m.left_over(n, contexts)) for m in models.values()], axis=1)
        tables[n] = (keys, logs.astype(np.float32), contexts, shares.astype(np.float32))
        grams = grams[:, 1:]
    return LanguageModels(list(models), alphabet, tables, letter_bits())


def labelled_sample(docs: DataFrame, sample_chars: int) -> DataFrame:
    """``lang``, ``text`` and ``part`` (fit or calibrate) of a bounded random sample per language.

    Documents are drawn by all 64 bits of a hash of doc_id, so that small shares of large corpora aren't empty; one row
    per language tells the share.  Of a text longer than a tenth of ``sample_chars``, a piece of that length from a place
    given by the hash takes part, so that it doesn't outweigh the others.
    """
    longest = max(1, sample_chars // 10)
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    start = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.greatest(F.length("text") - longest + 1, F.lit(1))).cast("int") + 1
    usable = usable.withColumn("text", F.substring("text", start, F.lit(longest)))
    sizes = usable.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    draw = F.xxhash64("doc_id", F.lit("language")).cast("double") / F.lit(2.0**64) + 0.5
    fit = draw < F.least(F.lit(0.8), F.lit(sample_chars) / F.col("chars"))
    calibrate = draw >= 1 - F.least(F.lit(0.2), F.lit(sample_chars / 4) / F.col("chars"))
    part = F.when(fit, "fit").when(calibrate, "calibrate")
    return usable.join(F.broadcast(sizes), "lang").select("lang", "text", part.alias("part")).where(F.col("part").isNotNull())


def fit_languages(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModels | None:
    """Fit one model per value of ``lang`` on a bounded sample of labelled documents.

    Returns None if there is no labelled text with a letter.
    """
    sample = labelled_sample(docs.select("doc_id", "text", "lang"), sample_chars)
    letters = letter_bits()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letter = np.unpackbits(letters).view(bool)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, owner = symbols(list(texts), letter)
                rows = np.lib.stride_tricks.sliding_window_view(codes.astype("<u4"), ORDER)[owner[ORDER - 1 :] >= 0]
                if rows.any():
                    _, first, counts = np.unique(gram_keys(rows), return_index=True, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": [r.tobytes() for r in rows[first]], "count": counts})

    fit = sample.where("part = 'fit'").select("lang", "text")
    counts = fit.mapInPandas(counted, "lang string, gram binary, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    counts = counts.toPandas().sort_values(["lang", "gram"])
    if counts.empty:
        return None
    grams = np.frombuffer(b"".join(counts["gram"]), "<u4").reshape(-1, ORDER)
    by_lang = {lang: (counts["lang"] == lang).to_numpy() for lang in sorted(counts["lang"].unique())}
    weights = counts["count"].to_numpy(float)
    models = merged({lang: KneserNey(grams[own], weights[own]) for lang, own in by_lang.items()}, grams)
    models.limits = calibrated(models, sample.where("part = 'calibrate'").select("lang", "text"))
    return models


def calibrated(models: LanguageModels, sample: DataFrame) -> np.ndarray:
    """Rejection limits per language from texts that the models haven't seen.

    A text may lie one and a half times as far above the usual cross-entropy as any of these
    does; short texts, which scatter more, get an allowance over the root of their length.
    """
    known = {name: k for k, name in enumerate(models.names)}

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, lengths = models.entropies(list(batch["text"]))
            column = batch["lang"].map(known)
            ok = (lengths > 0) & column.notna().to_numpy()
            yield pd.DataFrame({"k": column[ok].astype(int), "entropy": values[ok, column[ok].astype(int)], "length": lengths[ok]})

    seen = sample.mapInPandas(measured, "k int, entropy double, length double").toPandas()
    limits = np.tile([float(np.log(models.alphabet)), MIXED_ABOVE, 6.0], (len(models.names), 1))
    for k, own in seen.groupby("k"):
        usual = own["entropy"].median()
        above, length = own["entropy"] - usual, own["length"]
        fixed = max(1.5 * above[length >= 200].max(), MIXED_ABOVE) if (length >= 200).any() else MIXED_ABOVE
        limits[k] = usual, fixed, 1.5 * max(((above - fixed) * np.sqrt(length)).max(), 4.0)
    return limits


def language_of(models: LanguageModels | None, text: Column) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for a text column.

    ``lang`` is the language with the lowest cross-entropy per symbol, ties to the first by
    name; ``score`` is its posterior probability with equal priors.  Texts that are null or
    have no letter give 'und' with score 0 and are not accepted; neither are texts whose
    cross-entropy lies beyond the calibrated limit of every language that was learned.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if models is None:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "accepted": False}, index=texts.index)
        entropy, length = models.entropies([t if isinstance(t, str) else None for t in texts])
        best = entropy.argmin(axis=1)
        ahead = np.exp(-(entropy - entropy.min(axis=1, keepdims=True)) * length[:, None])
        usual, fixed, short = models.limits[best].T
        lowest = entropy[np.arange(len(best)), best]
        known = length > 0
        return pd.DataFrame(
            {
                "lang": np.where(known, np.array(models.names, object)[best], UNKNOWN),
                "score": np.where(known, 1 / ahead.sum(axis=1), 0.0),
                "accepted": known & (lowest <= usual + fixed + short / np.sqrt(np.maximum(length, 1))),
            },
            index=texts.index,
        )

    return predicted.asNondeterministic()(text)


def held_out() -> Column:
    """Whether a document is kept from learning: crc32 of its id as text, divided by five, leaves no rest."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_PARTS == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    models = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(models, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"),
    )
