"""Source divergence against whole-number arithmetic over all terms, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillwise.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, rank string"


def expected(rows, least):
    """Every value by the definition, one term at a time."""
    texts = [(lang or "", source or "", text or "") for text, lang, source in rows]
    out = set()
    for lang in {x[0] for x in texts}:
        counts, docs = defaultdict(Counter), Counter()
        for _, source, text in (x for x in texts if x[0] == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
            counts[source].update(found)
            docs.update(set(found))
        kept = [t for t in docs if docs[t] >= least]

        def share(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, p = share(sum(counts.values(), Counter())), {s: share(counts[s]) for s in counts}
        for s in p:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept)) for o in p if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, i, v, k + 1) for k, (i, v) in enumerate(items) if part == "pair" or k < 10}
    return out


def odd_rows():
    rng, words = random.Random(3), ["Été", "ÉTÉ", "a", "B", "b", "naïve", "x_y", "語", "z\x00z", "K", *"cdefghijklm"]
    rows = [(" ".join(rng.choices(words[k % 5 :], k=rng.randint(1, 30))), ("en", "fr", None)[k % 3], ("s1", "s2", None, "s3", "")[k % 5]) for k in range(200)]
    rows += [(None, "en", "s1"), ("", "en", "silent"), ("12 !?", "xx", "s1"), (None, "xx", "s2"), ("word " * 40_000, "en", "s2")]
    return rows + rows[:20]


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "clash", 0, "clash") for i, row in enumerate(rows)], SCHEMA)


def test_values_and_ranks_are_exact(spark, monkeypatch):
    rows = odd_rows()
    assert {tuple(r) for r in divergence.source_divergence(frame(spark, rows)).collect()} == expected(rows, 10)
    # Many small matrices and text blocks give the same sums as one.
    monkeypatch.setattr(divergence, "MATRIX_CELLS", 8)
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 50)
    got = divergence.source_divergence(frame(spark, rows), 3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 3)


def test_empty_table(spark):
    assert divergence.source_divergence(frame(spark, [])).count() == 0


def test_large_counts_do_not_overflow():
    import numpy as np

    part, whole = 9 * 10**12 + 7, 9 * 10**13 + 1
    assert divergence.billionths(np.array([part]), np.array([whole])).tolist() == [10**9 * part // whole]


def test_registered_job(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang", "source")
    got = {tuple(r) for r in divergence.document_source_divergence(spark, small_dir).collect()}
    assert got == expected([tuple(r) for r in docs.collect()], 10)
