"""Periodic runs against all starts, ends and periods, on small made-up texts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from tillwise.llm import periods


def expected(words, least):
    """Maximal stretches with their smallest period, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(rng):
    letters = "abcd"[: rng.randint(1, 4)]
    words = []
    while len(words) < 60:
        words += rng.choices(letters, k=rng.randint(1, 9)) * rng.choice([1, 1, 2, 3, 7])
    return words[: rng.randint(0, 60)]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_every_period_at_every_place(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = random_words(rng)
        numbers = periods.word_numbers([w.encode() for w in words])
        assert periods.periodic_runs(numbers, least) == sorted(expected(words, least), key=lambda r: (r[0], r[2])), words


def test_long_texts_of_one_word_or_many_loops_take_seconds():
    rng = np.random.default_rng(1)
    start = time.perf_counter()
    assert periods.periodic_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    loops = np.concatenate([np.tile(rng.integers(0, 50, k), 4) for k in rng.integers(5, 200, 1000)])
    assert len(periods.periodic_runs(loops)) >= 1000
    assert time.perf_counter() - start < 60


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(7)
    texts = [" ".join(random_words(rng)) for _ in range(200)] + [None, "", " \n", "one", "la " * 50_000, "É é " * 8, "a b\tc\n" * 9]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, runs string, period string")
    out = periods.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "period", "runs"]
    got = out.collect()
    assert len(got) == len(rows) + 9
    for r in got:
        words = (texts[r["doc_id"]] or "").split()
        runs = expected(words, 12) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(x) for x in r["runs"]] == sorted(runs, key=lambda x: (x[0], x[2]))
        assert r["text"] == collapsed(words, runs)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
    digests = {r["doc_id"]: r for r in periods.run_digests(docs).collect()}
    assert digests[204]["length"] == 50_000 and digests[204]["exponent_milli"] == 50_000_000
    assert digests[200]["n_runs"] == 0 and digests[200]["start"] is None and digests[200]["runs_sha256"] == digests[201]["collapsed_sha256"]
