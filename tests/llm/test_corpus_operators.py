"""Each corpus operator against a plain version of what it computes, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import decontamination, language, lines, mixing, passages, secrets, sharding, simhash, url_rules, vector_search
from tillwise.llm.winnowing import FACTOR, chained

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, cell string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def odd_documents(spark, extra=()):
    """Texts with copies, near copies and shared passages beside null, empty, blank and very long ones; two rows repeat."""
    shared, base = prose(1, 60), prose(2, 400)
    texts = [base, base, base.replace("a", "A", 3) + " end", None, "", " \n\t", "a", prose(3, 50) + " " + shared, shared + "\n" + prose(4, 9)]
    texts += ["same " * 300, prose(5, 30_000), "x\ny\nz\nw", "q\nx\ny\nz", None, prose(6, 34), prose(6, 34), *extra]
    rows = [(i, t, ("en", None)[i % 2], ("s1", "s2", "s2", None)[i % 4], None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], rows[3]], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(spark):
    docs = odd_documents(spark, [prose(7, 200) + f" {i}" for i in range(40)])
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows}
    assert len(rows) == docs.count()
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert prints[4] == prints[3] == 0
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_one_of_each_group_needs_no_ids(spark):
    import corpus_pipeline

    one, two, three, big = prose(60, 80), prose(61, 80), prose(62, 80), 2**60 + 1
    texts = [(None, one), (None, one), (None, two), (7, two), (7, three), (7, three), (big, prose(63, 80)), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, None, None, None, "clash", "clash") for i, t in texts], SCHEMA).coalesce(1)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    rows = Counter((r["doc_id"], r["text"] or "") for r in kept.collect())
    assert rows == Counter([(None, one), (7, two), (7, three), (big, prose(63, 80)), (None, "")])


def test_large_cells_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 3)
    rows = [((1 << i) | (1 << j), 64 * i + j) for i in range(8) for j in range(i)]
    prints = spark.createDataFrame(rows, "fingerprint long, id long")
    tree = simhash.components(simhash.fingerprint_links(prints, 4)).collect()
    assert len(tree) == len(rows) - 1 and {r["component"] for r in tree} == {64}


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_match_all_windows(spark, window):
    docs = odd_documents(spark)
    texts = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + window]) for _, w in texts for i in range(len(w) - window + 1))
    want = []
    for doc_id, words in texts:
        kept = [True] * len(words)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                kept[i : i + window] = [False] * window
        want.append((doc_id, len(words), kept.count(False), b" ".join(w for w, k in zip(words, kept) if k).decode()))
    got = [tuple(r) for r in passages.remove_repeated_passages(docs, window).distinct().collect()]
    assert sorted(got) == sorted(set(want))
    assert passages.remove_repeated_passages(empty(spark)).count() == 0


def shared_ids(spark):
    """Different texts under one id, rows without an id and an id beyond 2**53, all with common passages and lines."""
    big, shared = 2**60 + 1, "\n".join(prose(70 + i, 20) for i in range(4))
    texts = [(1, prose(75, 9) + "\n" + shared), (1, prose(76, 5) + "\n" + prose(77, 60)), (None, shared + "\n" + prose(78, 7)), (None, prose(79, 50)), (big, prose(80, 8) + "\n" + shared), (big, prose(81, 40))]
    return texts, spark.createDataFrame(texts, "doc_id long, text string")


def test_repeats_are_removed_from_the_right_text_of_an_id(spark):
    texts, docs = shared_ids(spark)
    own = [x.split("\n") for _, x in texts]
    kept = {(texts[0][0], own[0][0]), texts[1], (None, own[2][4]), texts[3], (texts[4][0], own[4][0]), texts[5]}
    got = {(r["doc_id"], r["text"]) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == {(i, " ".join(x.split())) for i, x in kept}
    # Rows without an id come first, so they keep the lines.
    got = {(r["doc_id"], r["text"]) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == kept - {(None, own[2][4])} | {texts[2]}


def test_mix_keeps_texts_whole(spark):
    rows = [(i % 7 or None, f"  def f{i}():\n\tif x:\n" + prose(100 + i, 150 + i).replace("a", "\n    ") + " \n", "en", f"s{i % 2}", None, "", "") for i in range(30)]
    rows += [(2**60 + 1, "one\u00a0é\u2028two \n", "en", "s0", None, "", ""), (9, " \n", "en", "s0", None, "", ""), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.source_plan(mixing.word_sizes(docs))
    parts = mixing.mix_sources(docs, plan, ["lang"], shards=3)
    texts = Counter((r[0], r[1]) for r in rows if r[1].strip())
    joined = Counter((r["doc_id"], r["text"]) for r in mixing.rejoined(parts, ["lang"]).collect())
    # Source s1 is drawn more than once, so each of its texts comes whole at least once.
    assert all(joined[t] >= n for t, n in texts.items() if f"{t[1]}".startswith("  def") and int(t[1].split("(")[0][7:]) % 2)
    assert all(any(i == j and piece in text for j, text in texts) for i, piece in joined)
    taken = mixing.words_taken(docs).collect()
    assert len(taken) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in taken)
    assert sum(r["taken"] for r in taken) == parts.agg(F.sum("words")).first()[0]


def test_passages_around_a_frequent_phrase_are_told_apart(spark):
    # Made-up texts of one phrase and a last word each, chosen so that half of their hashes' bits agree in pairs.
    phrase, words = prose(8, 34), [f"w{i}" for i in range(300_000)]
    before = chained(passages.word_hashes(phrase), 34) * FACTOR
    half = (before + passages.word_hashes(" ".join(words))) >> np.uint64(32)
    _, group, size = np.unique(half, return_inverse=True, return_counts=True)
    alike = np.flatnonzero(size[group] > 1)
    assert len(alike) > 1
    docs = spark.createDataFrame([(int(i), f"{phrase} {words[i]}") for i in alike], "doc_id long, text string")
    assert {r["n_removed"] for r in passages.remove_repeated_passages(docs).collect()} == {0}


def test_repeated_lines_keep_their_first_place(spark):
    rows = {r["doc_id"]: r for r in lines.remove_repeated_lines(odd_documents(spark)).collect()}
    assert rows[11]["n_removed"] == 0
    assert (rows[12]["n_removed"], rows[12]["text"]) == (3, "q")
    assert rows[3]["text"] is None and rows[4]["text"] == ""
    assert lines.remove_repeated_lines(empty(spark)).count() == 0


def test_short_texts_and_long_lines_count_as_runs(spark):
    long, half = prose(50, 12), prose(51, 30)[:20]
    texts = ["tiny", "tiny", "a\nb", " a\nb ", f"c\n{long}\nd", f"e\n{long}\nf", f"g\n{half}\n{half}!\nh", f"i\n{half}\n{half}!\nj", "k\na\nl", " \n", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(docs).collect()}
    assert kept == dict(enumerate(texts)) | {1: "", 3: "", 5: "e\nf", 7: "i\nj"}


def test_benchmark_passages_are_found_within_the_edit_budget(spark):
    item = prose(20, 50, "ijklmnop")
    edited = item.upper().replace("I", "Y", 3)
    docs = odd_documents(spark, [prose(21, 80) + " " + item, edited + " " + prose(22, 10), item[:40], prose(23, 400)])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "tiny"), (1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(16, 1), (17, 1)}
    excerpts = [prose(200 + i, 60) + item[i : i + 109] + prose(300 + i, 60) for i in range(0, len(item) - 109, 7)]
    short = spark.createDataFrame(list(enumerate([*excerpts, prose(24, 60) + item[:60] + prose(25, 60)])), "doc_id long, text string")
    assert decontamination.benchmark_matches(short, benchmark).select("doc_id").distinct().count() == len(excerpts) > 5
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(empty(spark), benchmark).count() == 0


def test_languages_with_only_long_texts_are_learned_from_pieces(spark):
    docs = spark.createDataFrame([(i, f"{i:02d}" + "lorem ipsum " * 50, "la") for i in range(40)], "doc_id long, text string, lang string")
    pieces = [r["text"] for r in language.labelled_sample(docs, 1000).collect()]
    assert pieces and {len(p) for p in pieces} == {100}
    assert len({p.find("lorem") for p in pieces}) > 1
    assert language.fit_languages(docs, 1000).names == ["la"]


def test_languages_are_told_apart_and_strange_text_is_rejected(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [(i, prose(i, 60, alphabets[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "", "bb"), (502, "12 !", "aa"), (503, "жизнь " * 80, None), (504, prose(9, 50_000, "abcdefgh"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_languages(docs.where(language.held_out() == F.lit(False)))
    found = {r["doc_id"]: r for r in docs.select("doc_id", "lang", language.language_of(models, F.col("text")).alias("f")).collect()}
    assert all(found[i]["f"]["lang"] == found[i]["lang"] and found[i]["f"]["accepted"] for i in range(120))
    assert [tuple(found[i]["f"]) for i in (500, 501, 502)] == [("und", 0.0, False)] * 3
    assert not found[503]["f"]["accepted"] and found[504]["f"]["lang"] == "aa"
    assert all(0 <= r["f"]["score"] <= 1 for r in found.values())
    unlabelled = docs.select(language.language_of(language.fit_languages(docs.limit(0)), F.col("text")).alias("f"))
    assert {r["f"]["lang"] for r in unlabelled.collect()} == {"und"}


def test_small_shares_of_many_texts_are_not_empty(spark):
    docs = spark.range(12_000_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.lit("aa").alias("lang"))
    drawn = {r["part"]: r["count"] for r in language.labelled_sample(docs, 40).groupBy("part").count().collect()}
    assert 20 <= drawn["fit"] <= 70 and 2 <= drawn["calibrate"] <= 25


def test_probabilities_after_a_context_sum_to_one():
    grams = np.array([[0, 0, 0, 1, 2], [0, 0, 0, 1, 3], [0, 0, 1, 2, 3], [0, 1, 2, 3, 1]])
    model = language.KneserNey(grams, np.array([3.0, 1.0, 2.0, 1.0]))
    every = np.array([[0, 0, 0, 1, x] for x in range(5)])
    assert model.probability(every, 5).sum() == pytest.approx(1)


def test_mix_meets_targets_and_repeats(spark):
    docs = odd_documents(spark, [prose(i, 3000) for i in range(30, 42)]).dropDuplicates(["doc_id"])
    sized = mixing.word_sizes(docs)
    plan = mixing.source_plan(sized)
    assert list(plan["source"].isna()) == [False, False, True]
    assert plan["target"].sum() == pytest.approx(plan["source_size"].sum())
    mix = [mixing.mix_sources(docs, plan, ["lang"]).orderBy("shard", "source", "slot", "doc_id", "text").collect() for _ in range(2)]
    assert mix[0] == mix[1]
    size = {r["doc_id"]: r["size"] for r in sized.collect()}
    taken, by_source = Counter(), Counter()
    for r in mix[0]:
        assert len(r["text"].split()) == r["words"]
        taken[r["doc_id"]] += r["words"]
        by_source[r["source"]] += r["words"]
    assert all(n <= 3 * size[d] for d, n in taken.items())
    for source, target in zip(plan["source"], plan["target"]):
        assert by_source[source if isinstance(source, str) else None] == pytest.approx(target, rel=0.05)
    none = mixing.source_plan(mixing.word_sizes(empty(spark)))
    assert mixing.mix_sources(empty(spark), none).count() == 0


def test_targets_are_capped_and_reshared():
    assert mixing.target_sizes([100, 10, 0, 90], [1, 2, 3, 1]).tolist() == [85.0, 30.0, 0.0, 85.0]
    assert sorted(mixing.permuted(np.arange(37), 37, 5)) == list(range(37))


def test_secrets_by_kind(spark):
    # Made-up credentials; the last one carries the checksum of its own body.
    body = "aB3" * 10
    good = "ghp_" + body + secrets.checksum(body)
    texts = [None, "", 'é Password = "abc123!"; token: abc', "AKIA" + "Z" * 16, "AKIAZZ", "f" * 23, "0" * 24, good, "ghp_" + body + "000000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("s")).collect()}
    assert found == {
        0: [], 1: [], 2: [("assign", 2, 20)], 3: [("access", 0, 20)], 4: [], 5: [], 6: [("hex", 0, 24)], 7: [("checked", 0, 40)], 8: [],
    }


def test_shards_are_even_gapless_and_stable(spark):
    docs = odd_documents(spark, ["text " * 40] * 3000)
    rows = sharding.assign_shards(docs, F.lit(1), 7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and sum(map(len, slots.values())) == docs.count()
    assert max(map(len, slots.values())) <= docs.count() / 7 * 1.002 + 2
    more = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, F.lit(1), 8).collect()}
    assert np.mean([more[r["doc_id"]] != r["shard"] for r in rows]) < 0.5
    assert sharding.assign_shards(empty(spark), sharding.text_size()).count() == 0
    # A source without ids doesn't fill one shard.
    nameless = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    sizes = sharding.assign_shards(nameless, F.lit(1), 7).groupBy("shard").count().toPandas()["count"]
    assert sizes.sum() == 4000 and sizes.max() <= 4000 / 7 * 1.002 + 2


def test_url_rules(spark):
    urls = ["HTTP://Blog.EXAMPLE.com/en/1?q", "https://www.example.com/en/1", "http://example.com/EN/", "http://a.net/es/x", "http://a.net", "http://free-bets.a.org/x"]
    urls += ["http://notexample.com#/en/", None, "", "no scheme/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = pages.select("page_id", url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.TOPIC_RULES).alias("j")).orderBy("page_id")
    assert [tuple(r["j"]) for r in judged.collect()] == [
        ("blog.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/EN/", "com/", "allow"),
        ("a.net", "/es/x", "net/es/", "block"),
        ("a.net", "", None, "allow"),
        ("free-bets.a.org", "/x", None, "block"),
        ("notexample.com", "", None, "allow"),
        *[("", "", None, "allow")] * 3,
    ]


def test_filter_lines_become_rules():
    # Made-up filters and addresses.
    cases = {
        "||ads.test^": (["ads.test/", "x.ads.test", "ADS.test/a"], ["myads.test/", "ads.test.org/", "a.org/ads.test/"]),
        "/banner/*/img^": (["a.org/banner/7/img/x", "a.org/Banner//img"], ["a.org/banner/img", "a.org/banner/7/imgs"]),
        "|a.org/x|": (["a.org/x"], ["b.a.org/x", "a.org/xy"]),
        "0.0.0.0 bad.test # note": (["bad.test/"], ["x.bad.test/"]),
        "@@||good.test/page": (["good.test/pages"], ["good.test/"]),
    }
    for line, (hits, others) in cases.items():
        rule = url_rules.filter_rule(line)
        index = url_rules.rule_index([rule], {})
        assert all(re.match(rule.pattern, x) and url_rules.fetched(index, x) == [rule] for x in hits), line
        assert not any(re.match(rule.pattern, x) for x in others), line
    assert not any(map(url_rules.filter_rule, ["", "! note", "[Adblock]", "a.org##.ad", "||a.org^$script", "*", "# 0.0.0.0 a.org"]))


def test_thousands_of_rules_run_few_patterns(spark, tmp_path):
    # Made-up filters and addresses.
    rng = random.Random(5)
    names = [f"w{i}" for i in range(400)]
    shapes = ["||{0}.test^", "/{0}/{1}/", "{0}*{1}^", "@@||{0}.test/{1}", "||{0}.", "-{0}."]
    lines = sorted({rng.choice(shapes).format(*rng.sample(names, 2)) for _ in range(4000)})
    (tmp_path / "list.txt").write_text("\n".join(["! made up", *lines]))
    rules = url_rules.read_filters(spark, [str(tmp_path)])
    assert len(rules) == len(lines) > 2500
    urls = ["http://{}.{}.test/{}/{}/{}.html".format(*rng.choices(names, k=5)) for _ in range(300)] + [None, "", "x" * 200_000, "http://" + "w1/" * 50_000]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + urls[:3])], "page_id long, url string")
    judged = {r["page_id"]: r["j"]["verdict"] for r in pages.select("page_id", url_rules.judge_urls(pages, rules).alias("j")).collect()}
    index = url_rules.rule_index(rules, url_rules.token_counts(pages, sorted({w for r in rules for w in r.words})))
    run = [len(url_rules.fetched(index, "".join(url_rules.host_and_path(u)))) for u in urls[:300]]
    free = sum(not r.words for r in rules)
    assert np.mean(run) - free < 60
    compiled = [(re.compile(r.pattern), r.verdict) for r in rules]
    for i, url in enumerate(urls[:302]):
        place = "".join(url_rules.host_and_path(url))
        hits = {verdict for pattern, verdict in compiled if place and pattern.match(place)}
        assert judged[i] == ("block" if hits == {"block"} else "allow"), url
    assert [judged[len(urls) + i] for i in range(3)] == [judged[i] for i in range(3)]
    none = pages.limit(0)
    assert none.select(url_rules.judge_urls(none, rules)).count() == 0


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-4, 5, 6).tolist()) for i in range(300)] + [(300, None), (301, [1, None]), (302, []), (303, [9])]
    rows += [(i, rows[0][1]) for i in range(304, 320)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    usable = {i: np.pad(np.array(v, int), (0, 6 - len(v))) for i, v in rows if v is not None and None not in v}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[i] @ usable[q]), i) for i in usable if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_products(vectors, F.col("vec_id") % 50 == 0).collect()} == want
    repeated = vectors.unionByName(vectors.where("vec_id = 50"))
    answer = vector_search.top_products(repeated, F.col("vec_id") == 50).collect()
    assert {tuple(r) for r in answer} == {r for r in want if r[0] == 50} and len(answer) == 5
    assert vector_search.top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages_take_effect(spark, small_dir):
    import corpus_pipeline

    docs = corpus_pipeline.table(spark, small_dir, "documents")
    kept = corpus_pipeline.known_language(spark, docs, small_dir)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    single = corpus_pipeline.one_of_each(spark, docs, small_dir)
    assert single.count() == simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert hashlib.sha256(b"").hexdigest() == passages.documents_without_repeats(spark, small_dir).where("n_removed = n_words").first()["kept_sha256"]


def test_pipeline_stages_take_odd_rows_and_empty_tables(spark, small_dir):
    import corpus_pipeline

    # Every stage gets the odd rows themselves, not what the stages before it leave.
    docs, counts = odd_documents(spark), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        counts[name] = out.count()
        assert out.columns[: len(corpus_pipeline.COLUMNS)] == corpus_pipeline.COLUMNS
        assert stage(spark, empty(spark), small_dir).count() == 0
    assert 0 < counts["language"] <= docs.where(F.col("text").rlike("[a-z]")).count()
    assert counts["near_duplicates"] == simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert counts["benchmark"] == counts["shards"] == docs.count()
    words = docs.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    mixed = corpus_pipeline.mixed_sources(spark, docs, small_dir)
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] == pytest.approx(words, rel=0.05)
