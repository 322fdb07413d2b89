"""Word, churn, encoding, split and scoring operators on small hand-made rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillwise.operators import churn as C
from tillwise.operators import frames
from tillwise.operators import retail as R
from tillwise.operators.encoding import FittedVocabulary, mapped_codes, vocabularies
from tillwise.operators.splits import consecutive_positions, kfold, shuffled_batches

LINES_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date string, "
    "price double, customer_id bigint, country string, loaded_at timestamp"
)
T0 = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)


def lines(spark, rows):
    full = [(inv, "1", d, q, date, p, c, k, T0) for inv, d, q, date, p, c, k in rows]
    return R.prepare_lines(spark.createDataFrame(full, LINES_SCHEMA))


def test_tasks_that_compare_rows_stay_small(spark, monkeypatch):
    monkeypatch.setattr(frames, "COMPARED_ROWS", 50)
    df = spark.range(1000).select((F.col("id") % 500).alias("a"), (F.col("id") % 2 - 0.5).alias("b"), F.when(F.col("id") % 500 > 9, "x").alias("c"))
    found = frames.collapse_repeats(df)
    assert found.count() == 500 and {r["copies"] for r in found.collect()} == {2}
    assert found.rdd.getNumPartitions() == 20


def test_churn_cases(spark):
    rows = [
        ("1", "a", 1, "15/03/2010 10:00", 1.0, 10, "UK"),  # first period only: churned
        ("2", "a", 1, "15/03/2010 10:00", 1.0, 20, "UK"),  # both periods: retained
        ("3", "a", 1, "01/06/2011 00:00", 1.0, 20, "FR"),
        ("4", "a", 1, "31/05/2011 23:59", 2.0, 30, "FR"),  # last minute of the first period
        ("5", "a", 1, "01/01/2012 00:00", 1.0, 40, "UK"),  # after both periods
        ("6", "a", 1, "1/6/2011 9:00", 1.0, 50, "UK"),  # second period only
    ]
    df = lines(spark, rows)
    flags = {r["customer_id"]: (r["churned"], r["first_period"], r["second_period"]) for r in C.customer_periods(df).collect()}
    assert flags == {10: (1, 1, 0), 20: (0, 1, 1), 30: (1, 1, 0), 40: (0, 0, 0), 50: (0, 0, 1)}
    assert sorted(r["customer_id"] for r in C.churned_customers(df).collect()) == [10, 30]
    by_country = {r["country"]: (r["first_period_customers"], r["churned_customers"]) for r in C.churn_by_country(df).collect()}
    assert by_country == {"UK": (2, 1), "FR": (1, 1)}
    spend = {r["status"]: (r["customers"], r["lines"], r["total_value"]) for r in C.churned_customer_spend(df).collect()}
    assert spend == {"churned": (2, 2, 3.0), "retained": (1, 1, 1.0)}
    activity = {r["period"]: (r["customers"], r["invoices"], r["lines"]) for r in C.period_activity(df).collect()}
    assert activity == {"first": (3, 3, 3), "second": (2, 2, 2)}


def test_invoice_headers_pick_smallest_customer_and_its_country(spark):
    rows = [
        ("9", "a", 1, "02/02/2011 10:00", 1.0, None, "ZZ"),
        ("9", "a", 1, "02/02/2011 10:00", 1.0, 7, "UK"),
        ("9", "a", 1, "02/02/2011 10:00", 1.0, 7, "DE"),
        ("9", "a", 1, "02/02/2011 10:00", 1.0, 8, "AA"),
        ("C8", "a", -1, "03/02/2011 10:00", 1.0, None, "NL"),
        ("C8", "a", -1, "03/02/2011 10:00", 1.0, None, "BE"),
    ]
    got = {r["invoice"]: r for r in C.invoice_headers(lines(spark, rows)).collect()}
    assert (got["9"]["customer_id"], got["9"]["country"], got["9"]["lines"], got["9"]["is_cancel"]) == (7, "DE", 4, False)
    assert (got["C8"]["customer_id"], got["C8"]["country"], got["C8"]["is_cancel"]) == (None, "BE", True)


def test_codes_fit_on_train_and_handle_unseen_and_null(spark):
    train = spark.createDataFrame([("male",), ("female",), ("male",), (None,)], "sex string")
    other = spark.createDataFrame([("female",), ("Male",), (None,), ("male",)], "sex string")
    vocab = FittedVocabulary.fit(train, ["sex"])
    codes = [r["sex_code"] for r in vocab.codes(other).collect()]
    assert codes == [0, -1, -1, 1]
    hot = [r["indicators"] for r in vocab.one_hot(vocab.codes(other)).collect()]
    assert hot == [[1.0, 0.0], [0.0, 0.0], [0.0, 0.0], [0.0, 1.0]]
    fixed = [r[0] for r in other.select(mapped_codes(F.col("sex"), ["male", "female"])).collect()]
    assert fixed == [1, -1, -1, 0]
    vocab_rows = {(r["value"], r["position"], r["rows"]) for r in vocabularies(train, ["sex"]).collect()}
    assert vocab_rows == {("female", 0, 1), ("male", 1, 2)}


def test_codes_by_join_agree_with_literal_maps(spark, monkeypatch):
    import tillwise.operators.encoding as E

    train = spark.createDataFrame([(str(i % 7),) for i in range(30)], "c string")
    other = spark.createDataFrame([("3",), ("9",), (None,)], "c string")
    literal = [r["c_code"] for r in E.FittedVocabulary.fit(train, ["c"]).codes(other).collect()]
    monkeypatch.setattr(E, "LITERAL_VOCABULARY_LIMIT", 0)
    joined = {r["c"]: r["c_code"] for r in E.FittedVocabulary.fit(train, ["c"]).codes(other).collect()}
    assert literal == [3, -1, -1] and joined == {"3": 3, "9": -1, None: -1}


def test_folds_are_disjoint_cover_and_stable(spark):
    df = spark.range(3000).withColumnRenamed("id", "id")
    a = {r["id"]: r["f"] for r in df.select("id", kfold("id", 3, 12883823).alias("f")).collect()}
    b = {r["id"]: r["f"] for r in df.repartition(5).select("id", kfold("id", 3, 12883823).alias("f")).collect()}
    assert a == b and set(a.values()) == {0, 1, 2} and len(a) == 3000
    sizes = Counter(a.values())
    assert all(900 < s < 1100 for s in sizes.values())


def test_consecutive_positions_match_a_sort(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 400), rng.normal(size=400))]
    df = spark.createDataFrame(rows, "g int, v double").repartition(6)
    got = {(r["g"], r["position"]): r["v"] for r in consecutive_positions(df, "g", [F.col("v")]).collect()}
    for g in range(3):
        expect = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, i)] for i in range(len(expect))] == expect


def test_shuffled_batches_sizes(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(23)], "pid bigint, y bigint")
    got = shuffled_batches(df, "pid", seed=123, epochs=3, batch_size=5, tie_break=["pid", "y"]).collect()
    assert len(got) == 69
    for e in (1, 2, 3):
        epoch = [r for r in got if r["epoch"] == e]
        assert sorted(r["position"] for r in epoch) == list(range(23))
        assert Counter(r["batch"] for r in epoch) == Counter({0: 5, 1: 5, 2: 5, 3: 5, 4: 3})
        assert sorted(r["pid"] for r in epoch) == list(range(23))
