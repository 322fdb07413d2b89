"""Column functions and summary operators on small hand-made rows, against numpy and plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_instant_utc, invoice_ts, month_key, utc_day
from tillwise.functions.hashing import seeded_draw
from tillwise.functions.money import line_value, price_units
from tillwise.operators import summaries as S


def test_invoice_dates_padded_unpadded_and_bad(spark):
    rows = [("09/05/2011 08:40",), ("1/4/2011 9:05",), ("31/05/2011 23:59",), ("1/6/2011 0:00",), ("32/1/2011 10:00",), ("bad",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(
        invoice_ts(F.col("s")).alias("ts"), month_key(invoice_ts(F.col("s"))).alias("m"), F.unix_micros(invoice_instant_utc(F.col("s"))).alias("us")
    )
    got = df.collect()
    assert got[0]["ts"] == dt.datetime(2011, 5, 9, 8, 40) and got[0]["m"] == "05/2011"
    assert got[1]["ts"] == dt.datetime(2011, 4, 1, 9, 5) and got[1]["m"] == "04/2011"
    assert got[2]["m"] == "05/2011" and got[3]["m"] == "06/2011"
    assert all(r["ts"] is None and r["m"] is None for r in got[4:])
    assert got[1]["us"] == int(dt.datetime(2011, 4, 1, 9, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_dates_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        # 28/03/2010 01:30 does not exist on London clocks; as wall-clock text it is still valid.
        got = spark.createDataFrame([("28/03/2010 01:30",)], "s string").select(invoice_ts(F.col("s")).alias("ts")).first()["ts"]
        assert got == dt.datetime(2010, 3, 28, 1, 30)
        day = spark.createDataFrame([(dt.datetime(2011, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp").select(utc_day(F.col("t"))).first()[0]
        assert day == dt.date(2011, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_money_is_exact_to_fractions_of_a_penny(spark):
    rows = [(2.95, 3), (-0.1, -7), (0.0, 5), (0.001, 1000)]
    got = spark.createDataFrame(rows, "p double, q bigint").select(price_units(F.col("p")).alias("c"), line_value(F.col("p"), F.col("q")).alias("v")).collect()
    assert [r["c"] for r in got] == [29500, -1000, 0, 10]
    assert [r["v"] for r in got] == [8.85, 0.7, 0.0, 1.0]


def test_seeded_draw_matches_python_md5(spark):
    import hashlib

    ids = [0, 1, 17, 5000021, 10**12]
    got = spark.createDataFrame([(i,) for i in ids], "id bigint").select(seeded_draw("12883823:0:", F.col("id")).alias("h")).collect()
    for i, r in zip(ids, got):
        assert r["h"] == int(hashlib.md5(f"12883823:0:{i}".encode()).hexdigest()[:8], 16)


def numpy_histogram(values, lo, hi, n):
    inside = [v for v in values if lo <= v <= hi]
    counts, edges = np.histogram(inside, bins=n, range=(lo, hi))
    return counts, edges


@pytest.mark.parametrize(
    "values,lo,hi,n",
    [
        ([0.0, 3.0, 2.9999999, 3.0000001, 150.0, 149.99, -1.0, 151.0, 75.0, 6.0], 0.0, 150.0, 50),
        ([0.1 * i for i in range(11)] + [0.3, 0.7, 0.6], 0.0, 1.0, 10),
        ([1.0, 1.0, 1.0], 0.5, 1.5, 10),
    ],
)
def test_histogram_edges_match_numpy(spark, values, lo, hi, n):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, x double")
    bounds = S.fixed_bounds(spark, [("g",)], ["g"], lo, hi)
    got = S.histogram(df, ["g"], "x", bounds, n).orderBy("bin").collect()
    counts, edges = numpy_histogram(values, lo, hi, n)
    assert [r["count"] for r in got] == list(counts)
    total = sum(counts)
    width = (hi - lo) / n
    for r, c in zip(got, counts):
        assert math.isclose(r["density"], c / (total * width))
    assert math.isclose(sum(r["density"] * width for r in got), 1.0)


def test_histogram_empty_group_gives_null_density(spark):
    df = spark.createDataFrame([("a", 500.0)], "g string, x double")
    bounds = S.fixed_bounds(spark, [("a",), ("b",)], ["g"], 0.0, 150.0)
    got = S.histogram(df, ["g"], "x", bounds, 50).collect()
    assert len(got) == 100 and all(r["count"] == 0 and r["density"] is None for r in got)


def test_observed_bounds_widen_constant_column(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 2.0), ("b", 1.0), ("b", 3.0), ("b", None)], "g string, x double")
    got = {r["g"]: (r["lo"], r["hi"]) for r in S.observed_bounds(df, ["g"], "x").collect()}
    assert got == {"a": (1.5, 2.5), "b": (1.0, 3.0)}


def test_profile_matches_numpy_with_ties_nulls_and_singletons(spark):
    rng = np.random.default_rng(3)
    data = {"a": list(rng.integers(0, 5, size=101).astype(float)), "b": [7.0], "c": list(rng.normal(size=400))}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in S.profile(df, ["g"], "x").collect()}
    for g, vs in data.items():
        arr = np.array(vs)
        r = got[g]
        assert r["count"] == len(arr)
        assert math.isclose(r["mean"], arr.mean(), rel_tol=1e-12)
        if len(arr) < 2:
            assert r["std"] is None
        else:
            assert math.isclose(r["std"], arr.std(ddof=1), rel_tol=1e-9)
        for key, p in (("q0", 0.25), ("q1", 0.5), ("q2", 0.75)):
            assert math.isclose(r[key], float(np.quantile(arr, p)), rel_tol=1e-12, abs_tol=1e-12)
        assert r["min"] == arr.min() and r["max"] == arr.max()


def test_profile_survives_repartitioning(spark):
    rows = [("g", float(i % 13)) for i in range(500)]
    a = S.profile(spark.createDataFrame(rows, "g string, x double").repartition(1), ["g"], "x").first()
    b = S.profile(spark.createDataFrame(rows, "g string, x double").repartition(7), ["g"], "x").first()
    assert a == b
