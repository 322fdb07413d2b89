"""Recommendations on small baskets, forecasts of totals, and feature elimination."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector

from tillwise.operators.recommendations import recommend
from tillwise.plans.feature_elimination import eliminate
from tillwise.plans.forecast import expected_totals


def test_recommends_the_best_products_not_bought(spark):
    shares = [("a", "c", 0.5), ("b", "c", 0.25), ("a", "d", 0.75), ("b", "e", 0.75), ("a", "b", 1.0), ("c", "a", 0.1)]
    bought = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "c"), (4, "never sold with others"), (5, "d")]
    found = recommend(
        spark.createDataFrame(bought, "customer_id long, item string"),
        spark.createDataFrame(shares, "item string, candidate string, share double"),
        k=2,
    )
    rows = sorted(tuple(r) for r in found.select("customer_id", "rank", "candidate", "score", "because_of").collect())
    same = [(1, "c", 0.75, "a"), (2, "d", 0.75, "a")]
    assert rows == [(1, *same[0]), (1, *same[1]), (2, *same[0]), (2, *same[1]), (3, 1, "a", 0.1, "c")]
    nobody = recommend(spark.createDataFrame([], "customer_id long, item string"), spark.createDataFrame([], "item string, candidate string, share double"))
    assert nobody.count() == 0


def test_expected_totals_repeat_last_year_with_growth():
    totals = {m: 10 for m in range(0, 12)} | {m: 20 for m in range(12, 18)}
    assert expected_totals(totals, 18, 2) == [20.0, 20.0]
    assert expected_totals({17: 6}, 18, 2) == [6.0, 6.0]
    assert expected_totals({}, 18, 1) == [0.0]


def test_elimination_keeps_the_features_that_carry_the_signal(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 8))
    label = (x[:, 5] + 0.5 * x[:, 2] > 0).astype(float)
    rows = spark.createDataFrame([(float(y), v.tolist(), i % 4 == 0) for i, (y, v) in enumerate(zip(label, x))], "label double, values array<double>, held_out boolean")
    rows = rows.select("label", array_to_vector("values").alias("features"), "held_out").cache()
    steps = eliminate(rows, [f"f{i}" for i in range(8)])
    assert [s[0] for s in steps] == [8, 4, 2, 1]
    assert all(set(small[1]) < set(large[1]) for large, small in zip(steps, steps[1:]))
    assert steps[2][1] == ["f2", "f5"] and steps[3][1] == ["f5"]
    assert steps[2][3] > 0.9
    assert eliminate(rows.where("held_out"), ["f"] * 8) == []
