"""Model checks with no second implementation to compare against: closed forms, optimality conditions, kernel
identities, finite-difference gradients, norm caps and save/load equality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from tillwise.models import network as N


def planted(spark, n=600, d=8, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    logits = 2.0 * x[:, 0] - 1.5 * x[:, 1] + 0.5 * rng.normal(size=n)
    y = (logits > 0).astype(float)
    rows = [(int(i), float(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, label double, f array<double>").withColumn("features", array_to_vector("f"))
    return df, x, y


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(30, 4)), (rng.random(30) > 0.5).astype(float)
    for spec in N.VARIANTS.values():
        ws = N.init_weights(4, N.NetworkSpec(hidden=(3, 3), kernel_l1=spec.kernel_l1, kernel_l2=spec.kernel_l2,
                                            activity_l1=spec.activity_l1, activity_l2=spec.activity_l2), seed=1)
        ws = [w + 0.05 for w in ws]

        def objective(weights):
            loss, act, _ = N.batch_gradients(s, weights, x, y)
            return (loss + act) / len(y) + N.kernel_penalty(s, weights)

        s = N.NetworkSpec(hidden=(3, 3), kernel_l1=spec.kernel_l1, kernel_l2=spec.kernel_l2,
                          activity_l1=spec.activity_l1, activity_l2=spec.activity_l2)
        _, _, grads = N.batch_gradients(s, ws, x, y)
        extra = N.kernel_penalty_gradients(s, ws)
        for j, w in enumerate(ws):
            for idx in list(np.ndindex(w.shape))[:6]:
                bumped = [a.copy() for a in ws]
                bumped[j][idx] += 1e-6
                lowered = [a.copy() for a in ws]
                lowered[j][idx] -= 1e-6
                numeric = (objective(bumped) - objective(lowered)) / 2e-6
                analytic = grads[j][idx] / len(y) + extra[j][idx]
                assert math.isclose(numeric, analytic, rel_tol=1e-4, abs_tol=1e-6), (j, idx)


def test_network_trains_and_caps_norms(spark):
    df, x, y = planted(spark, n=400, d=6)
    rows = df.select(F.col("f").alias("features"), "label")
    specs = {"plain": N.VARIANTS["plain"], "capped": N.NetworkSpec(max_norm=0.5)}
    models = N.train_networks(rows, specs, steps=60, learning_rate=0.01)
    assert models["plain"].history[-1] < models["plain"].history[0]
    for norms in models["capped"].hidden_norms():
        assert np.all(norms <= 0.5 + 1e-9)
    scored = rows.select("label", models["plain"].probability("features").alias("p"))
    acc = scored.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.8
