"""Networks trained on mini-batches: the same steps as one after another, averages of several tasks, and the job's floors."""

from __future__ import annotations

import os

import numpy as np

from tests.conftest import data_root
from tillwise.models import network
from tillwise.models.network import VARIANTS, Adam, batch_gradients, init_weights, train_on_batches
from tillwise.plans import survival_models


def made_batches(spark, rows=2600, size=5):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(rows, 6)) * 3 + 1
    y = (x[:, 0] + x[:, 1] > 2).astype(float)
    order = [(e, i // size, i, x[k].tolist(), float(y[k])) for e in (1, 2) for i, k in enumerate(rng.permutation(rows))]
    return order, spark.createDataFrame(order, "epoch int, batch long, position long, features array<double>, label double")


def test_one_task_takes_the_steps_in_order(spark, monkeypatch):
    monkeypatch.setattr(network, "LEAST_BATCHES", 10**6)
    order, batches = made_batches(spark, rows=203)
    specs = {name: VARIANTS[name] for name in ("plain", "max_norm_l2")}
    epochs = train_on_batches(batches, specs)
    assert [(e, n) for e, n, _ in epochs] == [(1, 41), (2, 41)]
    for name, spec in specs.items():
        model = epochs[-1][2][name]
        weights = init_weights(6, spec, 0)
        adam = Adam.start(weights)
        for epoch in (1, 2):
            for b in range(41):
                own = [r for r in order if r[:2] == (epoch, b)]
                x, y = (np.array([r[3] for r in own]) - model.mean) / model.scale, np.array([r[4] for r in own])
                adam.update(spec, weights, [g / len(own) for g in batch_gradients(spec, weights, x, y)[2]])
        for got, want in zip(model.weights, weights):
            np.testing.assert_allclose(got, want, atol=1e-9)


def test_averaged_tasks_learn_too(spark, monkeypatch):
    monkeypatch.setattr(network, "LEAST_BATCHES", 100)
    order, batches = made_batches(spark)
    models = train_on_batches(batches, VARIANTS, learning_rate=0.01)[-1][2]
    x, y = np.array([r[3] for r in order]), np.array([r[4] for r in order])
    for name, model in models.items():
        p = network.forward(model.weights, (x - model.mean) / model.scale)[-1][:, 0]
        assert ((p >= 0.5) == y).mean() > 0.9, name
    assert max(n.max() for n in models["max_norm"].hidden_norms()) <= 2 + 1e-6


def test_survival_networks_meet_their_floors(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = survival_models.survival_network_batches(spark, folder).toPandas()
    train, asked = (spark.read.parquet(f"{folder}/passengers_{n}.parquet").toPandas()["survived"] for n in ("train", "eval"))
    assert len(rows) == 15 and (rows["batches"] == -(-len(train) // 5)).all()
    last, rate = rows[rows["epoch"] == 3], train.mean()
    assert last["accuracy"].min() >= max(asked.mean(), 1 - asked.mean()) + 0.08
    assert last["log_loss"].max() < -(asked.mean() * np.log(rate) + (1 - asked.mean()) * np.log(1 - rate))
