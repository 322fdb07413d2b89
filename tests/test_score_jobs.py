"""The jobs that score rows with one fitted model: one score per row, in range, and better than guessing."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from tillwise.plans import survival_models

SURVIVAL = ["linear_classifier_scores", "boosted_trees_scores", "mlp_scores", "mlp_l1_scores", "mlp_l2_scores", "mlp_max_norm_scores", "mlp_max_norm_l2_scores"]


@pytest.mark.parametrize("job", SURVIVAL)
def test_survival_scores_beat_the_majority(spark, job):
    folder = os.path.join(data_root(), "sf0.1")
    rows = getattr(survival_models, job)(spark, folder).toPandas()
    asked = spark.read.parquet(f"{folder}/passengers_eval.parquet").toPandas()
    assert sorted(rows["passenger_id"]) == sorted(asked["passenger_id"])
    assert rows["probability"].between(0, 1).all()
    assert (rows["prediction"] == (rows["probability"] >= 0.5)).all()
    rate = asked["survived"].mean()
    assert (rows["prediction"] == rows["survived"]).mean() >= max(rate, 1 - rate) + 0.08
    p = np.where(rows["survived"] == 1, rows["probability"], 1 - rows["probability"])
    assert -np.log(np.maximum(p, 1e-15)).mean() < -(rate * np.log(rate) + (1 - rate) * np.log(1 - rate))


def test_every_classifier_beats_the_baseline(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = survival_models.survival_classifier_comparison(spark, folder).toPandas().set_index("model")
    assert sorted(rows.index) == ["baseline", "boosted_trees", "linear", "network"]
    assert (rows["rows"] == spark.read.parquet(f"{folder}/passengers_eval.parquet").count()).all()
    models, baseline = rows.drop("baseline"), rows.loc["baseline"]
    assert (models["accuracy"] >= baseline["accuracy"] + 0.08).all() and (models["log_loss"] < baseline["log_loss"]).all()
