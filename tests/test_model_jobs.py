"""Laws of the model jobs on the sf0.01 tables: fold discipline, vote arithmetic, shapes and accuracy floors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise.plans import churn_model, learning_curve, survival_models


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_churn_tree_split_and_fit(spark, folder):
    rows = churn_model.churn_tree_training(spark, folder).collect()
    share = sum(r["split"] == "test" for r in rows) / len(rows)
    assert 0.35 < share < 0.65

    def acc(split):
        part = [r for r in rows if r["split"] == split]
        return sum(r["churn"] == r["prediction"] for r in part) / len(part)

    assert acc("train") >= acc("test")


def test_network_variants_report(spark, folder):
    rows = {r["variant"]: r for r in survival_models.survival_network_regularisation(spark, folder).collect()}
    assert set(rows) == {"plain", "l1", "l2", "max_norm", "max_norm_l2"}
    assert rows["plain"]["penalty"] == 0.0 and rows["max_norm"]["penalty"] == 0.0
    assert rows["l1"]["penalty"] > 0 and rows["l2"]["penalty"] > 0
    evaluation = spark.read.parquet(f"{folder}/passengers_eval.parquet")
    rate = evaluation.agg(F.avg("survived")).first()[0]
    for r in rows.values():
        assert r["rows"] == evaluation.count()
        assert r["accuracy"] > max(rate, 1 - rate)


def test_prediction_report_text(spark, folder):
    rows = survival_models.survival_prediction_report(spark, folder).collect()
    for r in rows:
        assert r["predicted"] == f"{r['probability'] * 100:.2f}%"
        assert r["outcome"] in ("survived", "did not survive")


def test_invoice_churn_model_ranks_test_invoices(spark):
    rows = churn_model.invoice_churn_model(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    test = rows[rows["split"] == "test"]
    rank, positive = test["probability"].rank(), test["churn"] == 1
    area = (rank[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert area >= 0.75
    assert (test["prediction"] == test["churn"]).mean() >= test["churn"].value_counts(normalize=True).max() - 0.01
    assert rows["invoice"].is_unique and rows["probability"].between(0, 1).all()


def test_churn_risk_ranks_customers_and_beats_the_churn_rate(spark):
    rows = churn_model.customer_churn_risk(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    rank, churned = rows["probability"].rank(), rows["churned"] == 1
    area = (rank[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / (churned.sum() * (~churned).sum())
    assert rows["customer_id"].is_unique and rows["probability"].between(0, 1).all() and area >= 0.58
    usual = rows["fold"].map(lambda k: rows.loc[rows["fold"] != k, "churned"].mean())
    loss = [-np.log(np.where(churned, p, 1 - p)).mean() for p in (rows["probability"], usual)]
    assert loss[0] < loss[1]


def test_churn_risk_ignores_what_a_customer_buys_after_the_cutoff(spark):
    lines = [(1, "a", "2011-01-05", 100), (1, "b", "2011-07-01", 900), (2, "c", "2011-01-05", 100), (3, "d", "2011-08-01", 50)]
    prepared = spark.createDataFrame(lines, "customer_id long, invoice string, day string, value_units long")
    prepared = prepared.withColumn("invoice_ts", F.col("day").cast("timestamp_ntz"))
    rows = churn_model.purchase_habits(prepared).orderBy("customer_id").collect()
    assert [(r["customer_id"], r["churned"]) for r in rows] == [(1, 0), (2, 1)]
    assert rows[0][2:] == rows[1][2:]


def test_accuracy_grows_with_the_training_set(spark):
    rows = learning_curve.overfitting_curve(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    curve = rows.set_index(["family", "train_rows"])["heldout_accuracy"]
    archive = spark.read.parquet(os.path.join(data_root(), "sf0.1", "wide_archive.parquet"))
    whole = rows["train_rows"].max()
    assert whole + rows["heldout_rows"].max() == archive.count()
    majority = archive.agg(F.greatest(F.avg("target"), 1 - F.avg("target"))).first()[0]
    assert min(curve["logistic", whole], curve["svm_linear", whole]) >= majority + 0.15
    assert curve["logistic", whole] >= curve["logistic", 250] + 0.05
    assert learning_curve.training_sizes(1000) == [250, 500, 1000] and learning_curve.training_sizes(0) == []
