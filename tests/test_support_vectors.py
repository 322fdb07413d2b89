"""Support vector machines: the duality gap and balance over all rows, and the same weights as other solvers."""

from __future__ import annotations

import os
import pickle
import threading
import time

import numpy as np
import pytest

from tests.conftest import data_root
from tillwise.models.partials import add_up_large
from tillwise.plans.support_vectors import svm_support_vectors


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_archive_machine_is_optimal_by_its_kernel(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = svm_support_vectors(spark, folder).toPandas().set_index("id").sort_index()
    archive = spark.read.parquet(f"{folder}/wide_archive.parquet").toPandas().set_index("id").sort_index()
    x = archive[[f"f{i}" for i in range(300)]].fillna(0).to_numpy()
    y, alpha = np.where(archive["target"] == 1, 1.0, -1.0), rows["alpha"].to_numpy()
    assert (rows.index == archive.index).all() and alpha.min() >= 0 and alpha.max() <= 1
    assert abs(alpha @ y) <= 1e-6 * alpha.sum() and rows["bias"].nunique() == 1
    decision = (x @ x.T / 300 + 1) ** 2 @ (alpha * y) + rows["bias"].to_numpy()
    np.testing.assert_allclose(rows["decision"], decision, atol=1e-6)
    q = alpha * y @ (decision - rows["bias"].to_numpy())
    primal = q / 2 + np.maximum(0, 1 - y * decision).sum()
    assert primal - (alpha.sum() - q / 2) <= 0.01 * primal


def test_one_class_needs_no_machine(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01", "wide_archive.parquet")
    spark.read.parquet(path).where("target = 0").write.parquet(str(tmp_path / "wide_archive.parquet"))
    got = svm_support_vectors(spark, str(tmp_path)).select("alpha", "bias", "decision").distinct().collect()
    assert [tuple(r) for r in got] == [(0.0, -1.0, -1.0)]


def test_large_sums_reach_the_driver_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def add(a, b):
        seen.add(1)
        return a + b

    assert add_up_large(spark.sparkContext.parallelize(range(100), 8), add) == 4950
    assert seen.value == 99
