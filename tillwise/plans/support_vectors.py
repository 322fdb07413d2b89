"""A support vector machine on the whole archive of the wide set, with each row's weight and decision value."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models.hinge import Kernel, balanced, row_blocks, solve
from tillwise.models.partials import add_up
from tillwise.session import run_folder
from tillwise.sources.tables import WIDE_FEATURES, wide

log = logging.getLogger(__name__)

KERNEL = Kernel(degree=2, coef0=1.0)
STRENGTH = 1.0
#: The primal objective ends within this share of the dual one.
GAP = 0.01
SCHEMA = "id long, target double, alpha double, bias double, decision double"


def svm_support_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and decision value of every archive row under a machine with hinge loss and kernel (x.y / 300 + 1)^2.

    Support vectors are the rows with a weight above 0.  The machine is stored as the vector and matrix that its support
    vectors add up to.  Rows of one class alone need no machine: their weights are 0 and all decisions are that class.
    """
    features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in WIDE_FEATURES])
    archive = wide(spark, folder, "archive").select(features, F.col("target").cast("double").alias("target"), "id")
    out = run_folder(spark, "svm_support_vectors")
    classes = [r["target"] for r in archive.select("target").distinct().collect()]
    if len(classes) < 2:
        side = F.when(F.col("target") == 1, 1.0).otherwise(-1.0)
        archive.select("id", "target", F.lit(0.0).alias("alpha"), side.alias("bias"), side.alias("decision")).write.parquet(f"{out}/rows")
        return spark.read.schema(SCHEMA).parquet(f"{out}/rows")

    rows, gap, aim = row_blocks(archive), np.inf, GAP / 2
    while gap > GAP:
        found = solve(rows, KERNEL, [STRENGTH], lambda block: np.ones((len(block[1]), 1), bool), aim)
        sides = add_up(found.weights.map(lambda w: np.array([w[w > 0].sum(), -w[w < 0].sum()])), np.add)
        found = balanced(found, tuple(sides))
        machine, bias = found.machines, float(found.bias[0])

        def judged(pair, machine=machine, bias=bias):
            (x, y, ids), weights = pair
            decision = machine.values(KERNEL.scaled(x))[:, 0] + bias
            return ids, y, np.abs(weights[:, 0]), np.full(len(y), bias), decision

        scored = found.rows.zip(found.weights).map(judged).cache()
        loss, weight = add_up(scored.map(lambda r: np.array([np.maximum(0, 1 - np.where(r[1] == 1, 1, -1) * r[4]).sum(), r[2].sum()])), np.add)
        square = machine.dot(machine)[0]
        primal, dual = square / 2 + STRENGTH * loss, weight - square / 2
        gap, aim = (primal - dual) / primal, aim / 4
        log.info("primal %.6g, dual %.6g", primal, dual)
    spark.createDataFrame(scored.flatMap(lambda r: zip(*(c.tolist() for c in r))), SCHEMA).write.parquet(f"{out}/rows")
    model = [("linear", machine.linear[0].tolist(), bias), *(("square", row.tolist(), bias) for row in machine.square[0])]
    spark.createDataFrame(model, "part string, weights array<double>, bias double").coalesce(1).write.parquet(f"{out}/model")
    rows.unpersist()
    return spark.read.schema(SCHEMA).parquet(f"{out}/rows")
