"""Which few of the wide set's features carry its signal."""

from __future__ import annotations

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.hashing import seeded_draw
from tillwise.models import families as M
from tillwise.plans.wide_data import FOLD_SEED, N_FOLDS
from tillwise.sources.tables import WIDE_FEATURES, wide

RESULT = "kept int, features array<string>, train_accuracy double, heldout_accuracy double"


def eliminate(rows: DataFrame, names: list[str]) -> list[tuple]:
    """Fit a logistic regression, drop the less useful half of its features, and repeat down to one feature.

    ``rows`` has ``label``, ``features`` (vector) and ``held_out``.  A feature is as useful as its weight times its spread, both
    over the training rows: how far it moves the model's outcome.  Ties keep the earlier feature.  Returns the
    number of features, their names, and the accuracy on training and on held-out rows (None without such rows).
    """
    train = rows.where("not held_out")
    n_train = train.count()
    if not n_train:
        return []
    spread = train.select(Summarizer.std(F.col("features"))).first()[0].toArray()
    kept, steps = list(range(len(names))), []
    while kept:
        sliced = VectorSlicer(inputCol="all_features", outputCol="features", indices=kept).transform(
            rows.withColumnRenamed("features", "all_features")
        )
        model = M.fit_family("logistic", M.DEFAULTS["logistic"], sliced.where("not held_out"), n_train, len(kept))
        right = F.avg((F.col("score") == F.col("label")).cast("double"))
        accuracy = dict(M.score_with(model, sliced).groupBy("held_out").agg(right).collect())
        steps.append((len(kept), [names[i] for i in kept], accuracy[False], accuracy.get(True)))
        use = abs(model.stages[0].coefficients.toArray()) * spread[kept]
        ranked = sorted(range(len(kept)), key=lambda i: (-use[i], i))
        kept = sorted(kept[i] for i in ranked[: len(kept) // 2])
    return steps


def wide_feature_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of a logistic regression on the archive with all 300 features, then with the better half again and again.

    A third of the archive is held out by a hash of the id; it has no say in models or features.
    """
    archive = M.wide_feature_vector(wide(spark, folder, "archive"))
    held_out = seeded_draw(f"{FOLD_SEED}:0:", F.col("id")) % N_FOLDS == 0
    rows = archive.select(F.col("target").alias("label"), "features", held_out.alias("held_out")).cache()
    steps = eliminate(rows, WIDE_FEATURES)
    rows.unpersist()
    return spark.createDataFrame(steps, RESULT)
