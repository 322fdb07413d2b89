"""Passenger survival classifiers: a network and its regularised variants, a
linear classifier and boosted trees, compared with the majority baseline.

Features are the unscaled vectors of ``plans.survival_data.feature_vectors``:
age (missing ages take the training mean) and fare, then one-hot blocks with
training vocabularies.  ``passengers_train`` trains; ``passengers_eval`` is
scored, every row of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models.network import VARIANTS, train_networks, train_on_batches
from tillwise.operators.scoring import baseline_metrics, metrics, percent_text
from tillwise.operators.splits import shuffled_batches
from tillwise.plans.survival_data import BATCHES, feature_vectors
from tillwise.session import run_folder

TRAIN_STEPS = 200
LEARNING_RATE = 0.001
LINEAR_STEPS = 100
BOOSTED_TREES = 20


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    vectors = feature_vectors(spark, folder)
    train = vectors.where(F.col("split") == "train")
    evaluation = vectors.where(F.col("split") == "eval")
    return train, evaluation


def _scored(rows: DataFrame, probability) -> DataFrame:
    p = probability
    return rows.select(
        "passenger_id",
        F.col("label").cast("long").alias("survived"),
        p.alias("probability"),
        F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


def network_scores(spark: SparkSession, folder: str, variant: str) -> DataFrame:
    train, evaluation = _split(spark, folder)
    model = train_networks(train, {variant: VARIANTS[variant]}, steps=TRAIN_STEPS, learning_rate=LEARNING_RATE)[variant]
    return _scored(evaluation, model.probability("features"))


def mlp_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of the plain 10-10-1 network."""
    return network_scores(spark, folder, "plain")


def mlp_l1_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of the network with L1 penalties on hidden weights and activations."""
    return network_scores(spark, folder, "l1")


def mlp_l2_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of the network with L2 penalties on hidden weights and activations."""
    return network_scores(spark, folder, "l2")


def mlp_max_norm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of the network whose hidden units' incoming weights are capped at norm 2."""
    return network_scores(spark, folder, "max_norm")


def mlp_max_norm_l2_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of the network with L2 penalties and the norm-2 cap."""
    return network_scores(spark, folder, "max_norm_l2")


def linear_probability(train: DataFrame):
    model = LogisticRegression(
        featuresCol="_v", labelCol="label", maxIter=LINEAR_STEPS, regParam=0.0, tol=0.0, probabilityCol="_p"
    ).fit(train.withColumn("_v", array_to_vector("features")))
    return model


def linear_classifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of an unpenalised logistic model fitted by 100 full-batch steps."""
    train, evaluation = _split(spark, folder)
    model = linear_probability(train)
    scored = model.transform(evaluation.withColumn("_v", array_to_vector("features")))
    return _scored(scored, vector_to_array(F.col("_p"))[1])


def boosted_model(train: DataFrame):
    trees = GBTClassifier(featuresCol="_v", labelCol="label", maxDepth=6, stepSize=0.1, maxIter=BOOSTED_TREES, seed=0)
    return trees.setProbabilityCol("_p").fit(train.withColumn("_v", array_to_vector("features")))


def boosted_trees_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probabilities of gradient-boosted trees (logistic loss, depth 6, rate 0.1)."""
    train, evaluation = _split(spark, folder)
    model = boosted_model(train)
    scored = model.transform(evaluation.withColumn("_v", array_to_vector("features")))
    return _scored(scored, vector_to_array(F.col("_p"))[1])


def survival_classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and log loss on the evaluation file of the network, linear model, boosted trees and baseline.

    The three models are fitted concurrently on the cached training rows; each
    fit is its own series of Spark jobs, so short jobs of one overlap another's.
    """
    train, evaluation = _split(spark, folder)
    train = train.cache()
    out = run_folder(spark, "survival_classifier_comparison")
    with ThreadPoolExecutor(max_workers=3) as pool:
        network_fit = pool.submit(
            lambda: train_networks(train, {"plain": VARIANTS["plain"]}, steps=TRAIN_STEPS, learning_rate=LEARNING_RATE)["plain"]
        )
        linear_fit = pool.submit(linear_probability, train)
        boosted_fit = pool.submit(boosted_model, train)
        network, linear, boosted = network_fit.result(), linear_fit.result(), boosted_fit.result()
    with_vec = evaluation.withColumn("_v", array_to_vector("features"))
    parts = {
        "network": with_vec.select("label", network.probability("features").alias("p")),
        "linear": linear.transform(with_vec).select("label", vector_to_array(F.col("_p"))[1].alias("p")),
        "boosted_trees": boosted.transform(with_vec).select("label", vector_to_array(F.col("_p"))[1].alias("p")),
    }
    frames = [metrics(df, "label", "p").select(F.lit(name).alias("model"), "rows", "accuracy", "log_loss") for name, df in parts.items()]
    rate = train.agg(F.avg("label").alias("r")).first()["r"]
    majority = 1.0 if rate >= 0.5 else 0.0
    base = evaluation.select(
        "label",
        F.lit(majority).alias("_vote"),
        F.lit(float(rate)).alias("_rate"),
    )
    base_row = base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("_vote") == F.col("label")).cast("double")).alias("accuracy"),
    ).crossJoin(baseline_metrics(base, "label", F.col("_rate")).select("log_loss"))
    frames.append(base_row.select(F.lit("baseline").alias("model"), "rows", "accuracy", "log_loss"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    result.write.mode("overwrite").parquet(out)
    train.unpersist()
    return spark.read.parquet(out)


def survival_network_regularisation(spark: SparkSession, folder: str) -> DataFrame:
    """All five network variants trained in shared passes; eval accuracy, data loss and final weight penalty."""
    train, evaluation = _split(spark, folder)
    models = train_networks(train, VARIANTS, steps=TRAIN_STEPS, learning_rate=LEARNING_RATE)
    # All five probabilities in one projection, then one aggregate per variant group.
    scored = evaluation.select("label", *[m.probability("features").alias(f"p_{name}") for name, m in models.items()])
    long = scored.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(name).alias("variant"), F.col(f"p_{name}").alias("p")) for name in models])).alias("e"),
    ).select("label", "e.variant", "e.p")
    penalties = spark.createDataFrame(
        [(name, float(m.kernel_penalty())) for name, m in models.items()], "variant string, penalty double"
    )
    result = (
        metrics(long, "label", "p", ["variant"])
        .join(F.broadcast(penalties), "variant")
        .select("variant", "rows", "accuracy", F.col("log_loss").alias("data_loss"), "penalty")
    )
    out = run_folder(spark, "survival_network_regularisation")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def survival_network_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All five network variants trained on shuffled batches of five; accuracy and log loss on the evaluation file by epoch."""
    train, evaluation = _split(spark, folder)
    # Rows with one passenger_id are copies, so these are the batches of ``passenger_batches``.
    batches = shuffled_batches(train, "passenger_id", **BATCHES, tie_break=["passenger_id", "label"])
    epochs = train_on_batches(batches, VARIANTS, learning_rate=LEARNING_RATE)
    judged = [(name, epoch, used, model) for epoch, used, models in epochs for name, model in models.items()]
    scored = evaluation.select("label", *[m.probability("features").alias(f"p{i}") for i, (*_, m) in enumerate(judged)])
    named = [
        F.struct(F.lit(name).alias("variant"), F.lit(epoch).cast("int").alias("epoch"), F.lit(used).cast("long").alias("batches"), F.col(f"p{i}").alias("p"))
        for i, (name, epoch, used, _) in enumerate(judged)
    ]
    long = scored.select("label", F.inline(F.array(*named)))
    return metrics(long, "label", "p", ["variant", "epoch", "batches"]).select("variant", "epoch", "batches", "accuracy", "log_loss")


def survival_prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each evaluation passenger's predicted survival percentage beside the actual outcome."""
    scored = mlp_scores(spark, folder)
    return scored.select(
        "passenger_id",
        "probability",
        percent_text(F.col("probability")).alias("predicted"),
        F.when(F.col("survived") == 1, F.lit("survived")).otherwise(F.lit("did not survive")).alias("outcome"),
    )
