"""Churn models: trees on the hand-labelled sample and on invoices, and the risk of losing each customer."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.churn import Periods
from tillwise.operators.frames import complete_rows
from tillwise.operators.retail import complete_lines, prepare_lines
from tillwise.operators.splits import kfold, train_test_split
from tillwise.plans.churn import invoice_features
from tillwise.session import run_folder
from tillwise.sources.tables import invoice_churn, invoice_lines

log = logging.getLogger(__name__)

CHURN_FEATURES = ["value_m", "invoice_month", "customer_id"]


def split_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows of the churn sample with a seeded 50/50 'train'/'test' split."""
    return complete_rows(invoice_churn(spark, folder)).withColumn("split", train_test_split("invoice", seed=0))


def churn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split of each complete row: 'test' when md5('0:<invoice>') falls in the lower half."""
    return split_sample(spark, folder).select("invoice", "split", "churn")


CHURN_TRAIN_TEST_SPLIT_SQL = """
SELECT invoice,
       CASE WHEN ('0x' || substr(md5('0:' || CAST(invoice AS VARCHAR)), 1, 8))::UBIGINT < 2147483648 THEN 'test' ELSE 'train' END AS split,
       churn
FROM invoice_churn
WHERE invoice IS NOT NULL AND value_m IS NOT NULL AND invoice_month IS NOT NULL AND customer_id IS NOT NULL AND churn IS NOT NULL"""


def churn_tree_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a default classification tree on the train rows; store it, log test accuracy, predict every row."""
    rows = split_sample(spark, folder).withColumn("label", F.col("churn").cast("double"))
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=0)
    model = Pipeline(stages=[assembler, tree]).fit(rows.where(F.col("split") == "train"))
    target = run_folder(spark, "churn_tree_training")
    model.write().overwrite().save(f"{target}/tree")
    stored = PipelineModel.load(f"{target}/tree")
    scored = stored.transform(rows).select(
        "invoice", "split", "churn", F.col("prediction").cast("int").alias("prediction")
    )
    scored.write.mode("overwrite").parquet(f"{target}/predictions")
    result = spark.read.parquet(f"{target}/predictions")
    test_acc = result.where(F.col("split") == "test").agg(F.avg((F.col("churn") == F.col("prediction")).cast("double"))).first()[0]
    log.info("churn tree test accuracy: %s", test_acc)
    return result


def invoice_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn customer churn from invoice features derived from the sales lines, and score every invoice.

    The tree sees value, month and customer of the train invoices only.  It is deep and its customer
    splits are fine, since a customer's invoices share one churn flag.
    """
    features = invoice_features(spark, folder)
    split = train_test_split("invoice", seed=0)
    target = run_folder(spark, "invoice_churn_model")
    features.withColumn("split", split).withColumn("label", F.col("churn").cast("double")).write.parquet(f"{target}/features")
    rows = spark.read.parquet(f"{target}/features")
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=14, maxBins=2048, minInstancesPerNode=3, seed=0)
    model = Pipeline(stages=[assembler, tree]).fit(rows.where("split = 'train'"))
    scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    result = scored.select("invoice", "split", "churn", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))
    right = result.where("split = 'test'").agg(F.avg((F.col("churn") == F.col("prediction")).cast("double"))).first()[0]
    log.info("invoice churn tree test accuracy: %s", right)
    return result


RISK_SEED = 12883823
RISK_FOLDS = 3
RISK_FEATURES = ["recency", "tenure", "invoices", "lines", "value", "cancelled", "recent_share", "pace"]


def purchase_habits(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Each first-period customer's buying habits before the cutoff, and whether they stayed away after it.

    Lines are summed per invoice first, so a customer with very many lines is spread over tasks.
    Only ``churned`` looks past the cutoff.
    """
    ts = F.col("invoice_ts")
    before = F.col("second") == 0
    invoices = prepared.where(ts < F.lit(periods.end).cast("timestamp_ntz")).groupBy("customer_id", "invoice", periods.in_second(ts).cast("int").alias("second"))
    invoices = invoices.agg(
        F.min("invoice_ts").alias("at"),
        F.max(periods.in_first(ts)).alias("first"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("value_units").alias("units"),
    )
    age = F.datediff(F.lit(periods.cutoff).cast("date"), F.col("at").cast("date"))
    habits = invoices.groupBy("customer_id").agg(
        F.max("first").alias("first"),
        (1 - F.max("second")).alias("churned"),
        F.min(F.when(before, age)).alias("newest"),
        F.max(F.when(before, age)).alias("oldest"),
        F.count(F.when(before, 1)).alias("bought"),
        F.count(F.when(before & F.col("invoice").startswith("C"), 1)).alias("returned"),
        F.count(F.when(before & (age <= 90), 1)).alias("recent"),
        F.sum(F.when(before, F.col("lines"))).alias("n"),
        F.sum(F.when(before, F.col("units"))).alias("units"),
    )
    return habits.where("first").select(
        "customer_id",
        F.col("churned").cast("int").alias("churned"),
        F.log1p("newest").alias("recency"),
        F.log1p("oldest").alias("tenure"),
        F.log1p("bought").alias("invoices"),
        F.log1p("n").alias("lines"),
        F.log1p("units").alias("value"),
        F.log1p("returned").alias("cancelled"),
        (F.col("recent") / F.col("bought")).alias("recent_share"),
        F.log1p((F.col("oldest") - F.col("newest")) / F.col("bought")).alias("pace"),
    )


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a first-period customer doesn't come back, from first-period purchases alone.

    Customers fall into three folds by their number; each fold is scored by a logistic model
    that was fitted on the other two.
    """
    habits = purchase_habits(prepare_lines(complete_lines(invoice_lines(spark, folder))))
    habits = habits.withColumn("fold", kfold("customer_id", RISK_FOLDS, RISK_SEED))
    target = run_folder(spark, "customer_churn_risk")
    VectorAssembler(inputCols=RISK_FEATURES, outputCol="features").transform(habits).write.parquet(f"{target}/habits")
    rows = spark.read.parquet(f"{target}/habits")
    learner = LogisticRegression(labelCol="churned", regParam=0.01)
    result = None
    for k in range(RISK_FOLDS):
        model = learner.fit(rows.where(F.col("fold") != k))
        model.write().save(f"{target}/model-{k}")
        scored = model.transform(rows.where(F.col("fold") == k))
        scored = scored.select("customer_id", "fold", "churned", vector_to_array("probability")[1].alias("probability"))
        result = scored if result is None else result.unionByName(scored)
    return result
