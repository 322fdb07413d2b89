"""How the wide-set model families do as their training set grows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.hashing import seeded_draw
from tillwise.models import families as M
from tillwise.operators.splits import consecutive_positions
from tillwise.plans.ensemble import SUBMISSION_FAMILIES, fit, score
from tillwise.plans.wide_data import FOLD_SEED, N_FOLDS
from tillwise.session import run_folder
from tillwise.sources.tables import wide

SMALLEST = 250


def training_sizes(pool: int, smallest: int = SMALLEST) -> list[int]:
    """``smallest`` and its doublings below the pool's size, then the whole pool."""
    sizes = []
    while smallest < pool:
        sizes.append(smallest)
        smallest *= 2
    return [*sizes, pool] if pool else []


def overfitting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on the fitted rows and on rows held out, per family and training size.

    A third of the archive is held out by a hash of the id.  The others are put in hash order, and
    each size takes the first rows of that order, so a larger training set holds the smaller ones.
    """
    draw = seeded_draw(f"{FOLD_SEED}:0:", F.col("id"))
    archive = M.wide_feature_vector(wide(spark, folder, "archive"))
    drawn = archive.select("id", F.col("target").alias("label"), "features", draw.alias("draw"))
    drawn = drawn.withColumn("held_out", F.col("draw") % N_FOLDS == 0)
    target = run_folder(spark, "overfitting_curve")
    consecutive_positions(drawn, "held_out", [F.col("draw"), F.col("id")]).write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows").select("label", "features", "held_out", "position").cache()
    pool, held_out = rows.where("not held_out"), rows.where("held_out")
    n_held_out = held_out.count()

    def measured(task: tuple[str, int]) -> tuple:
        family, size = task
        train = pool.where(F.col("position") < size)
        model = fit(family, train)
        right = F.avg((F.col("score") == F.col("label")).cast("double"))
        on_train, on_held_out = (score(model, part).agg(right).first()[0] for part in (train, held_out))
        gap = None if on_held_out is None else on_train - on_held_out
        return family, size, n_held_out, on_train, on_held_out, gap

    tasks = [(family, size) for size in training_sizes(pool.count()) for family in SUBMISSION_FAMILIES]
    with ThreadPoolExecutor(max_workers=8) as workers:
        curve = list(workers.map(measured, tasks))
    rows.unpersist()
    schema = "family string, train_rows long, heldout_rows long, train_accuracy double, heldout_accuracy double, gap double"
    return spark.createDataFrame(curve, schema)
