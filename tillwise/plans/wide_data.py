"""The wide numeric classification set: ingest, folds, profiles, votes and metrics.

Folds follow the seeded-hash rule of ``operators.splits.kfold`` with seed
12883823, repeat 0 and three folds.  Vote and metric jobs here run on stand-in
score columns derived from the first features, so their arithmetic can be
checked exactly; the fitted models live in ``plans.ensemble``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators import scoring as V
from tillwise.operators import summaries as S
from tillwise.operators.frames import collapse_repeats
from tillwise.operators.splits import kfold
from tillwise.session import run_folder
from tillwise.sources.tables import WIDE_FEATURES, table_path, wide

FOLD_SEED = 12883823
N_FOLDS = 3


def with_folds(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", kfold("id", N_FOLDS, FOLD_SEED, 0))


FOLD_SQL = "CAST(('0x' || substr(md5('12883823:0:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 3 AS INTEGER)"


def wide_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's fold of three."""
    return with_folds(wide(spark, folder, "train")).select("id", "fold", "target")


WIDE_KFOLD_SQL = f"SELECT id, {FOLD_SQL} AS fold, target FROM wide_train"


def fold_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per target class in each held-out fold."""
    return wide_kfold(spark, folder).groupBy("fold", "target").agg(F.count(F.lit(1)).alias("rows"))


FOLD_CLASS_COUNTS_SQL = f"SELECT {FOLD_SQL} AS fold, target, count(*) AS rows FROM wide_train GROUP BY ALL"


def wide_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the target and of every feature (301 rows)."""
    train = wide(spark, folder, "train")
    columns = ["target", *WIDE_FEATURES]
    long = train.select(*columns).unpivot([], columns, "column", "x")
    prof = S.profile(long, ["column"], "x")
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    joined = names.join(prof, "column", "left")
    return joined.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def _wide_profile_sql() -> str:
    cols = ["target", *WIDE_FEATURES]
    parts = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS x FROM wide_train" for c in cols)
    return f"""
WITH long AS ({parts})
SELECT col AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long GROUP BY col"""


WIDE_FEATURE_PROFILE_SQL = _wide_profile_sql()


def wide_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Null shares, means and Kolmogorov-Smirnov distance of every feature between the training rows and those to score.

    Rows to score that share an id are copies and count once.
    """
    train, test = wide(spark, folder, "train"), wide(spark, folder, "test").dropDuplicates(["id"])
    shift = S.distribution_shift(train, test, WIDE_FEATURES)
    rows = train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(test.agg(F.count(F.lit(1)).alias("test_rows")))
    names = spark.createDataFrame([(c,) for c in WIDE_FEATURES], "column string")
    missing = lambda n, of: F.try_divide(F.col(of) - F.coalesce(n, F.lit(0)), F.col(of))
    return names.join(shift, "column", "left").crossJoin(F.broadcast(rows)).select(
        F.col("column").alias("feature"),
        missing("left_n", "train_rows").alias("train_null_share"),
        missing("right_n", "test_rows").alias("test_null_share"),
        F.col("left_mean").alias("train_mean"),
        F.col("right_mean").alias("test_mean"),
        "distance",
    )


def _wide_drift_sql() -> str:
    test = "(SELECT DISTINCT ON (id) * FROM wide_test)"
    cells = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {side} AS train, CASE WHEN NOT isnan({c}) THEN {c} END AS x FROM {rows}"
        for c in WIDE_FEATURES
        for side, rows in ((1, "wide_train"), (0, test))
    )
    return f"""
WITH cells AS ({cells}),
f AS (SELECT feature, 1 - count(x) FILTER (train = 1) / count(*) FILTER (train = 1) AS train_null_share,
             1 - count(x) FILTER (train = 0) / count(*) FILTER (train = 0) AS test_null_share,
             avg(x) FILTER (train = 1) AS train_mean, avg(x) FILTER (train = 0) AS test_mean FROM cells GROUP BY feature),
s AS (SELECT feature, x, sum(train) OVER w / nullif(sum(train) OVER g, 0) AS a,
             sum(1 - train) OVER w / nullif(sum(1 - train) OVER g, 0) AS b
      FROM cells WHERE x IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY x), g AS (PARTITION BY feature))
SELECT f.*, (SELECT max(abs(a - b)) FROM s WHERE s.feature = f.feature) AS distance FROM f"""


WIDE_FEATURE_DRIFT_SQL = _wide_drift_sql()


# ---------------------------------------------------------------- ingest


def check_wide_schema(schema: T.StructType, with_target: bool) -> list[str]:
    """Problems with a wide file's schema: missing columns or non-double features."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    required = ["id", *(["target"] if with_target else []), *WIDE_FEATURES]
    for name in required:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif name != "id" and not isinstance(fields[name], T.DoubleType):
            problems.append(f"column {name} is {fields[name].simpleString()}, not double")
    if "id" in fields and not isinstance(fields["id"], (T.LongType, T.IntegerType)):
        problems.append(f"column id is {fields['id'].simpleString()}, not an integer")
    return problems


def wide_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Both wide files checked, repeated rows collapsed, features packed into one array column.

    The schemas are checked from file metadata before any row is read; a
    training target outside {0, 1} sends the row to a quarantine.
    """
    frames = []
    for which, with_target in (("train", True), ("test", False)):
        raw = spark.read.parquet(table_path(folder, f"wide_{which}"))
        problems = check_wide_schema(raw.schema, with_target)
        if problems:
            raise ValueError(f"wide_{which}: " + "; ".join(problems))
        target = F.col("target") if with_target else F.lit(None).cast("double")
        frames.append(
            raw.select(
                F.lit(which).alias("split"),
                F.col("id").cast("long").alias("id"),
                target.alias("target"),
                F.array(*[F.col(c) for c in WIDE_FEATURES]).alias("features"),
            )
        )
    rows = frames[0].unionByName(frames[1])
    bad_target = (F.col("split") == "train") & ~F.coalesce(F.col("target").isin(0.0, 1.0), F.lit(False))
    out = run_folder(spark, "wide_ingest")
    rows.where(bad_target).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = collapse_repeats(rows.where(~bad_target), "_copies").drop("_copies")
    clean.write.mode("overwrite").parquet(f"{out}/wide")
    return spark.read.parquet(f"{out}/wide")


# ---------------------------------------------------------------- votes and metrics on stand-in scores


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Five-of-nine vote over stand-in votes f0..f8 > 0 of every test row."""
    test = wide(spark, folder, "test")
    votes = [F.when(F.col(f"f{i}") > 0, 1).when(F.col(f"f{i}") <= 0, 0) for i in range(9)]
    voted = V.vote(test, votes, threshold=5, votes_name="votes", final_name="score_final")
    return voted.select("id", "votes", "score_final")


MAJORITY_VOTE_SQL = (
    "WITH v AS (SELECT id, "
    + " + ".join(f"CASE WHEN f{i} > 0 THEN 1 ELSE 0 END" for i in range(9))
    + " AS votes FROM wide_test) SELECT id, CAST(votes AS INTEGER) AS votes, "
    "CAST(CASE WHEN votes >= 5 THEN 1 ELSE 0 END AS INTEGER) AS score_final FROM v"
)


def vote_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose two-of-three stand-in vote equals the target."""
    train = wide(spark, folder, "train")
    votes = [F.when(F.col(f"f{i}") > 0, 1).otherwise(0) for i in range(3)]
    voted = V.vote(train, votes, threshold=2, votes_name="_votes", final_name="score_final")
    return V.matching_rows(voted, "target", "score_final").select("id", "target", "score_final")


VOTE_MATCHES_SQL = (
    "WITH v AS (SELECT id, target, CAST(CASE WHEN "
    + " + ".join(f"CASE WHEN f{i} > 0 THEN 1 ELSE 0 END" for i in range(3))
    + " >= 2 THEN 1 ELSE 0 END AS INTEGER) AS score_final FROM wide_train) "
    "SELECT id, target, score_final FROM v WHERE score_final = target"
)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and log loss of nine stand-in probability columns, beside the majority baseline."""
    train = wide(spark, folder, "train")
    probs = {f"m{i}": F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-10.0) * F.col(f"f{i}"))) for i in range(9)}
    return V.compare_models(train, "target", probs)


def _model_comparison_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT 'm{i}' AS model, target AS t, 1.0 / (1.0 + exp(-10.0 * f{i})) AS p FROM wide_train WHERE f{i} IS NOT NULL"
        for i in range(9)
    )
    return f"""
WITH long AS ({parts}),
q AS (SELECT model, t, p, greatest(least(p, 1 - 1e-7), 1e-7) AS q FROM long),
m AS (SELECT model, count(*) AS rows, avg(CASE WHEN (p >= 0.5) = (t = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(-(t * ln(q) + (1 - t) * ln(1 - q))) AS log_loss FROM q GROUP BY model),
r AS (SELECT avg(target) AS r, count(*) AS n FROM wide_train),
b AS (SELECT 'baseline' AS model, n AS rows, greatest(r, 1 - r) AS accuracy,
             (SELECT avg(-(target * ln(greatest(least(r, 1 - 1e-7), 1e-7)) + (1 - target) * ln(1 - greatest(least(r, 1 - 1e-7), 1e-7))))
              FROM wide_train) AS log_loss FROM r)
SELECT * FROM m UNION ALL SELECT * FROM b"""


MODEL_COMPARISON_SQL = _model_comparison_sql()


def _wide_ingest_sql() -> str:
    features = "[" + ", ".join(WIDE_FEATURES) + "]"
    return f"""
SELECT DISTINCT 'train' AS split, id, target, {features} AS features FROM wide_train WHERE target IN (0, 1)
UNION ALL
SELECT DISTINCT 'test', id, CAST(NULL AS DOUBLE), {features} FROM wide_test"""


WIDE_INGEST_SQL = _wide_ingest_sql()
