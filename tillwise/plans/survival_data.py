"""Passenger manifests: ingest, vocabularies, encodings, features, distributions, batches.

``passengers_train`` fits every vocabulary and statistic; ``passengers_eval``
only has them applied, so no evaluation value leaks into the encoders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import summaries as S
from tillwise.operators.encoding import FittedVocabulary, mapped_codes, vocabularies
from tillwise.operators.splits import shuffled_batches
from tillwise.session import run_folder
from tillwise.sources.tables import PASSENGER_SCHEMA, passengers

TEXT_CATEGORIES = ["sex", "class", "deck", "embark_town", "alone"]
VOCABULARY_COLUMNS = ["sex", "class", "deck", "embark_town", "alone", "n_siblings_spouses", "parch"]
ONE_HOT_COLUMNS = ["sex", "n_siblings_spouses", "parch", "class", "deck", "embark_town", "alone"]
# Category lists for the fixed encodings of sex and class.
SEX_CATEGORIES = ["male", "female"]
CLASS_CATEGORIES = ["First", "Second", "Third"]


def both_files(spark: SparkSession, folder: str) -> DataFrame:
    """Training then evaluation rows, with a ``split`` column 'train' or 'eval'."""
    train = passengers(spark, folder, "train").withColumn("split", F.lit("train"))
    evaluation = passengers(spark, folder, "eval").withColumn("split", F.lit("eval"))
    return train.unionByName(evaluation)


# ---------------------------------------------------------------- ingest

def passenger_rules() -> list:
    """Domain rules, checked in this order; a row reports the first one it breaks."""
    return [
        ("survived_not_0_or_1", F.col("survived").isin(0, 1)),
        ("sex_not_male_or_female", F.col("sex").isin(*SEX_CATEGORIES)),
        ("class_not_first_second_third", F.col("class").isin(*CLASS_CATEGORIES)),
        ("age_outside_0_to_120", F.col("age").isNull() | ((F.col("age") >= 0) & (F.col("age") <= 120))),
        ("fare_negative", F.col("fare") >= 0),
        ("alone_not_y_or_n", F.col("alone").isin("y", "n")),
    ]


def failed_rule(rules) -> F.Column:
    """Name of the first rule a row breaks (a NULL test counts as broken), else NULL."""
    expr = F.lit(None).cast("string")
    for name, test in reversed(rules):
        expr = F.when(~F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def passengers_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated passengers of both files; breaking rows go to a quarantine with their rule."""
    rows = both_files(spark, folder).withColumn("failed_rule", failed_rule(passenger_rules()))
    target = run_folder(spark, "passengers_ingest")
    rows.write.mode("overwrite").partitionBy("failed_rule").parquet(f"{target}/_staged")
    staged = spark.read.parquet(f"{target}/_staged")
    columns = ["split", *PASSENGER_SCHEMA.fieldNames()]
    staged.where(F.col("failed_rule").isNotNull()).select(*columns, "failed_rule").write.mode("overwrite").parquet(
        f"{target}/quarantine"
    )
    staged.where(F.col("failed_rule").isNull()).select(*columns).write.mode("overwrite").parquet(f"{target}/passengers")
    return spark.read.parquet(f"{target}/passengers").select(*columns)


# ---------------------------------------------------------------- vocabularies and codes


def passenger_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each categorical column of the training file, with position and rows."""
    return vocabularies(passengers(spark, folder, "train"), VOCABULARY_COLUMNS)


PASSENGER_VOCABULARIES_SQL = """
WITH long AS (
  SELECT 'sex' AS col, sex AS value FROM passengers_train UNION ALL
  SELECT 'class', class FROM passengers_train UNION ALL
  SELECT 'deck', deck FROM passengers_train UNION ALL
  SELECT 'embark_town', embark_town FROM passengers_train UNION ALL
  SELECT 'alone', alone FROM passengers_train UNION ALL
  SELECT 'n_siblings_spouses', CAST(n_siblings_spouses AS VARCHAR) FROM passengers_train UNION ALL
  SELECT 'parch', CAST(parch AS VARCHAR) FROM passengers_train),
c AS (SELECT col, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT col AS "column", value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS position, rows
FROM c"""


def passenger_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the text columns fitted on the training file, applied to both files."""
    vocab = FittedVocabulary.fit(passengers(spark, folder, "train"), TEXT_CATEGORIES)
    coded = vocab.codes(both_files(spark, folder))
    return coded.select(
        "split",
        "passenger_id",
        "survived",
        *[f"{c}_code" for c in TEXT_CATEGORIES],
        "age",
        "n_siblings_spouses",
        "parch",
        "fare",
    )


def _code_sql(col: str) -> str:
    return (
        f"coalesce((SELECT CAST(pos AS INTEGER) FROM (SELECT value, row_number() OVER (ORDER BY value) - 1 AS pos "
        f"FROM (SELECT DISTINCT {col} AS value FROM passengers_train WHERE {col} IS NOT NULL)) v WHERE v.value = r.{col}), -1)"
    )


PASSENGER_CATEGORY_CODES_SQL = f"""
WITH r AS (SELECT 'train' AS split, * FROM passengers_train UNION ALL SELECT 'eval', * FROM passengers_eval)
SELECT split, passenger_id, survived,
       {_code_sql('sex')} AS sex_code, {_code_sql('class')} AS class_code, {_code_sql('deck')} AS deck_code,
       {_code_sql('embark_town')} AS embark_town_code, {_code_sql('alone')} AS alone_code,
       age, n_siblings_spouses, parch, fare
FROM r"""


def passenger_mapped_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of sex and class by the fixed category lists."""
    return passengers(spark, folder, "train").select(
        "passenger_id",
        "survived",
        mapped_codes(F.col("sex"), SEX_CATEGORIES).alias("sex_code"),
        mapped_codes(F.col("class"), CLASS_CATEGORIES).alias("class_code"),
    )


PASSENGER_MAPPED_CATEGORIES_SQL = """
SELECT passenger_id, survived,
       CAST(CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 ELSE -1 END AS INTEGER) AS sex_code,
       CAST(CASE class WHEN 'First' THEN 0 WHEN 'Second' THEN 1 WHEN 'Third' THEN 2 ELSE -1 END AS INTEGER) AS class_code
FROM passengers_train"""


# ---------------------------------------------------------------- one-hot and feature vectors


def one_hot_passengers(spark: SparkSession, folder: str) -> tuple[DataFrame, FittedVocabulary]:
    vocab = FittedVocabulary.fit(passengers(spark, folder, "train"), ONE_HOT_COLUMNS)
    coded = vocab.codes(both_files(spark, folder))
    return vocab.one_hot(coded), vocab


def passenger_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator blocks for seven categorical columns, vocabularies from the training file."""
    encoded, vocab = one_hot_passengers(spark, folder)
    return encoded.select(
        "split", "passenger_id", "survived", "indicators", F.lit(vocab.width()).cast("int").alias("width")
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(split, passenger_id, label, features): [age, fare] then the one-hot blocks, unscaled.

    A missing age takes the mean age of the training file (repeats counted).
    """
    encoded, _ = one_hot_passengers(spark, folder)
    mean_age = passengers(spark, folder, "train").agg(F.avg("age").alias("_mean_age"))
    filled = encoded.crossJoin(F.broadcast(mean_age)).withColumn("age", F.coalesce(F.col("age"), F.col("_mean_age")))
    features = F.concat(F.array(F.col("age").cast("double"), F.col("fare").cast("double")), F.col("indicators"))
    return filled.select("split", "passenger_id", F.col("survived").cast("double").alias("label"), features.alias("features"))


def passenger_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One unscaled feature vector per passenger of both files."""
    return feature_vectors(spark, folder)


# ---------------------------------------------------------------- distributions

DISTRIBUTION_FEATURES = ["sex", "class", "survived", "age", "n_siblings_spouses", "parch", "fare"]


def passenger_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Density histograms (10 bins, min to max) of seven features; sex and class also per survival class."""
    rows = passengers(spark, folder, "train").select(
        mapped_codes(F.col("sex"), SEX_CATEGORIES).alias("sex"),
        mapped_codes(F.col("class"), CLASS_CATEGORIES).alias("class"),
        "survived",
        "age",
        "n_siblings_spouses",
        "parch",
        "fare",
    )
    as_double = rows.select(
        *[
            F.when(F.col(c) >= 0, F.col(c)).cast("double").alias(c) if c in ("sex", "class") else F.col(c).cast("double").alias(c)
            for c in DISTRIBUTION_FEATURES
        ],
        F.col("survived").cast("string").alias("_label"),
    )
    long = as_double.unpivot(["_label"], DISTRIBUTION_FEATURES, "feature", "x").where(F.col("x").isNotNull())
    overall = long.withColumn("survived_group", F.lit("all"))
    split = (
        long.where(F.col("feature").isin("sex", "class") & F.col("_label").isin("0", "1"))
        .withColumn("survived_group", F.col("_label"))
    )
    values = overall.unionByName(split).drop("_label")
    edges = S.observed_bounds(long, ["feature"], "x")
    groups = values.select("feature", "survived_group").distinct()
    bounds = groups.join(edges, "feature")
    return S.histogram(values, ["feature", "survived_group"], "x", bounds, 10)


# ---------------------------------------------------------------- batches


#: How training passengers are shuffled into mini-batches.
BATCHES = {"seed": 123, "epochs": 3, "batch_size": 5}


def passenger_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Three epochs of shuffled batches of five training passengers (seed 123)."""
    train = passengers(spark, folder, "train")
    batches = shuffled_batches(train, "passenger_id", **BATCHES, tie_break=train.columns)
    return batches.select("epoch", "batch", "position", "passenger_id", "survived")


PASSENGER_BATCHES_SQL = """
WITH e AS (SELECT * FROM range(1, 4) t(epoch)),
r AS (SELECT CAST(epoch AS INTEGER) AS epoch, p.*,
             md5('123:' || CAST(epoch AS VARCHAR) || ':' || CAST(passenger_id AS VARCHAR)) AS h
      FROM passengers_train p, e),
o AS (SELECT epoch, passenger_id, survived,
             row_number() OVER (PARTITION BY epoch ORDER BY h, passenger_id, survived, sex, age, n_siblings_spouses,
                                parch, fare, class, deck, embark_town, alone) - 1 AS position
      FROM r)
SELECT epoch, CAST(position // 5 AS BIGINT) AS batch, CAST(position AS BIGINT) AS position, passenger_id, survived FROM o"""


# DuckDB: vocabularies of the training file and the indicator blocks they define.
def _one_hot_sql() -> str:
    text = {c: (f"CAST({c} AS VARCHAR)" if c in ("n_siblings_spouses", "parch") else c) for c in ONE_HOT_COLUMNS}
    vocab = ",\n  ".join(
        f"(SELECT list_sort(list(DISTINCT {text[c]})) FROM passengers_train WHERE {c} IS NOT NULL) AS v_{c}"
        for c in ONE_HOT_COLUMNS
    )
    blocks = [f"list_transform(v_{c}, lambda t: CASE WHEN {text[c]} = t THEN 1.0 ELSE 0.0 END)" for c in ONE_HOT_COLUMNS]
    concat = blocks[0]
    for block in blocks[1:]:
        concat = f"list_concat({concat}, {block})"
    return f"""
WITH v AS (SELECT
  {vocab}),
r AS (SELECT 'train' AS split, * FROM passengers_train UNION ALL SELECT 'eval', * FROM passengers_eval),
hot AS (SELECT r.*, {concat} AS indicators FROM r, v)"""


PASSENGER_ONE_HOT_SQL = _one_hot_sql() + """
SELECT split, passenger_id, survived, indicators, CAST(len(indicators) AS INTEGER) AS width FROM hot"""

PASSENGER_FEATURE_VECTORS_SQL = _one_hot_sql() + """
SELECT split, passenger_id, CAST(survived AS DOUBLE) AS label,
       list_concat([coalesce(age, (SELECT avg(age) FROM passengers_train)), fare], indicators) AS features
FROM hot"""

PASSENGER_DISTRIBUTIONS_SQL = """
WITH coded AS (
  SELECT CAST(survived AS VARCHAR) AS label,
         CASE sex WHEN 'male' THEN 0.0 WHEN 'female' THEN 1.0 END AS sex,
         CASE class WHEN 'First' THEN 0.0 WHEN 'Second' THEN 1.0 WHEN 'Third' THEN 2.0 END AS class,
         CAST(survived AS DOUBLE) AS survived, age, CAST(n_siblings_spouses AS DOUBLE) AS n_siblings_spouses,
         CAST(parch AS DOUBLE) AS parch, fare
  FROM passengers_train),
long AS (
  SELECT label, 'sex' AS feature, sex AS x FROM coded UNION ALL
  SELECT label, 'class', class FROM coded UNION ALL
  SELECT label, 'survived', survived FROM coded UNION ALL
  SELECT label, 'age', age FROM coded UNION ALL
  SELECT label, 'n_siblings_spouses', n_siblings_spouses FROM coded UNION ALL
  SELECT label, 'parch', parch FROM coded UNION ALL
  SELECT label, 'fare', fare FROM coded),
vals AS (SELECT * FROM long WHERE x IS NOT NULL),
bounds AS (
  SELECT feature,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY feature),
grouped AS (
  SELECT feature, 'all' AS survived_group, x FROM vals UNION ALL
  SELECT feature, label, x FROM vals WHERE feature IN ('sex', 'class') AND label IN ('0', '1')),
guess AS (
  SELECT g.feature, g.survived_group, g.x, b.lo, b.hi,
         least(greatest(CAST(floor((g.x - b.lo) / (b.hi - b.lo) * 10.0) AS INTEGER), 0), 9) AS b
  FROM grouped g JOIN bounds b USING (feature)),
binned AS (
  SELECT feature, survived_group,
         CASE WHEN x < b * ((hi - lo) / 10.0) + lo THEN b - 1
              WHEN b < 9 AND x >= CASE WHEN b + 1 = 10 THEN hi ELSE (b + 1) * ((hi - lo) / 10.0) + lo END THEN b + 1
              ELSE b END AS bin
  FROM guess),
counts AS (SELECT feature, survived_group, bin, count(*) AS cnt FROM binned GROUP BY ALL),
grid AS (
  SELECT DISTINCT g.feature, g.survived_group, b.lo, b.hi, CAST(r.bin AS INTEGER) AS bin
  FROM grouped g JOIN bounds b USING (feature), range(10) r(bin)),
joined AS (
  SELECT grid.*, coalesce(cnt, 0) AS cnt FROM grid LEFT JOIN counts USING (feature, survived_group, bin))
SELECT feature, survived_group, bin,
       bin * ((hi - lo) / 10.0) + lo AS lo,
       CASE WHEN bin + 1 = 10 THEN hi ELSE (bin + 1) * ((hi - lo) / 10.0) + lo END AS hi,
       CAST(cnt AS BIGINT) AS count,
       cnt / (sum(cnt) OVER (PARTITION BY feature, survived_group) * ((hi - lo) / 10.0)) AS density
FROM joined"""


PASSENGERS_INGEST_SQL = """
WITH r AS (SELECT 'train' AS split, * FROM passengers_train UNION ALL SELECT 'eval', * FROM passengers_eval)
SELECT split, passenger_id, survived, sex, age, n_siblings_spouses, parch, fare, class, deck, embark_town, alone
FROM r
WHERE survived IN (0, 1) AND sex IN ('male', 'female') AND class IN ('First', 'Second', 'Third')
  AND (age IS NULL OR (age >= 0 AND age <= 120)) AND fare >= 0 AND alone IN ('y', 'n')"""
