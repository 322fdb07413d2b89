"""Typed access to the tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers
pass an explicit schema so that a drifted file fails at planning time instead of
silently changing types, and so that Spark skips schema inference on large
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

INVOICE_CHURN_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.LongType()),
        T.StructField("value_m", T.DoubleType()),
        T.StructField("invoice_month", T.IntegerType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("churn", T.IntegerType()),
    ]
)

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("n_siblings_spouses", T.LongType()),
        T.StructField("parch", T.LongType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("class", T.StringType()),
        T.StructField("deck", T.StringType()),
        T.StructField("embark_town", T.StringType()),
        T.StructField("alone", T.StringType()),
    ]
)

WIDE_FEATURES = [f"f{i}" for i in range(300)]


def wide_schema(with_target: bool) -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    if with_target:
        fields.append(T.StructField("target", T.DoubleType()))
    fields += [T.StructField(name, T.DoubleType()) for name in WIDE_FEATURES]
    return T.StructType(fields)


SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "invoice_churn": INVOICE_CHURN_SCHEMA,
    "passengers_train": PASSENGER_SCHEMA,
    "passengers_eval": PASSENGER_SCHEMA,
    "wide_train": wide_schema(True),
    "wide_test": wide_schema(False),
    "wide_archive": wide_schema(True),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its declared schema when it has one."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def invoice_churn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_churn")


def passengers(spark: SparkSession, folder: str, which: str) -> DataFrame:
    return read_table(spark, folder, f"passengers_{which}")


def wide(spark: SparkSession, folder: str, which: str) -> DataFrame:
    return read_table(spark, folder, f"wide_{which}")
