"""Validated ingest of raw invoice lines into a typed table, with a quarantine.

A row is usable when its invoice date parses (day/month/year hour:minute,
leading zeros optional) and its invoice number is digits with an optional
leading ``C`` (cancellation) or ``A`` (bad-debt adjustment).  Unusable rows are
kept, with the first rule they break, in a quarantine table, so usable plus
quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts, month_key
from tillwise.functions.money import line_value
from tillwise.sources.tables import INVOICE_LINES_SCHEMA, table_path

INVOICE_NUMBER_PATTERN = r"^[CA]?[0-9]+\z"

TYPED_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "loaded_at",
    "is_cancel",
    "line_value",
    "month",
]


def rejection_reason(lines: DataFrame) -> Column:
    """The first broken rule of a raw line, or NULL when the line is usable."""
    ts = invoice_ts(F.col("invoice_date"))
    return (
        F.when(ts.isNull(), F.lit("invoice_date_unparsable"))
        .when(~F.coalesce(F.col("invoice").rlike(INVOICE_NUMBER_PATTERN), F.lit(False)), F.lit("invoice_number_malformed"))
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Usable raw lines in typed form: the parsed timestamp, cancellation flag, line value and month."""
    ts = invoice_ts(F.col("invoice_date"))
    return lines.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        ts.alias("invoice_ts"),
        "price",
        "customer_id",
        "country",
        "loaded_at",
        F.col("invoice").startswith("C").alias("is_cancel"),
        line_value(F.col("price"), F.col("quantity")).alias("line_value"),
        month_key(ts).alias("month"),
    )


def ingest_invoice_lines(spark: SparkSession, source_folder: str, target: str) -> DataFrame:
    """Read raw lines with the declared schema, quarantine unusable rows, write the typed table by month.

    ``target`` receives ``quarantine`` (raw columns plus ``reason``) and
    ``lines`` (typed columns, partitioned by month).  Returns the typed table
    as stored.
    """
    raw = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(table_path(source_folder, "invoice_lines"))
    checked = raw.withColumn("reason", rejection_reason(raw))
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{target}/quarantine")
    typed = typed_lines(checked.where(F.col("reason").isNull()).drop("reason"))
    typed.write.mode("overwrite").partitionBy("month").parquet(f"{target}/lines")
    return spark.read.schema(typed.schema).parquet(f"{target}/lines").select(*TYPED_COLUMNS)
