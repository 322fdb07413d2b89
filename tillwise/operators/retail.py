"""Invoice-line preparation and the spend summaries behind the retail charts.

``prepare_lines`` adds the parsed invoice time, the ``MM/yyyy`` month and the
line value in whole money units once, so every summary reads the same derived columns and
Catalyst prunes whatever a given summary does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts, month_key
from tillwise.functions.money import pounds, price_units, value_units
from tillwise.operators.frames import complete_rows

LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "loaded_at",
]


def complete_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines with no missing field; repeats are kept."""
    return complete_rows(lines, LINE_COLUMNS)


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Add ``invoice_ts``, ``month``, ``price_units`` and ``value_units`` columns."""
    ts = invoice_ts(F.col("invoice_date"))
    return (
        lines.withColumn("invoice_ts", ts)
        .withColumn("month", month_key(F.col("invoice_ts")))
        .withColumn("price_units", price_units(F.col("price")))
        .withColumn("value_units", value_units(F.col("price"), F.col("quantity")))
    )


def spend_measures() -> list:
    """Mean and sum of signed price and of line value, and the line count.

    Sums are exact; means divide the exact sums by the line count.
    """
    lines = F.count(F.lit(1))
    return [
        (pounds(F.sum("price_units")) / lines).alias("mean_price"),
        pounds(F.sum("price_units")).alias("sum_price"),
        (pounds(F.sum("value_units")) / lines).alias("mean_value"),
        pounds(F.sum("value_units")).alias("sum_value"),
        lines.alias("lines"),
    ]


def grouped_spend(prepared: DataFrame, keys: Sequence[str], extra: Sequence = ()) -> DataFrame:
    """Spend measures per group of ``keys`` (plus any ``extra`` aggregates).

    Partial aggregation runs before the shuffle, so a customer or country
    holding a large share of the lines costs one partial row per task.
    """
    return prepared.groupBy(*keys).agg(*spend_measures(), *extra)


SPEND_LEVELS = ("invoice", "customer", "country", "month")


def spend_report(prepared: DataFrame) -> DataFrame:
    """Spend measures by invoice, customer, country and month in one scan.

    A grouping-sets aggregate: each line is expanded to its four keys inside
    the scan's generated code and partially aggregated before one shuffle.
    """
    keyed = prepared.withColumn("customer", F.col("customer_id").cast("string"))
    grouped = keyed.groupingSets(
        [["invoice"], ["customer"], ["country"], ["month"]], "invoice", "customer", "country", "month"
    ).agg(*spend_measures(), F.grouping_id().alias("_gid"))
    # grouping_id sets one bit per column left out of the set, first column highest.
    level = (
        F.when(F.col("_gid") == 7, F.lit("invoice"))
        .when(F.col("_gid") == 11, F.lit("customer"))
        .when(F.col("_gid") == 13, F.lit("country"))
        .otherwise(F.lit("month"))
    )
    key = F.coalesce("invoice", "customer", "country", "month")
    return grouped.select(
        level.alias("level"),
        key.alias("key"),
        "mean_price",
        "sum_price",
        "mean_value",
        "sum_value",
        "lines",
    )


def country_month_grid(prepared: DataFrame, lines_scale: float = 0.04, value_scale: float = 0.0011) -> DataFrame:
    """Lines, total and mean value per (country, month) with scaled bubble sizes."""
    grid = prepared.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value_units").alias("_value_units")
    )
    total = pounds(F.col("_value_units"))
    mean = total / F.col("lines")
    return grid.select(
        "country",
        "month",
        "lines",
        total.alias("total_value"),
        mean.alias("mean_value"),
        (F.lit(lines_scale) * F.col("lines")).alias("lines_size"),
        (F.lit(value_scale) * total).alias("total_size"),
        (F.lit(value_scale) * mean).alias("mean_size"),
    )


def lines_per_month(prepared: DataFrame) -> DataFrame:
    """Lines, distinct invoices and total value per month."""
    return prepared.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        pounds(F.sum("value_units")).alias("total_value"),
    )


def customer_monthly_spend(prepared: DataFrame) -> DataFrame:
    """Invoices, lines, total value and cancelled lines per (customer, month)."""
    return prepared.groupBy("customer_id", "month").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        pounds(F.sum("value_units")).alias("total_value"),
        F.count(F.when(F.col("invoice").startswith("C"), True)).alias("cancelled_lines"),
    )
