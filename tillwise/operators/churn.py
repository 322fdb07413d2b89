"""Customer churn between two periods of invoice lines.

A customer is churned when they bought in the first period and not in the
second.  Everything here is one aggregate per customer (partially aggregated
before the shuffle) instead of a join of two id lists: a customer's flags are
the maxima of per-line period tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.functions.money import pounds


@dataclass(frozen=True)
class Periods:
    """Half-open periods [start, cutoff) and [cutoff, end), as ``yyyy-MM-dd``."""

    start: str = "2010-01-01"
    cutoff: str = "2011-06-01"
    end: str = "2012-01-01"

    def _bound(self, day: str) -> Column:
        return F.lit(day).cast("timestamp_ntz")

    def in_first(self, ts: Column) -> Column:
        return (ts >= self._bound(self.start)) & (ts < self._bound(self.cutoff))

    def in_second(self, ts: Column) -> Column:
        return (ts >= self._bound(self.cutoff)) & (ts < self._bound(self.end))

    def label(self, ts: Column) -> Column:
        return F.when(self.in_first(ts), F.lit("first")).when(self.in_second(ts), F.lit("second"))


def customer_periods(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """One row per customer: first_period, second_period and churned as 0/1 ints."""
    ts = F.col("invoice_ts")
    flags = prepared.groupBy("customer_id").agg(
        F.max(F.when(periods.in_first(ts), 1).otherwise(0)).alias("first_period"),
        F.max(F.when(periods.in_second(ts), 1).otherwise(0)).alias("second_period"),
    )
    churned = ((F.col("first_period") == 1) & (F.col("second_period") == 0)).cast("int")
    return flags.select(
        "customer_id", churned.alias("churned"), F.col("first_period").cast("int"), F.col("second_period").cast("int")
    )


def churned_customers(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Customers with a line in the first period and none in the second."""
    return customer_periods(prepared, periods).where(F.col("churned") == 1).select("customer_id")


def period_activity(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Distinct customers, distinct invoices and lines per period; both periods always listed."""
    spark: SparkSession = prepared.sparkSession
    active = (
        prepared.withColumn("period", periods.label(F.col("invoice_ts")))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("invoice").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    names = spark.createDataFrame([("first",), ("second",)], "period string")
    return names.join(active, "period", "left").select(
        "period",
        *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("customers", "invoices", "lines")),
    )


def churn_by_country(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """First-period and churned customers per country of their first-period lines.

    One aggregate per customer collects the (few) countries of its
    first-period lines beside its period flags, then a second aggregate counts
    per country; no join is needed.
    """
    ts = F.col("invoice_ts")
    per_customer = prepared.groupBy("customer_id").agg(
        F.collect_set(F.when(periods.in_first(ts), F.col("country"))).alias("countries"),
        F.max(F.when(periods.in_second(ts), 1).otherwise(0)).alias("second_period"),
    )
    per_country = (
        per_customer.select(F.explode("countries").alias("country"), "second_period")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("first_period_customers"),
            F.count(F.when(F.col("second_period") == 0, True)).alias("churned_customers"),
        )
    )
    return per_country.select(
        "country",
        "first_period_customers",
        "churned_customers",
        (F.col("churned_customers") / F.col("first_period_customers")).alias("churn_rate"),
    )


def churned_customer_spend(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """First-period customers, lines and spend of churned versus retained customers."""
    spark: SparkSession = prepared.sparkSession
    ts = F.col("invoice_ts")
    first = periods.in_first(ts)
    per_customer = (
        prepared.groupBy("customer_id")
        .agg(
            F.count(F.when(first, True)).alias("first_lines"),
            F.sum(F.when(first, F.col("value_units")).otherwise(0)).alias("first_units"),
            F.max(F.when(periods.in_second(ts), 1).otherwise(0)).alias("second_period"),
        )
        .where(F.col("first_lines") > 0)
    )
    status = F.when(F.col("second_period") == 1, F.lit("retained")).otherwise(F.lit("churned"))
    by_status = per_customer.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("first_lines").alias("lines"),
        F.sum("first_units").alias("units"),
    )
    names = spark.createDataFrame([("churned",), ("retained",)], "status string")
    joined = names.join(by_status, "status", "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    total = pounds(F.coalesce(F.col("units"), F.lit(0)))
    return joined.select(
        "status",
        customers.alias("customers"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        total.alias("total_value"),
        F.when(customers > 0, total / customers).alias("mean_value_per_customer"),
    )


def monthly_active_customers(prepared: DataFrame) -> DataFrame:
    """Active, new and returning customers per month.

    One aggregate per customer keeps its earliest line time and the set of
    months it bought in (bounded by the calendar, not by its line count); the
    months are exploded and counted.
    """
    per_customer = prepared.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"), F.collect_set("month").alias("months")
    )
    per_month = (
        per_customer.select(F.explode("months").alias("month"), month_key(F.col("first_ts")).alias("first_month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("month") == F.col("first_month"), True)).alias("new"))
    )
    return per_month.select("month", "active", "new", (F.col("active") - F.col("new")).alias("returning"))


def invoice_headers(prepared_all: DataFrame) -> DataFrame:
    """One row per invoice: earliest parsed time, smallest customer, its country, line count.

    The country comes from the minimum of (has no customer, customer, country):
    lines carrying the smallest customer sort first, and among them the
    smallest country; when no line has a customer, the smallest country overall.
    """
    pick = F.struct(
        F.col("customer_id").isNull().alias("no_customer"), F.col("customer_id").alias("customer"), F.col("country")
    )
    grouped = prepared_all.groupBy("invoice").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.min(pick).alias("_pick"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.select(
        "invoice",
        "invoice_ts",
        F.col("_pick.customer").alias("customer_id"),
        F.col("_pick.country").alias("country"),
        "lines",
        F.col("invoice").startswith("C").alias("is_cancel"),
    )


def invoice_features(prepared: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Per invoice: total value, month number, smallest customer and that customer's churn flag.

    The per-customer flags are a second aggregate of the same lines; the join
    is left to adaptive execution, which broadcasts the flags when they are
    small at run time and sort-merges them otherwise.
    """
    per_invoice = prepared.groupBy("invoice").agg(
        pounds(F.sum("value_units")).alias("value_m"),
        F.month(F.min("invoice_ts")).alias("invoice_month"),
        F.min("customer_id").alias("customer_id"),
    )
    flags = customer_periods(prepared, periods).select("customer_id", F.col("churned").alias("churn"))
    return per_invoice.join(flags, "customer_id", "left").select(
        "invoice",
        "value_m",
        F.col("invoice_month").cast("int"),
        "customer_id",
        F.coalesce(F.col("churn"), F.lit(0)).cast("int").alias("churn"),
    )
