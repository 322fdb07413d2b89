"""Stream aggregates of the invoice line feed: country-by-month spend and daily sales.

Country-by-month spend is a stateful streaming aggregate: Spark keeps one
state row per (country, month), a set bounded by the calendar and the country
list, so no watermark is needed and lines arriving months late still land in
their invoice month.  Each trigger replaces the result table by a new version
named by the batch id; a version counts once it is whole, so a stop in the middle
leaves the one before, and a replayed batch writes the same version again.

Daily sales need exact distinct counts, which streaming aggregates do not
offer.  Each micro-batch instead adds its additive counters to a per-batch
folder and merges its (day, invoice) and (day, customer) pairs into
month-partitioned pair tables by anti-join, touching only the months in the
batch; distinct counts are then pair counts per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts
from tillwise.functions.money import pounds, signed_value_units
from tillwise.operators import retail as R
from tillwise.session import list_names, path_exists, remove_folder
from tillwise.streaming.feed import drain, read_feed


def run_country_month_spend(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep (country, month) line counts and line value current from the feed; return the current table.

    ``target`` belongs to one ``checkpoint``.  Versions that this run wrote and replaced are removed, but for
    the last one before the current, which a reader may still hold.
    """
    lines = R.prepare_lines(R.complete_lines(read_feed(spark, landing, files_per_trigger)))
    totals = lines.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value_units").alias("value_units")
    )
    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/version={batch_id:012d}"
        batch.repartition(1).write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > 2:
            remove_folder(spark, written.pop(0))

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return current_country_month_spend(spark, target)


def current_country_month_spend(spark: SparkSession, target: str) -> DataFrame:
    """The newest whole version of the result table."""
    whole = [v for v in list_names(spark, target) if path_exists(spark, f"{target}/{v}/_SUCCESS")]
    if not whole:
        return spark.createDataFrame([], "country string, month string, lines bigint, total_value double")
    totals = spark.read.schema("country string, month string, lines bigint, value_units bigint").parquet(f"{target}/{max(whole)}")
    return totals.select("country", "month", "lines", pounds(F.col("value_units")).alias("total_value"))


def invoice_day_sums(lines: DataFrame) -> DataFrame:
    """Line counts and net value for each day, invoice and customer; lines without a readable date are left out."""
    dated = lines.withColumn("day", F.to_date(invoice_ts(F.col("invoice_date")))).where(F.col("day").isNotNull())
    return dated.groupBy("day", "invoice", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("invoice").startswith("C"), True)).alias("cancelled_lines"),
        F.sum(signed_value_units(F.col("price"), F.col("quantity"))).alias("net_units"),
    )


def _daily_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Add a batch's counters and its new pairs; all come from its sums by invoice, so its lines are read once."""
    sums = invoice_day_sums(batch).cache()
    counters = sums.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("lines", "cancelled_lines", "net_units")])
    counters.write.mode("overwrite").parquet(f"{target}/counters/batch={batch_id:012d}")
    for name, column in (("invoices", "invoice"), ("customers", "customer_id")):
        pairs = (
            sums.where(F.col(column).isNotNull())
            .select("day", F.col(column).cast("string").alias("member"))
            .distinct()
            .withColumn("month", F.date_format("day", "yyyy-MM"))
        )
        months = [r["month"] for r in pairs.select("month").distinct().collect()]
        path = f"{target}/{name}"
        if months and path_exists(spark, path):
            known = spark.read.schema("day date, member string, month string").parquet(path).where(F.col("month").isin(months))
            pairs = pairs.join(known, ["day", "member", "month"], "left_anti")
        if months:
            pairs.write.mode("append").partitionBy("month").parquet(path)
    sums.unpersist()


def run_daily_sales(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Maintain daily totals from the feed; return the current table."""
    query = (
        read_feed(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: _daily_batch(spark, batch, batch_id, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return current_daily_sales(spark, target)


def current_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    empty = "day date, lines bigint, invoices bigint, cancelled_lines bigint, net_value double, customers bigint"
    if not path_exists(spark, f"{target}/counters"):
        return spark.createDataFrame([], empty)
    counters = (
        spark.read.schema("day date, lines bigint, cancelled_lines bigint, net_units bigint, batch string")
        .parquet(f"{target}/counters")
        .groupBy("day")
        .agg(F.sum("lines").alias("lines"), F.sum("cancelled_lines").alias("cancelled_lines"), F.sum("net_units").alias("net_units"))
    )
    result = counters
    for name in ("invoices", "customers"):
        path = f"{target}/{name}"
        if path_exists(spark, path):
            counts = spark.read.schema("day date, member string, month string").parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias(name))
            result = result.join(counts, "day", "left")
        else:
            result = result.withColumn(name, F.lit(0).cast("long"))
    return result.select(
        "day",
        F.col("lines").cast("long"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("long").alias("invoices"),
        F.col("cancelled_lines").cast("long"),
        pounds(F.col("net_units")).alias("net_value"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
    )
