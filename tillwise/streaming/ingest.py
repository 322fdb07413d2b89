"""Continuous ingest: exact repeats dropped, unparsable dates quarantined, typed rows appended.

Deduplication is exact however late a repeat arrives.  Equal rows share
``loaded_at`` and therefore their load month, so the typed table is partitioned
by load month and each micro-batch compares its rows only with the partitions
of the months it touches (partition pruning), instead of keeping every row
ever seen in streaming state.  The comparison also makes a replayed micro-batch a
no-op, so the append is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts, utc_day
from tillwise.operators.retail import LINE_COLUMNS
from tillwise.session import path_exists
from tillwise.streaming.feed import drain, read_feed

TYPED_STREAM_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "loaded_at",
]


def _append_new(spark: SparkSession, rows: DataFrame, months: list, target: str, extra: Column) -> None:
    """Append the lines of ``rows`` not yet in ``target``, with the column ``extra``, partitioned by load month.

    ``months`` are the load months of ``rows``; no other partition is read.  Copies within the rows and copies of
    lines already there fall away in the same aggregate, so every line is shuffled once.
    """
    lines = rows.select(*LINE_COLUMNS, F.lit(False).alias("_known"))
    if path_exists(spark, target):
        existing = spark.read.parquet(target).where(F.col("load_month").isin(months))
        lines = lines.unionByName(existing.select(*LINE_COLUMNS, F.lit(True).alias("_known")))
    fresh = lines.groupBy(*LINE_COLUMNS).agg(F.max("_known").alias("_known")).where(~F.col("_known"))
    fresh.select(*LINE_COLUMNS, extra, load_month().alias("load_month")).write.mode("append").partitionBy("load_month").parquet(target)


def load_month() -> Column:
    return F.date_format(utc_day(F.col("loaded_at")), "yyyy-MM")


def ingest_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    parsed = invoice_ts(F.col("invoice_date"))
    found = batch.select(parsed.isNull().alias("bad"), load_month().alias("month")).distinct().collect()
    reason = F.lit("invoice_date_unparsable").alias("reason")
    for bad, name, extra in ((False, "lines", parsed.alias("invoice_ts")), (True, "quarantine", reason)):
        months = [r["month"] for r in found if r["bad"] == bad]
        if months:
            _append_new(spark, batch.where(parsed.isNull() == F.lit(bad)), months, f"{target}/{name}", extra)


def run_stream_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``landing`` and return the typed table."""
    stream = read_feed(spark, landing, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _id: ingest_batch(spark, batch, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return typed_table(spark, target)


def typed_table(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "invoice string, stock_code string, description string, quantity bigint, invoice_date string, price double, "
        "customer_id bigint, country string, loaded_at timestamp, invoice_ts timestamp_ntz, load_month string"
    )
    if not path_exists(spark, f"{target}/lines"):
        return spark.createDataFrame([], schema).select(*TYPED_STREAM_COLUMNS)
    return spark.read.schema(schema).parquet(f"{target}/lines").select(*TYPED_STREAM_COLUMNS)
