"""Returned goods and the purchases they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts
from tillwise.sources.tables import invoice_lines


def latest_purchases(lines: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of the product up to then.

    Returns and purchases of a customer and product are put in one order by time, and each return looks back to the
    last purchase.  That takes one shuffle and no join, however often a product is bought and returned.  Of purchases at
    the same time the one with the greatest invoice number, then price, counts.  Lines without a customer or a readable date
    are left out.
    """
    dated = lines.withColumn("ts", invoice_ts(F.col("invoice_date"))).where("customer_id is not null and ts is not null")
    returned = F.col("invoice").startswith("C") & (F.col("quantity") < 0)
    bought = ~F.col("invoice").rlike("^[CA]") & (F.col("quantity") > 0)
    moves = dated.where(returned | bought).withColumn("returned", returned)
    back = Window.partitionBy("customer_id", "stock_code").orderBy("ts", "returned", "invoice", "price")
    purchase = F.when(~F.col("returned"), F.struct("invoice", "ts", "price"))
    last = F.last(purchase, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = moves.withColumn("purchase", last).where("returned").withColumn("units", F.abs("quantity"))
    over = F.col("units") * (F.col("price") - F.col("purchase.price"))
    return matched.select(
        "invoice",
        "stock_code",
        "customer_id",
        "units",
        F.col("ts").alias("return_ts"),
        F.col("price").alias("return_price"),
        F.col("purchase.invoice").alias("purchase_invoice"),
        F.col("purchase.ts").alias("purchase_ts"),
        F.col("purchase.price").alias("purchase_price"),
        F.date_part(F.lit("DAY"), F.col("ts") - F.col("purchase.ts")).cast("long").alias("days_kept"),
        F.when(over < 0, F.lit(0.0)).otherwise(over).alias("over_refund"),
    )


def return_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How long returned goods were kept, and refunds above the price paid."""
    return latest_purchases(invoice_lines(spark, folder))


RETURN_MATCHES_SQL = """
WITH d AS (SELECT *, try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS ts FROM invoice_lines WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER () AS line FROM d WHERE ts IS NOT NULL AND invoice LIKE 'C%' AND quantity < 0),
p AS (SELECT * FROM d WHERE ts IS NOT NULL AND invoice NOT LIKE 'C%' AND invoice NOT LIKE 'A%' AND quantity > 0),
b AS (SELECT r.line, max({'ts': p.ts, 'invoice': p.invoice, 'price': p.price}) AS q
      FROM r JOIN p ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.ts <= r.ts GROUP BY r.line)
SELECT r.invoice, r.stock_code, r.customer_id, abs(r.quantity) AS units, r.ts AS return_ts, r.price AS return_price,
       q.invoice AS purchase_invoice, q.ts AS purchase_ts, q.price AS purchase_price,
       CAST(floor(epoch(r.ts - q.ts) / 86400) AS BIGINT) AS days_kept,
       CASE WHEN q IS NOT NULL THEN greatest(abs(r.quantity) * (r.price - q.price), 0) END AS over_refund
FROM r LEFT JOIN b USING (line)"""
