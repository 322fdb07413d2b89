"""Products to recommend to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.recommendations import recommend
from tillwise.plans.products import sold_together
from tillwise.plans.retail import PREPARED_LINES_SQL, _complete


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products for each customer that are often sold together with what the customer has bought.

    A product speaks for another one by the share of its invoices that hold both.  Returns are left out.
    """
    sold = _complete(spark, folder).where(~F.col("invoice").startswith("C"))
    shares = sold_together(sold.select("invoice", "stock_code").distinct()).select(
        F.col("stock_code").alias("item"),
        F.col("companion").alias("candidate"),
        (F.col("invoices_together") / F.col("invoices")).alias("share"),
    )
    bought = sold.select("customer_id", F.col("stock_code").alias("item")).distinct()
    found = recommend(bought, shares)
    return found.select("customer_id", "rank", F.col("candidate").alias("stock_code"), "score", "because_of")


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {PREPARED_LINES_SQL},
l AS (SELECT DISTINCT invoice, customer_id, stock_code FROM prepared WHERE invoice NOT LIKE 'C%'),
s AS (SELECT DISTINCT invoice, stock_code FROM l),
h AS (SELECT stock_code, count(*) AS invoices FROM s GROUP BY stock_code),
t AS (SELECT a.stock_code AS p, b.stock_code AS c, count(*) AS n
      FROM s a JOIN s b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL),
share AS (SELECT p, c, n / invoices AS share FROM t JOIN h ON p = stock_code),
b AS (SELECT DISTINCT customer_id, stock_code AS p FROM l),
r AS (SELECT customer_id, c, round(sum(share), 9) AS score, min({{'s': -share, 'p': p}}).p AS because_of
      FROM b JOIN share USING (p) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, c) AS INTEGER) AS rank,
       c AS stock_code, score, because_of
FROM r ANTI JOIN b ON r.customer_id = b.customer_id AND r.c = b.p WHERE score > 0 QUALIFY rank <= 5"""
