"""Product and customer reports over complete invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts
from tillwise.functions.money import pounds, value_units
from tillwise.functions.text import tokens
from tillwise.plans.retail import PREPARED_LINES_SQL, TOKENS_SQL, _complete
from tillwise.session import run_folder

STOP_WORDS = ["of", "and"]
PLACES = 15


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, customers and value of each product, ranked by lines, with the running share of all lines.

    Products with equally many lines and the same first characters are ranked among themselves; the running totals
    of these groups tell where each begins, so no task ranks all products.
    """
    lines = _complete(spark, folder)
    products = lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        pounds(F.sum(value_units(F.col("price"), F.col("quantity")))).alias("total_value"),
    )
    products = products.withColumn("start", F.substring("stock_code", 1, 3))
    earlier = Window.orderBy(F.desc("lines"), "start").rowsBetween(Window.unboundedPreceding, -1)
    groups = products.groupBy("lines", "start").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.select(
        "lines",
        "start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("products_before"),
        F.coalesce(F.sum(F.col("n") * F.col("lines")).over(earlier), F.lit(0)).alias("lines_before"),
        F.sum(F.col("n") * F.col("lines")).over(Window.partitionBy()).alias("all_lines"),
    )
    place = F.row_number().over(Window.partitionBy("lines", "start").orderBy("stock_code")).cast("long")
    return products.withColumn("place", place).join(groups, ["lines", "start"]).select(
        "stock_code",
        "lines",
        "customers",
        "total_value",
        (F.col("products_before") + F.col("place")).alias("rank"),
        ((F.col("lines_before") + F.col("place") * F.col("lines")) / F.col("all_lines")).alias("cumulative_line_share"),
    )


PRODUCT_POPULARITY_SQL = f"""
WITH {PREPARED_LINES_SQL},
p AS (SELECT stock_code, count(*) AS lines, count(DISTINCT customer_id) AS customers,
             CAST(sum(value_pence) AS DOUBLE) / 100 AS total_value FROM prepared GROUP BY stock_code)
SELECT *, row_number() OVER (ORDER BY lines DESC, stock_code) AS rank,
       sum(lines) OVER (ORDER BY lines DESC, stock_code) / (SELECT sum(lines) FROM p) AS cumulative_line_share FROM p"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, up to the latest of all."""
    ts = invoice_ts(F.col("invoice_date"))
    dated = _complete(spark, folder).select("customer_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("month"))
    months = dated.where("month is not null").distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("first"))
    active = months.join(first, "customer_id").groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where("first = month").select("first", F.col("active").alias("cohort_size"))
    last = months.agg(F.max("month").alias("last"))
    grid = sizes.crossJoin(F.broadcast(last)).select("first", "cohort_size", F.explode(F.sequence("first", "last")).alias("month"))
    full = grid.join(active, ["first", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    cohort = F.format_string("%02d/%04d", F.col("first") % 12 + 1, F.floor(F.col("first") / 12))
    return full.select(
        cohort.alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {PREPARED_LINES_SQL},
m AS (SELECT DISTINCT customer_id, year(invoice_ts) * 12 + month(invoice_ts) - 1 AS month FROM prepared WHERE invoice_ts IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY customer_id),
s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first),
g AS (SELECT first, cohort_size, unnest(range(first, (SELECT max(month) FROM m) + 1)) AS month FROM s),
a AS (SELECT first, month, count(*) AS active FROM m JOIN f USING (customer_id) GROUP BY ALL)
SELECT printf('%02d/%04d', first % 12 + 1, first // 12) AS cohort, CAST(month - first AS INTEGER) AS months_since,
       cohort_size, coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (first, month)"""


def persona_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen words that most customers have as their first, second and third favourite, without stop words.

    Every customer's three ranked words are written as a table first.
    """
    words = _complete(spark, folder).select("customer_id", F.explode(tokens(F.col("description"))).alias("word"))
    counts = words.where(~F.lower("word").isin(STOP_WORDS)).groupBy("customer_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("occurrences"), "word")
    ranked = counts.withColumn("word_rank", F.row_number().over(order)).where("word_rank <= 3")
    target = run_folder(spark, "persona_top_words") + "/ranked_words"
    ranked.write.parquet(target)
    held = spark.read.schema(ranked.schema).parquet(target).groupBy("word_rank", "word").agg(F.count(F.lit(1)).alias("customers"))
    place = F.row_number().over(Window.partitionBy("word_rank").orderBy(F.desc("customers"), "word"))
    return held.withColumn("place", place).where(F.col("place") <= PLACES).select("word_rank", "place", "word", "customers")


PERSONA_TOP_WORDS_SQL = f"""
WITH {PREPARED_LINES_SQL},
t AS (SELECT customer_id, unnest({TOKENS_SQL}) AS word FROM prepared),
c AS (SELECT customer_id, word, count(*) AS n FROM t WHERE lower(word) NOT IN ('of', 'and') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, word) AS word_rank FROM c),
h AS (SELECT word_rank, word, count(*) AS customers FROM r WHERE word_rank <= 3 GROUP BY ALL)
SELECT CAST(word_rank AS INTEGER) AS word_rank,
       CAST(row_number() OVER (PARTITION BY word_rank ORDER BY customers DESC, word) AS INTEGER) AS place, word, customers
FROM h QUALIFY place <= {PLACES}"""


def sold_together(sold: DataFrame) -> DataFrame:
    """How many invoices hold both products of each pair, and how many hold the first.

    ``sold`` has distinct rows of ``invoice`` and ``stock_code``.  Pairs are made within one invoice, whose products are few
    however many lines the shop sells.
    """
    held = sold.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
    other = sold.withColumnRenamed("stock_code", "companion")
    pairs = sold.join(other, "invoice").where("stock_code != companion")
    return pairs.groupBy("stock_code", "companion").agg(F.count(F.lit(1)).alias("invoices_together")).join(held, "stock_code")


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others most often bought on the same invoice; returns are left out."""
    sold = _complete(spark, folder).where(~F.col("invoice").startswith("C")).select("invoice", "stock_code").distinct()
    order = Window.partitionBy("stock_code").orderBy(F.desc("invoices_together"), "companion")
    best = sold_together(sold).withColumn("rank", F.row_number().over(order)).where("rank <= 5")
    share = F.col("invoices_together") / F.col("invoices")
    return best.select("stock_code", "rank", "companion", "invoices_together", share.alias("share"))


PRODUCT_COMPANIONS_SQL = f"""
WITH {PREPARED_LINES_SQL},
s AS (SELECT DISTINCT invoice, stock_code FROM prepared WHERE invoice NOT LIKE 'C%'),
h AS (SELECT stock_code, count(*) AS invoices FROM s GROUP BY stock_code),
t AS (SELECT a.stock_code, b.stock_code AS companion, count(*) AS invoices_together
      FROM s a JOIN s b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY invoices_together DESC, companion) AS INTEGER) AS rank FROM t)
SELECT stock_code, rank, companion, invoices_together, invoices_together / invoices AS share
FROM r JOIN h USING (stock_code) WHERE rank <= 5"""
