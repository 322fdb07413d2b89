"""Monthly sales forecasts per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts
from tillwise.plans.retail import PREPARED_LINES_SQL, _complete
from tillwise.session import run_folder

#: Months are counted from year 0; forecasts start in June 2011.
CUT = 2011 * 12 + 5
MONTHS_AHEAD = 6
#: A month's weight in a product's share of sales halves with every year that it lies back.
HALF_LIFE = 12.0


def expected_totals(totals: dict[int, int], cut: int, ahead: int) -> list[float]:
    """The shop's expected lines in each of the ``ahead`` months from ``cut`` on.

    Each month repeats last year's, times the growth of the latest six months over the same months a year before.  A
    month without sales last year gets the mean of all earlier months.
    """
    latest = sum(totals.get(m, 0) for m in range(cut - 6, cut))
    year_before = sum(totals.get(m - 12, 0) for m in range(cut - 6, cut))
    growth = latest / year_before if latest and year_before else 1.0
    mean = sum(totals.values()) / max(1, len(totals))
    return [totals[m - 12] * growth if m - 12 in totals else mean for m in range(cut, cut + ahead)]


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's lines from June to November 2011: the real number, the mean of the spring, and a forecast.

    The forecast spreads the shop's expected lines of a month over the products by their share of earlier sales, in which
    recent months weigh more.  Most products sell too few lines for a season of their own.
    """
    ts = invoice_ts(F.col("invoice_date"))
    lines = _complete(spark, folder).select("stock_code", (F.year(ts) * 12 + F.month(ts) - 1).alias("month")).where("month is not null")
    counts = lines.groupBy("stock_code", "month").agg(F.count(F.lit(1)).alias("lines"))
    target = run_folder(spark, "product_demand_forecast")
    counts.write.parquet(target)
    counts = spark.read.schema(counts.schema).parquet(target)

    # One number for each calendar month, however much is sold.
    totals = {r["month"]: r["lines"] for r in counts.where(F.col("month") < CUT).groupBy("month").agg(F.sum("lines").alias("lines")).collect()}
    weights = {month: 0.5 ** ((CUT - 1 - month) / HALF_LIFE) for month in totals}
    scale = {month: weights[month] / totals[month] / sum(weights.values()) for month in totals}
    per_line = F.create_map(*[F.lit(x) for pair in scale.items() for x in pair]) if scale else F.create_map(F.lit(0), F.lit(0.0))

    def lines_in(first: int, last: int):
        return F.sum(F.when(F.col("month").between(first, last), F.col("lines")).otherwise(0))

    products = counts.groupBy("stock_code").agg(
        F.min("month").alias("first"),
        (lines_in(CUT - 3, CUT - 1) / 3).alias("naive"),
        F.sum(F.when(F.col("month") < CUT, F.col("lines") * per_line[F.col("month")]).otherwise(0.0)).alias("share"),
        *[lines_in(CUT + i, CUT + i).alias(f"actual_{i}") for i in range(MONTHS_AHEAD)],
    )
    months = [
        F.struct(
            F.lit(f"{(CUT + i) % 12 + 1:02d}/{(CUT + i) // 12}").alias("month"),
            F.col(f"actual_{i}").alias("actual"),
            (F.col("share") * total).alias("forecast"),
        )
        for i, total in enumerate(expected_totals(totals, CUT, MONTHS_AHEAD))
    ]
    each = products.where(F.col("first") < CUT).select("stock_code", "naive", F.explode(F.array(*months)).alias("m"))
    return each.select("stock_code", "m.month", "m.actual", "naive", "m.forecast")


PRODUCT_DEMAND_FORECAST_SQL = f"""
WITH {PREPARED_LINES_SQL},
n AS (SELECT stock_code, year(invoice_ts) * 12 + month(invoice_ts) - 1 - {CUT} AS m, count(*) AS lines
      FROM prepared WHERE invoice_ts IS NOT NULL GROUP BY ALL),
t AS (SELECT m, sum(lines) AS total, pow(0.5, -(m + 1) / {HALF_LIFE}) AS w FROM n WHERE m < 0 GROUP BY m),
g AS (SELECT sum(total) FILTER (m >= -6) / sum(total) FILTER (m BETWEEN -18 AND -13) AS growth, avg(total) AS mean FROM t),
e AS (SELECT a.m, coalesce(total * coalesce(growth, 1), mean) AS expected
      FROM range(0, {MONTHS_AHEAD}) a(m) CROSS JOIN g LEFT JOIN t ON t.m = a.m - 12),
p AS (SELECT stock_code, coalesce(sum(lines) FILTER (m >= -3), 0) / 3 AS naive,
             sum(lines * w / total) / (SELECT sum(w) FROM t) AS share FROM n JOIN t USING (m) GROUP BY stock_code)
SELECT p.stock_code, printf('%02d/2011', e.m + 6) AS month, CAST(coalesce(lines, 0) AS BIGINT) AS actual, naive, share * expected AS forecast
FROM p CROSS JOIN e LEFT JOIN n ON n.stock_code = p.stock_code AND n.m = e.m"""
