"""Customer churn jobs over complete invoice lines.

Periods are [2010-01-01, 2011-06-01) and [2011-06-01, 2012-01-01) of the
parsed invoice time; lines outside both belong to neither.  A churned customer
bought in the first period and not in the second.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import churn as C
from tillwise.operators import retail as R
from tillwise.plans.retail import PREPARED_LINES_SQL
from tillwise.session import run_folder
from tillwise.sources.tables import invoice_lines

log = logging.getLogger(__name__)


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return R.prepare_lines(R.complete_lines(invoice_lines(spark, folder)))


# DuckDB: per-customer period flags over the prepared lines.
CUSTOMER_PERIODS_SQL = """
flags AS (
  SELECT customer_id,
         max(CASE WHEN invoice_ts >= TIMESTAMP '2010-01-01' AND invoice_ts < TIMESTAMP '2011-06-01' THEN 1 ELSE 0 END) AS first_period,
         max(CASE WHEN invoice_ts >= TIMESTAMP '2011-06-01' AND invoice_ts < TIMESTAMP '2012-01-01' THEN 1 ELSE 0 END) AS second_period
  FROM prepared GROUP BY customer_id)"""


def customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """The churned customers, written as a list; the period activity is written and logged beside it."""
    prepared = _complete(spark, folder)
    target = run_folder(spark, "customer_churn")
    activity = C.period_activity(prepared)
    activity.write.mode("overwrite").parquet(f"{target}/period_activity")
    for row in spark.read.parquet(f"{target}/period_activity").collect():
        log.info("period %s: %d distinct customers", row["period"], row["customers"])
    churned = C.churned_customers(prepared)
    churned.write.mode("overwrite").parquet(f"{target}/churned_customers")
    return spark.read.schema(churned.schema).parquet(f"{target}/churned_customers")


CUSTOMER_CHURN_SQL = f"""
WITH {PREPARED_LINES_SQL}, {CUSTOMER_PERIODS_SQL}
SELECT customer_id FROM flags WHERE first_period = 1 AND second_period = 0"""


def churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """A 0/1 churn flag, and both period flags, for every customer of the complete lines."""
    return C.customer_periods(_complete(spark, folder))


CHURN_FLAGS_SQL = f"""
WITH {PREPARED_LINES_SQL}, {CUSTOMER_PERIODS_SQL}
SELECT customer_id, CAST(first_period = 1 AND second_period = 0 AS INTEGER) AS churned,
       CAST(first_period AS INTEGER) AS first_period, CAST(second_period AS INTEGER) AS second_period
FROM flags"""


def customer_activity_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers, distinct invoices and lines in each period."""
    return C.period_activity(_complete(spark, folder))


CUSTOMER_ACTIVITY_BY_PERIOD_SQL = f"""
WITH {PREPARED_LINES_SQL},
p AS (SELECT *, CASE WHEN invoice_ts >= TIMESTAMP '2010-01-01' AND invoice_ts < TIMESTAMP '2011-06-01' THEN 'first'
                     WHEN invoice_ts >= TIMESTAMP '2011-06-01' AND invoice_ts < TIMESTAMP '2012-01-01' THEN 'second' END AS period
      FROM prepared),
a AS (SELECT period, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices, count(*) AS lines
      FROM p WHERE period IS NOT NULL GROUP BY period)
SELECT n.period, coalesce(customers, 0) AS customers, coalesce(invoices, 0) AS invoices, coalesce(lines, 0) AS lines
FROM (VALUES ('first'), ('second')) n(period) LEFT JOIN a USING (period)"""


def churn_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """First-period and churned customers, and the churn rate, per country."""
    return C.churn_by_country(_complete(spark, folder))


CHURN_BY_COUNTRY_SQL = f"""
WITH {PREPARED_LINES_SQL}, {CUSTOMER_PERIODS_SQL},
cc AS (SELECT DISTINCT customer_id, country FROM prepared
       WHERE invoice_ts >= TIMESTAMP '2010-01-01' AND invoice_ts < TIMESTAMP '2011-06-01')
SELECT country, count(*) AS first_period_customers,
       count(*) FILTER (WHERE second_period = 0) AS churned_customers,
       count(*) FILTER (WHERE second_period = 0) / count(*) AS churn_rate
FROM cc JOIN flags USING (customer_id) GROUP BY country"""


def churned_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """First-period customers, lines and spend of churned and of retained customers."""
    return C.churned_customer_spend(_complete(spark, folder))


CHURNED_CUSTOMER_SPEND_SQL = f"""
WITH {PREPARED_LINES_SQL}, {CUSTOMER_PERIODS_SQL},
fl AS (SELECT customer_id, count(*) AS lines, sum(value_pence) AS pence FROM prepared
       WHERE invoice_ts >= TIMESTAMP '2010-01-01' AND invoice_ts < TIMESTAMP '2011-06-01' GROUP BY customer_id),
s AS (SELECT CASE WHEN second_period = 1 THEN 'retained' ELSE 'churned' END AS status,
             count(*) AS customers, sum(lines) AS lines, sum(pence) AS pence
      FROM fl JOIN flags USING (customer_id) GROUP BY 1)
SELECT n.status, coalesce(customers, 0) AS customers, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(pence, 0) AS DOUBLE) / 100 AS total_value,
       CASE WHEN coalesce(customers, 0) > 0 THEN CAST(pence AS DOUBLE) / 100 / customers END AS mean_value_per_customer
FROM (VALUES ('churned'), ('retained')) n(status) LEFT JOIN s USING (status)"""


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new and returning customers per month."""
    return C.monthly_active_customers(_complete(spark, folder))


MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {PREPARED_LINES_SQL},
f AS (SELECT customer_id, strftime(min(invoice_ts), '%m/%Y') AS first_month FROM prepared GROUP BY customer_id),
cm AS (SELECT DISTINCT customer_id, month FROM prepared)
SELECT month, count(*) AS active, count(*) FILTER (WHERE month = first_month) AS new,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning
FROM cm JOIN f USING (customer_id) GROUP BY month"""


def invoice_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: total value, month number, customer and the customer's churn flag."""
    return C.invoice_features(_complete(spark, folder))


INVOICE_FEATURES_SQL = f"""
WITH {PREPARED_LINES_SQL}, {CUSTOMER_PERIODS_SQL},
i AS (SELECT invoice, CAST(sum(value_pence) AS DOUBLE) / 100 AS value_m, CAST(month(min(invoice_ts)) AS INTEGER) AS invoice_month,
             min(customer_id) AS customer_id FROM prepared GROUP BY invoice)
SELECT invoice, value_m, invoice_month, i.customer_id,
       CAST(coalesce(first_period = 1 AND second_period = 0, false) AS INTEGER) AS churn
FROM i LEFT JOIN flags USING (customer_id)"""
