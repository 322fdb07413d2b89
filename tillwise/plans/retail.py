"""Retail sales analytics over the till's invoice lines.

Every job reads ``invoice_lines`` of a folder.  Most summaries see only
complete lines (no missing field); repeats in the feed count each time, as the
till exported them.  Money is summed exactly (see ``functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_instant_utc
from tillwise.functions.money import pounds
from tillwise.operators import retail as R
from tillwise.operators import summaries as S
from tillwise.operators import text as X
from tillwise.operators.churn import invoice_headers as headers_of
from tillwise.operators.frames import collapse_repeats, first_rows
from tillwise.session import run_folder
from tillwise.sources.tables import invoice_lines


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return R.prepare_lines(R.complete_lines(invoice_lines(spark, folder)))


# DuckDB: complete lines with the same derived columns as ``prepare_lines``.
PREPARED_LINES_SQL = """
prepared AS (
  SELECT *,
         try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS invoice_ts,
         strftime(try_strptime(invoice_date, '%d/%m/%Y %H:%M'), '%m/%Y') AS month,
         CAST(round(price * 100) AS BIGINT) AS price_pence,
         abs(CAST(round(price * 100) AS BIGINT)) * abs(quantity) AS value_pence
  FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND loaded_at IS NOT NULL
)"""

SPEND_MEASURES_SQL = """
  CAST(sum(price_pence) AS DOUBLE) / 100 / count(*) AS mean_price,
  CAST(sum(price_pence) AS DOUBLE) / 100 AS sum_price,
  CAST(sum(value_pence) AS DOUBLE) / 100 / count(*) AS mean_value,
  CAST(sum(value_pence) AS DOUBLE) / 100 AS sum_value,
  count(*) AS lines"""


# ---------------------------------------------------------------- complete lines


def complete_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with no missing field, all nine columns unchanged."""
    return R.complete_lines(invoice_lines(spark, folder))


COMPLETE_INVOICE_LINES_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at
FROM prepared"""


# ---------------------------------------------------------------- spend summaries


def spend_by_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total price and line value, and line count, per invoice."""
    return R.grouped_spend(_complete(spark, folder), ["invoice"])


SPEND_BY_INVOICE_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT invoice, {SPEND_MEASURES_SQL}
FROM prepared GROUP BY invoice"""


def spend_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total price and line value, and line count, per customer."""
    return R.grouped_spend(_complete(spark, folder), ["customer_id"])


SPEND_BY_CUSTOMER_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT customer_id, {SPEND_MEASURES_SQL}
FROM prepared GROUP BY customer_id"""


def spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Spend measures per country, with the number of distinct customers."""
    return R.grouped_spend(_complete(spark, folder), ["country"], [F.count_distinct("customer_id").alias("customers")])


SPEND_BY_COUNTRY_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT country, {SPEND_MEASURES_SQL}, count(DISTINCT customer_id) AS customers
FROM prepared GROUP BY country"""


def retail_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen spend summaries (4 measures + count, by 4 levels) as one table.

    Computed in one scan with grouping sets and written as one table per level
    (a folder per level value); the result is read back from those tables.
    """
    report = R.spend_report(_complete(spark, folder))
    target = run_folder(spark, "retail_spend_report")
    report.write.mode("overwrite").partitionBy("level").parquet(target)
    stored = spark.read.schema(report.schema).parquet(target)
    return stored.select(*report.columns)


RETAIL_SPEND_REPORT_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT 'invoice' AS level, invoice AS key, {SPEND_MEASURES_SQL} FROM prepared GROUP BY invoice
UNION ALL
SELECT 'customer', CAST(customer_id AS VARCHAR), {SPEND_MEASURES_SQL} FROM prepared GROUP BY customer_id
UNION ALL
SELECT 'country', country, {SPEND_MEASURES_SQL} FROM prepared GROUP BY country
UNION ALL
SELECT 'month', month, {SPEND_MEASURES_SQL} FROM prepared GROUP BY month"""


def country_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, total and mean value per country and month, with bubble sizes."""
    return R.country_month_grid(_complete(spark, folder))


COUNTRY_MONTH_GRID_SQL = f"""
WITH {PREPARED_LINES_SQL},
g AS (SELECT country, month, count(*) AS lines, CAST(sum(value_pence) AS DOUBLE) / 100 AS total_value
      FROM prepared GROUP BY country, month)
SELECT country, month, lines, total_value, total_value / lines AS mean_value,
       0.04 * lines AS lines_size, 0.0011 * total_value AS total_size, 0.0011 * (total_value / lines) AS mean_size
FROM g"""


def lines_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines, distinct invoices and total value per month."""
    return R.lines_per_month(_complete(spark, folder))


LINES_PER_MONTH_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT month, count(*) AS lines, count(DISTINCT invoice) AS invoices,
       CAST(sum(value_pence) AS DOUBLE) / 100 AS total_value
FROM prepared GROUP BY month"""


def customer_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, lines, total value and cancelled lines per customer and month."""
    return R.customer_monthly_spend(_complete(spark, folder))


CUSTOMER_MONTHLY_SPEND_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT customer_id, month, count(DISTINCT invoice) AS invoices, count(*) AS lines,
       CAST(sum(value_pence) AS DOUBLE) / 100 AS total_value,
       count(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled_lines
FROM prepared GROUP BY customer_id, month"""


# ---------------------------------------------------------------- distributions

SPEND_HISTOGRAM_MEASURES = ("mean_price", "sum_price", "mean_value", "sum_value")


def spend_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Density histograms (50 bins on [0, 150]) of per-invoice and per-customer spend.

    Both grains come from one grouping-sets aggregate over the lines; the
    eight measure columns are unpivoted and binned in one more aggregate.
    """
    prepared = _complete(spark, folder).withColumn("customer", F.col("customer_id").cast("string"))
    grouped = prepared.groupingSets([["invoice"], ["customer"]], "invoice", "customer").agg(
        *R.spend_measures(), F.grouping_id().alias("_gid")
    )
    grain = F.when(F.col("_gid") == 1, F.lit("invoice")).otherwise(F.lit("customer"))
    long = grouped.select(grain.alias("grain"), *SPEND_HISTOGRAM_MEASURES).unpivot(
        ["grain"], list(SPEND_HISTOGRAM_MEASURES), "measure", "x"
    )
    bounds = S.fixed_bounds(
        spark, [(m, g) for m in SPEND_HISTOGRAM_MEASURES for g in ("invoice", "customer")], ["measure", "grain"], 0.0, 150.0
    )
    return S.histogram(long, ["measure", "grain"], "x", bounds, 50)


SPEND_HISTOGRAMS_SQL = f"""
WITH {PREPARED_LINES_SQL},
inv AS (SELECT 'invoice' AS grain, {SPEND_MEASURES_SQL} FROM prepared GROUP BY invoice),
cus AS (SELECT 'customer' AS grain, {SPEND_MEASURES_SQL} FROM prepared GROUP BY customer_id),
g AS (SELECT * FROM inv UNION ALL SELECT * FROM cus),
long AS (
  SELECT grain, 'mean_price' AS measure, mean_price AS x FROM g UNION ALL
  SELECT grain, 'sum_price', sum_price FROM g UNION ALL
  SELECT grain, 'mean_value', mean_value FROM g UNION ALL
  SELECT grain, 'sum_value', sum_value FROM g),
guess AS (SELECT measure, grain, x, least(CAST(floor(x / 3.0) AS INTEGER), 49) AS b
          FROM long WHERE x >= 0 AND x <= 150),
binned AS (
  SELECT measure, grain,
         CASE WHEN x < 3.0 * b THEN b - 1 WHEN b < 49 AND x >= 3.0 * (b + 1) THEN b + 1 ELSE b END AS bin,
         count(*) AS cnt
  FROM guess GROUP BY ALL),
grid AS (
  SELECT m.measure, gr.grain, b.bin
  FROM (VALUES ('mean_price'), ('sum_price'), ('mean_value'), ('sum_value')) m(measure),
       (VALUES ('invoice'), ('customer')) gr(grain), range(50) b(bin)),
joined AS (
  SELECT grid.measure, grid.grain, CAST(grid.bin AS INTEGER) AS bin, coalesce(cnt, 0) AS cnt
  FROM grid LEFT JOIN binned USING (measure, grain, bin))
SELECT measure, grain, bin, 3.0 * bin AS lo, 3.0 * (bin + 1) AS hi, CAST(cnt AS BIGINT) AS count,
       CAST(cnt AS DOUBLE) / nullif(sum(cnt) OVER (PARTITION BY measure, grain) * 3.0, 0) AS density
FROM joined"""


def _profile_columns(prof: DataFrame, key: str | None) -> DataFrame:
    lead = [F.col(key)] if key else []
    return prof.select(
        *lead,
        F.col("count").cast("long").alias("count") if key else F.col("count").cast("long").alias("customers"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def invoice_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of price, quantity and line value."""
    prepared = _complete(spark, folder).select(
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("double").alias("quantity"),
        pounds(F.col("value_units")).alias("value"),
    )
    long = prepared.unpivot([], ["price", "quantity", "value"], "column", "x")
    return _profile_columns(S.profile(long, ["column"], "x"), "column")


def _profile_sql(source: str, cols: list[str]) -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM {source}" for c in cols)
    return f"""
long AS ({parts})
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long GROUP BY 1"""


INVOICE_LINE_PROFILE_SQL = f"""
WITH {PREPARED_LINES_SQL},
v AS (SELECT price, quantity, CAST(value_pence AS DOUBLE) / 100 AS value FROM prepared),
{_profile_sql('v', ['price', 'quantity', 'value'])}"""


def lines_per_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the number of complete lines per customer."""
    per_customer = _complete(spark, folder).groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("x"))
    prof = S.profile(per_customer.withColumn("_all", F.lit(0)), ["_all"], "x")
    return _profile_columns(prof, None)


LINES_PER_CUSTOMER_PROFILE_SQL = f"""
WITH {PREPARED_LINES_SQL},
c AS (SELECT customer_id, CAST(count(*) AS DOUBLE) AS x FROM prepared GROUP BY customer_id)
SELECT count(x) AS customers, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM c"""


# ---------------------------------------------------------------- feed timing


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, late lines (more than 24 hours from invoice to feed) and the largest delay per month."""
    lines = R.prepare_lines(invoice_lines(spark, folder)).where(F.col("invoice_ts").isNotNull())
    delay_us = F.unix_micros("loaded_at") - F.unix_micros(invoice_instant_utc(F.col("invoice_date")))
    return (
        lines.withColumn("_delay", delay_us)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_delay") > F.lit(24 * 3_600_000_000), True)).alias("late_lines"),
            (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


LATE_LINE_REPORT_SQL = """
WITH p AS (
  SELECT strftime(try_strptime(invoice_date, '%d/%m/%Y %H:%M'), '%m/%Y') AS month,
         epoch_us(loaded_at) - epoch_us(try_strptime(invoice_date, '%d/%m/%Y %H:%M')) AS delay
  FROM invoice_lines WHERE try_strptime(invoice_date, '%d/%m/%Y %H:%M') IS NOT NULL)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE delay > 86400000000) AS late_lines,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM p GROUP BY month"""


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (1% standard error), exact line counts."""
    return (
        _complete(spark, folder)
        .groupBy("month")
        .agg(
            F.approx_count_distinct("customer_id", rsd=0.01).cast("long").alias("customers"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per country.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns observed values; accuracy 10,000 puts ranks within n / 10,000.
    """
    q = F.percentile_approx(pounds(F.col("value_units")), [0.5, 0.9, 0.99], 10_000)
    return (
        _complete(spark, folder)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("country", "n", *(F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))))
    )


def approx_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most frequent description words, from a frequent-items sketch of bounded size."""
    return X.approx_top_tokens(invoice_lines(spark, folder), "description", k=15)


# ---------------------------------------------------------------- words

# DuckDB: Unicode white-space runs (the same set as Java's (?U)\s).
TOKENS_SQL = r"list_filter(regexp_split_to_array(description, '[\t\n\x{0b}\f\r\x{85}\p{Z}]+'), lambda t: t <> '')"


def description_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and lines containing each description word, over all described lines."""
    return X.token_counts(invoice_lines(spark, folder), "description")


DESCRIPTION_TOKEN_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {TOKENS_SQL} AS toks FROM invoice_lines WHERE description IS NOT NULL),
t AS (SELECT rid, unnest(toks) AS token FROM r)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS lines FROM t GROUP BY token"""


def favourite_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's three most frequent description words."""
    return X.top_tokens_per_key(_complete(spark, folder), "customer_id", "description", k=3)


FAVOURITE_WORDS_SQL = f"""
WITH {PREPARED_LINES_SQL},
t AS (SELECT customer_id, unnest({TOKENS_SQL}) AS token FROM prepared),
c AS (SELECT customer_id, token, count(*) AS occurrences FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY occurrences DESC, token) AS rank FROM c)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, token AS word, occurrences FROM r WHERE rank <= 3"""


def customer_personas(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's favourite word (written as a table), then the 15 words most customers favour."""
    favourite = X.favourite_token(_complete(spark, folder), "customer_id", "description")
    target = run_folder(spark, "customer_personas") + "/favourite_words"
    favourite.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(favourite.schema).parquet(target)
    counted = stored.groupBy("word").agg(F.count(F.lit(1)).alias("customers"))
    return X.ranked_top(counted, "word", "customers", 15)


CUSTOMER_PERSONAS_SQL = f"""
WITH {PREPARED_LINES_SQL},
t AS (SELECT customer_id, unnest({TOKENS_SQL}) AS token FROM prepared),
c AS (SELECT customer_id, token, count(*) AS n FROM t GROUP BY ALL),
f AS (SELECT customer_id, token FROM c QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, token) = 1),
w AS (SELECT token AS word, count(*) AS customers FROM f GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY customers DESC, word) AS INTEGER) AS rank, word, customers
FROM w ORDER BY customers DESC, word LIMIT 15"""


def top_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most frequent whole descriptions of complete lines."""
    return X.top_values(_complete(spark, folder), "description", k=15, count_name="lines")


TOP_DESCRIPTIONS_SQL = f"""
WITH {PREPARED_LINES_SQL},
c AS (SELECT description, count(*) AS lines FROM prepared GROUP BY description)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, description) AS INTEGER) AS rank, description, lines
FROM c ORDER BY lines DESC, description LIMIT 15"""


def customer_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """All of a customer's descriptions joined by spaces, in invoice-time order."""
    order = [F.col(c) for c in ("invoice_ts", "invoice", "stock_code", "description", "loaded_at")]
    return X.joined_text(_complete(spark, folder), "customer_id", "description", order).withColumnRenamed(
        "description", "text"
    )


CUSTOMER_DESCRIPTIONS_SQL = f"""
WITH {PREPARED_LINES_SQL}
SELECT customer_id,
       string_agg(description, ' ' ORDER BY invoice_ts, invoice, stock_code, description, loaded_at) AS text,
       count(*) AS lines
FROM prepared GROUP BY customer_id"""


# ---------------------------------------------------------------- raw feed views


def preview_order() -> list:
    """Load time, then every other column, so the order is total."""
    return [
        F.col("loaded_at").asc(),
        F.col("invoice").asc(),
        F.col("stock_code").asc(),
        F.col("quantity").asc(),
        F.col("price").asc(),
        F.col("description").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
        F.col("country").asc(),
        F.col("invoice_date").asc(),
    ]


def invoice_lines_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five invoice lines in load order, with a total tie-break order."""
    return first_rows(invoice_lines(spark, folder), preview_order(), 5)


INVOICE_LINES_PREVIEW_SQL = """
SELECT * FROM invoice_lines
ORDER BY loaded_at, invoice, stock_code, quantity, price, description NULLS FIRST, customer_id NULLS FIRST,
         country, invoice_date
LIMIT 5"""


def invoice_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct invoice line with the number of copies in the feed."""
    return collapse_repeats(invoice_lines(spark, folder), "copies")


INVOICE_LINES_DEDUP_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at,
       count(*) AS copies
FROM invoice_lines GROUP BY ALL"""


def invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One header per invoice over all lines: time, customer, country, line count, cancellation."""
    return headers_of(R.prepare_lines(invoice_lines(spark, folder)))


INVOICE_HEADERS_SQL = """
WITH p AS (SELECT *, try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS invoice_ts FROM invoice_lines),
h AS (SELECT invoice, min(invoice_ts) AS invoice_ts, min(customer_id) AS customer_id, count(*) AS lines
      FROM p GROUP BY invoice)
SELECT h.invoice, h.invoice_ts, h.customer_id,
       (SELECT min(p.country) FROM p WHERE p.invoice = h.invoice
          AND (h.customer_id IS NULL OR p.customer_id = h.customer_id)) AS country,
       h.lines, starts_with(h.invoice, 'C') AS is_cancel
FROM h"""


# ---------------------------------------------------------------- ingest and curation


def invoice_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated invoice lines (partitioned by month); unusable rows go to a quarantine."""
    from tillwise.sources.ingest import ingest_invoice_lines

    return ingest_invoice_lines(spark, folder, run_folder(spark, "invoice_lines_ingest"))


INVOICE_LINES_INGEST_SQL = """
SELECT invoice, stock_code, description, quantity, try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS invoice_ts,
       price, customer_id, country, loaded_at, starts_with(invoice, 'C') AS is_cancel,
       CAST(abs(CAST(round(price * 100) AS BIGINT)) * abs(quantity) AS DOUBLE) / 100 AS line_value,
       strftime(try_strptime(invoice_date, '%d/%m/%Y %H:%M'), '%m/%Y') AS month
FROM invoice_lines
WHERE try_strptime(invoice_date, '%d/%m/%Y %H:%M') IS NOT NULL AND regexp_full_match(invoice, '[CA]?[0-9]+')"""


def invoice_lines_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a curated table by load day; re-running resumes and changes nothing.

    The curated table lives in a folder fixed for this source, so a second run
    reads only files that are new or changed since.
    """
    from tillwise.session import stable_folder
    from tillwise.sources.incremental import merge_files
    from tillwise.sources.tables import table_path

    source = table_path(folder, "invoice_lines")
    return merge_files(spark, source, stable_folder(spark, "invoice_lines_incremental_merge", source))


INVOICE_LINES_INCREMENTAL_MERGE_SQL = """
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at,
       CAST(timezone('UTC', loaded_at) AS DATE) AS first_batch
FROM invoice_lines"""
