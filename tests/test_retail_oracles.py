"""Retail and churn jobs against their DuckDB statements, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views
from tillwise.plans import churn, retail

CASES = [
    (retail.complete_invoice_lines, retail.COMPLETE_INVOICE_LINES_SQL),
    (retail.spend_by_invoice, retail.SPEND_BY_INVOICE_SQL),
    (retail.spend_by_customer, retail.SPEND_BY_CUSTOMER_SQL),
    (retail.spend_by_country, retail.SPEND_BY_COUNTRY_SQL),
    (retail.retail_spend_report, retail.RETAIL_SPEND_REPORT_SQL),
    (retail.country_month_grid, retail.COUNTRY_MONTH_GRID_SQL),
    (retail.lines_per_month, retail.LINES_PER_MONTH_SQL),
    (retail.customer_monthly_spend, retail.CUSTOMER_MONTHLY_SPEND_SQL),
    (retail.spend_histograms, retail.SPEND_HISTOGRAMS_SQL),
    (retail.invoice_line_profile, retail.INVOICE_LINE_PROFILE_SQL),
    (retail.lines_per_customer_profile, retail.LINES_PER_CUSTOMER_PROFILE_SQL),
    (retail.late_line_report, retail.LATE_LINE_REPORT_SQL),
    (retail.description_token_counts, retail.DESCRIPTION_TOKEN_COUNTS_SQL),
    (retail.favourite_words, retail.FAVOURITE_WORDS_SQL),
    (retail.customer_personas, retail.CUSTOMER_PERSONAS_SQL),
    (retail.top_descriptions, retail.TOP_DESCRIPTIONS_SQL),
    (retail.customer_descriptions, retail.CUSTOMER_DESCRIPTIONS_SQL),
    (retail.invoice_lines_preview, retail.INVOICE_LINES_PREVIEW_SQL),
    (retail.invoice_lines_dedup, retail.INVOICE_LINES_DEDUP_SQL),
    (retail.invoice_headers, retail.INVOICE_HEADERS_SQL),
    (churn.customer_churn, churn.CUSTOMER_CHURN_SQL),
    (churn.churn_flags, churn.CHURN_FLAGS_SQL),
    (churn.customer_activity_by_period, churn.CUSTOMER_ACTIVITY_BY_PERIOD_SQL),
    (churn.churn_by_country, churn.CHURN_BY_COUNTRY_SQL),
    (churn.churned_customer_spend, churn.CHURNED_CUSTOMER_SPEND_SQL),
    (churn.monthly_active_customers, churn.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (churn.invoice_features, churn.INVOICE_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql, rel=1e-9)

MORE_CASES = [
    (retail.invoice_lines_ingest, retail.INVOICE_LINES_INGEST_SQL),
    (retail.invoice_lines_incremental_merge, retail.INVOICE_LINES_INCREMENTAL_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_curation_matches_duckdb(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql, rel=1e-9)
