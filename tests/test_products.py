"""Product and cohort reports against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views
from tillwise.plans import forecast, products, recommendations, returns

CASES = [
    (products.product_popularity, products.PRODUCT_POPULARITY_SQL),
    (products.customer_cohort_retention, products.CUSTOMER_COHORT_RETENTION_SQL),
    (products.persona_top_words, products.PERSONA_TOP_WORDS_SQL),
    (products.product_companions, products.PRODUCT_COMPANIONS_SQL),
    (returns.return_matches, returns.RETURN_MATCHES_SQL),
    (recommendations.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    (forecast.product_demand_forecast, forecast.PRODUCT_DEMAND_FORECAST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql)
