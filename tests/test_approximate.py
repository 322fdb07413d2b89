"""Approximate summaries stay within their stated error bounds of the exact answers (from DuckDB)."""

from __future__ import annotations

import bisect
import os

import pytest

from tests.conftest import data_root, duck_views
from tillwise.plans import retail
from tillwise.plans.retail import PREPARED_LINES_SQL, TOKENS_SQL

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_within_five_percent(spark, scale):
    folder = os.path.join(data_root(), scale)
    exact = dict(
        (m, (c, n))
        for m, c, n in duck_views(folder).execute(
            f"WITH {PREPARED_LINES_SQL} SELECT month, count(DISTINCT customer_id), count(*) FROM prepared GROUP BY month"
        ).fetchall()
    )
    got = {r["month"]: (r["customers"], r["lines"]) for r in retail.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (customers, lines) in got.items():
        true_c, true_n = exact[month]
        assert lines == true_n
        if true_c < 100:
            assert abs(customers - true_c) <= 5
        else:
            assert abs(customers - true_c) <= 0.05 * true_c


@pytest.mark.parametrize("scale", SCALES)
def test_value_quantiles_within_rank_tolerance(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = duck_views(folder).execute(
        f"WITH {PREPARED_LINES_SQL} SELECT country, list_sort(list(CAST(value_pence AS DOUBLE) / 100)) FROM prepared GROUP BY country"
    ).fetchall()
    values = {country: vs for country, vs in rows}
    got = retail.approx_line_value_quantiles(spark, folder).collect()
    assert {r["country"] for r in got} == set(values)
    for r in got:
        vs = values[r["country"]]
        n = len(vs)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            assert lo <= hi, f"{name} {v} is not a line value of {r['country']}"
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_top_tokens_within_bounds(spark, scale):
    folder = os.path.join(data_root(), scale)
    truth = dict(
        duck_views(folder).execute(
            f"SELECT token, count(*) FROM (SELECT unnest({TOKENS_SQL}) AS token FROM invoice_lines WHERE description IS NOT NULL) GROUP BY token"
        ).fetchall()
    )
    total = sum(truth.values())
    got = retail.approx_top_tokens(spark, folder).collect()
    assert [r["rank"] for r in got] == list(range(1, 16))
    for r in got:
        assert abs(r["occurrences"] - truth[r["token"]]) <= 0.001 * total
    fifteenth = sorted(truth.values(), reverse=True)[14]
    must = {t for t, c in truth.items() if c > fifteenth + 0.002 * total}
    assert must <= {r["token"] for r in got}
