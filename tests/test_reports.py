"""Reports over the star schema against DuckDB statements over the raw tables."""

from __future__ import annotations

import pytest

from fraudlens.plans import reports
from tests.oracle import assert_matches, duck

CASES = [
    (reports.fraud_by_province, reports.FRAUD_BY_PROVINCE_SQL, True),
    (reports.peak_fraud_hours, reports.PEAK_FRAUD_HOURS_SQL, True),
    (reports.monthly_fraud_trend, reports.MONTHLY_FRAUD_TREND_SQL, True),
    (reports.fraud_totals, reports.FRAUD_TOTALS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, query, sql, ordered):
    assert_matches(query(spark, sf001), duck(sf001, sql), ordered=ordered)
