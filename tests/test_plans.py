"""Physical plans of the pipeline and reports: no Python in the plan, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fraudlens.plans import dashboard, pipeline, profile, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

QUERIES = [
    pipeline.prepare_transactions,
    pipeline.engineer_risk_features,
    reports.fraud_by_province,
    reports.fraud_by_category,
    reports.monthly_fraud_trend,
    dashboard.executive_kpis,
    dashboard.rolling_30d_trend,
    profile.describe_numeric,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_reads_only_the_columns_it_needs(spark, sf0001):
    text = plan_text(reports.fraud_by_province(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert scans
    assert all(len(cols.split(",")) <= 3 for cols in scans)
