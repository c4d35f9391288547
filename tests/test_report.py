"""Report step: result files read by header name, group selection, lifts and exports."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowrisk.functions.rates import rounded_lift
from flowrisk.plans import report, risk
from tests.oracle import assert_matches_sql

# Made-up result files for the test: one localized, one missing its top group.
LINES = [
    ("run_001/high_frequency_risk.csv", 1, "frequency_type,account_day_count,交易总数,洗钱交易数,洗钱率%"),
    ("run_001/high_frequency_risk.csv", 2, "other,100,2000,3,0.1500"),
    ("run_001/high_frequency_risk.csv", 3, "high_frequency,10,400,2,0.5000"),
    ("run_002/large_transaction_risk.csv", 1, "amount_type,transaction_count,laundering_count,laundering_rate_pct"),
    ("run_002/large_transaction_risk.csv", 2, "other,900,9,1.0000"),
    ("run_003/sensitivity_analysis.csv", 1, "laundering_rate_pct,frequency_type,transaction_count,laundering_count,account_day_count"),
    ("run_003/sensitivity_analysis.csv", 2, "0.0000,other,50,0,5"),
    ("run_003/sensitivity_analysis.csv", 3, "2.0000,high_frequency,50,1,1"),
]


def test_lift_divides_printed_rates(spark):
    df = spark.createDataFrame([(0.060, 0.021), (0.0971, 0.0417), (1.0, 0.0), (0.5, None)], "t double, b double")
    lifts = [r[0] for r in df.select(rounded_lift("t", "b")).collect()]
    assert lifts == [2.86, 2.33, None, None]


def test_report_tables_on_exports(spark, sf001):
    scanned = report.result_file_scan(spark, sf001)
    assert scanned.count() > 0
    groups = report.select_report_groups(spark, sf001).collect()
    by_file = {}
    for r in groups:
        by_file.setdefault(r.file_name, []).append(r)
    assert all([x.position for x in v] == [1, 2] and v[0].group_name == "other" for v in by_file.values())
    lifts = {r.file_name: r for r in report.risk_lift(spark, sf001).collect()}
    assert set(lifts) == set(by_file)
    incomplete = {r.file_name for r in report.incomplete_result_files(spark, sf001).collect()}
    assert not incomplete & set(lifts)
    all_files = {r[0] for r in scanned.select("file_name").distinct().collect()}
    assert all_files == incomplete | set(lifts)


def test_period_comparison_and_summary(spark, sf001):
    hf = {r.frequency_type: r for r in risk.high_frequency_risk(spark, sf001).collect()}
    comp = {r.period: r for r in report.period_comparison(spark, sf001).collect()}
    assert comp["main"].other_rate_pct == hf["other"].laundering_rate_pct
    assert comp["main"].high_frequency_rate_pct == hf["high_frequency"].laundering_rate_pct
    summary = report.risk_summary(spark, sf001).collect()
    assert [r.analysis for r in summary] == ["large_transaction_risk", "high_frequency_risk", "tail_sensitivity"]
    assert summary[1].top_count == hf["high_frequency"].transaction_count


@pytest.mark.parametrize(
    "name", ["result_file_scan", "select_report_groups", "risk_lift", "period_comparison", "risk_summary"]
)
def test_matches_sql(spark, sf001, name):
    sql = getattr(report, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(report, name)(spark, sf001), sql, sf001)
