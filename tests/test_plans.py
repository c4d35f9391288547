"""Physical plans: filters reach the Parquet scan, only used columns are read, no Python rows."""

from __future__ import annotations

from flowrisk.plans import profiles, risk, tiles
from flowrisk.plans.common import main_period_account_days
from flowrisk.sources.tables import read_payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_period_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(main_period_account_days(read_payments(spark, sf001)))
    assert "LessThan(transaction_time" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "amount_paid" not in scan and "to_account" not in scan


def test_first_rows_filter_reaches_the_scan(spark, sf001):
    plan = _plan(risk.large_transaction_risk(spark, sf001, n=5000))
    assert "LessThanOrEqual(transaction_id" in plan


def test_no_python_evaluation_in_analyses(spark, sf001):
    for df in (
        risk.high_frequency_risk(spark, sf001),
        risk.tail_sensitivity(spark, sf001),
        tiles.amount_tile(spark, sf001),
        profiles.currency_profile(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = _plan(profiles.sender_fan_out(spark, sf001))
    assert "partial_count" in plan
    assert "Expand" not in plan
