"""The three risk analyses against their SQL statements, on two scales and odd data."""

from __future__ import annotations

import pytest

from flowrisk.plans import risk
from tests.oracle import assert_matches_sql

CASES = [
    (risk.high_frequency_risk, risk.HIGH_FREQUENCY_RISK_SQL),
    (risk.tail_sensitivity, risk.TAIL_SENSITIVITY_SQL),
    (risk.high_frequency_risk_detail, risk.HIGH_FREQUENCY_RISK_DETAIL_SQL),
    (risk.large_transaction_risk, risk.LARGE_TRANSACTION_RISK_SQL),
    (risk.account_day_stats, risk.ACCOUNT_DAY_STATS_SQL),
    (risk.all_account_day_stats, risk.ALL_ACCOUNT_DAY_STATS_SQL),
    (risk.high_frequency_account_days, risk.HIGH_FREQUENCY_ACCOUNT_DAYS_SQL),
    (risk.large_transactions, risk.LARGE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    from tests.conftest import data_dir

    d = data_dir(scale)
    assert_matches_sql(query(spark, d), sql, d, ordered=False)
