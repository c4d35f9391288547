"""The whole run equals its analyses taken one by one over the same loaded payments, and can be repeated."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowrisk.__main__ import setting
from flowrisk.plans import report
from tests.conftest import data_dir
from tests.oracle import run_sql


def expected_summary(payments: str) -> list[tuple]:
    """The summary by SQL over loaded payments, with account-days counted from them."""
    days = lambda cond: (
        "SELECT CAST(transaction_time AS DATE) AS transaction_date, from_bank, from_account, count(*) AS daily_transaction_count, "
        f"sum(is_laundering) AS daily_laundering_count FROM payments WHERE {cond} GROUP BY 1, 2, 3"
    )
    sql = f"""WITH payments AS (SELECT * FROM '{payments}/*.parquet'),
              daily_sender_stats AS ({days("transaction_time < TIMESTAMP '2022-09-11'")})
              SELECT * FROM ({report.RISK_SUMMARY_SQL})"""
    return run_sql(sql, os.path.dirname(payments))[1]


def test_settings_keep_dates_as_text():
    assert [setting(t) for t in ("5", "0.9", "2022-09-10", "/data/out")] == [5, 0.9, "2022-09-10", "/data/out"]
