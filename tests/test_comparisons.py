"""Comparisons by receiver, hour and bank, and summary drift, against the same results in SQL."""

from __future__ import annotations

import pytest

from flowrisk.plans import comparisons
from tests.oracle import assert_matches_sql

JOBS = ["receiver_frequency_risk", "sender_hour_burst_risk", "high_frequency_risk_main_and_tail_by_bank", "summary_drift_report"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(getattr(comparisons, name)(spark, folder), getattr(comparisons, f"{name.upper()}_SQL"), folder)
