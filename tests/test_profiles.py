"""Profiles and load checks against their SQL statements, on sf0.01 and the odd copy."""

from __future__ import annotations

import pytest

from flowrisk.plans import checks, profiles
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (checks.import_summary, checks.IMPORT_SUMMARY_SQL, True),
    (checks.label_distribution, checks.LABEL_DISTRIBUTION_SQL, True),
    (checks.period_profile, checks.PERIOD_PROFILE_SQL, True),
    (checks.null_field_report, checks.NULL_FIELD_REPORT_SQL, False),
    (checks.rerun_duplicate_report, checks.RERUN_DUPLICATE_REPORT_SQL, False),
    (checks.payments_dedup, checks.PAYMENTS_DEDUP_SQL, False),
    (profiles.currency_profile, profiles.CURRENCY_PROFILE_SQL, True),
    (profiles.currency_profile_folded, profiles.CURRENCY_PROFILE_FOLDED_SQL, False),
    (profiles.label_rate_by_format, profiles.LABEL_RATE_BY_FORMAT_SQL, True),
    (profiles.label_rate_by_bank, profiles.LABEL_RATE_BY_BANK_SQL, False),
    (profiles.cross_currency_risk, profiles.CROSS_CURRENCY_RISK_SQL, False),
    (profiles.self_transfer_risk, profiles.SELF_TRANSFER_RISK_SQL, False),
    (profiles.currency_pair_flows, profiles.CURRENCY_PAIR_FLOWS_SQL, False),
    (profiles.sender_receiver_pairs, profiles.SENDER_RECEIVER_PAIRS_SQL, False),
    (profiles.sender_activity_span, profiles.SENDER_ACTIVITY_SPAN_SQL, False),
    (profiles.receiver_day_stats, profiles.RECEIVER_DAY_STATS_SQL, False),
    (profiles.sender_fan_out, profiles.SENDER_FAN_OUT_SQL, False),
    (profiles.label_rate_by_hour, profiles.LABEL_RATE_BY_HOUR_SQL, False),
    (profiles.daily_volume_profile, profiles.DAILY_VOLUME_PROFILE_SQL, False),
    (profiles.busiest_senders, profiles.BUSIEST_SENDERS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, ordered, scale):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), sql, d, ordered=ordered)
