"""Graph and sketch queries against brute-force answers computed in Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from flowrisk.plans import approx
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    d = data_dir("odd")
    return d, spark.read.parquet(os.path.join(d, "payments.parquet")).collect()


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_quantiles_within_rank_error(spark, rows):
    d, payments = rows
    amounts = defaultdict(list)
    for r in payments:
        if r.amount_paid is not None:
            amounts[r.payment_currency].append(r.amount_paid)
    got = approx.approx_amount_quantiles(spark, d).collect()
    assert len(got) == 3 * len(amounts)
    for r in got:
        values = sorted(amounts[r.payment_currency])
        n = len(values)
        target = math.ceil(r.quantile * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.amount_paid]
        assert positions and any(abs(p - target) <= 0.01 * n for p in positions)


def test_distinct_senders_and_heavy_senders(spark, rows):
    d, payments = rows
    senders, counts, per_sender = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in payments:
        if r.transaction_time is None:
            continue
        day = r.transaction_time.date()
        counts[day] += 1
        per_sender[(day, r.from_bank, r.from_account)] += 1
        if r.from_bank is not None and r.from_account is not None:
            senders[day].add((r.from_bank, r.from_account))
    for r in approx.approx_daily_distinct_senders(spark, d).collect():
        exact = len(senders[r.transaction_date])
        assert r.transaction_count == counts[r.transaction_date]
        assert r.distinct_senders == exact if exact <= 100 else abs(r.distinct_senders - exact) <= 0.05 * exact
    heavy = {(r.transaction_date, r.from_bank, r.from_account): r.approx_count
             for r in approx.approx_heavy_senders(spark, d).collect()}
    for key, n in per_sender.items():
        share = n / counts[key[0]]
        if share >= 0.01:
            assert abs(heavy[key] - n) <= 0.005 * counts[key[0]]
        if share < 0.005:
            assert key not in heavy
