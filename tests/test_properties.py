"""Properties that hold for any input: totals, tile sizes, and independence of partitioning."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowrisk.operators.ranking import add_tiles, top_share
from flowrisk.plans import risk
from flowrisk.plans.common import amount_order, main_period_account_days, tail_account_days, timed_account_days
from flowrisk.sources.tables import PAYMENTS_SCHEMA, read_payments
from tests.oracle import normalized_rows

# Made-up payments: few currencies and senders so that ties and shared keys are common.
payment = st.tuples(
    st.sampled_from(["Euro", "EURO", "Yen", None]),
    st.one_of(st.none(), st.integers(0, 5).map(lambda c: decimal.Decimal(c) / 2)),
    st.sampled_from(["001", "01", None]),
    st.sampled_from(["A", "B"]),
    st.integers(0, 1),
    st.integers(0, 20),
)


def _frame(spark, rows):
    data = [
        (i + 1, dt.datetime(2022, 9, 1) + dt.timedelta(days=day), bank, acct, "002", "B1", amount, cur, amount,
         cur, "Wire", label)
        for i, (cur, amount, bank, acct, label, day) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PAYMENTS_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payment, min_size=1, max_size=400))
def test_top_share_and_tiles_follow_counts(spark, rows):
    df = _frame(spark, rows).select("transaction_id", "payment_currency", "amount_paid", "is_laundering")
    sizes = {}
    for cur, *_ in rows:
        sizes[cur] = sizes.get(cur, 0) + 1
    top = top_share(df, ["payment_currency"], amount_order(), prune_col="amount_paid", window_row_limit=0)
    got = {r[0]: r[1] for r in top.groupBy("payment_currency").count().collect()}
    assert got == {k: math.ceil(v / 100) for k, v in sizes.items()}
    tiled = add_tiles(df, ["payment_currency"], amount_order(), "tile", window_row_limit=0)
    first_tile = {r[0]: r[1] for r in tiled.where("tile = 1").groupBy("payment_currency").count().collect()}
    assert first_tile == {k: math.ceil(v / 100) for k, v in sizes.items()}
    split = risk.amount_comparison(df).collect()
    assert sum(r.transaction_count for r in split) == len(rows)
    assert sum(r.laundering_count for r in split) == sum(r[4] for r in rows)


def test_groups_sum_to_the_input(spark, sf001):
    days = main_period_account_days(read_payments(spark, sf001))
    split = risk.frequency_comparison(days).collect()
    totals = days.agg(F.count(F.lit(1)), F.sum("daily_transaction_count"), F.sum("daily_laundering_count")).first()
    assert sum(r.account_day_count for r in split) == totals[0]
    assert sum(r.transaction_count for r in split) == totals[1]
    assert sum(r.laundering_count for r in split) == totals[2]


def test_tail_appended_to_main_equals_all_dates(spark, sf001):
    payments = read_payments(spark, sf001)
    extended = risk.extended_account_days(main_period_account_days(payments), payments)
    assert normalized_rows(extended.collect()) == normalized_rows(timed_account_days(payments).collect())
    assert tail_account_days(payments).count() > 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(normalized_rows(risk.tail_sensitivity(spark, sf001).collect()))
            results.append(normalized_rows(risk.large_transactions(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]
