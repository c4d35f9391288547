"""History features, balances, warning signs and lift ranges: equal to their SQL, and to small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowrisk.plans import balances, certainty, signs
from flowrisk.sources.tables import PAYMENTS_SCHEMA
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balances_match_sql(spark, scale):
    folder = data_dir(scale)
    found = balances.account_money_balance(spark, folder)
    cents = {c: F.round(c, 2).alias(c) for c in ("money_in", "money_out")}
    assert_matches_sql(found.select("bank", "account", *cents.values(), "unconverted_count"), balances.ACCOUNT_MONEY_BALANCE_SQL, folder)


def stored(spark, rows: list[dict]) -> str:
    """A data folder with the given payments; what a row leaves out is the same for all."""
    usual = {
        "from_bank": "1", "from_account": "A", "to_bank": "1", "to_account": "B", "amount_received": 10, "amount_paid": 10,
        "receiving_currency": "Euro", "payment_currency": "Euro", "payment_format": "Wire", "is_laundering": 0, "minute": 0,
    }
    start, full = dt.datetime(2022, 9, 1), []
    for i, row in enumerate(rows):
        row = usual | row | {"transaction_id": i}
        row["transaction_time"] = None if row["minute"] is None else start + dt.timedelta(minutes=row["minute"])
        for amount in ("amount_paid", "amount_received"):
            row[amount] = None if row[amount] is None else Decimal(row[amount])
        full.append([row[f.name] for f in PAYMENTS_SCHEMA.fields])
    folder = tempfile.mkdtemp(prefix="flowrisk-payments-")
    spark.createDataFrame(full, PAYMENTS_SCHEMA).write.parquet(f"{folder}/payments.parquet")
    return folder


def test_rates_come_from_both_directions_and_are_stored(spark):
    folder = stored(spark, [
        {"payment_currency": "Euro", "amount_paid": 100, "receiving_currency": "US Dollar", "amount_received": 110},
        {"payment_currency": "us dollar", "amount_paid": 130, "receiving_currency": "ÉURO", "amount_received": 100, "to_account": "C"},
        {"payment_currency": "Yen", "receiving_currency": "Yen", "to_account": "A"},
        {"amount_paid": None, "to_account": "A"},
    ])
    path = tempfile.mkdtemp(prefix="flowrisk-rates-") + "/rates"
    found = {r.account: tuple(r)[2:] for r in balances.account_money_balance(spark, folder, rates_path=path).collect()}
    assert found["A"] == (pytest.approx(12), pytest.approx(250), 3)
    assert found["B"] == (pytest.approx(110), 0, 0)
    assert found["C"] == (pytest.approx(120), 0, 0)
    rates = {r.currency: (r.rate, r.payment_count) for r in spark.read.parquet(path).collect()}
    assert rates == {"Euro": (1.2, 2), "ÉURO": (1.2, 2), "US Dollar": (1.0, 0), "us dollar": (1.0, 0)}


def test_busy_rows_of_the_signs_add_up_to_the_comparison(spark, sf001):
    from flowrisk.plans.risk import high_frequency_risk_detail

    busy = signs.risk_sign_combinations(spark, sf001).where("high_frequency").agg(F.sum("transaction_count"), F.sum("laundering_count")).first()
    whole = high_frequency_risk_detail(spark, sf001).where("frequency_type = 'high_frequency'").first()
    assert tuple(busy) == (whole.transaction_count, whole.laundering_count)


def test_lift_range_worked_out_by_hand(spark):
    # Top: senders a (4 payments, 2 labels) and b (4, 0).  Other: a (10, 1), c (10, 1).
    rows = [("x", 4, 2, 10, 1), ("x", 4, 0, 0, 0), ("x", 0, 0, 10, 1)]
    found = certainty.lift_ranges(spark.createDataFrame(rows, "analysis string, n_top long, l_top long, n_other long, l_other long")).first()
    # d in top: (2 - 1) / 2 and (0 - 1) / 2; in other: 0 for both.
    s = math.sqrt(0.5**2 + 0.5**2)
    assert found[:4] == ("x", 2, 2, 2.5)
    assert found.lift_low == pytest.approx(2.5 * math.exp(-1.96 * s)) and found.lift_high == pytest.approx(2.5 * math.exp(1.96 * s))


def test_lift_range_is_empty_without_labels_and_fails_without_a_group(spark):
    columns = "analysis string, n_top long, l_top long, n_other long, l_other long"
    assert certainty.lift_ranges(spark.createDataFrame([("x", 4, 0, 10, 1)], columns)).first()[1:] == (0, 1, 0.0, None, None)
    with pytest.raises(Exception, match="missing group other"):
        certainty.lift_ranges(spark.createDataFrame([("x", 4, 1, 0, 0)], columns)).collect()
