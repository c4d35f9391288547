"""Tiles, curves, thresholds and per-key splits against their SQL statements."""

from __future__ import annotations

import pytest

from flowrisk.plans import tiles
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (tiles.amount_tile, tiles.AMOUNT_TILE_SQL),
    (tiles.frequency_tile, tiles.FREQUENCY_TILE_SQL),
    (tiles.amount_tile_curve, tiles.AMOUNT_TILE_CURVE_SQL),
    (tiles.frequency_tile_curve, tiles.FREQUENCY_TILE_CURVE_SQL),
    (tiles.large_transaction_thresholds, tiles.LARGE_TRANSACTION_THRESHOLDS_SQL),
    (tiles.high_frequency_risk_by_day, tiles.HIGH_FREQUENCY_RISK_BY_DAY_SQL),
    (tiles.large_transaction_risk_by_currency, tiles.LARGE_TRANSACTION_RISK_BY_CURRENCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), sql, d)


def test_collation_groups_spelling_variants(spark):
    from flowrisk.operators.aggregates import account_day_stats
    from flowrisk.plans.tiles import amount_tiles

    # Made-up payments: one sender spelled three ways, one currency spelled three ways.
    rows = [
        (1, "2022-09-01 10:00:00", "001", "ab", "Euro", "5.00", 0),
        (2, "2022-09-01 11:00:00", "001", "AB", "EURO", "7.00", 1),
        (3, "2022-09-01 12:00:00", "001", "Ab", "Éuro", "6.00", 0),
        (4, "2022-09-01 12:00:00", "001", "ab ", "Euro ", "1.00", 0),
    ]
    df = spark.createDataFrame(rows, "transaction_id long, t string, from_bank string, from_account string, "
                                     "payment_currency string, amount string, is_laundering int")
    df = df.selectExpr("transaction_id", "cast(t as timestamp_ntz) transaction_time", "from_bank", "from_account",
                       "payment_currency", "cast(amount as decimal(20,2)) amount_paid",
                       "cast(is_laundering as tinyint) is_laundering")
    exact = account_day_stats(df).count()
    folded = {r.from_account: r.daily_transaction_count for r in account_day_stats(df, "UNICODE_CI_AI").collect()}
    assert exact == 4 and folded == {"AB": 3, "ab ": 1}
    tiles = {r.transaction_id: r.amount_group for r in amount_tiles(df, "UNICODE_CI_AI").collect()}
    assert tiles == {2: 1, 3: 2, 1: 3, 4: 1}
