"""Positions, tiles and top shares: the range-sorted plan equals the window plan."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowrisk.operators.ranking import add_positions, add_tiles, running_before, tile_number, top_share
from flowrisk.operators.selection import smallest_rows
from flowrisk.plans.common import amount_order, frequency_order
from flowrisk.sources.tables import read_daily_sender_stats, read_payments
from tests.oracle import normalized_rows


def _positions(df):
    return sorted(df.select("transaction_id", "position").collect())


def test_range_sorted_positions_equal_window_positions(spark, odd):
    payments = read_payments(spark, odd).select(
        "transaction_id", "payment_currency", "amount_paid", "is_laundering"
    )
    by_window = add_positions(payments, ["payment_currency"], amount_order(), window_row_limit=10**9)
    by_range = add_positions(payments, ["payment_currency"], amount_order(), window_row_limit=0)
    assert _positions(by_window) == _positions(by_range)


def test_global_positions_without_partition_key(spark, sf001):
    ids = read_payments(spark, sf001).select("transaction_id")
    ranked = add_positions(ids, [], [F.col("transaction_id").asc()], window_row_limit=0)
    rows = sorted(ranked.collect())
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_tile_sizes_follow_ntile_rule(spark):
    for m in (1, 7, 99, 100, 101, 250, 1234):
        df = spark.range(m).withColumn("k", F.lit("a"))
        tiled = add_tiles(df, ["k"], [F.col("id").asc()], "tile", window_row_limit=0)
        expected = df.withColumn("tile", F.ntile(100).over(Window.partitionBy("k").orderBy("id")))
        assert sorted(tiled.select("id", "tile").collect()) == sorted(expected.select("id", "tile").collect())


def test_top_tile_holds_ceil_share(spark):
    for m in (1, 7, 100, 101, 250):
        df = spark.range(m).withColumn("k", F.lit(None).cast("string")).withColumn("v", F.col("id") % 3)
        top = top_share(df, ["k"], [F.col("v").desc_nulls_last(), F.col("id").asc()], prune_col="v")
        assert top.count() == math.ceil(m / 100)


def test_pruned_top_share_equals_unpruned(spark, odd):
    days = read_daily_sender_stats(spark, odd)
    pruned = top_share(days, ["transaction_date"], frequency_order(), prune_col="daily_transaction_count",
                       window_row_limit=0)
    plain = top_share(days, ["transaction_date"], frequency_order())
    cols = ["transaction_date", "from_bank", "from_account", "daily_transaction_count",
            "daily_laundering_count", "position"]
    assert normalized_rows(pruned.select(cols).collect()) == normalized_rows(plain.select(cols).collect())


def test_smallest_rows_is_exact(spark, sf001):
    payments = read_payments(spark, sf001)
    ids = sorted(r[0] for r in payments.select("transaction_id").collect())
    for n in (1, 999, 20_000, len(ids) - 1, len(ids) + 5):
        got = sorted(r[0] for r in smallest_rows(payments, n, "transaction_id").select("transaction_id").collect())
        assert got == ids[:n]


def test_tile_number_expression(spark):
    df = spark.createDataFrame([(p, 250) for p in range(1, 251)], "p long, m long")
    tiles = [r[0] for r in df.select(tile_number("p", "m")).orderBy("p").collect()]
    assert tiles[:3] == [1, 1, 1] and tiles[3] == 2 and tiles[-1] == 100
    assert max(tiles.count(t) for t in set(tiles)) == 3


def test_running_before_split_equals_window(spark):
    df = spark.range(5000).select(
        F.format_string("f%05d", (F.col("id") * 7919) % 5000).alias("name"),
        ((F.col("id") * 104729) % 997).alias("v"),
    )
    for how in ("sum", "max"):
        plain = running_before(df, ["name"], "v", "out", how)
        split = running_before(df, ["name"], "v", "out", how, window_row_limit=0)
        assert sorted(plain.collect()) == sorted(split.collect())
        first = [r for r in split.collect() if r.name == "f00000"][0]
        assert first.out is None


def test_hot_key_split_join_equals_plain_join(spark):
    from flowrisk.operators.joins import join_on_keys

    # One key holds most left rows; the right side is too large to broadcast whole.
    left = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(None)).otherwise((F.col("id") % 997).cast("string")).alias("k"),
        F.col("id").alias("v"),
    )
    right = spark.range(3000).select(
        F.when(F.col("id") == 0, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"),
        (F.col("id") * 2).alias("w"),
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_on_keys(left, right, ["k"], how, broadcast_limit=10, hot_row_floor=1000)
        plain = join_on_keys(left, right, ["k"], how, broadcast_limit=10, split_hot_keys=False)
        assert normalized_rows(split.collect()) == normalized_rows(plain.collect())
    plan = join_on_keys(left, right, ["k"], "inner", broadcast_limit=10, hot_row_floor=1000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
