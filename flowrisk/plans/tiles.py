"""Equal-count tiles and their label-rate curves, thresholds, and per-key splits.

* ``amount_tile`` / ``frequency_tile``: every payment's amount tile (1-100) in
  its currency, and every stored account-day's frequency tile in its day.
* ``amount_tile_curve`` / ``frequency_tile_curve``: label rate per tile.
* ``large_transaction_thresholds``: per currency, the size of the top 1% and
  the smallest amount still counted as large.
* ``high_frequency_risk_by_day`` / ``large_transaction_risk_by_currency``: the
  two risk comparisons split per day or per currency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF
from flowrisk.functions.rates import percent
from flowrisk.operators.aggregates import collated
from flowrisk.operators.joins import join_on_keys
from flowrisk.operators.ranking import add_tiles
from flowrisk.plans.common import (
    amount_order,
    frequency_order,
    main_period_account_days,
    rate_sql,
    timed_account_days,
)
from flowrisk.plans.risk import busiest_account_days, large_payments
from flowrisk.session import materialize
from flowrisk.sources.tables import ACCOUNT_DAY_COLUMNS, read_daily_sender_stats, read_payments

TILES = 100
_AMOUNT_COLUMNS = ["transaction_id", "payment_currency", "amount_paid", "is_laundering"]


def amount_tiles(payments: DataFrame, collation: str | None = None) -> DataFrame:
    """Amount tiles per currency; with ``collation``, spellings equal under it share tiles."""
    if collation is None:
        return add_tiles(payments, ["payment_currency"], amount_order(), "amount_group", TILES)
    keyed = payments.withColumn("__currency", collated("payment_currency", collation))
    return add_tiles(keyed, ["__currency"], amount_order(), "amount_group", TILES).drop("__currency")


def frequency_tiles(account_days: DataFrame, collation: str | None = None) -> DataFrame:
    """Frequency tiles per day; with ``collation``, sender ties are ordered under it."""
    order = frequency_order()
    if collation is not None:
        order = [
            order[0],
            collated("from_bank", collation).asc_nulls_first(),
            collated("from_account", collation).asc_nulls_first(),
            *order[1:],
        ]
    return add_tiles(account_days, ["transaction_date"], order, "frequency_group", TILES)


def amount_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its amount tile within its currency (1 = largest)."""
    payments = read_payments(spark, data_dir).select(*_AMOUNT_COLUMNS)
    return amount_tiles(payments).select("transaction_id", "payment_currency", "amount_paid", "amount_group")


def frequency_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored account-day with its frequency tile within its day (1 = busiest)."""
    return frequency_tiles(read_daily_sender_stats(spark, data_dir)).select(
        *ACCOUNT_DAY_COLUMNS, "frequency_group"
    )


def amount_tile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate per amount tile, pooled over currencies."""
    payments = read_payments(spark, data_dir).select(*_AMOUNT_COLUMNS)
    tiled = amount_tiles(payments)
    return (
        tiled.groupBy("amount_group")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum(F.col("is_laundering").cast("long")).cast("long").alias("laundering_count"),
        )
        .withColumn("laundering_rate_pct", percent("laundering_count", "transaction_count"))
    )


def frequency_tile_curve(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Label rate per daily frequency tile of main-period account-days from payments."""
    tiled = frequency_tiles(materialize(main_period_account_days(read_payments(spark, data_dir), cutoff)))
    return (
        tiled.groupBy("frequency_group")
        .agg(
            F.count(F.lit(1)).alias("account_day_count"),
            F.sum("daily_transaction_count").cast("long").alias("transaction_count"),
            F.sum("daily_laundering_count").cast("long").alias("laundering_count"),
        )
        .withColumn("laundering_rate_pct", percent("laundering_count", "transaction_count"))
    )


def large_transaction_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: rows, size of the top 1%, smallest large amount, largest amount."""
    payments = read_payments(spark, data_dir).select(*_AMOUNT_COLUMNS)
    sizes = payments.groupBy("payment_currency").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("amount_paid").alias("maximum_amount"),
    )
    cut = large_payments(payments).groupBy("payment_currency").agg(
        F.count(F.lit(1)).alias("large_count"),
        F.max_by("amount_paid", "rank_in_currency").alias("threshold_amount"),
    )
    joined = join_on_keys(sizes, cut, ["payment_currency"])
    return joined.select(
        "payment_currency",
        "row_count",
        F.col("large_count").cast("long"),
        F.col("threshold_amount").cast("decimal(20,2)"),
        F.col("maximum_amount").cast("decimal(20,2)"),
    )


def per_key_split(
    all_rows: DataFrame,
    top_rows: DataFrame,
    keys: Sequence[str],
    *,
    type_col: str,
    top_name: str,
    count_col: str | None,
    label_col: str,
    row_count_col: str | None,
) -> DataFrame:
    """Per key, a top-group row and an ``other`` row (= all minus top), present groups only."""
    keys = list(keys)

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        tx = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("long").alias(f"{prefix}rows"),
            tx.cast("long").alias(f"{prefix}tx"),
            F.sum(F.col(label_col).cast("long")).cast("long").alias(f"{prefix}lab"),
        )

    joined = join_on_keys(totals(all_rows, "a_"), totals(top_rows, "t_"), keys, "left")
    t = {c: F.coalesce(F.col(f"t_{c}"), F.lit(0)) for c in ("rows", "tx", "lab")}
    groups = F.array(
        F.struct(F.lit(top_name).alias("t"), t["rows"].alias("rows"), t["tx"].alias("tx"), t["lab"].alias("lab")),
        F.struct(
            F.lit("other").alias("t"),
            (F.col("a_rows") - t["rows"]).alias("rows"),
            (F.col("a_tx") - t["tx"]).alias("tx"),
            (F.col("a_lab") - t["lab"]).alias("lab"),
        ),
    )
    rows = joined.select(*keys, F.explode(groups).alias("g")).select(*keys, "g.*").where(F.col("rows") > 0)
    out = [*keys, F.col("t").alias(type_col)]
    if row_count_col:
        out.append(F.col("rows").alias(row_count_col))
    out += [
        F.col("tx").alias("transaction_count"),
        F.col("lab").alias("laundering_count"),
        percent("lab", "tx").alias("laundering_rate_pct"),
    ]
    return rows.select(*out)


def high_frequency_risk_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-frequency comparison per calendar day, main period and tail, from payments."""
    days = materialize(timed_account_days(read_payments(spark, data_dir)))
    return per_key_split(
        days,
        busiest_account_days(days),
        ["transaction_date"],
        type_col="frequency_type",
        top_name="high_frequency",
        count_col="daily_transaction_count",
        label_col="daily_laundering_count",
        row_count_col="account_day_count",
    )


def large_transaction_risk_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The large-payment comparison per currency over all payments."""
    payments = read_payments(spark, data_dir).select(*_AMOUNT_COLUMNS)
    return per_key_split(
        payments,
        large_payments(payments),
        ["payment_currency"],
        type_col="amount_type",
        top_name="large",
        count_col=None,
        label_col="is_laundering",
        row_count_col=None,
    )


_AMOUNT_ORDER_SQL = "amount_paid DESC NULLS LAST, transaction_id ASC"
_FREQ_ORDER_SQL = (
    "daily_transaction_count DESC, from_bank ASC NULLS FIRST, from_account ASC NULLS FIRST, "
    "daily_laundering_count ASC NULLS FIRST"
)
_DAYS_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, from_bank, from_account,
       count(*)::BIGINT AS daily_transaction_count, sum(is_laundering)::BIGINT AS daily_laundering_count
FROM payments WHERE {cond} GROUP BY 1, 2, 3
"""
_MAIN = "transaction_time < TIMESTAMP '2022-09-11 00:00:00'"

AMOUNT_TILE_SQL = f"""
SELECT transaction_id, payment_currency, amount_paid,
       ntile(100) OVER (PARTITION BY payment_currency ORDER BY {_AMOUNT_ORDER_SQL})::INTEGER AS amount_group
FROM payments
"""

FREQUENCY_TILE_SQL = f"""
SELECT transaction_date, from_bank, from_account, daily_transaction_count, daily_laundering_count,
       ntile(100) OVER (PARTITION BY transaction_date ORDER BY {_FREQ_ORDER_SQL})::INTEGER AS frequency_group
FROM daily_sender_stats
"""

AMOUNT_TILE_CURVE_SQL = f"""
SELECT amount_group, count(*)::BIGINT AS transaction_count, sum(is_laundering)::BIGINT AS laundering_count,
       {rate_sql('sum(is_laundering)', 'count(*)')} AS laundering_rate_pct
FROM (SELECT is_laundering,
             ntile(100) OVER (PARTITION BY payment_currency ORDER BY {_AMOUNT_ORDER_SQL})::INTEGER AS amount_group
      FROM payments)
GROUP BY 1
"""

FREQUENCY_TILE_CURVE_SQL = f"""
SELECT frequency_group, count(*)::BIGINT AS account_day_count, sum(daily_transaction_count)::BIGINT AS transaction_count,
       sum(daily_laundering_count)::BIGINT AS laundering_count,
       {rate_sql('sum(daily_laundering_count)', 'sum(daily_transaction_count)')} AS laundering_rate_pct
FROM (SELECT *, ntile(100) OVER (PARTITION BY transaction_date ORDER BY {_FREQ_ORDER_SQL})::INTEGER AS frequency_group
      FROM ({_DAYS_SQL.format(cond=_MAIN)}))
GROUP BY 1
"""

LARGE_TRANSACTION_THRESHOLDS_SQL = f"""
WITH r AS (
  SELECT payment_currency, amount_paid,
         row_number() OVER (PARTITION BY payment_currency ORDER BY {_AMOUNT_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY payment_currency) AS m
  FROM payments
)
SELECT payment_currency, max(m)::BIGINT AS row_count, ((max(m) + 99) // 100)::BIGINT AS large_count,
       max(amount_paid) FILTER (WHERE pos = (m + 99) // 100) AS threshold_amount,
       max(amount_paid) AS maximum_amount
FROM r GROUP BY 1
"""

HIGH_FREQUENCY_RISK_BY_DAY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_date ORDER BY {_FREQ_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY transaction_date) AS m
  FROM ({_DAYS_SQL.format(cond='transaction_time IS NOT NULL')})
)
SELECT transaction_date, CASE WHEN pos <= (m + 99) // 100 THEN 'high_frequency' ELSE 'other' END AS frequency_type,
       count(*)::BIGINT AS account_day_count, sum(daily_transaction_count)::BIGINT AS transaction_count,
       sum(daily_laundering_count)::BIGINT AS laundering_count,
       {rate_sql('sum(daily_laundering_count)', 'sum(daily_transaction_count)')} AS laundering_rate_pct
FROM r GROUP BY 1, 2
"""

LARGE_TRANSACTION_RISK_BY_CURRENCY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY payment_currency ORDER BY {_AMOUNT_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY payment_currency) AS m
  FROM payments
)
SELECT payment_currency, CASE WHEN pos <= (m + 99) // 100 THEN 'large' ELSE 'other' END AS amount_type,
       count(*)::BIGINT AS transaction_count, sum(is_laundering)::BIGINT AS laundering_count,
       {rate_sql('sum(is_laundering)', 'count(*)')} AS laundering_rate_pct
FROM r GROUP BY 1, 2
"""
