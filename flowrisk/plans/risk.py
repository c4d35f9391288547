"""The three risk analyses: large payments, busy senders, and the tail check.

* ``large_transaction_risk``: the largest 1% of payments in each currency (by
  amount, ties by load order) against all other payments, on the first n
  loaded payments.
* ``high_frequency_risk``: each day's busiest 1% of senders in the stored
  account-day summary against all other account-days.
* ``tail_sensitivity``: the same after adding the sparse tail's account-days.

"Top 1%" is a row count: ``ceil(m / 100)`` of the m rows in a currency or day,
so every currency and every day contributes at least one top row.  Each
constant ``*_SQL`` states the same result for DuckDB over tables registered
under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF
from flowrisk.operators.aggregates import account_day_stats as aggregate_account_days
from flowrisk.operators.joins import join_on_keys
from flowrisk.operators.ranking import add_positions, top_share
from flowrisk.operators.selection import smallest_rows
from flowrisk.plans.common import (
    amount_order,
    frequency_order,
    TOP_SHARE_DENOMINATOR,
    main_period_account_days,
    rate_sql,
    tail_account_days,
    two_group_split,
)
from flowrisk.plans.storage import payments_from
from flowrisk.session import materialize
from flowrisk.sources.tables import ACCOUNT_DAY_COLUMNS, read_daily_sender_stats, read_payments

# Development runs look at the first million loaded payments.
DEFAULT_SAMPLE_ROWS = 1_000_000


def large_payments(payments: DataFrame) -> DataFrame:
    """Payments in the top 1% by amount of their currency, with ``rank_in_currency``."""
    return top_share(
        payments,
        ["payment_currency"],
        amount_order(),
        share_denominator=TOP_SHARE_DENOMINATOR,
        prune_col="amount_paid",
        position_col="rank_in_currency",
    )


def busiest_account_days(account_days: DataFrame) -> DataFrame:
    """Account-days in the busiest 1% of their date, with ``rank_in_day``."""
    return top_share(
        account_days,
        ["transaction_date"],
        frequency_order(),
        share_denominator=TOP_SHARE_DENOMINATOR,
        prune_col="daily_transaction_count",
        position_col="rank_in_day",
    )


def amount_comparison(payments: DataFrame) -> DataFrame:
    """Two rows: ``large`` and ``other`` payments with counts and label rate."""
    cols = ["transaction_id", "payment_currency", "amount_paid", "is_laundering"]
    narrow = payments.select(*cols)
    return two_group_split(
        narrow,
        large_payments(narrow),
        type_col="amount_type",
        top_name="large",
        count_col=None,
        label_col="is_laundering",
        row_count_col=None,
    )


def frequency_comparison(account_days: DataFrame, derived: bool = False) -> DataFrame:
    """Two rows: ``high_frequency`` and ``other`` account-days with counts and label rate.

    The busiest 1% of a day end at some number of payments.  Totals for each day
    and number show where, so only account-days with exactly that number are
    ranked, and account-days are read twice.  ``derived`` marks account-days
    computed from payments in this plan; they are stored once for both passes.
    """
    if derived:
        account_days = materialize(account_days)
    day, count = "transaction_date", "daily_transaction_count"
    totals = account_days.groupBy(day, count).agg(F.count("*").alias("n"), F.sum("daily_laundering_count").alias("labels"))
    busiest_first = Window.partitionBy(day).orderBy(F.col(count).desc_nulls_last())
    totals = materialize(
        totals.withColumn("payments", F.col("n") * F.col(count))
        .withColumn("before", F.sum("n").over(busiest_first) - F.col("n"))
        .withColumn("take", F.ceil(F.sum("n").over(Window.partitionBy(day)) / TOP_SHARE_DENOMINATOR) - F.col("before"))
    )
    cut = totals.where("take > 0 and take < n").select(day, count, "take")  # one row for each day at most
    tied = add_positions(join_on_keys(account_days, cut, [day, count]), [day], frequency_order())
    tied = tied.where(F.col("position") <= F.col("take"))
    columns = ["n", "payments", "labels"]
    top = totals.where("take >= n").select(columns).unionByName(
        tied.select(F.lit(1).cast("long").alias("n"), F.col(count).alias("payments"), F.col("daily_laundering_count").alias("labels"))
    )
    return two_group_split(
        totals.select(columns),
        top,
        type_col="frequency_type",
        top_name="high_frequency",
        count_col="payments",
        label_col="labels",
        row_count_col="account_day_count",
        rows_col="n",
    )


def extended_account_days(stored: DataFrame, payments: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Stored account-days as they are, followed by freshly computed tail account-days."""
    return stored.select(*ACCOUNT_DAY_COLUMNS).unionByName(tail_account_days(payments, cutoff))


def large_transaction_risk(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE_ROWS
) -> DataFrame:
    """Label rate of each currency's largest 1% against the rest, on the first n payments."""
    payments = read_payments(spark, data_dir)
    return amount_comparison(smallest_rows(payments, n, "transaction_id"))


def high_frequency_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate of each day's busiest 1% of senders in the stored summary against the rest."""
    return frequency_comparison(read_daily_sender_stats(spark, data_dir))


def tail_sensitivity(
    spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, by_time_path: str | None = None
) -> DataFrame:
    """The high-frequency comparison over the stored summary plus the tail's account-days.

    ``by_time_path`` names payments stored by ``layout_by_time``; then only the
    folders of the tail's days are read.
    """
    stored = read_daily_sender_stats(spark, data_dir)
    payments = read_payments(spark, data_dir) if by_time_path is None else payments_from(spark, by_time_path, cutoff)
    # Only the tail is computed here; it is stored once, while the stored summary is simply rescanned.
    tail = materialize(tail_account_days(payments, cutoff))
    return frequency_comparison(stored.select(*ACCOUNT_DAY_COLUMNS).unionByName(tail))


def high_frequency_risk_detail(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The high-frequency comparison straight from main-period payments, no stored summary."""
    return frequency_comparison(main_period_account_days(read_payments(spark, data_dir), cutoff), derived=True)


def account_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and labelled payments per day and sender over all dates (NULL time: NULL date)."""
    return aggregate_account_days(read_payments(spark, data_dir))


def all_account_day_stats(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The stored summary with the tail's account-days appended, every row kept."""
    stored = read_daily_sender_stats(spark, data_dir)
    return extended_account_days(stored, read_payments(spark, data_dir), cutoff)


def high_frequency_account_days(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The main-period account-days that form each day's busiest 1%, with their rank."""
    days = materialize(main_period_account_days(read_payments(spark, data_dir), cutoff))
    return busiest_account_days(days).select(*ACCOUNT_DAY_COLUMNS, F.col("rank_in_day").cast("int"))


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments forming the largest 1% of each currency, whole table."""
    cols = ["transaction_id", "payment_currency", "amount_paid", "is_laundering"]
    top = large_payments(read_payments(spark, data_dir).select(*cols))
    return top.select(*cols, F.col("rank_in_currency").cast("int"))


_FREQ_ORDER_SQL = (
    "daily_transaction_count DESC, from_bank ASC NULLS FIRST, from_account ASC NULLS FIRST, "
    "daily_laundering_count ASC NULLS FIRST"
)
_AMOUNT_ORDER_SQL = "amount_paid DESC NULLS LAST, transaction_id ASC"


def _frequency_split_sql(source: str) -> str:
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_date ORDER BY {_FREQ_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY transaction_date) AS m
  FROM ({source}) src
)
SELECT CASE WHEN pos <= (m + 99) // 100 THEN 'high_frequency' ELSE 'other' END AS frequency_type,
       count(*)::BIGINT AS account_day_count,
       sum(daily_transaction_count)::BIGINT AS transaction_count,
       sum(daily_laundering_count)::BIGINT AS laundering_count,
       {rate_sql('sum(daily_laundering_count)', 'sum(daily_transaction_count)')} AS laundering_rate_pct
FROM ranked GROUP BY 1 ORDER BY 1
"""


def _tail_days_sql(cutoff: str = "2022-09-11 00:00:00") -> str:
    return f"""
SELECT CAST(transaction_time AS DATE) AS transaction_date, from_bank, from_account,
       count(*)::BIGINT AS daily_transaction_count, sum(is_laundering)::BIGINT AS daily_laundering_count
FROM payments WHERE transaction_time >= TIMESTAMP '{cutoff}' GROUP BY 1, 2, 3
"""


def _main_days_sql(cutoff: str = "2022-09-11 00:00:00") -> str:
    return _tail_days_sql(cutoff).replace(">=", "<")


HIGH_FREQUENCY_RISK_SQL = _frequency_split_sql("SELECT * FROM daily_sender_stats")

TAIL_SENSITIVITY_SQL = _frequency_split_sql(
    "SELECT transaction_date, from_bank, from_account, daily_transaction_count, daily_laundering_count "
    f"FROM daily_sender_stats UNION ALL {_tail_days_sql()}"
)

HIGH_FREQUENCY_RISK_DETAIL_SQL = _frequency_split_sql(_main_days_sql())

LARGE_TRANSACTION_RISK_SQL = f"""
WITH first_rows AS (SELECT * FROM payments ORDER BY transaction_id LIMIT {DEFAULT_SAMPLE_ROWS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_currency ORDER BY {_AMOUNT_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY payment_currency) AS m
  FROM first_rows
)
SELECT CASE WHEN pos <= (m + 99) // 100 THEN 'large' ELSE 'other' END AS amount_type,
       count(*)::BIGINT AS transaction_count,
       sum(is_laundering)::BIGINT AS laundering_count,
       {rate_sql('sum(is_laundering)', 'count(*)')} AS laundering_rate_pct
FROM ranked GROUP BY 1 ORDER BY 1
"""

ACCOUNT_DAY_STATS_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, from_bank, from_account,
       count(*)::BIGINT AS daily_transaction_count, sum(is_laundering)::BIGINT AS daily_laundering_count
FROM payments GROUP BY 1, 2, 3
"""

ALL_ACCOUNT_DAY_STATS_SQL = (
    "SELECT transaction_date, from_bank, from_account, daily_transaction_count, daily_laundering_count "
    f"FROM daily_sender_stats UNION ALL {_tail_days_sql()}"
)

HIGH_FREQUENCY_ACCOUNT_DAYS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_date ORDER BY {_FREQ_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY transaction_date) AS m
  FROM ({_main_days_sql()}) d
)
SELECT transaction_date, from_bank, from_account, daily_transaction_count, daily_laundering_count,
       pos::INTEGER AS rank_in_day
FROM ranked WHERE pos <= (m + 99) // 100
"""

LARGE_TRANSACTIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_currency ORDER BY {_AMOUNT_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY payment_currency) AS m
  FROM payments
)
SELECT transaction_id, payment_currency, amount_paid, is_laundering, pos::INTEGER AS rank_in_currency
FROM ranked WHERE pos <= (m + 99) // 100
"""
