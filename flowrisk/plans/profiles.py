"""Profiles of the payments table: currencies, formats, banks, days, senders, receivers.

Keys are exact text unless stated: case, accents, trailing spaces and leading
zeros all matter, and a NULL key part is a value of its own.  Distinct counts
are computed in two grouping steps (first by the finer key, then by the
report key), so each step combines partial results inside a task before
shuffling and no row is duplicated to count several distinct sets at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF, calendar_date, period_label
from flowrisk.functions.rates import percent, rounded_mean, rounded_ratio
from flowrisk.operators.aggregates import label_rate
from flowrisk.operators.joins import join_on_keys
from flowrisk.plans.common import rate_sql
from flowrisk.sources.tables import RECEIVER, SENDER, read_payments

# Collation under which currency spellings that differ only in case or accents are equal.
FOLDED_COLLATION = "UNICODE_CI_AI"


def _labels() -> F.Column:
    return F.col("is_laundering").cast("long")


def _both(a: str, b: str) -> F.Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def profile_currencies(payments: DataFrame, key: F.Column, display: F.Column) -> DataFrame:
    grouped = payments.groupBy(key.alias("__key")).agg(
        display.alias("payment_currency"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount_paid").cast("decimal(38,2)").alias("total_amount"),
        F.count("amount_paid").alias("__amounts"),
        F.max("amount_paid").alias("maximum_amount"),
    )
    total = payments.agg(F.count(F.lit(1)).alias("__all"))
    with_total = join_on_keys(grouped, total, [])
    return with_total.select(
        "payment_currency",
        "transaction_count",
        "total_amount",
        rounded_mean("total_amount", "__amounts", places=2).alias("average_amount"),
        F.col("maximum_amount").cast("decimal(20,2)").alias("maximum_amount"),
        rounded_ratio("transaction_count", "__all", places=2, scale=100).alias("transaction_share_pct"),
    ).orderBy(F.col("transaction_count").desc(), F.col("payment_currency").asc_nulls_first())


def currency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment currency (exact text): count, total, average, largest amount, share."""
    payments = read_payments(spark, data_dir).select("payment_currency", "amount_paid")
    return profile_currencies(payments, F.col("payment_currency"), F.min("payment_currency"))


def currency_profile_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency profile with names equal up to case and accents in one group.

    The group shows its smallest spelling in binary order.
    """
    payments = read_payments(spark, data_dir).select("payment_currency", "amount_paid")
    folded = F.collate(F.col("payment_currency"), FOLDED_COLLATION)
    return profile_currencies(payments, folded, F.min("payment_currency"))


def label_rate_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate per payment format, busiest format first."""
    payments = read_payments(spark, data_dir)
    return label_rate(payments, ["payment_format"]).orderBy(
        F.col("transaction_count").desc(), F.col("payment_format").asc_nulls_first()
    )


def label_rate_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending bank: payments, distinct sending accounts, labelled payments, rate."""
    payments = read_payments(spark, data_dir)
    per_account = payments.groupBy(*SENDER).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_labels()).alias("labelled")
    )
    per_bank = per_account.groupBy("from_bank").agg(
        F.sum("n").cast("long").alias("transaction_count"),
        F.count("from_account").alias("distinct_accounts"),
        F.sum("labelled").cast("long").alias("laundering_count"),
    )
    return per_bank.withColumn("laundering_rate_pct", percent("laundering_count", "transaction_count"))


def currency_type() -> F.Column:
    """Whether a payment is received in the currency it was paid in; unknown if either is missing."""
    return (
        F.when(~_both("receiving_currency", "payment_currency"), F.lit("unknown"))
        .when(F.col("receiving_currency") == F.col("payment_currency"), F.lit("same_currency"))
        .otherwise(F.lit("cross_currency"))
    )


def transfer_type() -> F.Column:
    """Whether an account pays itself; unknown if a part of either account is missing."""
    known = _both("from_bank", "from_account") & _both("to_bank", "to_account")
    same = (F.col("from_bank") == F.col("to_bank")) & (F.col("from_account") == F.col("to_account"))
    return F.when(~known, F.lit("unknown")).when(same, F.lit("self")).otherwise(F.lit("other"))


def cross_currency_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate of payments received in another currency than paid, against the rest."""
    return label_rate(read_payments(spark, data_dir), [currency_type().alias("currency_type")])


def self_transfer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate of payments an account sends to itself, against payments to others."""
    return label_rate(read_payments(spark, data_dir), [transfer_type().alias("transfer_type")])


def currency_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and labelled payments per (payment, receiving) currency pair."""
    payments = read_payments(spark, data_dir)
    return payments.groupBy("payment_currency", "receiving_currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(_labels()).cast("long").alias("laundering_count"),
    )


def _span(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Count, labels, first/last time and active days per key, via per-day partials."""
    daily = df.groupBy(*keys, calendar_date("transaction_time").alias("__day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_labels()).alias("labelled"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )
    return daily.groupBy(*keys).agg(
        F.sum("n").cast("long").alias(count_name),
        F.sum("labelled").cast("long").alias("laundering_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("__day").alias("active_days"),
    )


def sender_receiver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender-receiver pair: payments, labels, first and last time, active days."""
    return _span(read_payments(spark, data_dir), SENDER + RECEIVER, "payment_count")


def sender_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: payments, labels, first and last time, active days."""
    return _span(read_payments(spark, data_dir), SENDER, "payment_count")


def receiver_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and receiving account: payments received, labels, distinct senders."""
    payments = read_payments(spark, data_dir).where(F.col("transaction_time").isNotNull())
    day = calendar_date("transaction_time").alias("transaction_date")
    pairs = payments.groupBy(day, *RECEIVER, *SENDER).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_labels()).alias("labelled")
    )
    return pairs.groupBy("transaction_date", *RECEIVER).agg(
        F.sum("n").cast("long").alias("received_count"),
        F.sum("labelled").cast("long").alias("laundering_count"),
        F.count(F.when(_both(*SENDER), 1)).alias("distinct_senders"),
    )


def sender_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sender: payments, distinct receivers, self-payments, labels."""
    payments = read_payments(spark, data_dir).where(F.col("transaction_time").isNotNull())
    day = calendar_date("transaction_time").alias("transaction_date")
    pairs = payments.groupBy(day, *SENDER, *RECEIVER).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_labels()).alias("labelled")
    )
    to_self = (F.col("to_bank") == F.col("from_bank")) & (F.col("to_account") == F.col("from_account"))
    return pairs.groupBy("transaction_date", *SENDER).agg(
        F.sum("n").cast("long").alias("payment_count"),
        F.count(F.when(_both(*RECEIVER), 1)).alias("distinct_receivers"),
        F.coalesce(F.sum(F.when(to_self, F.col("n"))), F.lit(0)).cast("long").alias("self_count"),
        F.sum("labelled").cast("long").alias("laundering_count"),
    )


def label_rate_by_hour(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Label rate per wall-clock hour of the day, main period and tail apart."""
    payments = read_payments(spark, data_dir).where(F.col("transaction_time").isNotNull())
    return label_rate(
        payments, [period_label(cutoff).alias("period"), F.hour("transaction_time").alias("hour_of_day")]
    )


def daily_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: payments, labels, distinct senders and distinct receivers."""
    payments = read_payments(spark, data_dir)
    day = calendar_date("transaction_time").alias("transaction_date")
    senders = (
        payments.groupBy(day, *SENDER)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_labels()).alias("labelled"))
        .groupBy("transaction_date")
        .agg(
            F.sum("n").cast("long").alias("transaction_count"),
            F.sum("labelled").cast("long").alias("laundering_count"),
            F.count(F.when(_both(*SENDER), 1)).alias("distinct_senders"),
        )
    )
    receivers = (
        payments.where(_both(*RECEIVER))
        .select(day, *RECEIVER)
        .distinct()
        .groupBy("transaction_date")
        .agg(F.count(F.lit(1)).alias("distinct_receivers"))
    )
    joined = join_on_keys(senders, receivers, ["transaction_date"], "left")
    return joined.select(
        "transaction_date",
        "transaction_count",
        "laundering_count",
        "distinct_senders",
        F.coalesce(F.col("distinct_receivers"), F.lit(0)).cast("long").alias("distinct_receivers"),
    )


def busiest_senders(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The senders with the most payments, with labels and rank (a top-k report)."""
    per_sender = read_payments(spark, data_dir).groupBy(*SENDER).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(_labels()).cast("long").alias("laundering_count"),
    )
    order = [
        F.col("transaction_count").desc(),
        F.col("from_bank").asc_nulls_first(),
        F.col("from_account").asc_nulls_first(),
    ]
    # orderBy + limit runs as a per-task top-k followed by one small merge.
    leaders = per_sender.orderBy(*order).limit(top)
    ranked = leaders.withColumn("sender_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("sender_rank").cast("int"), *SENDER, "transaction_count", "laundering_count"
    )


def _rate_columns(num: str = "sum(is_laundering)", den: str = "count(*)") -> str:
    return (
        f"count(*)::BIGINT AS transaction_count, {num}::BIGINT AS laundering_count, "
        f"{rate_sql(num, den)} AS laundering_rate_pct"
    )


def _currency_profile_sql(key: str) -> str:
    cents = "(sum(amount_paid) * 100)::HUGEINT"
    n = "count(amount_paid)"
    return f"""
SELECT min(payment_currency) AS payment_currency, count(*)::BIGINT AS transaction_count,
       sum(amount_paid)::DECIMAL(38,2) AS total_amount,
       CASE WHEN {n} = 0 THEN NULL ELSE
         (sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) / 100)::DECIMAL(38,2) END AS average_amount,
       max(amount_paid) AS maximum_amount,
       ((20000 * count(*) + (SELECT count(*) FROM payments)) // (2 * (SELECT count(*) FROM payments)))::DOUBLE / 100
         AS transaction_share_pct
FROM payments GROUP BY {key}
ORDER BY transaction_count DESC, payment_currency ASC NULLS FIRST
"""


CURRENCY_PROFILE_SQL = _currency_profile_sql("payment_currency")

CURRENCY_PROFILE_FOLDED_SQL = _currency_profile_sql("lower(strip_accents(payment_currency))")

LABEL_RATE_BY_FORMAT_SQL = f"""
SELECT payment_format, {_rate_columns()} FROM payments GROUP BY 1
ORDER BY transaction_count DESC, payment_format ASC NULLS FIRST
"""

LABEL_RATE_BY_BANK_SQL = f"""
SELECT from_bank, count(*)::BIGINT AS transaction_count, count(DISTINCT from_account)::BIGINT AS distinct_accounts,
       sum(is_laundering)::BIGINT AS laundering_count, {rate_sql('sum(is_laundering)', 'count(*)')} AS laundering_rate_pct
FROM payments GROUP BY 1
"""

CROSS_CURRENCY_RISK_SQL = f"""
SELECT CASE WHEN receiving_currency IS NULL OR payment_currency IS NULL THEN 'unknown'
            WHEN receiving_currency = payment_currency THEN 'same_currency' ELSE 'cross_currency' END
         AS currency_type, {_rate_columns()}
FROM payments GROUP BY 1
"""

SELF_TRANSFER_RISK_SQL = f"""
SELECT CASE WHEN from_bank IS NULL OR from_account IS NULL OR to_bank IS NULL OR to_account IS NULL THEN 'unknown'
            WHEN from_bank = to_bank AND from_account = to_account THEN 'self' ELSE 'other' END
         AS transfer_type, {_rate_columns()}
FROM payments GROUP BY 1
"""

CURRENCY_PAIR_FLOWS_SQL = """
SELECT payment_currency, receiving_currency, count(*)::BIGINT AS transaction_count,
       sum(is_laundering)::BIGINT AS laundering_count
FROM payments GROUP BY 1, 2
"""

SENDER_RECEIVER_PAIRS_SQL = """
SELECT from_bank, from_account, to_bank, to_account, count(*)::BIGINT AS payment_count,
       sum(is_laundering)::BIGINT AS laundering_count, min(transaction_time) AS first_time,
       max(transaction_time) AS last_time, count(DISTINCT CAST(transaction_time AS DATE))::BIGINT AS active_days
FROM payments GROUP BY 1, 2, 3, 4
"""

SENDER_ACTIVITY_SPAN_SQL = """
SELECT from_bank, from_account, count(*)::BIGINT AS payment_count,
       sum(is_laundering)::BIGINT AS laundering_count, min(transaction_time) AS first_time,
       max(transaction_time) AS last_time, count(DISTINCT CAST(transaction_time AS DATE))::BIGINT AS active_days
FROM payments GROUP BY 1, 2
"""

RECEIVER_DAY_STATS_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, to_bank, to_account, count(*)::BIGINT AS received_count,
       sum(is_laundering)::BIGINT AS laundering_count,
       count(DISTINCT (from_bank, from_account)) FILTER (WHERE from_bank IS NOT NULL AND from_account IS NOT NULL)::BIGINT
         AS distinct_senders
FROM payments WHERE transaction_time IS NOT NULL GROUP BY 1, 2, 3
"""

SENDER_FAN_OUT_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, from_bank, from_account, count(*)::BIGINT AS payment_count,
       count(DISTINCT (to_bank, to_account)) FILTER (WHERE to_bank IS NOT NULL AND to_account IS NOT NULL)::BIGINT
         AS distinct_receivers,
       count(*) FILTER (WHERE to_bank = from_bank AND to_account = from_account)::BIGINT AS self_count,
       sum(is_laundering)::BIGINT AS laundering_count
FROM payments WHERE transaction_time IS NOT NULL GROUP BY 1, 2, 3
"""

LABEL_RATE_BY_HOUR_SQL = f"""
SELECT CASE WHEN transaction_time < TIMESTAMP '2022-09-11 00:00:00' THEN 'main' ELSE 'tail' END AS period,
       hour(transaction_time)::INTEGER AS hour_of_day, {_rate_columns()}
FROM payments WHERE transaction_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_VOLUME_PROFILE_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, count(*)::BIGINT AS transaction_count,
       sum(is_laundering)::BIGINT AS laundering_count,
       count(DISTINCT (from_bank, from_account)) FILTER (WHERE from_bank IS NOT NULL AND from_account IS NOT NULL)::BIGINT
         AS distinct_senders,
       count(DISTINCT (to_bank, to_account)) FILTER (WHERE to_bank IS NOT NULL AND to_account IS NOT NULL)::BIGINT
         AS distinct_receivers
FROM payments GROUP BY 1
"""

BUSIEST_SENDERS_SQL = """
SELECT row_number() OVER (ORDER BY transaction_count DESC, from_bank ASC NULLS FIRST, from_account ASC NULLS FIRST)::INTEGER
         AS sender_rank, from_bank, from_account, transaction_count, laundering_count
FROM (SELECT from_bank, from_account, count(*)::BIGINT AS transaction_count, sum(is_laundering)::BIGINT AS laundering_count
      FROM payments GROUP BY 1, 2)
ORDER BY sender_rank LIMIT 100
"""
