"""Label rate of each combination of warning signs, since no sign alone identifies laundering.

The signs are a large amount, a busy sender, a change of currency and a
payment to oneself.  Payments are first counted for each day, sender and kind, so
that a busy sender is a few rows by the time the signs are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF, calendar_date, in_main_period
from flowrisk.functions.rates import percent, rounded_lift
from flowrisk.operators.joins import join_on_keys
from flowrisk.plans.common import rate_sql
from flowrisk.plans.profiles import currency_type, transfer_type
from flowrisk.plans.report import _lift_sql
from flowrisk.plans.risk import HIGH_FREQUENCY_ACCOUNT_DAYS_SQL, busiest_account_days, large_payments
from flowrisk.session import materialize
from flowrisk.sources.tables import ACCOUNT_DAY_COLUMNS, SENDER, read_payments

SIGNS = ["large", "high_frequency", "cross_currency", "self_transfer"]


def risk_sign_combinations(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Payments, labels, rate and lift over payments without any sign, for each combination of signs before the cutoff."""
    payments = read_payments(spark, data_dir).where(in_main_period(cutoff)).select(
        "transaction_id", "payment_currency", "amount_paid", "is_laundering", *SENDER,
        calendar_date("transaction_time").alias("transaction_date"),
        (currency_type() == "cross_currency").alias("cross_currency"),
        (transfer_type() == "self").alias("self_transfer"),
    )
    kinds = ["transaction_date", *SENDER, "cross_currency", "self_transfer"]
    counted = lambda rows: rows.groupBy(*kinds).agg(F.count("*").alias("n"), F.coalesce(F.sum("is_laundering"), F.lit(0)).alias("labels"))
    everything = materialize(counted(payments))
    large = materialize(counted(large_payments(payments)))
    # Large payments count as such and are taken from the rest.
    groups = (
        everything.withColumn("large", F.lit(False))
        .unionByName(large.withColumn("large", F.lit(True)))
        .unionByName(large.withColumns({"large": F.lit(False), "n": -F.col("n"), "labels": -F.col("labels")}))
    )
    days = everything.groupBy("transaction_date", *SENDER).agg(
        F.sum("n").alias("daily_transaction_count"), F.sum("labels").alias("daily_laundering_count")
    )
    busy = busiest_account_days(materialize(days.select(*ACCOUNT_DAY_COLUMNS)))
    busy = busy.select("transaction_date", *SENDER, F.lit(True).alias("busy"))
    signed = join_on_keys(groups, busy, ["transaction_date", *SENDER], "left")
    signed = signed.withColumn("high_frequency", F.coalesce("busy", F.lit(False)))
    rates = (
        signed.groupBy(*SIGNS).agg(F.sum("n").alias("transaction_count"), F.sum("labels").alias("laundering_count"))
        .where("transaction_count > 0")
        .withColumn("laundering_rate_pct", percent("laundering_count", "transaction_count"))
    )
    # At most 16 rows are left here.
    without_signs = F.max(F.expr(f"CASE WHEN NOT ({' OR '.join(SIGNS)}) THEN laundering_rate_pct END")).over(Window.partitionBy(F.lit(0)))
    return rates.withColumn("base", without_signs).withColumn("lift", rounded_lift("laundering_rate_pct", "base")).drop("base")


RISK_SIGN_COMBINATIONS_SQL = f"""
WITH main AS (
  SELECT *, row_number() OVER (PARTITION BY payment_currency ORDER BY amount_paid DESC NULLS LAST, transaction_id) AS place,
         count(*) OVER (PARTITION BY payment_currency) AS m
  FROM payments WHERE transaction_time < TIMESTAMP '2022-09-11 00:00:00'
), busy AS ({HIGH_FREQUENCY_ACCOUNT_DAYS_SQL}), signed AS (
  SELECT place <= (m + 99) // 100 AS large, busy.transaction_date IS NOT NULL AS high_frequency,
         coalesce(receiving_currency <> payment_currency, false) AS cross_currency,
         coalesce(main.from_bank = to_bank AND main.from_account = to_account, false) AS self_transfer, is_laundering
  FROM main LEFT JOIN busy ON transaction_date = CAST(transaction_time AS DATE)
   AND busy.from_bank IS NOT DISTINCT FROM main.from_bank AND busy.from_account IS NOT DISTINCT FROM main.from_account
), g AS (
  SELECT large, high_frequency, cross_currency, self_transfer, count(*) AS transaction_count,
         coalesce(sum(is_laundering), 0)::BIGINT AS laundering_count,
         {rate_sql('coalesce(sum(is_laundering), 0)', 'count(*)')} AS laundering_rate_pct
  FROM signed GROUP BY ALL
), b AS (
  SELECT max(laundering_rate_pct) FILTER (WHERE NOT (large OR high_frequency OR cross_currency OR self_transfer)) AS base FROM g
)
SELECT g.*, {_lift_sql("laundering_rate_pct", "base")} AS lift FROM g, b
"""
