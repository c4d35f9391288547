"""Further comparisons of label rates: by receiver, by busiest hour and by sending bank; and drift of the summary.

They follow the rules of the main analyses: the busiest ``ceil(m / 100)`` of a
date's m account-days are high-frequency, text is exact, times are wall-clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF, calendar_date, cutoff_literal, in_main_period
from flowrisk.functions.rates import percent
from flowrisk.operators.aggregates import with_rate
from flowrisk.plans.common import main_period_account_days, rate_sql, timed_account_days
from flowrisk.plans.risk import busiest_account_days, frequency_comparison
from flowrisk.session import materialize
from flowrisk.sources.tables import RECEIVER, SENDER, read_daily_sender_stats, read_payments

ACCOUNT_DAY = ["transaction_date", *SENDER]


def receiver_frequency_risk(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Label rate of each day's busiest 1% of receiving accounts against the rest, in the main period."""
    payments = read_payments(spark, data_dir).drop(*SENDER)
    # The receiver takes the sender's place, so the same grouping and ranking apply.
    received = payments.withColumnsRenamed(dict(zip(RECEIVER, SENDER)))
    return frequency_comparison(main_period_account_days(received, cutoff), derived=True)


def sender_hour_burst_risk(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Label rate of sender-days with over half of their payments in one clock hour, against evenly spread ones."""
    payments = read_payments(spark, data_dir).where(in_main_period(cutoff))
    day = calendar_date("transaction_time").alias("transaction_date")
    hours = payments.groupBy(day, *SENDER, F.hour("transaction_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_laundering").cast("long")).alias("labelled")
    )
    days = hours.groupBy(*ACCOUNT_DAY).agg(F.sum("n").alias("n"), F.max("n").alias("busiest"), F.sum("labelled").alias("labelled"))
    kind = F.when(F.col("n") == 1, "single").when(2 * F.col("busiest") > F.col("n"), "burst").otherwise("spread")
    totals = days.groupBy(kind.alias("burst_type")).agg(
        F.count(F.lit(1)).alias("account_day_count"), F.sum("n").alias("transaction_count"), F.sum("labelled").alias("laundering_count")
    )
    return with_rate(totals)


def high_frequency_risk_main_and_tail_by_bank(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The high-frequency comparison for each sending bank, main period and tail apart.

    Each date is ranked over all banks.  ``laundering_share_pct`` is the bank's
    part of all labelled payments in its period and group.
    """
    days = materialize(timed_account_days(read_payments(spark, data_dir)))
    period = F.when(F.col("transaction_date") < cutoff_literal(cutoff).cast("date"), "main").otherwise("tail").alias("period")
    sums = ("daily_transaction_count", "transaction_count"), ("daily_laundering_count", "laundering_count")

    def totals(rows: DataFrame, sign: int, kind: str) -> DataFrame:
        counts = [F.count(F.lit(sign)).alias("account_day_count"), *(F.sum(c).alias(name) for c, name in sums)]
        found = rows.groupBy(period, "from_bank").agg(*counts)
        return found.select("period", "from_bank", F.lit(kind).alias("frequency_type"), *[(sign * F.col(c)).alias(c) for c in found.columns[2:]])

    top = materialize(busiest_account_days(days))
    # The rest is what is left of all account-days without the busiest.
    parts = totals(days, 1, "other").unionByName(totals(top, -1, "other")).unionByName(totals(top, 1, "high_frequency"))
    groups = parts.groupBy("period", "from_bank", "frequency_type").agg(
        *[F.sum(c).alias(c) for c in ("account_day_count", "transaction_count", "laundering_count")]
    )
    groups = materialize(groups.where("account_day_count > 0"))
    whole = groups.groupBy("period", "frequency_type").agg(F.sum("laundering_count").alias("__all"))
    shared = with_rate(groups.join(F.broadcast(whole), ["period", "frequency_type"]))  # at most four rows
    return shared.select(*groups.columns, "laundering_rate_pct", percent("laundering_count", "__all").alias("laundering_share_pct"))


def summary_drift_report(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Account-days on which the stored summary and the payments disagree: missing, extra or changed."""
    fresh = main_period_account_days(read_payments(spark, data_dir), cutoff)
    sides = {"stored": read_daily_sender_stats(spark, data_dir), "fresh": fresh}
    counts = {"count": "daily_transaction_count", "laundering_count": "daily_laundering_count"}
    names = [f"{side}_{name}" for side in sides for name in counts]
    rows = None
    for side, days in sides.items():
        part = days.select(*ACCOUNT_DAY, *[F.col(column).alias(f"{side}_{name}") for name, column in counts.items()])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    # One grouping instead of a full join: a side without the account-day adds up to null.
    both = rows.groupBy(*ACCOUNT_DAY).agg(*[F.sum(n).alias(n) for n in names])
    differs = (F.col("stored_count") != F.col("fresh_count")) | (F.col("stored_laundering_count") != F.col("fresh_laundering_count"))
    drift = F.when(F.col("stored_count").isNull(), "missing").when(F.col("fresh_count").isNull(), "extra").when(differs, "changed")
    return both.withColumn("drift", drift).where("drift is not null").select(*ACCOUNT_DAY, "drift", *names)


RECEIVER_FREQUENCY_RISK_SQL = f"""
WITH d AS (
  SELECT CAST(transaction_time AS DATE) AS day, to_bank, to_account, count(*) AS n, sum(is_laundering) AS labelled
  FROM payments WHERE transaction_time < TIMESTAMP '2022-09-11' GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, to_bank NULLS FIRST, to_account NULLS FIRST) AS pos,
         count(*) OVER (PARTITION BY day) AS m FROM d
), g AS (
  SELECT CASE WHEN pos <= (m + 99) // 100 THEN 'high_frequency' ELSE 'other' END AS frequency_type,
         count(*)::BIGINT AS account_day_count, sum(n)::BIGINT AS transaction_count, sum(labelled)::BIGINT AS laundering_count
  FROM r GROUP BY 1
)
SELECT *, {rate_sql("laundering_count", "transaction_count")} AS laundering_rate_pct FROM g
"""

SENDER_HOUR_BURST_RISK_SQL = f"""
WITH h AS (
  SELECT CAST(transaction_time AS DATE) AS day, from_bank, from_account, hour(transaction_time) AS h, count(*) AS n,
         sum(is_laundering) AS labelled
  FROM payments WHERE transaction_time < TIMESTAMP '2022-09-11' GROUP BY ALL
), d AS (SELECT day, from_bank, from_account, sum(n) AS n, max(n) AS top, sum(labelled) AS labelled FROM h GROUP BY ALL),
g AS (
  SELECT CASE WHEN n = 1 THEN 'single' WHEN 2 * top > n THEN 'burst' ELSE 'spread' END AS burst_type,
         count(*)::BIGINT AS account_day_count, sum(n)::BIGINT AS transaction_count, sum(labelled)::BIGINT AS laundering_count
  FROM d GROUP BY 1
)
SELECT *, {rate_sql("laundering_count", "transaction_count")} AS laundering_rate_pct FROM g
"""

HIGH_FREQUENCY_RISK_MAIN_AND_TAIL_BY_BANK_SQL = f"""
WITH d AS (
  SELECT CAST(transaction_time AS DATE) AS day, from_bank, from_account, count(*) AS n, sum(is_laundering) AS labelled
  FROM payments WHERE transaction_time IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, from_bank NULLS FIRST, from_account NULLS FIRST) AS pos,
         count(*) OVER (PARTITION BY day) AS m FROM d
), g AS (
  SELECT CASE WHEN day < DATE '2022-09-11' THEN 'main' ELSE 'tail' END AS period, from_bank,
         CASE WHEN pos <= (m + 99) // 100 THEN 'high_frequency' ELSE 'other' END AS frequency_type,
         count(*)::BIGINT AS account_day_count, sum(n)::BIGINT AS transaction_count, sum(labelled)::BIGINT AS laundering_count
  FROM r GROUP BY ALL
), s AS (SELECT *, (sum(laundering_count) OVER (PARTITION BY period, frequency_type))::BIGINT AS every FROM g)
SELECT * EXCLUDE (every), {rate_sql("laundering_count", "transaction_count")} AS laundering_rate_pct,
       {rate_sql("laundering_count", "every")} AS laundering_share_pct FROM s
"""

SUMMARY_DRIFT_REPORT_SQL = """
WITH f AS (
  SELECT CAST(transaction_time AS DATE) AS transaction_date, from_bank, from_account, count(*)::BIGINT AS fresh_count,
         sum(is_laundering)::BIGINT AS fresh_laundering_count
  FROM payments WHERE transaction_time < TIMESTAMP '2022-09-11' GROUP BY ALL
), s AS (
  SELECT transaction_date, from_bank, from_account, sum(daily_transaction_count)::BIGINT AS stored_count,
         sum(daily_laundering_count)::BIGINT AS stored_laundering_count
  FROM daily_sender_stats GROUP BY ALL
), j AS (
  SELECT coalesce(s.transaction_date, f.transaction_date) AS transaction_date, coalesce(s.from_bank, f.from_bank) AS from_bank,
         coalesce(s.from_account, f.from_account) AS from_account,
         CASE WHEN stored_count IS NULL THEN 'missing' WHEN fresh_count IS NULL THEN 'extra'
              WHEN stored_count <> fresh_count OR stored_laundering_count <> fresh_laundering_count THEN 'changed' END AS drift,
         stored_count, stored_laundering_count, fresh_count, fresh_laundering_count
  FROM s FULL JOIN f ON s.transaction_date = f.transaction_date AND s.from_bank IS NOT DISTINCT FROM f.from_bank
                     AND s.from_account IS NOT DISTINCT FROM f.from_account
)
SELECT * FROM j WHERE drift IS NOT NULL
"""
