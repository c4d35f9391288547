"""How certain the lift of each risk comparison is, given few labels and senders with many payments.

Payments of one sender are not independent of each other: a single sender can
hold most labels of a group.  The range around a lift is therefore worked out from
totals per sender (the linearized variance of a ratio with senders as clusters), not from
single payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF
from flowrisk.functions.rates import percent, rounded_lift
from flowrisk.plans.common import rate_sql, timed_account_days
from flowrisk.plans.report import _lift_sql
from flowrisk.plans.risk import LARGE_TRANSACTIONS_SQL, busiest_account_days, large_payments
from flowrisk.session import materialize
from flowrisk.sources.tables import SENDER, read_payments

# Standard deviations on each side of the estimate that cover 95% of a normal distribution.
NORMAL_95 = 1.96


def sender_totals(analysis: str, all_rows: DataFrame, top_rows: DataFrame, payments: Column, labels: Column) -> DataFrame:
    """Payments and labels of each sender in the top group (n_top, l_top) and in the other one (n_other, l_other)."""
    both = all_rows.select(*SENDER, payments.alias("n"), labels.alias("l"), F.lit(False).alias("top")).unionByName(
        top_rows.select(*SENDER, payments.alias("n"), labels.alias("l"), F.lit(True).alias("top"))
    )
    total = lambda column, top: F.coalesce(F.sum(F.when(F.col("top") == top, F.col(column))), F.lit(0)).cast("long")
    per_sender = both.groupBy(*SENDER).agg(*[
        figure.alias(name) for c in ("n", "l") for name, figure in ((f"{c}_top", total(c, True)), (f"{c}_other", total(c, False) - total(c, True)))
    ])
    return per_sender.select(F.lit(analysis).alias("analysis"), "n_top", "l_top", "n_other", "l_other")


def lift_ranges(per_sender: DataFrame) -> DataFrame:
    """One row per analysis with its lift and the range that covers it with 95% certainty.

    An analysis without one of its groups fails the job.
    """
    figures = ["n_top", "l_top", "n_other", "l_other"]
    totals = per_sender.groupBy("analysis").agg(*[F.sum(c).alias(f"all_{c}") for c in figures])
    # One row for each analysis, so the broadcast stays at that.
    rows = per_sender.join(F.broadcast(totals), "analysis")
    share = lambda g: F.expr(f"CASE WHEN all_l_{g} > 0 THEN (l_{g} - all_l_{g} / all_n_{g} * n_{g}) / all_l_{g} END")
    deviation = F.sqrt(F.sum(F.pow(share("top") - share("other"), F.lit(2))))
    found = rows.groupBy("analysis", *[f"all_{c}" for c in figures]).agg(deviation.alias("s"))
    present = lambda g: F.when(F.col(f"all_n_{g}") > 0, F.col(f"all_l_{g}")).otherwise(
        F.raise_error(F.concat(F.lit(f"missing group {g} of "), F.col("analysis"))).cast("long")
    )
    lift = rounded_lift(percent("all_l_top", "all_n_top"), percent("all_l_other", "all_n_other"))
    found = found.select("analysis", present("top").alias("top_laundering_count"), present("other").alias("other_laundering_count"), lift.alias("lift"), "s")
    bound = lambda sign: F.col("lift") * F.exp(F.lit(sign * NORMAL_95) * F.col("s"))
    return found.withColumns({"lift_low": bound(-1), "lift_high": bound(1)}).drop("s")


def risk_lift_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lift of each risk comparison over all payments, with the range it lies in with 95% certainty."""
    payments = read_payments(spark, data_dir).select("transaction_id", "payment_currency", "amount_paid", "is_laundering", *SENDER)
    days = materialize(timed_account_days(read_payments(spark, data_dir)))
    main_days = days.where(F.col("transaction_date") < F.lit(DEFAULT_CUTOFF.date()))
    day_figures = F.col("daily_transaction_count"), F.col("daily_laundering_count")
    parts = [
        sender_totals("large_transaction_risk", payments, large_payments(payments), F.lit(1), F.col("is_laundering").cast("long")),
        sender_totals("high_frequency_risk", main_days, busiest_account_days(main_days), *day_figures),
        sender_totals("tail_sensitivity", days, busiest_account_days(days), *day_figures),
    ]
    return lift_ranges(materialize(parts[0].unionByName(parts[1]).unionByName(parts[2])))


def _busy_days_sql(analysis: str, condition: str) -> str:
    return f"""
  SELECT '{analysis}' AS analysis, from_bank, from_account, n, l,
         row_number() OVER (PARTITION BY day ORDER BY n DESC, from_bank NULLS FIRST, from_account NULLS FIRST)
           <= (count(*) OVER (PARTITION BY day) + 99) // 100 AS top
  FROM (SELECT CAST(transaction_time AS DATE) AS day, from_bank, from_account, count(*) AS n, sum(is_laundering) AS l
        FROM payments WHERE {condition} GROUP BY ALL)"""


RISK_LIFT_CERTAINTY_SQL = f"""
WITH r AS (
  SELECT 'large_transaction_risk' AS analysis, from_bank, from_account, 1 AS n, is_laundering AS l,
         transaction_id IN (SELECT transaction_id FROM ({LARGE_TRANSACTIONS_SQL})) AS top FROM payments
  UNION ALL {_busy_days_sql("high_frequency_risk", "transaction_time < TIMESTAMP '2022-09-11 00:00:00'")}
  UNION ALL {_busy_days_sql("tail_sensitivity", "transaction_time IS NOT NULL")}
), g AS (
  SELECT analysis, top, sum(n)::BIGINT AS n, sum(l)::BIGINT AS l FROM r GROUP BY ALL
), d AS (
  SELECT r.analysis, from_bank, from_account, top,
         CASE WHEN g.l > 0 THEN (sum(r.l) - g.l / g.n * sum(r.n)) / g.l END * CASE WHEN top THEN 1 ELSE -1 END AS d
  FROM r JOIN g USING (analysis, top) GROUP BY r.analysis, from_bank, from_account, top, g.l, g.n
), s AS (
  SELECT analysis, sqrt(sum(d * d)) AS s FROM (SELECT analysis, sum(d) AS d FROM d GROUP BY analysis, from_bank, from_account) GROUP BY 1
), q AS (
  SELECT t.analysis, t.l AS top_laundering_count, o.l AS other_laundering_count, {rate_sql("t.l", "t.n")} AS top_rate_pct,
         {rate_sql("o.l", "o.n")} AS other_rate_pct, CASE WHEN t.l > 0 AND o.l > 0 THEN s END AS s
  FROM g t JOIN g o ON t.analysis = o.analysis AND t.top AND NOT o.top JOIN s ON s.analysis = t.analysis
), f AS (
  SELECT *, {_lift_sql("top_rate_pct", "other_rate_pct")} AS lift FROM q
)
SELECT analysis, top_laundering_count, other_laundering_count, lift, lift * exp(-{NORMAL_95} * s) AS lift_low, lift * exp({NORMAL_95} * s) AS lift_high
FROM f
"""
