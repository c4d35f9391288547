"""How far the risk comparisons depend on the choice among tied rows.

The top 1% of a currency or day often ends inside a run of equal amounts or
equal counts.  ``risk_tie_range`` ranks the tied rows once with the fewest
labels first and once with the most, which gives the smallest and the largest
label sum that any choice among them can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF
from flowrisk.functions.rates import percent, rounded_lift
from flowrisk.operators.ranking import top_share
from flowrisk.plans.common import TOP_SHARE_DENOMINATOR, rate_sql
from flowrisk.plans.report import _lift_sql
from flowrisk.plans.risk import ALL_ACCOUNT_DAY_STATS_SQL, extended_account_days
from flowrisk.session import materialize
from flowrisk.sources.tables import read_daily_sender_stats, read_payments


def _bound(rows: DataFrame, label_order: Column) -> DataFrame:
    """One row with the label sum and rates if ties go by ``label_order``; none without rows.

    ``rows`` has ``part`` (currency or day), ``size`` (what is ranked),
    ``labelled`` and ``payments``.
    """
    top = top_share(
        rows, ["part"], [F.col("size").desc_nulls_last(), label_order],
        share_denominator=TOP_SHARE_DENOMINATOR, prune_col="size",
    )
    sums = lambda df, name: df.agg(F.sum("labelled").alias(f"{name}_labelled"), F.sum("payments").alias(f"{name}_payments"))
    both = sums(rows, "all").unionByName(sums(top, "top"), allowMissingColumns=True)
    both = both.agg(*[F.max(c).alias(c) for c in both.columns]).where("top_labelled is not null")
    rates = both.select(
        F.col("top_labelled").alias("top_laundering_count"),
        percent("top_labelled", "top_payments").alias("top_rate_pct"),
        percent(F.col("all_labelled") - F.col("top_labelled"), F.col("all_payments") - F.col("top_payments")).alias("other_rate_pct"),
    )
    return rates.withColumn("lift", rounded_lift("top_rate_pct", "other_rate_pct"))


def risk_tie_range(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The lowest and highest result of each risk comparison over all choices among tied rows."""
    payments, stored = read_payments(spark, data_dir), read_daily_sender_stats(spark, data_dir)
    whole = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(0).cast("long"))
    amounts = payments.select(
        F.col("payment_currency").alias("part"), F.col("amount_paid").alias("size"),
        whole("is_laundering").alias("labelled"), F.lit(1).cast("long").alias("payments"),
    )

    def counts(days: DataFrame) -> DataFrame:
        return days.select(
            F.col("transaction_date").alias("part"), F.col("daily_transaction_count").alias("size"),
            whole("daily_laundering_count").alias("labelled"), whole("daily_transaction_count").alias("payments"),
        )

    analyses = {
        "large_transaction_risk": amounts,
        "high_frequency_risk": counts(stored),
        "tail_sensitivity": materialize(counts(extended_account_days(stored, payments, cutoff))),
    }
    result = None
    for analysis, rows in analyses.items():
        for bound, order in ("lowest", F.asc("labelled")), ("highest", F.desc("labelled")):
            found = _bound(rows, order)
            found = found.select(F.lit(analysis).alias("analysis"), F.lit(bound).alias("bound"), *found.columns)
            result = found if result is None else result.unionByName(found)
    return result


RISK_TIE_RANGE_SQL = f"""
WITH r AS (
  SELECT 'large_transaction_risk' AS analysis, payment_currency AS part, amount_paid::DOUBLE AS size,
         coalesce(is_laundering, 0) AS labelled, 1 AS payments FROM payments
  UNION ALL SELECT 'high_frequency_risk', transaction_date::VARCHAR, daily_transaction_count, coalesce(daily_laundering_count, 0),
                   coalesce(daily_transaction_count, 0) FROM daily_sender_stats
  UNION ALL SELECT 'tail_sensitivity', transaction_date::VARCHAR, daily_transaction_count, coalesce(daily_laundering_count, 0),
                   coalesce(daily_transaction_count, 0) FROM ({ALL_ACCOUNT_DAY_STATS_SQL})
), p AS (
  SELECT *, (count(*) OVER (PARTITION BY analysis, part) + 99) // 100 AS take,
         row_number() OVER (PARTITION BY analysis, part ORDER BY size DESC NULLS LAST, labelled) AS lowest,
         row_number() OVER (PARTITION BY analysis, part ORDER BY size DESC NULLS LAST, labelled DESC) AS highest
  FROM r
), b AS (
  SELECT *, 'lowest' AS bound, lowest <= take AS chosen FROM p UNION ALL SELECT *, 'highest', highest <= take FROM p
), g AS (
  SELECT analysis, bound, sum(labelled) FILTER (WHERE chosen)::BIGINT AS top, sum(payments) FILTER (WHERE chosen)::BIGINT AS top_n,
         coalesce(sum(labelled) FILTER (WHERE NOT chosen), 0)::BIGINT AS other,
         coalesce(sum(payments) FILTER (WHERE NOT chosen), 0)::BIGINT AS other_n
  FROM b GROUP BY ALL
), q AS (
  SELECT analysis, bound, top AS top_laundering_count, {rate_sql("top", "top_n")} AS top_rate_pct,
         {rate_sql("other", "other_n")} AS other_rate_pct FROM g
)
SELECT *, {_lift_sql("top_rate_pct", "other_rate_pct")} AS lift FROM q
"""
