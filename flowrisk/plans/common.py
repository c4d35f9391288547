"""Shared pieces of the risk plans: orders, account-day inputs and two-group splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF, in_main_period, in_tail
from flowrisk.functions.rates import percent
from flowrisk.operators.aggregates import account_day_stats

def amount_order() -> list:
    """Largest amount first, NULL amounts last, earlier load first among equal amounts."""
    return [F.col("amount_paid").desc_nulls_last(), F.col("transaction_id").asc()]


def frequency_order() -> list:
    """Busiest first; equal counts by sender text (binary, NULLs first), then fewer labels."""
    return [
        F.col("daily_transaction_count").desc_nulls_last(),
        F.col("from_bank").asc_nulls_first(),
        F.col("from_account").asc_nulls_first(),
        F.col("daily_laundering_count").asc_nulls_first(),
    ]

# Top share that counts as "large" or "high frequency": ceil(m / 100) of m rows.
TOP_SHARE_DENOMINATOR = 100


def main_period_account_days(payments: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Account-days of payments strictly before the cutoff (NULL times left out)."""
    return account_day_stats(payments.where(in_main_period(cutoff)))


def tail_account_days(payments: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Account-days of payments at or after the cutoff."""
    return account_day_stats(payments.where(in_tail(cutoff)))


def timed_account_days(payments: DataFrame) -> DataFrame:
    """Account-days of every payment with a known time, all dates."""
    return account_day_stats(payments.where(F.col("transaction_time").isNotNull()))


def _totals(df: DataFrame, part: str, count_col: str | None, label_col: str, rows_col: str | None) -> DataFrame:
    tx = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    rows = F.count(F.lit(1)) if rows_col is None else F.coalesce(F.sum(rows_col), F.lit(0))
    return df.agg(
        rows.cast("long").alias("rows"),
        F.coalesce(tx.cast("long"), F.lit(0)).alias("tx"),
        F.coalesce(F.sum(F.col(label_col).cast("long")), F.lit(0)).alias("labelled"),
    ).withColumn("part", F.lit(part))


def two_group_split(
    all_rows: DataFrame,
    top_rows: DataFrame,
    *,
    type_col: str,
    top_name: str,
    count_col: str | None,
    label_col: str,
    row_count_col: str | None,
    rows_col: str | None = None,
) -> DataFrame:
    """Two result rows, the top group then ``other`` (= all minus top), groups with rows only.

    ``count_col`` is summed into transaction_count (None counts rows);
    ``row_count_col`` names a column for the number of rows in each group;
    ``rows_col`` says how many rows a row stands for, if they are added up already.
    """
    both = _totals(all_rows, "all", count_col, label_col, rows_col).unionByName(
        _totals(top_rows, "top", count_col, label_col, rows_col)
    )
    one = both.agg(
        *[
            F.sum(F.when(F.col("part") == part, F.col(c))).cast("long").alias(f"{part}_{c}")
            for part in ("all", "top")
            for c in ("rows", "tx", "labelled")
        ]
    )
    top = F.struct(
        F.lit(top_name).alias("t"),
        F.col("top_rows").alias("rows"),
        F.col("top_tx").alias("tx"),
        F.col("top_labelled").alias("labelled"),
    )
    other = F.struct(
        F.lit("other").alias("t"),
        (F.col("all_rows") - F.col("top_rows")).alias("rows"),
        (F.col("all_tx") - F.col("top_tx")).alias("tx"),
        (F.col("all_labelled") - F.col("top_labelled")).alias("labelled"),
    )
    rows = one.select(F.explode(F.array(top, other)).alias("g")).select("g.*").where(F.col("rows") > 0)
    columns = [F.col("t").alias(type_col)]
    if row_count_col:
        columns.append(F.col("rows").alias(row_count_col))
    columns += [
        F.col("tx").alias("transaction_count"),
        F.col("labelled").alias("laundering_count"),
        percent("labelled", "tx").alias("laundering_rate_pct"),
    ]
    return rows.select(*columns).orderBy(type_col)


def rate_sql(num: str, den: str) -> str:
    """DuckDB text of an exact percentage to 4 places, half up (for oracle SQL)."""
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"(sign({num}) * ((2000000 * abs({num}) + ({den})) // (2 * ({den}))))::DOUBLE / 10000 END"
    )
