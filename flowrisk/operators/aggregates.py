"""Grouped counts and label rates over payments and account-days.

All of these are plain ``groupBy`` aggregations: Spark combines partial counts
inside each task before the shuffle, so a sender or day holding a large share
of the rows still sends only one partial row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowrisk.functions.calendar import calendar_date
from flowrisk.functions.rates import percent
from flowrisk.sources.tables import ACCOUNT_DAY_COLUMNS, SENDER


def collated(column: str, collation: str | None) -> Column:
    """The column compared under ``collation`` (for example UNICODE_CI_AI), or as exact text."""
    return F.col(column) if collation is None else F.collate(F.col(column), collation)


def account_day_stats(payments: DataFrame, collation: str | None = None) -> DataFrame:
    """Payments and labelled payments per calendar day and sender.

    Sender text is compared exactly unless ``collation`` is given; then
    spellings equal under it form one sender, shown by its smallest spelling.
    Rows with a NULL time form groups with a NULL date; callers filter first
    when only timed rows count.
    """
    day = calendar_date("transaction_time").alias("transaction_date")
    counts = [
        F.count(F.lit(1)).alias("daily_transaction_count"),
        F.sum(F.col("is_laundering").cast("long")).cast("long").alias("daily_laundering_count"),
    ]
    if collation is None:
        return payments.groupBy(day, *SENDER).agg(*counts).select(*ACCOUNT_DAY_COLUMNS)
    keys = [collated(c, collation).alias(f"__{c}") for c in SENDER]
    grouped = payments.groupBy(day, *keys).agg(*[F.min(c).alias(c) for c in SENDER], *counts)
    return grouped.select(*ACCOUNT_DAY_COLUMNS)


def label_rate(df: DataFrame, group_by: Sequence[str | Column]) -> DataFrame:
    """Per group: transaction_count, laundering_count and laundering_rate_pct (exact, 4 places)."""
    return (
        df.groupBy(*group_by)
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum(F.col("is_laundering").cast("long")).cast("long").alias("laundering_count"),
        )
        .withColumn("laundering_rate_pct", percent("laundering_count", "transaction_count"))
    )


def with_rate(df: DataFrame, labelled: str = "laundering_count", total: str = "transaction_count") -> DataFrame:
    """Add laundering_rate_pct = 100 * labelled / total, exact, rounded once to 4 places."""
    return df.withColumn("laundering_rate_pct", percent(labelled, total))
