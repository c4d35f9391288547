"""Exact selection of the n smallest rows by a unique column, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.operators.ranking import add_positions

QUANTILE_ACCURACY = 10_000


def smallest_rows(df: DataFrame, n: int, col: str) -> DataFrame:
    """The ``n`` rows with the smallest ``col`` (unique, non-NULL), all rows if fewer.

    Approximate quantiles bracket the n-th value; one exact pass checks the
    bracket, and only the rows inside it are ranked.  The result is a plain
    filter ``col <= cut`` that reaches the Parquet scan.
    """
    total = df.count()
    if n >= total:
        return df
    if n <= 0:
        return df.where(F.lit(False))
    margin = 5.0 / QUANTILE_ACCURACY
    p = n / total
    lo, hi = df.agg(
        F.percentile_approx(col, [max(0.0, p - margin), min(1.0, p + margin)], QUANTILE_ACCURACY)
    ).first()[0]
    below, upto = df.agg(
        F.count(F.when(F.col(col) < lo, 1)), F.count(F.when(F.col(col) <= hi, 1))
    ).first()
    if below < n <= upto:
        bracket = df.where(F.col(col).between(lo, hi)).select(col)
    else:
        bracket, below = df.select(col), 0
    ranked = add_positions(bracket, [], [F.col(col).asc()], "__pos")
    cut = ranked.where(F.col("__pos") == n - below).first()[0]
    return df.where(F.col(col) <= F.lit(cut))
