"""Approximate summaries whose error is stated: quantiles, distinct senders, heavy senders.

* ``approx_amount_quantiles``: median, 90th and 99th percentile of amounts per
  currency from mergeable quantile sketches (rank error at most n / 1000).
* ``approx_daily_distinct_senders``: distinct senders per day from HLL
  sketches; small days are counted exactly by the sketch's list mode.
* ``approx_heavy_senders``: senders holding at least 1% of a day's payments.
  Partial counts are combined inside each task before the shuffle, so the
  counts reported are exact, which is within any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.functions.calendar import calendar_date
from flowrisk.operators.joins import join_on_keys
from flowrisk.sources.tables import SENDER, read_payments

QUANTILES = [0.5, 0.9, 0.99]
# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# HLL sketch size 2^14 registers: relative standard error about 0.8%.
HLL_LG_CONFIG_K = 14
HEAVY_SHARE = 0.01


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = read_payments(spark, data_dir).where(F.col("amount_paid").isNotNull())
    sketches = payments.groupBy("payment_currency").agg(
        F.percentile_approx("amount_paid", QUANTILES, QUANTILE_ACCURACY).alias("__values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("__values").alias("amount_paid"))
    return sketches.select("payment_currency", F.explode(pairs).alias("__q")).select(
        "payment_currency",
        F.col("__q.quantile").cast("double").alias("quantile"),
        F.col("__q.amount_paid").cast("decimal(20,2)").alias("amount_paid"),
    )


def sender_key() -> F.Column:
    """One text value per sender pair; a length prefix keeps different pairs apart."""
    return F.concat(F.length("from_bank").cast("string"), F.lit(":"), F.col("from_bank"), F.col("from_account"))


def approx_daily_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = read_payments(spark, data_dir).where(F.col("transaction_time").isNotNull())
    known = F.col("from_bank").isNotNull() & F.col("from_account").isNotNull()
    return payments.groupBy(calendar_date("transaction_time").alias("transaction_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(known, sender_key()), HLL_LG_CONFIG_K)).alias("distinct_senders"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = read_payments(spark, data_dir).where(F.col("transaction_time").isNotNull())
    day = calendar_date("transaction_time").alias("transaction_date")
    per_sender = payments.groupBy(day, *SENDER).agg(F.count(F.lit(1)).alias("approx_count"))
    per_day = payments.groupBy(day).agg(F.count(F.lit(1)).alias("__rows"))
    joined = join_on_keys(per_sender, per_day, ["transaction_date"])
    return joined.where(F.col("approx_count") >= F.col("__rows") * F.lit(HEAVY_SHARE)).select(
        "transaction_date", *SENDER, "approx_count"
    )
