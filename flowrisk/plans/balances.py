"""Money received and sent by each account in one currency, at rates taken from the payments.

A payment that changes currency shows what one currency was worth in the other.
The totals of all payments between a currency and the base currency, in
either direction, give its rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.operators.joins import join_on_keys
from flowrisk.plans.profiles import FOLDED_COLLATION
from flowrisk.session import scratch_location
from flowrisk.sources.publish import replace_directory
from flowrisk.sources.tables import RECEIVER, SENDER, read_payments

DEFAULT_BASE = "US Dollar"


def exchange_rates(payments: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """(currency, rate double, payment_count) for each spelling of a currency in ``payments`` that has a rate.

    ``rate`` is the worth of one unit in ``base``.  Spellings that differ only
    in case or accents are one currency and share its rate and count.  The
    base itself has rate 1 and no payments behind it.
    """
    paid, received = F.col("amount_paid"), F.col("amount_received")
    exchanged = (paid > 0) & (received > 0)
    pairs = payments.groupBy("payment_currency", "receiving_currency").agg(
        F.sum(F.when(exchanged, paid)).alias("paid"),
        F.sum(F.when(exchanged, received)).alias("received"),
        F.count(F.when(exchanged, 1)).alias("n"),
    )
    # Each pair seen from both of its currencies: what the other one's total was.
    side = lambda own, other, total, other_total: F.struct(
        F.col(own).alias("currency"), F.col(other).alias("other"), F.col(total).alias("total"), F.col(other_total).alias("other_total"), "n"
    )
    sides = pairs.select(F.explode(F.array(
        side("payment_currency", "receiving_currency", "paid", "received"),
        side("receiving_currency", "payment_currency", "received", "paid"),
    )).alias("side")).select("side.*").where("currency is not null")
    folded = lambda column: F.collate(column, FOLDED_COLLATION)
    is_base = lambda column: folded(F.col(column)) == folded(F.lit(base))
    with_base = F.when(is_base("other") & ~is_base("currency"), True)
    grouped = sides.groupBy(folded(F.col("currency")).alias("name")).agg(
        F.collect_set("currency").alias("spellings"),
        F.max(is_base("currency")).alias("is_base"),
        F.sum(F.when(with_base, F.col("total"))).alias("total"),
        F.sum(F.when(with_base, F.col("other_total"))).alias("base_total"),
        F.coalesce(F.sum(F.when(with_base, F.col("n"))), F.lit(0)).alias("payment_count"),
    )
    rate = F.when(F.col("is_base"), F.lit(1.0)).otherwise(F.col("base_total").cast("double") / F.col("total").cast("double"))
    return grouped.select(F.explode("spellings").alias("currency"), rate.alias("rate"), "payment_count").where("rate is not null")


def converted_balances(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """(bank, account, money_in, money_out, unconverted_count) at the given ``rates``.

    Amounts are added up exactly for each account and currency before they are converted.
    """
    side = lambda account, currency, amount, sent: F.struct(
        F.col(account[0]).alias("bank"), F.col(account[1]).alias("account"), F.col(currency).alias("currency"),
        F.col(amount).alias("amount"), F.lit(sent).alias("sent"),
    )
    flows = payments.select(F.explode(F.array(
        side(SENDER, "payment_currency", "amount_paid", True), side(RECEIVER, "receiving_currency", "amount_received", False),
    )).alias("flow")).select("flow.*").dropna(subset=["bank", "account"])
    totals = flows.groupBy("bank", "account", "currency").agg(
        F.sum(F.when(~F.col("sent"), F.col("amount"))).alias("received"),
        F.sum(F.when(F.col("sent"), F.col("amount"))).alias("sent"),
        F.count("*").alias("n"),
        F.count("amount").alias("n_amounts"),
    )
    converted = join_on_keys(totals, rates.select("currency", "rate"), ["currency"], "left")
    money = lambda total: F.coalesce(F.sum(F.col(total).cast("double") * F.col("rate")), F.lit(0.0))
    left_out = F.when(F.col("rate").isNull(), F.col("n")).otherwise(F.col("n") - F.col("n_amounts"))
    return converted.groupBy("bank", "account").agg(
        money("received").alias("money_in"), money("sent").alias("money_out"), F.sum(left_out).alias("unconverted_count")
    )


def account_money_balance(
    spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE, rates_path: str | None = None
) -> DataFrame:
    """Money received and sent per account in the ``base`` currency.

    The rates used are stored as a Parquet table at ``rates_path``, each with
    the number of payments behind it.  A payment without an amount, or in a
    currency that was never exchanged for the base, counts as unconverted.
    """
    payments = read_payments(spark, data_dir)
    path = rates_path or scratch_location(spark, "exchange-rates")
    replace_directory(spark, path, lambda staging: exchange_rates(payments, base).coalesce(1).write.parquet(staging))
    return converted_balances(payments, spark.read.parquet(path))


def currency_exchange_rates(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Worth of each currency in ``base``, with the number of payments it was taken from."""
    return exchange_rates(read_payments(spark, data_dir), base)


_RATES_SQL = f"""
p AS (
  SELECT *, lower(strip_accents(payment_currency)) AS pay, lower(strip_accents(receiving_currency)) AS rec,
         lower('{DEFAULT_BASE}') AS base FROM payments
), x AS (
  SELECT pay AS name, amount_paid AS own, amount_received AS other FROM p
  WHERE rec = base AND pay <> base AND amount_paid > 0 AND amount_received > 0
  UNION ALL SELECT rec, amount_received, amount_paid FROM p
  WHERE pay = base AND rec <> base AND amount_paid > 0 AND amount_received > 0
), rates AS (
  SELECT name, sum(other)::DOUBLE / sum(own)::DOUBLE AS rate, count(*) AS n FROM x GROUP BY 1
  UNION ALL SELECT lower('{DEFAULT_BASE}'), 1.0, 0
)"""

CURRENCY_EXCHANGE_RATES_SQL = f"""
WITH {_RATES_SQL}, spellings AS (
  SELECT payment_currency AS currency, pay AS name FROM p UNION SELECT receiving_currency, rec FROM p
)
SELECT currency, rate, n AS payment_count FROM spellings JOIN rates USING (name)
"""

ACCOUNT_MONEY_BALANCE_SQL = f"""
WITH {_RATES_SQL}, flows AS (
  SELECT from_bank AS bank, from_account AS account, pay AS name, NULL AS received, amount_paid AS sent FROM p
  UNION ALL SELECT to_bank, to_account, rec, amount_received, NULL FROM p
)
SELECT bank, account, round(coalesce(sum(received * rate), 0), 2) AS money_in, round(coalesce(sum(sent * rate), 0), 2) AS money_out,
       count(*) FILTER (WHERE rate IS NULL OR coalesce(received, sent) IS NULL) AS unconverted_count
FROM flows LEFT JOIN rates USING (name)
WHERE bank IS NOT NULL AND account IS NOT NULL GROUP BY ALL
"""
