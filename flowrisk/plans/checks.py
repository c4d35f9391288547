"""Load checks and data-quality reports over the payments table.

* ``import_summary``: payments, labelled payments and time range of a load.
* ``label_distribution``: payments per label value, so stray labels show.
* ``period_profile``: size of the main period and of the sparse tail.
* ``null_field_report``: missing values per column.
* ``rerun_duplicate_report`` / ``payments_dedup``: rows a rerun appended again,
  equal in every column but the id, found with one grouping over the eleven
  value columns (NULL equals NULL in grouping), never by pairing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.functions.calendar import DEFAULT_CUTOFF, in_main_period, in_tail
from flowrisk.session import materialize, scratch_location
from flowrisk.sources.tables import PAYMENT_COLUMNS, PAYMENTS_SCHEMA, conform, read_payments

VALUE_COLUMNS = [c for c in PAYMENT_COLUMNS if c != "transaction_id"]


def summarize_load(payments: DataFrame) -> DataFrame:
    return payments.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("is_laundering").cast("long")).cast("long").alias("laundering_count"),
        F.min("transaction_time").alias("earliest_time"),
        F.max("transaction_time").alias("latest_time"),
    )


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: payments, labelled payments, earliest and latest time."""
    return summarize_load(read_payments(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per label value, label ascending."""
    payments = read_payments(spark, data_dir)
    return (
        payments.groupBy("is_laundering")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy("is_laundering")
    )


def profile_periods(payments: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Rows ``main`` and ``tail`` with counts and time range, in one scan."""
    periods = {"main": in_main_period(cutoff), "tail": in_tail(cutoff)}
    aggs = []
    for name, cond in periods.items():
        aggs += [
            F.count(F.when(cond, 1)).alias(f"{name}_count"),
            F.coalesce(F.sum(F.when(cond, F.col("is_laundering").cast("long"))), F.lit(0)).alias(f"{name}_labelled"),
            F.min(F.when(cond, F.col("transaction_time"))).alias(f"{name}_first"),
            F.max(F.when(cond, F.col("transaction_time"))).alias(f"{name}_last"),
        ]
    one = payments.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("period"),
                F.col(f"{name}_count").cast("long").alias("transaction_count"),
                F.col(f"{name}_labelled").cast("long").alias("laundering_count"),
                F.col(f"{name}_first").alias("earliest_time"),
                F.col(f"{name}_last").alias("latest_time"),
            )
            for name in periods
        ]
    )
    return one.select(F.explode(rows).alias("p")).select("p.*")


def period_profile(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Size of the main period and the tail: payments, labelled payments, time range."""
    return profile_periods(read_payments(spark, data_dir), cutoff)


def null_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per payments column, in table order, from one scan."""
    payments = read_payments(spark, data_dir)
    counts = payments.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in PAYMENT_COLUMNS])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(c).cast("long").alias("null_count"),
            )
            for i, c in enumerate(PAYMENT_COLUMNS)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


# Up to so many repeated hashes are shipped to every task as they are.
MAX_REPEATED_HASHES = 2_000_000
# More of them are marked by their last bits in a bitmap of this many words of 64 bits.
MARK_WORDS = 1 << 21


def repeated_candidates(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (possible copies, rows certainly without a copy).

    Copies share a 64-bit hash of their value columns, so only rows whose hash
    occurs more than once can have a copy.  Finding those hashes shuffles one
    long per row instead of eleven columns.  Where too many hashes repeat to
    ship them to every task, a bitmap of bounded size is shipped instead.  It
    marks all of them and a few others, whose rows count as possible copies too.
    """
    hashed = payments.withColumn("__hash", F.xxhash64(*VALUE_COLUMNS))
    repeated = materialize(hashed.groupBy("__hash").count().where(F.col("count") > 1).select("__hash"))
    if repeated.count() > MAX_REPEATED_HASHES:
        word, bit = F.shiftright("__hash", 6).bitwiseAND(MARK_WORDS - 1), F.expr("cast(__hash & 63 as int)")
        mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        marks = repeated.groupBy(word.alias("__word")).agg(F.bit_or(mark).alias("__marks"))
        marked = hashed.withColumn("__word", word).join(F.broadcast(marks), "__word", "left")
        possible = F.coalesce(F.getbit("__marks", bit) == 1, F.lit(False))
        return tuple(marked.where(kept).select(*payments.columns) for kept in (possible, ~possible))
    return tuple(hashed.join(F.broadcast(repeated), "__hash", how).drop("__hash") for how in ("left_semi", "left_anti"))


def copy_sets(payments: DataFrame) -> DataFrame:
    """Per set of rows equal in all value columns: smallest id, size and largest id."""
    return payments.groupBy(*VALUE_COLUMNS).agg(
        F.min("transaction_id").alias("first_transaction_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max("transaction_id").alias("last_transaction_id"),
    )


def rerun_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per set of rerun copies with more than one row."""
    candidates, _ = repeated_candidates(read_payments(spark, data_dir))
    sets = copy_sets(candidates)
    return sets.where(F.col("copies") > 1).select("first_transaction_id", "copies", "last_transaction_id")


def deduplicate(payments: DataFrame) -> DataFrame:
    """Keep the first-loaded row of every set of copies, columns unchanged.

    Rows whose hash is unique pass straight through; only possible copies
    are grouped on all value columns.
    """
    candidates, singles = repeated_candidates(payments)
    kept = copy_sets(candidates).select(F.col("first_transaction_id").alias("transaction_id"), *VALUE_COLUMNS)
    return conform(singles, PAYMENTS_SCHEMA).unionByName(conform(kept, PAYMENTS_SCHEMA))


def payments_dedup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the deduplicated payments table and return it as stored."""
    path = output_path or scratch_location(spark, "payments-dedup")
    deduplicate(read_payments(spark, data_dir)).write.mode("overwrite").parquet(path)
    return conform(spark.read.parquet(path), PAYMENTS_SCHEMA)


_VALUES_SQL = ", ".join(VALUE_COLUMNS)

IMPORT_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS transaction_count, sum(is_laundering)::BIGINT AS laundering_count,
       min(transaction_time) AS earliest_time, max(transaction_time) AS latest_time
FROM payments
"""

LABEL_DISTRIBUTION_SQL = """
SELECT is_laundering, count(*)::BIGINT AS transaction_count FROM payments GROUP BY 1 ORDER BY 1
"""

PERIOD_PROFILE_SQL = """
WITH p AS (
  SELECT CASE WHEN transaction_time < TIMESTAMP '2022-09-11 00:00:00' THEN 'main'
              WHEN transaction_time >= TIMESTAMP '2022-09-11 00:00:00' THEN 'tail' END AS period, *
  FROM payments
), periods(period) AS (VALUES ('main'), ('tail'))
SELECT periods.period, count(p.period)::BIGINT AS transaction_count,
       coalesce(sum(p.is_laundering), 0)::BIGINT AS laundering_count,
       min(p.transaction_time) AS earliest_time, max(p.transaction_time) AS latest_time
FROM periods LEFT JOIN p ON p.period = periods.period GROUP BY 1 ORDER BY 1
"""

NULL_FIELD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM payments"
    for i, c in enumerate(PAYMENT_COLUMNS)
)

RERUN_DUPLICATE_REPORT_SQL = f"""
SELECT min(transaction_id) AS first_transaction_id, count(*)::BIGINT AS copies,
       max(transaction_id) AS last_transaction_id
FROM payments GROUP BY {_VALUES_SQL} HAVING count(*) > 1
"""

PAYMENTS_DEDUP_SQL = f"""
SELECT min(transaction_id) AS transaction_id, {_VALUES_SQL} FROM payments GROUP BY {_VALUES_SQL}
"""
