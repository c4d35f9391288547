"""Schemas of the stored tables and typed readers for them.

Every reader selects the declared columns with their declared types, so a
query never depends on column order in the files and the Parquet scan reads
only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The typed payments table: one row per loaded payment, in load order.
PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("from_bank", T.StringType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("to_bank", T.StringType()),
        T.StructField("to_account", T.StringType()),
        T.StructField("amount_received", T.DecimalType(20, 2)),
        T.StructField("receiving_currency", T.StringType()),
        T.StructField("amount_paid", T.DecimalType(20, 2)),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("payment_format", T.StringType()),
        T.StructField("is_laundering", T.ByteType()),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

# The account-day summary: payments and labelled payments per day and sender.
ACCOUNT_DAY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("from_bank", T.StringType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("daily_transaction_count", T.LongType()),
        T.StructField("daily_laundering_count", T.LongType()),
    ]
)
ACCOUNT_DAY_COLUMNS = [f.name for f in ACCOUNT_DAY_SCHEMA.fields]

# Landed text files, one row per physical line.
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# Hand-exported result files, one row per line.
RESULT_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SENDER = ["from_bank", "from_account"]
RECEIVER = ["to_bank", "to_account"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments", PAYMENTS_SCHEMA)


def read_daily_sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sender_stats", ACCOUNT_DAY_SCHEMA)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines", FEED_LINES_SCHEMA)


def read_feed_relandings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_relandings", FEED_LINES_SCHEMA)


def read_result_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_exports", RESULT_EXPORTS_SCHEMA)
