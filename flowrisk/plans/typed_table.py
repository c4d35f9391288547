"""The typed payments table in a database of its own, with bounded text columns.

Every run writes a complete new version through a table with the same columns,
so Spark refuses text that is too long.  Only then is the table pointed at the
new version: readers find the old rows or the new ones, and a failed run
changes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from flowrisk.session import scratch_location
from flowrisk.sources.csv_files import create_payments_table
from flowrisk.sources.tables import PAYMENTS_SCHEMA, conform, read_payments

DEFAULT_TABLE = "flowrisk.transactions"
log = logging.getLogger(__name__)


def replace_payments_table(spark: SparkSession, payments: DataFrame, name: str, folder: str) -> DataFrame:
    """Make ``payments`` the content of table ``name``, stored in a new folder below ``folder``; return the table."""
    version = uuid.uuid4().hex
    path, staged = f"{folder.rstrip('/')}/{version}", f"{name}_{version}"
    create_payments_table(spark, staged, path)
    try:
        conform(payments, PAYMENTS_SCHEMA).write.insertInto(staged)
    finally:
        spark.sql(f"DROP TABLE {staged}")  # the files stay
    create_payments_table(spark, name, path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    log.info(spark.sql(f"SHOW CREATE TABLE {name}").first()[0])
    return conform(spark.table(name), PAYMENTS_SCHEMA)


def typed_payments_table(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_TABLE, output_path: str | None = None
) -> DataFrame:
    """Fill the typed table ``name`` with payments, replacing what it held; fail on text longer than its column."""
    folder = output_path or scratch_location(spark, "transactions")
    return replace_payments_table(spark, read_payments(spark, data_dir), name, folder)


TYPED_PAYMENTS_TABLE_SQL = """
SELECT transaction_id, transaction_time, from_bank, from_account, to_bank, to_account, amount_received,
       receiving_currency, amount_paid, payment_currency, payment_format, is_laundering
FROM payments
"""
