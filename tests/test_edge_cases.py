"""Missing groups, late rows, stopped writes, stray quotes and crowded keys."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from flowrisk.operators.joins import join_on_keys
from flowrisk.plans import report
from flowrisk.sources.publish import replace_directory
from flowrisk.sources.tables import read_daily_sender_stats, read_payments


def data_folder(payments, days) -> str:
    folder = tempfile.mkdtemp(prefix="flowrisk-edge-")
    payments.write.parquet(f"{folder}/payments.parquet")
    days.write.parquet(f"{folder}/daily_sender_stats.parquet")
    return folder


def test_reports_fail_when_a_group_is_missing(spark, sf0001):
    payments, days = read_payments(spark, sf0001), read_daily_sender_stats(spark, sf0001)
    one_sender = days.orderBy("transaction_date").limit(1)  # the only account-day is the busiest, so there is no other
    for folder in (data_folder(payments, one_sender), data_folder(payments, days.limit(0)), data_folder(payments.limit(0), days.limit(0))):
        for job in (report.period_comparison, report.risk_summary):
            with pytest.raises(Exception, match="missing group"):
                job(spark, folder).collect()


def payment(number: int, time: dt.datetime, label: int = 0) -> tuple:
    return (number, time, "001", "A", "2", "B", None, "Euro", None, "Euro", "Wire", label)


def test_a_stopped_write_leaves_the_table_readable(spark):
    table = tempfile.mkdtemp(prefix="flowrisk-stopped-")
    replace_directory(spark, f"{table}/batch_id=0", lambda p: spark.range(3).write.parquet(p))

    def stop_midway(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped")

    for batch in (0, 1):
        with pytest.raises(RuntimeError):
            replace_directory(spark, f"{table}/batch_id={batch}", stop_midway)
    assert spark.read.parquet(table).count() == 3


def test_hot_keys_with_many_rows_on_the_right(spark):
    left = spark.range(3000).select(F.when(F.col("id") < 2000, None).otherwise(F.col("id") % 7).alias("k"), "id")
    right = spark.range(400).select(F.when(F.col("id") < 300, None).otherwise(F.col("id") % 7).alias("k"), F.col("id").alias("r"))
    limits = {"broadcast_limit": 50, "hot_row_floor": 500}
    plain = left.join(right.withColumnRenamed("k", "k2"), F.col("k").eqNullSafe(F.col("k2"))).select("id", "r")
    joined = join_on_keys(left, right, ["k"], **limits).select("id", "r")
    assert joined.count() == plain.count() and joined.exceptAll(plain).isEmpty()
    kept = join_on_keys(left, right.where("k is null"), ["k"], "left_anti", **limits)
    assert kept.count() == 1000


def test_a_result_file_with_only_a_header_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="flowrisk-header-")
    lines = [("run_1/high_frequency_risk.csv", 1, "frequency_type,transaction_count,laundering_count,laundering_rate_pct")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/result_exports.parquet")
    rows = [tuple(r) for r in report.incomplete_result_files(spark, folder).collect()]
    assert rows == [("run_1/high_frequency_risk.csv", "high_frequency_risk", False, False)]
