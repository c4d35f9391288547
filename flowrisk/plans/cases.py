"""Case files: the full payment history of every sender with a labelled payment.

The histories come from the payments stored by sender, and only slices that hold
such senders are read.  Positions and running sums are worked out within a
slice; a sender whose history reaches over several slices carries them from one to
the next, so a hub account is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowrisk.functions.calendar import whole_minutes
from flowrisk.operators.joins import join_on_keys
from flowrisk.plans.storage import SENDER_SLICE, layout_by_sender
from flowrisk.session import materialize, scratch_location
from flowrisk.sources.layouts import read_layout, slices_of
from flowrisk.sources.tables import PAYMENTS_SCHEMA, SENDER

_SLICED_PAYMENTS = T.StructType(PAYMENTS_SCHEMA.fields + [T.StructField(SENDER_SLICE, T.IntegerType())])


def case_histories(spark: SparkSession, path: str) -> DataFrame:
    """All payments of senders with a labelled payment, from the payments stored by sender at ``path``."""
    stored = read_layout(spark, path, _SLICED_PAYMENTS).where("from_bank is not null and from_account is not null")
    labelled = materialize(stored.where("is_laundering >= 1").select(SENDER_SLICE, *SENDER).distinct())
    slices = slices_of(spark, path, labelled, SENDER_SLICE, SENDER)
    return join_on_keys(stored.where(F.col(SENDER_SLICE).isin(slices)), labelled.select(*SENDER).distinct(), SENDER, "left_semi")


def sender_case_files(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Each case sender's payments in time order, with their position, the time since the one before and labels so far.

    ``stored_path`` names payments that ``layout_by_sender`` has stored;
    without it they are stored first.
    """
    if stored_path is None:
        stored_path = scratch_location(spark, "payments-by-sender")
        layout_by_sender(spark, data_dir, stored_path)
    history = case_histories(spark, stored_path)
    slice_keys = [SENDER_SLICE, *SENDER]
    in_time = Window.partitionBy(*slice_keys).orderBy(F.col("transaction_time").asc_nulls_last(), "transaction_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = history.select(
        "*",
        F.row_number().over(in_time).alias("place"),
        F.lag("transaction_time").over(in_time).alias("time_before"),
        F.sum("is_laundering").over(so_far).alias("labels"),
    )
    earlier = Window.partitionBy(*SENDER).orderBy(SENDER_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = history.groupBy(*slice_keys).agg(
        F.count("*").alias("n"), F.sum("is_laundering").alias("n_labels"), F.max("transaction_time").alias("last_time")
    )
    carried = totals.select(
        *slice_keys,
        F.sum("n").over(earlier).alias("places_before"),
        F.sum("n_labels").over(earlier).alias("labels_before"),
        F.max("last_time").over(earlier).alias("last_time_before"),
    ).where("places_before is not null")  # one sender for each slice at most
    joined = join_on_keys(placed, carried, slice_keys, "left").withColumn(
        "time_before", F.when(F.col("place") == 1, F.col("last_time_before")).otherwise(F.col("time_before"))
    )
    return joined.select(
        *SENDER,
        (F.col("place") + F.coalesce("places_before", F.lit(0))).cast("bigint").alias("position"),
        "transaction_id",
        "transaction_time",
        "to_bank",
        "to_account",
        "amount_paid",
        "payment_currency",
        "is_laundering",
        whole_minutes("transaction_time", "time_before").cast("bigint").alias("minutes_since_previous"),
        (F.col("labels") + F.coalesce("labels_before", F.lit(0))).cast("bigint").alias("laundering_so_far"),
    )


SENDER_CASE_FILES_SQL = """
WITH cases AS (SELECT DISTINCT from_bank, from_account FROM payments
               WHERE is_laundering >= 1 AND from_bank IS NOT NULL AND from_account IS NOT NULL)
SELECT from_bank, from_account, row_number() OVER w AS position, transaction_id, transaction_time, to_bank, to_account,
       amount_paid, payment_currency, is_laundering,
       CAST(floor(date_diff('microsecond', lag(transaction_time) OVER w, transaction_time) / 60000000) AS BIGINT)
         AS minutes_since_previous,
       CAST(sum(is_laundering) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS laundering_so_far
FROM payments JOIN cases USING (from_bank, from_account)
WINDOW w AS (PARTITION BY from_bank, from_account ORDER BY transaction_time ASC NULLS LAST, transaction_id)
"""
