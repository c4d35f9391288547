"""Joins on keys that may be NULL, broadcasting only what is proven small.

``join_on_keys`` stores the right side once in the checkpoint folder and counts
the stored copy, which the join then reads; nothing stays in the executors'
memory.  A right side within the broadcast limit is shipped to every task.
Otherwise the left side's rows are counted per key: keys holding more than one task's share of the left rows are
"hot", and there can be at most a few of them per task, so their right rows
are broadcast to the tasks holding the hot left rows; every other key is
joined with an ordinary shuffle.  A hub account or a huge set of copies then
never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.session import materialize, shuffle_partitions

# A side with at most this many rows is shipped to every task instead of shuffling both sides.
BROADCAST_ROW_LIMIT = 200_000
# A key is hot when it holds more left rows than this, or more than one task's share.
MIN_HOT_ROWS = 100_000
# Tasks that the left rows of a hot key are dealt over when its right rows are too many to broadcast.
MAX_SALTS = 32
SPLITTABLE = {"inner", "left", "left_outer", "left_semi", "left_anti", "leftsemi", "leftanti"}


def _condition(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[f"__key_{i}"]) for i, k in enumerate(keys)]


def _renamed(right: DataFrame, keys: list[str]) -> DataFrame:
    return right.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[c for c in right.columns if c not in keys],
    )


def _plain(left: DataFrame, right: DataFrame, keys: list[str], how: str, broadcast: bool) -> DataFrame:
    renamed = _renamed(right, keys)
    if broadcast:
        renamed = F.broadcast(renamed)
    joined = left.join(renamed, _condition(left, renamed, keys), how)
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def _on(df: DataFrame, keys: DataFrame, names: list[str], how: str) -> DataFrame:
    """Rows of ``df`` whose key is (semi) or is not (anti) among the broadcast ``keys``."""
    return _plain(df, keys, names, how, broadcast=True)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    right_rows: int | None = None,
    split_hot_keys: bool = True,
    hot_row_floor: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join where NULL key parts match NULL (``<=>``), returning left's columns then right's.

    ``right_rows`` gives the right side's row count when the caller knows it;
    otherwise the side is stored and counted here.
    """
    keys = list(keys)
    if not keys:
        # A whole-table side (one group) joins on a constant key, never as a cross join.
        left = left.withColumn("__whole_table", F.lit(0))
        right = right.withColumn("__whole_table", F.lit(0))
        return join_on_keys(
            left, right, ["__whole_table"], how, broadcast_limit=broadcast_limit, right_rows=right_rows,
            split_hot_keys=False,
        ).drop("__whole_table")
    if right_rows is None:
        right = materialize(right)
        rows = right.count()
    else:
        rows = right_rows
    if rows <= broadcast_limit:
        return _plain(left, right, keys, how, broadcast=True)
    if not split_hot_keys or how not in SPLITTABLE:
        return _plain(left, right, keys, how, broadcast=False)
    spark = left.sparkSession
    tasks = shuffle_partitions(spark)
    per_key = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    total = per_key.agg(F.sum("__n")).first()[0] or 0
    hot = per_key.where(F.col("__n") > max(hot_row_floor, total // max(tasks, 1))).select(*keys).cache()
    if hot.count() == 0:
        hot.unpersist()
        return _plain(left, right, keys, how, broadcast=False)
    hot_left, hot_right = _on(left, hot, keys, "left_semi"), _on(right, hot, keys, "left_semi").cache()
    if hot_right.count() <= broadcast_limit:
        hot_part = _plain(hot_left, hot_right, keys, how, broadcast=True)
    else:
        # Deal the left rows of a hot key over several tasks; each gets a copy of the key's right rows.
        hot_right.unpersist()
        salts = min(tasks, MAX_SALTS)
        salted = hot_left.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
        copies = hot_right.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        hot_part = _plain(salted, copies, [*keys, "__salt"], how, broadcast=False).drop("__salt")
    cold_part = _plain(_on(left, hot, keys, "left_anti"), _on(right, hot, keys, "left_anti"), keys, how, broadcast=False)
    return hot_part.unionByName(cold_part)
