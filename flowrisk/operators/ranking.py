"""Positions, equal-count tiles and top shares within ordered partitions.

The analyses rank payments within a currency and account-days within a day.
Those partitions do not grow in number with the data (a currency or a day can
hold a third of all rows), so a plain ``Window.partitionBy(key)`` would sort a
whole partition in one task.  ``add_positions`` therefore picks between two
exact plans after counting the partitions:

* every partition is small: a window with ``row_number``;
* otherwise: a range-partitioned sort on (key, order).  Range bounds come from
  a sample of the full sort key, so a hot key spreads over many tasks.  Each
  row is tagged with its task and its sequence in the sorted task, the tagged
  rows are checkpointed (so the tags never change on recomputation), and a
  row's position is the rows of its key in earlier tasks plus its place in its
  own task.  Only per-(task, key) counts move between stages.

``top_share`` keeps the first ``ceil(m / 100)`` rows of each partition and
first narrows the input with an approximate quantile bound that is checked
exactly, so only about two percent of the rows are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowrisk.operators.joins import join_on_keys
from flowrisk.session import checkpoint_dir, shuffle_partitions

# Partitions up to this many rows are ranked with an ordinary window.
WINDOW_ROW_LIMIT = 2_000_000


def _sort_keys(partition_by: Sequence[str], order_by: Sequence[Column]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in partition_by] + list(order_by)


def add_positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    position_col: str = "position",
    *,
    window_row_limit: int = WINDOW_ROW_LIMIT,
    largest_partition: int | None = None,
) -> DataFrame:
    """Add ``position_col``: the 1-based place of each row in its partition's order.

    ``order_by`` should be a total order (end with a unique column) when
    positions of tied rows matter; rows that tie on every column get distinct
    positions in some order.  ``largest_partition`` is the row count of the
    biggest partition when the caller already knows it; otherwise it is
    counted here.
    """
    keys = list(partition_by)
    largest = largest_partition
    if largest is None:
        largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= window_row_limit:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(position_col, F.row_number().over(window).cast("long"))
    return _positions_by_range_sort(df, keys, list(order_by), position_col)


def _positions_by_range_sort(
    df: DataFrame, keys: list[str], order_by: list[Column], position_col: str
) -> DataFrame:
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    sort_keys = _sort_keys(keys, order_by)
    tagged = (
        df.repartitionByRange(parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("__task", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    per_task = tagged.groupBy("__task", *keys).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__seq").alias("__first")
    )
    earlier = Window.partitionBy(*keys).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn(
        "__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).cast("long")
    ).drop("__rows")
    located = join_on_keys(tagged, offsets, ["__task", *keys])
    return located.withColumn(
        position_col, (F.col("__before") + F.col("__seq") - F.col("__first") + 1).cast("long")
    ).drop("__task", "__seq", "__first", "__before")


def tile_number(position: Column | str, size: Column | str, tiles: int = 100) -> Column:
    """Equal-count tile of a 1-based position among ``size`` rows, like SQL NTILE.

    With q = size div tiles and r = size mod tiles, tiles 1..r hold q+1 rows and
    the rest q; when size < tiles, tile i holds position i.
    """
    p = F.col(position) if isinstance(position, str) else position
    m = F.col(size) if isinstance(size, str) else size
    q = F.floor(m / tiles)
    r = m - q * tiles
    head = r * (q + 1)
    tile = F.when(p <= head, F.floor((p - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((p - 1 - head) / q) + 1
    )
    return tile.cast("int")


def add_tiles(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    tile_col: str,
    tiles: int = 100,
    *,
    window_row_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Add ``tile_col``, the equal-count tile (1 = first in order) within each partition."""
    keys = list(partition_by)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size")).cache()
    stats = sizes.agg(F.count(F.lit(1)), F.max("__size")).first()
    ranked = add_positions(
        df, keys, order_by, "__pos", window_row_limit=window_row_limit, largest_partition=stats[1] or 0
    )
    sized = join_on_keys(ranked, sizes, keys, right_rows=stats[0])
    return sized.withColumn(tile_col, tile_number("__pos", "__size", tiles)).drop("__pos", "__size")


def top_share(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    *,
    share_denominator: int = 100,
    prune_col: str | None = None,
    position_col: str = "position",
    window_row_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Rows among the first ``ceil(m / share_denominator)`` of each partition of m rows.

    ``prune_col`` names the leading order column when it is sorted descending
    with NULLs last.  Then rows below an approximate upper-quantile bound are
    dropped before ranking; a partition keeps its bound only if at least
    ``ceil(m / d)`` rows reach it (checked exactly), else it is ranked whole.
    Every row ahead of a kept row also reaches the bound, so positions are exact.
    The per-partition figures are small (one row per key) and are cached.
    """
    keys = list(partition_by)
    aggs = [F.count(F.lit(1)).alias("__m")]
    if prune_col is not None:
        quantile = max(0.0, 1.0 - 2.0 / share_denominator)
        aggs.append(F.percentile_approx(prune_col, quantile, 10_000).alias("__bound"))
    else:
        aggs.append(F.lit(None).alias("__bound"))
    sizes = (
        df.groupBy(*keys)
        .agg(*aggs)
        .withColumn("__take", F.ceil(F.col("__m") / F.lit(share_denominator)).cast("long"))
        .cache()
    )
    key_count = sizes.count()
    if prune_col is None:
        checked = sizes.withColumn("__kept", F.col("__m"))
    else:
        reached = (
            join_on_keys(df.select(*keys, prune_col), sizes.select(*keys, "__bound"), keys, right_rows=key_count)
            .where(F.col(prune_col) >= F.col("__bound"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("__reached"))
        )
        enough = F.coalesce(F.col("__reached"), F.lit(0)) >= F.col("__take")
        checked = join_on_keys(sizes, reached, keys, "left", right_rows=key_count).select(
            *keys,
            "__take",
            F.when(enough, F.col("__bound")).alias("__bound"),
            F.when(enough, F.col("__reached")).otherwise(F.col("__m")).alias("__kept"),
        )
    checked = checked.select(*keys, "__take", "__bound", "__kept").cache()
    largest = checked.agg(F.max("__kept")).first()[0] or 0
    candidates = join_on_keys(df, checked.drop("__kept"), keys, right_rows=key_count)
    if prune_col is not None:
        candidates = candidates.where(F.col("__bound").isNull() | (F.col(prune_col) >= F.col("__bound")))
    candidates = candidates.drop("__bound")
    ranked = add_positions(
        candidates, keys, order_by, position_col, window_row_limit=window_row_limit, largest_partition=largest
    )
    return ranked.where(F.col(position_col) <= F.col("__take")).drop("__take")


def running_before(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    out_col: str,
    how: str = "sum",
    *,
    window_row_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Add ``out_col``: the sum or max of ``value_col`` over all rows earlier in ``order_by``.

    The first row gets NULL.  A small table uses one window; a large one is
    range-partitioned by the order, checkpointed, and each task adds the
    combined value of all earlier tasks to its own running value.
    """
    combine = {"sum": F.sum, "max": F.max}[how]
    order = [F.col(c).asc_nulls_first() for c in order_by]
    if df.count() <= window_row_limit:
        earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, combine(value_col).over(earlier))
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    checkpoint_dir(spark)
    tagged = df.repartitionByRange(parts, *order).withColumn("__task", F.spark_partition_id()).checkpoint(eager=True)
    per_task = tagged.groupBy("__task").agg(combine(value_col).alias("__task_value"))
    before_task = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("__task", combine("__task_value").over(before_task).alias("__prior"))
    local = Window.partitionBy("__task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    located = join_on_keys(tagged, offsets, ["__task"], right_rows=parts).withColumn(
        "__local", combine(value_col).over(local)
    )
    if how == "sum":
        value = F.when(
            F.col("__prior").isNull() & F.col("__local").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("__prior"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)))
    else:
        value = F.greatest(F.col("__prior"), F.col("__local"))
    return located.withColumn(out_col, value).drop("__task", "__prior", "__local")
