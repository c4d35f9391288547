"""Exact nearest vectors by integer inner product.

Queries are taken in blocks of bounded size.  Each block goes to every task,
which multiplies it with one tile of vectors after another and keeps only the
best few of each query; the tasks' short lists are merged in two steps, first
in groups of tasks, then for each query.  Each block's results are stored before
the next block is read, so the driver holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowrisk.llm.common import store

BLOCK_VALUES = 1 << 20  # numbers in a block of queries: at most 8 MB
TILE_ROWS = 4096
MERGE_GROUPS = 32


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, x as double."""
    return F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(embedding: Column) -> Column:
    """Whether a vector takes part: not null, and no component null, NaN or infinite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _best_of_tile(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest scores of each row, ties to the first column."""
    rows, width = scores.shape
    if width <= k:
        return np.tile(np.arange(width), (rows, 1))
    if np.abs(scores).max(initial=0) < 2**62 // width:  # room to put the column into the number: no ties are left
        return np.argpartition(scores * width + np.arange(width)[::-1], -k, axis=1)[:, -k:]
    return np.lexsort((np.broadcast_to(np.arange(width), scores.shape), -scores))[:, :k]


def _best(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that each task runs: its k best vectors for each query, over all its tiles."""
    largest = float(np.abs(queries).max(initial=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                tile = batch.slice(at, TILE_ROWS).sort_by("vec_id")
                ids = tile["vec_id"].to_numpy(zero_copy_only=False)
                if not pc.all(pc.equal(pc.list_value_length(tile["vector"]), queries.shape[1])).as_py():
                    raise ValueError(f"vectors must have {queries.shape[1]} components, like the queries")
                rows = tile["vector"].flatten().to_numpy().reshape(len(ids), -1)
                # Doubles hold whole numbers exactly up to 2 ** 53; longer sums are taken as integers.
                exact = largest * float(np.abs(rows).max(initial=1)) * rows.shape[1] < 2**53
                scores = (queries.astype(float) @ rows.T.astype(float)).astype(np.int64) if exact else queries @ rows.T
                # One more for each row that a query must not match, so that k others are left.
                own = query_ids[:, None] == ids[None, :]
                best = _best_of_tile(scores, k + int(own.sum(1).max(initial=0)))
                q = np.repeat(np.arange(len(query_ids)), best.shape[1])
                v = best.ravel()
                others = ~own[q, v]
                q, v = q[others], v[others]
                kept = pd.concat([kept, pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": scores[q, v]})])
                kept = kept.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                kept = kept.groupby("query_id").head(k)
        yield pa.RecordBatch.from_pandas(kept, preserve_index=False)

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` (long) and ``vector`` (array of long, all of one
    length, neither null nor holding nulls).  A row with the query's own vec_id
    is no match; equal scores go by the smaller vec_id; a query with fewer
    than ``k`` candidates gets them all.  Rows with a null vec_id take no part.
    A repeated vec_id with equal score counts once for each row it has.
    Vectors of unequal length are an error.
    """
    vectors = vectors.where("vec_id is not null")
    queries = store(queries.where("vec_id is not null").select("vec_id", "vector").distinct(), "queries")
    size = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.min(F.size("vector")).alias("least")).first()
    if size.width != size.least:
        raise ValueError(f"queries have from {size.least} to {size.width} components")
    blocks = max(1, -(-size.n * (size.width or 1) // BLOCK_VALUES))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
            search = _best(rows["vec_id"].to_numpy(), matrix, k)
            part = vectors.select("vec_id", "vector").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
            best = _merged(part, k)
            best = store(best, "nearest") if blocks > 1 else best
            found = best if found is None else found.unionByName(best)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return found


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all tasks' lists for each query."""
    order = [F.desc("score"), F.asc("vec_id")]
    merged = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order)))
    merged = merged.where(F.col("rank") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    )
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
