"""Rank documents for text queries by the words they share, without scoring them all.

Documents are searched in blocks.  A block's posting lists, one for each query
word, hold what the word adds to a document's score, and a sparse table over
them gives the largest such value of any stretch at once.  The sum of these
values over a query's words bounds the score of every document in an interval.
The intervals with the highest bounds go first: each is split at the document
with its largest single value, which gets its exact score, and the two halves
get bounds of their own.  Intervals that can't reach the best documents found
so far are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowrisk.llm.common import blocks_of, store, words_of

QUERY_BYTES = 1 << 20  # query text that is searched for at a time
BLOCK_BITS = 13  # a block has up to 2 ** 13 documents
BLOCK_POSTINGS = 1 << 20  # and is closed early at so many postings
OPENED = 128  # intervals split at a time
MERGE_GROUPS = 32


def _count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_words, terms, times): a document's words, and how often it has those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"]:
                size, found = 0, Counter()
                for block in blocks_of(text.as_buffer().to_pybytes()) if text.is_valid else ():
                    words = words_of(block)
                    size += len(words)
                    found.update(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(size)
                terms.append([*found])
                times.append([*found.values()])
            arrays = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_words", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, terms array<int>, times array<bigint>")


def word_weight(documents: int, holding: int) -> int:
    """The rarer a word, the higher its weight."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Posting lists of some documents, one after another, and the sparse table over all of them."""

    def __init__(self, doc_ids: np.ndarray, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        order = np.argsort(terms << BLOCK_BITS | places)
        self.doc_ids = doc_ids
        # The last posting is none: it ends every search.
        self.keys = np.append((terms << BLOCK_BITS | places)[order], np.iinfo(np.int64).max)
        # A value carries its document, so the largest one also tells where to split.
        levels = [np.append((impacts << BLOCK_BITS | places)[order], 0)]
        while (width := 1 << len(levels) - 1) < min(len(doc_ids), len(places)):
            level = levels[-1].copy()
            np.maximum(level[:-width], levels[-1][width:], out=level[:-width])
            levels.append(level)
        self.table = np.stack(levels)

    def largest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The largest value of each stretch of postings, 0 where it is empty."""
        size = stop - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        return np.where(size > 0, np.maximum(self.table[level, start], self.table[level, stop - (1 << level)]), 0)

    def search(self, terms: np.ndarray, k: int, best: np.ndarray) -> np.ndarray:
        """``best``, rows of score and doc_id, brought up to date with this block's documents."""
        first = terms << BLOCK_BITS
        start = np.searchsorted(self.keys, first)[None, :]
        stop = np.searchsorted(self.keys, first + (1 << BLOCK_BITS))[None, :]
        values = self.largest(start, stop)
        while True:
            bounds = (values >> BLOCK_BITS).sum(1)
            # A document with the lowest kept score may still win by its smaller doc_id.
            open_ = bounds >= (max(1, best[-1, 0]) if len(best) == k else 1)
            start, stop, values, bounds = start[open_], stop[open_], values[open_], bounds[open_]
            if not len(bounds):
                return best
            chosen = np.zeros(len(bounds), bool)
            chosen[np.argpartition(bounds, -OPENED)[-OPENED:] if len(bounds) > OPENED else slice(None)] = True
            place = values[chosen].max(1) & (1 << BLOCK_BITS) - 1
            middle = np.searchsorted(self.keys, first + place[:, None])
            present = self.keys[middle] == first + place[:, None]
            scores = np.where(present, self.table[0, middle] >> BLOCK_BITS, 0).sum(1)
            best = np.concatenate([best, np.stack([scores, self.doc_ids[place]], 1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
            left, right = (start[chosen], middle), (middle + present, stop[chosen])
            start = np.concatenate([start[~chosen], left[0], right[0]])
            stop = np.concatenate([stop[~chosen], left[1], right[1]])
            values = np.concatenate([values[~chosen], self.largest(*left), self.largest(*right)])


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, words: int) -> Iterator[Block]:
    """The postings of ``batches`` (doc_id, n_words, terms, times), block by block."""

    def block(rows: list[pa.RecordBatch]) -> Block:
        table = pa.Table.from_batches(rows).combine_chunks()
        lists = table["terms"].combine_chunks()
        terms = lists.flatten().to_numpy().astype(np.int64)
        times = table["times"].combine_chunks().flatten().to_numpy()
        places = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
        lengths = 50 + 50 * table["n_words"].to_numpy() * documents // words
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * lengths[places]))
        return Block(table["doc_id"].to_numpy(), terms, places, impacts)

    waiting, postings = [], 0
    for batch in batches:
        sizes = np.cumsum(batch["terms"].value_lengths().to_numpy())
        at = 0
        while at < batch.num_rows:
            room = (1 << BLOCK_BITS) - sum(b.num_rows for b in waiting)
            done = sizes[at - 1] if at else 0
            fits = int(np.searchsorted(sizes[at:], BLOCK_POSTINGS - postings + done, side="right"))
            taken = min(room, max(fits, 0 if waiting else 1), batch.num_rows - at)
            if taken:
                waiting.append(batch.slice(at, taken))
                postings += int(sizes[at + taken - 1] - done)
                at += taken
            if at < batch.num_rows:
                yield block(waiting)
                waiting, postings = [], 0
    if waiting:
        yield block(waiting)


def _query_terms(queries: DataFrame) -> Iterator[dict[object, set[bytes]]]:
    """The distinct words of each query, for one bounded part of the queries after another."""
    rows = queries.where("item_id is not null and text is not null").select("item_id", "text")
    parts = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    for part in range(parts):
        found: dict[object, set[bytes]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            found.setdefault(row.item_id, set()).update(words_of(row.text.encode()))
        if found:
            yield found


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score for each of ``queries``.

    ``docs`` has doc_id (whole numbers) and text, ``queries`` item_id and text.
    A score adds up, over a query's distinct words, the word's weight times a
    share that grows with its occurrences and shrinks with the document's
    length.  Equal scores go by the smaller doc_id; documents that share no word
    with a query, or only words of weight 0, are not listed.  Query rows with
    one item_id count as one query with the words of all.  Null texts have no
    words; rows without an id are no result, but count in the statistics.
    Repeated rows of ``docs`` are documents of their own.
    """
    kind = queries.schema["item_id"].dataType
    # Each part's results are stored before the next part is read, so the caller's process holds one at a time.
    parts = [_search_part(docs, query_words, k, kind) for query_words in _query_terms(queries)]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, parts)


def _search_part(docs: DataFrame, query_words: dict[object, set[bytes]], k: int, kind: DataType) -> DataFrame:
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*query_words.values())))}
    rows = store(_count_words(docs, vocabulary), "query-words")
    documents, words = rows.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = np.array([word_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    terms = {
        item: np.array(sorted(vocabulary[w] for w in found if vocabulary[w] in holding), np.int64)
        for item, found in query_words.items()
    }

    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: np.empty((0, 2), np.int64) for item, found in terms.items() if len(found)}
        for block in _blocks(batches, weights, documents, words):
            for item in best:
                best[item] = block.search(terms[item], k, best[item])
        for item, found in best.items():
            names = pa.array([item] * len(found), id_type)
            yield pa.RecordBatch.from_arrays([names, pa.array(found[:, 1]), pa.array(found[:, 0])], ["item_id", "doc_id", "score"])

    holders = rows.where("doc_id is not null and size(terms) > 0")
    found = holders.mapInArrow(run, f"item_id {kind.simpleString()}, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc("doc_id")]
    merged = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
    merged = merged.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return store(merged.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"), "ranked")
