"""Find and remove passages of benchmark items in training documents.

The benchmark's windows of consecutive words form a hash set that goes to
every task.  A benchmark too large for one set is dealt into several of bounded
size, each scanned in turn.  Documents are read once per set: words that occur
in no benchmark item rule out most windows, a rolling hash over the rest finds
candidates, and a comparison of the words themselves decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.llm.common import WORD_BYTES, document_key, store, words_of

SET_BYTES = 32 << 20  # benchmark text in one hash set
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(rb"[^\x20]+")

FINDINGS = "n_words bigint, hits array<struct<start:bigint,stop:bigint>>, items array<string>"


class WindowSet:
    """Windows of ``n`` consecutive words of benchmark items; a shorter item is one window of its own length."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.words: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [self.words.setdefault(w, len(self.words) + 1) for w in words_of((text or "").encode())]
            for at in range(max(1, len(words) - n + 1) if words else 0):
                self.items[tuple(words[at : at + n])].add(item_id)
        by_length = defaultdict(list)
        for window in self.items:
            by_length[len(window)].append(window)
        self.hashes = {
            length: np.unique(self._rolling(np.array(windows, np.uint64).ravel(), length)[::length])
            for length, windows in by_length.items()
        }

    @staticmethod
    def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
        out = np.zeros(len(ids) - length + 1, np.uint64)
        for i in range(length):
            out = out * FACTOR + ids[i : i + len(out)]
        return out

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs of hit words (start, stop) and the items that occur."""
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        hit, found = np.zeros(len(ids) + 1, np.int64), set()
        for length, hashes in self.hashes.items():
            if len(ids) < length or not (known := unknown[length:] == unknown[:-length]).any():
                continue
            for at in np.flatnonzero(known & np.isin(self._rolling(ids, length), hashes)).tolist():
                if items := self.items.get(tuple(ids[at : at + length].tolist())):
                    found |= items
                    hit[at] += 1
                    hit[at + length] -= 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0]).astype(np.int8)))
        return [(int(a), int(b)) for a, b in edges.reshape(-1, 2)], found


def _scan(docs: DataFrame, windows: WindowSet, columns: str) -> DataFrame:
    """``docs`` (key columns and text) with what one window set finds in them."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            for text in batch["text"]:
                words = words_of(text.as_buffer().to_pybytes()) if text.is_valid else []
                runs, items = windows.find(words)
                for column, value in zip(out, (len(words), [{"start": a, "stop": b} for a, b in runs], sorted(map(str, items - {None})))):
                    column.append(value)
            kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), *(pa.array(x, kind) for x, kind in zip(out, kinds))], [*names, "n_words", "hits", "items"]
            )

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, f"{columns}, {FINDINGS}")


def _window_sets(benchmark: DataFrame, n: int) -> tuple[Iterator[WindowSet], int]:
    """The window sets of the benchmark, each built when it is asked for, and their number."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = -(-size // SET_BYTES) or 1

    def window_set(i: int) -> WindowSet:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == i).toArrow()
        return WindowSet(list(zip(rows["item_id"].to_pylist(), rows["text"].to_pylist())), n)

    return map(window_set, range(sets)), sets


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """(doc_id, doc_key, n_words, hits, items) for each row of ``docs``.

    ``hits`` are the runs of words inside occurrences of benchmark windows, as
    half-open ranges of word numbers; ranges may touch or overlap if the
    benchmark needs several sets.  ``items`` are the ids of the items whose
    windows occur, each once, sorted as text.  Null texts have no words, items
    without words have no window, and items without an id hit but are not
    named.
    """
    narrow = docs.select("doc_id", document_key().alias("doc_key"), "text")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_key binary"
    sets, number = _window_sets(benchmark, n)
    if number == 1:
        return _scan(narrow, next(sets), columns)
    # Each scan is stored before the next set is read, so the driver holds one set at a time.
    scans = [store(_scan(narrow, windows, columns), "benchmark-scan") for windows in sets]
    everything = scans[0]
    for scan in scans[1:]:
        everything = everything.unionByName(scan)
    # A repeated row gives equal findings, so one row for each document is enough here.
    merged = everything.groupBy("doc_id", "doc_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return narrow.select("doc_key").join(merged, "doc_key").select(scans[0].columns)


def hit_words(hits: str = "hits") -> F.Column:
    """Number of words inside the ranges, each word once."""
    stretch = f"""aggregate(array_sort({hits}), named_struct('n', 0L, 'stop', 0L), (a, x) -> named_struct(
        'n', a.n + greatest(x.stop - greatest(x.start, a.stop), 0L), 'stop', greatest(a.stop, x.stop)), a -> a.n)"""
    return F.expr(stretch)


def _cut(text: bytes, hits: list[dict]) -> bytes:
    """``text`` without the given ranges of words and what stands between their words."""
    words = [m.span() for m in WORD.finditer(text.translate(WORD_BYTES))]
    kept, at = [], 0
    for hit in sorted(hits, key=lambda h: h["start"]):
        start, stop = words[hit["start"]][0], words[hit["stop"] - 1][1]
        if start > at:
            kept.append(text[at:start])
        at = max(at, stop)
    return b"".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the benchmark passages in ``text``.

    A document that has no word left is dropped; every other row and column
    stays, also rows that never had a word.
    """
    found = find_contamination(docs, benchmark, n).where(F.size("hits") > 0).select("doc_key", "hits")
    found = store(found, "contaminated").dropDuplicates(["doc_key"])
    # The whole row travels as one value, so no column of docs can clash with those added here.
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("doc_key")).join(found, "doc_key", "left")

    @F.pandas_udf("string")
    def cut(texts, hits):
        return texts.combine(hits, lambda t, h: None if h is None else _cut(t.encode(), h).decode())

    hit = F.col("hits").isNotNull()
    text = F.when(hit, cut(F.when(hit, F.col("row.text")), "hits")).otherwise(F.col("row.text"))
    has_words = F.regexp_like("row.text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    return keyed.withColumn("row", F.col("row").withField("text", text)).where(~hit | has_words).select("row.*")
