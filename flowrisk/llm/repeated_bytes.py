"""Remove long byte strings that occur more than once, within a document or across.

Texts are parsed into phrases as in prefix-free parsing.  A rolling hash runs
over the text, and the place with the smallest value inside a string of
``length`` bytes triggers for it; strings that start next to each other and
share their trigger form a phrase.  Equal strings have equal triggers, so a
string can only repeat where its phrase's trigger repeats.

Phrases that occur more than once as a whole are repeated throughout, which
settles nearly all copied text with one hash for some hundred bytes.  Phrases
with a common trigger but different text are the edges of copies.  They are
cut into blocks of a few strings, placed the same way around the trigger, and
judged again: a block may repeat as a whole, or not at all if even the bytes
that all its strings share occur once.  Only the strings of the few blocks left
are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowrisk.llm.common import document_key, store

GRAM = 32  # bytes under the rolling hash, a power of two
PLACE_BITS = 20
SEGMENT = 1 << PLACE_BITS  # string starts handled at a time
BLOCK = 8  # strings in a block, a power of two
OFFSETS = 1 << 9  # more than a phrase has strings, a power of two
PHRASE_BITS = 26  # a task can number 2 ** 26 phrases, those of about 9 GB of text
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place."""
    values, factor, size = BYTE_VALUES[data], 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        values = values[:-size] * np.uint64(factor) + values[size:]
        factor, size = factor * factor % 2**64, 2 * size
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place."""
    size, out = 1, values
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    return np.minimum(out[: len(out) - width + size], out[width - size :]) if size < width else out


def phrases(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, starts, ahead, trigger, hash) of each phrase.

    It covers ``starts`` strings from ``start`` on; their trigger stands
    ``ahead`` bytes after the start.
    """
    for at in range(0, len(text) - length + 1, SEGMENT):
        part = text[at : at + SEGMENT + length - 1]
        hashes = _rolling(np.frombuffer(part, np.uint8))
        places = np.arange(len(hashes), dtype=np.uint64)
        # The high bits choose, the low bits name the place, so equal hashes go to the first.
        width = length - GRAM + 1
        packed = (hashes >> np.uint64(PLACE_BITS + 1) << np.uint64(PLACE_BITS + 1)) | places
        chosen = _smallest(packed, width) & np.uint64(2 * SEGMENT - 1)
        begins = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        places = chosen[begins]
        triggers = hashes[places].view(np.int64).tolist()
        begins = [*begins.tolist(), len(chosen)]
        for begin, end, place, trigger in zip(begins, begins[1:], places.tolist(), triggers):
            value = xxhash.xxh3_64_intdigest(part[begin : end + length - 1])
            yield at + begin, end - begin, place - begin, trigger, value - (1 << 63)


def _parse(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for key, text in zip(batch["doc_key"].to_pylist(), batch["text"]):
                found = list(phrases(text.as_buffer().to_pybytes(), length)) if len(text.as_buffer()) >= length else []
                rows += found
                keys += [key] * len(found)
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *map(pa.array, columns)], names)

    names = ["doc_key", "start", "starts", "ahead", "trigger", "hash"]
    narrow = docs.where("text is not null").select("doc_key", F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_key binary, start bigint, starts bigint, ahead bigint, trigger bigint, hash bigint")


def _judged(pieces: DataFrame, common: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of pieces that repeat as a whole (``whole``) and of those to look into (``open``).

    ``hash`` stands for all bytes of a piece, ``common`` for what every repeat
    of any string in it must share.  Of pieces with equal bytes one is open if
    its ``common`` has other pieces too; if it also is ``whole``, it only serves
    to compare others with.
    """
    kinds = pieces.groupBy(common, "hash").agg(F.count("*").alias("copies"), F.min("piece").alias("chosen"))
    kinds = store(kinds, "piece-kinds")
    mixed = kinds.groupBy(common).agg(F.count("*").alias("kinds")).where("kinds > 1").select(common, F.lit(True).alias("mixed"))
    marks = kinds.join(mixed, common, "left").where("copies > 1 or mixed").select("hash", "copies", "chosen", "mixed")
    marks = store(marks, "piece-marks")
    judged = pieces.select("hash", "piece", *columns).join(marks, "hash")
    flags = (F.col("copies") > 1).alias("whole"), (F.coalesce("mixed", F.lit(False)) & (F.col("piece") == F.col("chosen"))).alias("open")
    return store(judged.select("piece", *columns, *flags).where("whole or open"), "judged-pieces")


def phrase_number(row_id: Column) -> Column:
    """A phrase's number, from Spark's row id, with room left for the place of a block in it.

    Spark keeps 33 bits for the rows of a task; with fewer, 2 ** 24 tasks fit.
    """
    task, row = F.shiftright(row_id, 33), row_id.bitwiseAND(F.lit((1 << 33) - 1))
    too_many = F.raise_error(F.lit(f"more than {1 << PHRASE_BITS} phrases in one task; read the texts in smaller splits"))
    return F.when(row < 1 << PHRASE_BITS, F.shiftleft(task, PHRASE_BITS) + row).otherwise(too_many)


def _edge_texts(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``edges`` (doc_key, piece, start, starts, ahead, whole) with ``bytes``, the text of each."""
    by_document = edges.groupBy("doc_key").agg(F.collect_list(F.struct("piece", "start", "starts", "ahead", "whole")).alias("edges"))
    texts = docs.select("doc_key", F.col("text").cast("binary").alias("text")).join(by_document, "doc_key")
    part = F.expr(
        f"""transform(edges, e -> struct(e.piece as piece, e.start as start, e.starts as starts, e.ahead as ahead, e.whole as whole,
            substring(text, cast(e.start + 1 as int), cast(e.starts + {length - 1} as int)) as bytes))"""
    )
    return texts.select("doc_key", F.inline(part))


def _blocks(edges: DataFrame, length: int) -> DataFrame:
    """(piece, core, hash) for the blocks of each edge phrase.

    The number of a block tells the phrase, the first string and how many there
    are.  ``core`` is the hash of the bytes that all strings of a full block
    share, ``hash`` that of all bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece, ahead, starts, text in zip(*(batch[c].to_pylist() for c in ("piece", "ahead", "starts", "bytes"))):
                for block in range((ahead - starts + 1) // BLOCK, ahead // BLOCK + 1):
                    # Strings of this block begin from BLOCK * (block + 1) - 1 to BLOCK * block bytes before the trigger.
                    nearest, farthest = ahead - BLOCK * block, ahead - BLOCK * (block + 1) + 1
                    first, last = max(0, farthest), min(starts - 1, nearest)
                    core = text[nearest : farthest + length]
                    hashes = (xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in (core, text[first : last + length]))
                    rows.append(((piece * OFFSETS + first) * 2 * BLOCK + last - first + 1, *hashes))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["piece", "core", "hash"])

    return edges.select("piece", "ahead", "starts", "bytes").mapInArrow(run, "piece bigint, core bigint, hash bigint")


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """(doc_key, spans): where strings of ``length`` bytes begin that occur more than once, as ranges of starts.

    ``docs`` has doc_key and text, each document once.
    """
    if length > OFFSETS:
        raise ValueError(f"length must be at most {OFFSETS}")
    # Stored with the phrases, the numbers are the same each time they are read.
    parsed = store(_parse(docs, length).withColumn("piece", phrase_number(F.monotonically_increasing_id())), "phrases")
    judged = _judged(parsed, "trigger", ["doc_key", "start", "starts", "ahead"])
    span = lambda first, last: F.struct(first.alias("first"), last.alias("last")).alias("span")
    wholly = judged.where("whole").select("doc_key", span(F.col("start"), F.col("start") + F.col("starts") - 1))
    edges = store(_edge_texts(docs, judged.where("open"), length), "edge-phrases")

    blocks = _judged(store(_blocks(edges, length), "edge-blocks"), "core", [])
    strings_in = F.col("piece") % (2 * BLOCK)
    first = F.shiftright("piece", (2 * BLOCK).bit_length() - 1) % OFFSETS
    phrase = F.shiftright("piece", (2 * BLOCK * OFFSETS).bit_length() - 1)
    blocks = blocks.select(phrase.alias("phrase"), first.alias("first"), (first + strings_in - 1).alias("last"), "whole", "open")
    repeated = blocks.where("whole").select("phrase", "first", "last")

    opened = blocks.where("open").join(edges.select(F.col("piece").alias("phrase"), "bytes"), "phrase")
    opened = opened.select("phrase", "whole", "bytes", F.explode(F.sequence("first", "last")).alias("first"))
    string = F.substring("bytes", F.col("first").cast("int") + 1, F.lit(length))
    strings = store(opened.select("phrase", "first", "whole", F.xxhash64(string).alias("hash")), "edge-strings")
    again = store(strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    found = strings.where("not whole").join(again, "hash").select("phrase", "first", F.col("first").alias("last"))

    places = edges.where("not whole").select(F.col("piece").alias("phrase"), "doc_key", "start")
    partly = places.join(repeated.unionByName(found), "phrase")
    partly = partly.select("doc_key", span(F.col("start") + F.col("first"), F.col("start") + F.col("last")))
    return wholly.unionByName(partly).groupBy("doc_key").agg(F.collect_list("span").alias("spans"))


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each text without the bytes of strings that occur more than once.

    Every copy goes, the first one as well.  Strings are judged on the input
    and never reach over documents.  Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept (binary, the remaining bytes) and
    kept_sha256 for each row.  A null text counts as empty.  Rows repeated
    with equal doc_id and text are one document, so they are no copies of each
    other.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("doc_key", document_key())
    spans = repeated_strings(docs.dropDuplicates(["doc_key"]) if _has_repeats(docs) else docs, length)

    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint, kept_sha256 string")
    def cut(texts, spans):
        rows = []
        for text, found in zip(texts, spans):
            if found is None:
                rows.append((None, 0, 0, None))
                continue
            kept, at, removed, n = [], 0, 0, 0
            stop = -1
            for span in sorted(found, key=lambda s: s["first"]):
                if span["first"] > stop:
                    n += 1
                    kept.append(text[max(at, 0) : span["first"]])
                removed += max(0, span["last"] + length - max(stop, span["first"]))
                stop = at = max(stop, span["last"] + length)
            kept = b"".join([*kept, text[at:]])
            rows.append((kept, removed, n, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.join(spans, "doc_key", "left").withColumn("text", F.col("text").cast("binary"))
    touched = F.col("spans").isNotNull()
    joined = joined.withColumn("cut", cut(F.when(touched, F.col("text")), "spans"))
    return joined.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.col("cut.n_removed").alias("n_removed"),
        F.col("cut.n_spans").alias("n_spans"),
        F.coalesce("cut.kept", "text").alias("kept"),
        F.coalesce("cut.kept_sha256", F.sha2("text", 256)).alias("kept_sha256"),
    )


def _has_repeats(docs: DataFrame) -> bool:
    return not docs.groupBy("doc_key").count().where("count > 1").isEmpty()
