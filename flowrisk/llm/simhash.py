"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as 16 bit counts, one for each 4-bit segment.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints within 2 bits lie within distance 2 on the grid of
counts, and two such grid points always have a point in common that is at most
one step from either.  Each fingerprint therefore visits its own cell and the
cells one step away; cells with a single visitor are dropped.

In the remaining cells the exact check works the same way on the bits: two
fingerprints differ in at most 2 bits exactly if they share a value that is at
most one flipped bit from either.  Each fingerprint is linked to the smallest
one it shares such a value with, so a group of n near copies gives about n
links, never n * n pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.llm.common import blocks_of, document_key, store
from flowrisk.operators.graph import connected_components

SEGMENTS = 16
SEGMENT_BITS = 4
LOWEST_BITS = 0x1111111111111111  # the lowest bit of each segment
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the XXH64 values of the shingles; 0 without words.

    Words are separated by ASCII white space and A-Z counts as a-z.  A text of
    fewer words than a shingle is one shingle.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for block in blocks_of(text):
        words = carried + block.lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(hashes)
        carried = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) for each row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch["text"]]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(signed)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _grid_cell(fingerprint: str) -> F.Column:
    """The segments' bit counts, packed into one long with 4 bits for each."""
    bits = [F.shiftrightunsigned(fingerprint, i).bitwiseAND(F.lit(LOWEST_BITS)) for i in range(SEGMENT_BITS)]
    return sum(bits[1:], bits[0])


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` differing bits of each other.

    ``distinct`` has each ``fingerprint`` once.  ``max_bits`` is 0 (no edges) or 2.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    cell = _grid_cell("fingerprint")
    # step 0 stays in the own cell; step i > 0 adds a bit to segment i - 1, step i < 0 takes one away.
    steps = [F.struct(F.lit(0).alias("step"), cell.alias("cell"))]
    for i in range(SEGMENTS):
        count = F.shiftrightunsigned(cell, SEGMENT_BITS * i).bitwiseAND(F.lit(15))
        unit = F.lit(1 << (SEGMENT_BITS * i))
        steps.append(F.when(count < SEGMENT_BITS, F.struct(F.lit(i + 1).alias("step"), (cell + unit).alias("cell"))))
        steps.append(F.when(count > 0, F.struct(F.lit(-i - 1).alias("step"), (cell - unit).alias("cell"))))
    visits = distinct.select("fingerprint", F.explode(F.array(*steps)).alias("v")).where("v is not null")
    visits = visits.select("fingerprint", "v.step", "v.cell")
    shared = visits.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    near = visits.join(shared, "cell").select("fingerprint", "step")
    # Flip each bit of the segment that the step changes the right way; the own cell keeps the value itself.
    values = F.expr(
        f"""case when step = 0 then array(fingerprint) else
            transform(
                filter(sequence({SEGMENT_BITS} * (abs(step) - 1), {SEGMENT_BITS} * abs(step) - 1),
                       i -> (shiftrightunsigned(fingerprint, i) & 1) = if(step > 0, 0, 1)),
                i -> fingerprint ^ shiftleft(1L, i)) end"""
    )
    near = store(near.select("fingerprint", F.explode(values).alias("value")), "near-fingerprints")
    smallest = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(smallest, "value").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the own one included.  Texts without words
    have fingerprint 0 and are linked like any other.  Repeated rows get equal
    results.  A null doc_id belongs to a component without naming it, unless
    no row of the component has an id.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    edges = links(distinct, max_bits)
    members = connected_components(distinct.select(F.col("fingerprint").alias("node")), edges)
    members = members.withColumnsRenamed({"node": "fingerprint"}).join(distinct, "fingerprint")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, whole rows loaded twice included.

    A row without a doc_id stays only if no row of its group has one.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", document_key().alias("key"))
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.where("doc_id.key = component_id.key").select("doc_id.key").distinct()
    # Repeated rows shrink to one in each task before any text is shuffled.
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(kept, "key", "left_semi").select("row.*")
