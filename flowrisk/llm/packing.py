"""Pack tokenized documents into training sequences of one length, with hardly any padding.

Pieces of documents are sorted into classes by how many of them fill a
sequence: one piece of over half its length, two of over a third, and so on.
Each sequence takes pieces of a single class, always as many as that class
holds, so a worker never searches for a gap and needs nothing from the others.
A document is cut only at lengths whose class comes out nearly full.  What is
left in a worker's unfinished sequences at the end is laid end to end and cut
anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flowrisk.llm.byte_bpe import encoding_of, read_vocabulary

BATCH = 100  # documents whose pieces are returned together
WIDTH = 4  # bytes of an id


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int


def piece_lengths(capacity: int, slack: int) -> list[int]:
    """For each length up to ``capacity``, the longest piece to cut from it.

    A sequence full of such pieces leaves at most ``slack`` tokens free.
    """
    longest = [0]
    for length in range(1, capacity + 1):
        free = capacity - capacity // length * length
        longest.append(length if free <= slack else longest[-1])
    return longest


class Packer:
    """The sequences of one worker."""

    def __init__(self, capacity: int, slack: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.longest = piece_lengths(capacity, slack)
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: object, ids: bytes) -> Iterator[tuple]:
        """Cut a document into pieces; returns the rows of the sequences that it completes."""
        tokens, start = len(ids) // WIDTH, 0
        while start < tokens:
            length = self.longest[min(self.capacity, tokens - start)]
            mates = self.open[self.capacity // length]
            mates.append(Piece(doc_id, start, ids[start * WIDTH : (start + length) * WIDTH], tokens))
            if len(mates) == self.capacity // length:
                yield from self._sequence(mates)
                mates.clear()
            start += length

    def _sequence(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_sequence, offset)
            offset += len(piece.ids) // WIDTH
        self.next_sequence += 1

    def close(self) -> Iterator[tuple]:
        """Rows of the unfinished sequences' pieces: full sequences first, then lengths that are powers of two."""
        pieces = [piece for mates in self.open.values() for piece in mates][::-1]
        left = sum(len(p.ids) for p in pieces) // WIDTH
        while pieces:
            room = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
            left -= room
            filled = []
            while room:
                piece = pieces.pop()
                cut = min(room, len(piece.ids) // WIDTH)
                filled.append(piece._replace(ids=piece.ids[: cut * WIDTH]))
                if rest := piece.ids[cut * WIDTH :]:
                    pieces.append(piece._replace(start=piece.start + cut, ids=rest))
                room -= cut
            yield from self._sequence(filled)


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, slack: int = 4, end_id: int = 0) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset): the pieces of all ``docs``, each in its sequence.

    ``ids`` are a piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` and ``offset`` its places in the document and in the sequence.
    Every document ends with ``end_id``, so an empty or null text is a document
    of one token; rows that repeat are packed each for itself.  A sequence is
    ``capacity`` tokens long but for ``slack`` at most, or a power of two.
    Workers number their sequences apart, by the part of the table they read:
    store the result if it is needed more than once.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = encoding_of(vocabulary), np.uint32(end_id).tobytes()
        packer = Packer(capacity, slack, TaskContext.get().partitionId() << 40)
        schema = None

        def rows_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            numbers = [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset")]
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("ids", pa.binary()), *numbers])
            for at in range(0, batch.num_rows, BATCH):
                part, rows = batch.slice(at, BATCH), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
                    rows += packer.add(doc_id, ids + end)
                yield rows_of(rows)
        if schema:
            yield rows_of([*packer.close()])

    columns = f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(run, columns)
