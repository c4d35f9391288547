"""Align the tokens of two tokenizers over the same texts, and count how often two ids are linked.

Both tokenizers end a token before a space between two words, so texts are
aligned word by word and a task remembers the words it has met.  Within a word,
a dictionary of each side leads from the byte where a token ends to the token's
number.  The ends in both dictionaries, in order, cut the two id lists into
groups that stand for the same bytes; tokens of a group whose bytes overlap are
linked.

A pair of ids counts the documents that hold it.  Only those counts that a block of
documents needs come back to it, so no task holds the pairs of the whole corpus.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrisk.llm.byte_bpe import encoding_of, read_vocabulary
from flowrisk.llm.common import store
from flowrisk.llm.sentencepiece import SPACE, read_model

WORD_END = re.compile(r"(?<=\S)(?= \S)")
REMEMBERED = 100_000  # words whose alignment a task keeps
BATCH = 100  # texts aligned at a time
BLOCK_BITS = 12  # a block of documents has up to 2 ** 12 rows
ID_BITS = 32  # a pair of ids is one number: the first id, shifted by these bits, and the second


def linked(a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> Iterator[int]:
    """Pairs of tokens whose bytes overlap, of two lists that start and end at the same byte."""
    i = j = 0
    while i < len(a_ids) and j < len(b_ids):
        yield a_ids[i] << ID_BITS | b_ids[j]
        end = min(a_ends[i], b_ends[j])
        i, j = i + (a_ends[i] == end), j + (b_ends[j] == end)


def aligned(a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> tuple[list[str], list[int]]:
    """The groups, written as ``a1,a2|b1``, and the links of two token lists over the same bytes."""
    a_at = {end: i for i, end in enumerate(a_ends, 1)}
    b_at = {end: i for i, end in enumerate(b_ends, 1)}
    groups, links, a, b = [], [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        a_stop, b_stop = a_at[end], b_at[end]
        if a_stop == a + 1 and b_stop == b + 1:
            groups.append(f"{a_ids[a]}|{b_ids[b]}")
            links.append(a_ids[a] << ID_BITS | b_ids[b])
        else:
            a_part, b_part = a_ids[a:a_stop], b_ids[b:b_stop]
            groups.append(f"{','.join(map(str, a_part))}|{','.join(map(str, b_part))}")
            if len(a_part) == 1 or len(b_part) == 1:
                links += [i << ID_BITS | j for i in a_part for j in b_part]
            else:
                links += linked(a_part, a_ends[a:a_stop], b_part, b_ends[b:b_stop])
        a, b = a_stop, b_stop
    return groups, links


class Aligner:
    """Aligns words, and remembers them."""

    def __init__(self, vocabulary: str, model: bytes):
        self.first = encoding_of(vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.second.vocab_size())
        self.a_bytes = {self.first.encode_single_token(b): b for b in self.first.token_byte_values()}
        self.b_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:-1], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace(SPACE, " ").encode()
            for i in pieces
        ]
        self.words: dict[str, tuple | None] = {}

    def _align(self, word: str, b_ids: list[int]) -> tuple[int, int, str, int, bytes] | None:
        a_ids = self.first.encode_ordinary(word)
        a_bytes = [self.a_bytes[i] for i in a_ids]
        b_bytes = [self.b_bytes[i] for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == word.encode():
            return None
        groups, links = aligned(a_ids, [*accumulate(map(len, a_bytes))], b_ids, [*accumulate(map(len, b_bytes))])
        return len(a_ids), len(b_ids), ";".join(groups), len(groups), array("q", links).tobytes()

    def align(self, texts: list[str]) -> list[list[tuple] | None]:
        """For each text its aligned words; None if one of the tokenizers doesn't give the text back."""
        split = [WORD_END.split(f" {text}") if text else [] for text in texts]
        new = [*{word for words in split for word in words if word not in self.words}]
        # The model puts the space before each word by itself.
        found = dict(zip(new, map(self._align, new, self.second.encode([w[1:] for w in new], num_threads=1))))
        if len(self.words) < REMEMBERED:
            self.words |= found
            found = self.words
        else:
            found |= {w: self.words[w] for words in split for w in words if w in self.words}
        texts_words = [[found[w] for w in words] for words in split]
        return [None if None in words else words for words in texts_words]


@lru_cache(maxsize=1)
def aligner_of(vocabulary: str, model: bytes) -> Aligner:
    """The worker's aligner, kept from one task to the next with the words it has met."""
    return Aligner(vocabulary, model)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) for each row of ``docs``.

    Compares the byte-level BPE tokens of a space and the text (a) with the
    SentencePiece tokens of the text (b), to which that model adds the space.
    ``groups`` has the ids of both as ``a1,a2|b1;a3|b2,b3``; ``pairs`` are the
    linked pairs of ids, each once, and ``times`` how often each occurs.  Null
    and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have no tokens.  Special tokens in a text are plain text.
    """
    vocabulary, model = read_vocabulary(vocabulary_path), read_model(model_path)

    def row(words: list[tuple] | None) -> tuple:
        if not words:
            return 0, 0, 0, 0, "", [], []
        n_a, n_b, groups, n_groups, links = zip(*words)
        pairs = np.frombuffer(b"".join(links), np.int64)
        distinct, times = np.unique(pairs, return_counts=True)
        return sum(n_a), sum(n_b), sum(n_groups), len(pairs), ";".join(groups), distinct, times

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(vocabulary, model)
        kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                columns = zip(*map(row, aligner.align(part["text"].to_pylist())))
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], ["doc_id", *COUNTS, "groups", "pairs", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    columns = f"doc_id {kind}, {counts}, groups string, pairs array<bigint>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def link_support(rows: DataFrame) -> DataFrame:
    """``rows`` of ``align`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair counts the rows that hold it.  ``count_sum`` adds up the counts of a
    row's links, ``n_best`` is the number of links whose pair has the highest
    count among all pairs with the same first id.
    """
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    rows = store(rows.withColumn("block", block), "aligned")
    held = rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    held = store(held, "linked-pairs")
    counts = held.groupBy("pair").agg(F.sum("n").alias("n_docs"))
    # A window has one row for each id of the second tokenizer at most.
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = counts.withColumn("best", F.col("n_docs") == highest)
    needed = held.select("block", "pair").join(counts, "pair")
    kept = [c for c in rows.columns if c not in ("pairs", "times", "block")]

    def add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        lists = documents["pairs"].combine_chunks()
        times = documents["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(counts["pair"].to_numpy(), lists.flatten().to_numpy())
        ends = np.cumsum([0, *lists.value_lengths().to_numpy()])

        def total(column: str) -> np.ndarray:
            values = counts[column].to_numpy().astype(np.int64)[at] * times
            return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

        found = documents.select(kept)
        return found.append_column("n_best", pa.array(total("best"))).append_column("count_sum", pa.array(total("n_docs")))

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(add_up, f"{kinds}, n_best bigint, count_sum bigint")
