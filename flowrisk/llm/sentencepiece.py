"""Encode texts with a SentencePiece BPE model and decode them again.

No piece continues past a space, so a text is encoded word by word, and each
task remembers the words it has met.  Giant documents are cut into chunks that
are encoded side by side.  A sequence of pieces is a text's encoding exactly if
every two neighbours are the encoding of their joint text, so encoding is a
best-path search in which a pair of neighbours weighs 0 or minus infinity.
Each chunk yields a transfer matrix from the states possible at its start to
those at its end.  Combining the matrices along a document leaves one state at
each cut, and the chunks then trace their own part of the path back.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.llm.common import store

SPACE = "▁"  # how pieces write a space
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CHUNK = 1 << 14  # characters in a chunk of a giant document
GIANT = 1 << 16  # characters from which a document is cut
BATCH = 100  # texts encoded at a time
REMEMBERED = 100_000  # words whose pieces a task keeps
START = "0:"  # the state before the first piece


def read_model(path: str) -> bytes:
    with open(path, "rb") as model:
        return model.read()


def vocabulary_size(path: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=read_model(path)).vocab_size()


class Encoder:
    """Pieces of normalized text, as the model's own encoder gives them."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        ids = [i for i in range(size) if not any(kind(i) for kind in special)]
        self.ids = {self.model.id_to_piece(i): i for i in ids}
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in ids}
        self.longest = max(map(len, self.ids))
        self.units: dict[str, bytes] = {}
        self.fits = lru_cache(maxsize=20_000)(self._fits)

    def encode_units(self, units: set[str]) -> dict[str, bytes]:
        """The ids of units, as 32-bit integers: words with the spaces before them, or the spaces that end a text."""
        new = [u for u in units if u not in self.units]
        # The model puts a space before each text by itself.
        ids = self.model.encode([u[1:].replace(SPACE, " ") for u in new], num_threads=1)
        found = {u: array("i", i if u != SPACE else [self.ids[SPACE]]).tobytes() for u, i in zip(new, ids)}
        if len(self.units) < REMEMBERED:
            self.units |= found
            return self.units
        return found | {u: self.units[u] for u in units if u in self.units}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        split = [UNIT.findall(t) for t in self.model.normalize(texts)] if texts else []
        known = self.encode_units({u for units in split for u in units})
        return [b"".join(map(known.__getitem__, units)) for units in split]

    def piece_ids(self, piece: str) -> list[int]:
        """A character without a piece of its own is written as its UTF-8 bytes."""
        known = self.ids.get(piece)
        return [known] if known is not None else [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def _fits(self, left: str, right: str) -> bool:
        """Whether joining the best-scored neighbours first, from single characters, ends with these two pieces."""
        parts = list(left + right)
        while True:
            joins = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joins:
                return parts == [left, right]
            at = -max(joins)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _pieces_to(self, text: str, stop: int) -> list[str]:
        """Pieces that end at ``stop``; a single character always counts as one."""
        found = [text[at:stop] for at in range(max(0, stop - self.longest), stop - 1)]
        return [p for p in found if p in self.ids] + [text[stop - 1 : stop]]

    def states(self, text: str, cut: int) -> dict[str, tuple[int, str]]:
        """States possible at ``cut``: how many characters before it the last whole piece ends, and that piece."""
        return {
            f"{cut - stop}:{piece}": (stop, piece)
            for stop in range(max(1, cut - self.longest + 1), cut + 1)
            for piece in self._pieces_to(text, stop)
        }

    def search(self, text: str, cut: int, entries: dict[str, tuple[int, str]]) -> dict[int, dict[str, tuple[int, tuple]]]:
        """All paths through ``text`` from ``entries`` at ``cut``.

        Returns for each position and piece that ends there the entries that
        reach it, one bit for each, and (position, piece, ids) of the step
        before.
        """
        reached: dict[int, dict[str, tuple[int, tuple]]] = {}
        for bit, (at, piece) in enumerate(entries.values()):
            mask = reached.setdefault(at, {}).get(piece, (0, ()))[0]
            reached[at][piece] = (mask | 1 << bit, ())
        known = self.encode_units({*UNIT.findall(text, cut)})
        at = cut
        while at < len(text):
            unit = UNIT.match(text, at)
            if at > cut and text[at] == SPACE != text[at - 1] and unit.end() < len(text) and reached.get(at):
                # No piece goes past the start of a word, so a whole word has the same pieces on every path.
                ids = array("i", known[unit[0]]).tolist()
                last = self.model.id_to_piece(ids[-1])
                last = last if last in self.ids else unit[0][-1]
                mask = 0
                for bits, _ in reached[at].values():
                    mask |= bits
                reached[unit.end()] = {last: (mask, (at, next(iter(reached[at])), ids))}
                at = unit.end()
                continue
            at += 1
            ends: dict[str, tuple[int, tuple]] = {}
            for piece in self._pieces_to(text, at):
                mask, step = 0, ()
                for before, (bits, _) in reached.get(at - len(piece), {}).items():
                    if not before or self.fits(before, piece):
                        mask, step = mask | bits, (at - len(piece), before, None)
                if mask:
                    ends[piece] = (mask, step)
            if ends:
                reached[at] = ends
        return reached

    def transfer(self, text: str, cut: int) -> dict[str, list[str]]:
        """For each state at the end of ``text``, the states at ``cut`` that lead to it."""
        entries = self.states(text, cut) if cut else {START: (0, "")}
        names, stop = list(entries), len(text)
        found = {}
        for at, ends in self.search(text, cut, entries).items():
            if stop - self.longest < at <= stop:
                for piece, (mask, _) in ends.items():
                    if piece and (at > cut or stop - cut < self.longest):
                        found[f"{stop - at}:{piece}"] = [names[i] for i in range(len(names)) if mask >> i & 1]
        return found

    def trace(self, text: str, cut: int, entry: str, leave: str) -> list[int]:
        """Ids on the path from state ``entry`` at ``cut`` to state ``leave`` at the end of ``text``."""
        back, piece = entry.split(":", 1)
        reached = self.search(text, cut, {entry: (cut - int(back), piece)})
        back, piece = leave.split(":", 1)
        at, steps = len(text) - int(back), []
        while step := reached[at][piece][1]:
            steps.append(step[2] or self.piece_ids(piece))
            at, piece = step[:2]
        return [i for ids in reversed(steps) for i in ids]


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> Encoder:
    """The worker's encoder, kept from one task to the next with the words it has met."""
    return Encoder(model)


def path_states(transfers: list[dict[str, list[str]]]) -> list[tuple[str, str]]:
    """Entry and exit state of each chunk on the one path that reaches the end of the last."""
    possible, allowed = {START}, []
    for transfer in transfers:
        allowed.append({leave: [e for e in entries if e in possible] for leave, entries in transfer.items()})
        possible = {leave for leave, entries in allowed[-1].items() if entries}
    leave = next(state for state in possible if state.startswith("0:"))
    path = []
    for transfer in reversed(allowed):
        entry = transfer[leave][0]
        path.append((entry, leave))
        leave = entry
    return path[::-1]


def _encode_giants(texts: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """(doc_key, ids) for distinct ``texts`` (doc_key, text), one chunk at a time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for key, text in zip(batch["doc_key"], batch["text"]):
                text = encoder.model.normalize(text.as_py())
                for number, start in enumerate(range(0, len(text), chunk)):
                    before = max(0, start - 2 * encoder.longest)
                    row = {"doc_key": key.as_py(), "chunk": number, "cut": start - before, "part": text[before : start + chunk]}
                    yield pa.RecordBatch.from_pylist([row], chunk_schema)

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for row in batch.to_pylist():
                found = encoder.transfer(row["part"], row["cut"])
                rows = [{"doc_key": row["doc_key"], "chunk": row["chunk"], "leave": s, "entries": e} for s, e in found.items()]
                yield pa.RecordBatch.from_pylist(rows, transfer_schema)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        chunks = [dict(zip(part["leave"], map(list, part["entries"]))) for _, part in rows.sort_values("chunk").groupby("chunk")]
        path = pd.DataFrame(path_states(chunks), columns=["entry", "leave"])
        return path.assign(doc_key=rows["doc_key"].iloc[0], chunk=range(len(path)))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for row in batch.to_pylist():
                ids = encoder.trace(row["part"], row["cut"], row["entry"], row["leave"])
                yield pa.RecordBatch.from_pylist([{"doc_key": row["doc_key"], "chunk": row["chunk"], "ids": ids}], ids_schema)

    place = [("doc_key", pa.binary()), ("chunk", pa.int64())]
    chunk_schema = pa.schema([*place, ("cut", pa.int64()), ("part", pa.string())])
    transfer_schema = pa.schema([*place, ("leave", pa.string()), ("entries", pa.list_(pa.string()))])
    ids_schema = pa.schema([*place, ("ids", pa.list_(pa.int32()))])
    chunks = store(texts.mapInArrow(cut, "doc_key binary, chunk bigint, cut bigint, part string"), "text-chunks")
    chunks = chunks.repartition("doc_key", "chunk")
    matrices = chunks.mapInArrow(transfers, "doc_key binary, chunk bigint, leave string, entries array<string>")
    path = matrices.groupBy("doc_key").applyInPandas(combine, "doc_key binary, chunk bigint, entry string, leave string")
    parts = chunks.join(path, ["doc_key", "chunk"]).mapInArrow(trace, "doc_key binary, chunk bigint, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return parts.groupBy("doc_key").agg(F.flatten(ordered.getField("ids")).alias("ids"))


def encode(
    docs: DataFrame,
    model_path: str,
    keep: list[str] | None = None,
    giant: int = GIANT,
    chunk: int = CHUNK,
    decoded: bool = False,
) -> DataFrame:
    """The columns ``keep`` (doc_id) and ``ids``, those that the model's own encoder gives the text of each row.

    ``model_path`` is a BPE model with byte fallback, read once by the caller's
    process.  Texts of more than ``giant`` characters are cut into chunks.
    Empty texts have no ids, a null text has null.  With ``decoded``, ``text``
    is what the ids stand for.  The worker that encodes a text then decodes it
    too, so a task needs one Python process with a model, not two.
    """
    model, keep = read_model(model_path), keep or ["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                ids = encoder.encode_all([t or "" for t in part["text"].to_pylist()])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                missing = part["text"].is_null()
                lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=missing)
                columns = {c: part[c] for c in keep} | {"ids": lists}
                if decoded:
                    texts = [encoder.model.decode(array("i", i).tolist()) for i in ids]
                    columns["text"] = pa.array(texts, pa.string(), mask=missing.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_pydict(columns)

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    is_giant = F.coalesce(F.length("text") > giant, F.lit(False))
    columns = f"{kinds}, ids array<int>" + ", text string" * decoded
    short = docs.where(~is_giant).select(*keep, "text").mapInArrow(run, columns)
    giants = docs.where(is_giant).withColumn("doc_key", F.unhex(F.md5("text")))
    giants = store(giants.select(*keep, "doc_key", "text"), "giant-texts")
    if giants.isEmpty():
        return short
    encoded = _encode_giants(giants.select("doc_key", "text").dropDuplicates(["doc_key"]), model, chunk)
    encoded = giants.select(*keep, "doc_key").join(encoded, "doc_key").select(*keep, "ids")
    return short.unionByName(decode(encoded, model_path) if decoded else encoded)


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` with ``text``, what its ``ids`` stand for; null for null."""
    model = read_model(model_path)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield ids.map(lambda i: None if i is None else processor.decode(i.tolist()))

    return tokens.withColumn("text", run("ids"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, n_ids, restored): each text's ids, and whether decoding them gives the text back.

    The decoded text is held against a digest of the original, so no text is
    joined with its ids.
    """
    marked = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    coded = encode(marked, model_path, keep=["doc_id", "digest"], decoded=True)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.md5("text").eqNullSafe(F.col("digest")).alias("restored"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
