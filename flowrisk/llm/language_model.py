"""Score documents by masked pseudo-likelihood.

A small network predicts every token of a text from several tokens on both
sides of it, never seeing the token itself.  The sum of the log-probabilities
scores the document: in fluent text words follow from those around them, in
noise and in shuffled words they don't.

Documents are encoded once and mixed, so that each task has a fair share of
every kind of text.  They are dealt over the rounds of training, so that each
document is trained on once, whatever the size of the corpus.  In a round each
task improves the present weights on its documents, and the results are
averaged, weighted by the number of tokens.  A token's probability is that of
its class times its share of the class.  Frequent tokens are classes of their
own, the others share a few growing ones.  Both add up to 1, and no position
needs a value for every token there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.llm import sentencepiece
from flowrisk.llm.common import store

SIDE = 4  # tokens seen on each side
PLACES = [p for p in range(2 * SIDE + 1) if p != SIDE]
WIDTH = 32  # numbers that stand for a token, and for a window
FREQUENT = 32  # tokens that are classes of their own
ROWS = 200  # texts handled at a time
STEP = 8192  # most positions handled at a time
STEPS = 1000  # steps that a pass over a small corpus is cut into
ROUNDS = 4
BRANCHES = 16  # weights that a task averages
TASK_TOKENS = 500_000  # fewer are not worth a task and the weights it returns
LEARNING_RATE = 0.1

Weights = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """Tokens by falling frequency, from 1 on; 0 stands for what is beyond the ends of a text.

    All tokens that don't occur in the corpus share the last rank.
    """

    ranks: np.ndarray  # of each token id
    classes: np.ndarray  # of each rank
    starts: np.ndarray  # first rank of each class, and the end of the last
    unseen: int


class Model(NamedTuple):
    vocabulary: Vocabulary
    weights: Weights


def vocabulary_of(counts: np.ndarray) -> Vocabulary:
    """The vocabulary for tokens that occur ``counts`` times, by token id."""
    seen = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.full(len(counts), len(seen) + 1)
    ranks[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    # Each shared class is twice as large as the one before.
    shared = FREQUENT * 2 ** np.arange(max(0, size // FREQUENT).bit_length()) + 1
    starts = np.array([*range(1, min(FREQUENT, size) + 1), *shared[shared <= size], size + 1])
    classes = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return Vocabulary(ranks, np.concatenate([[0], classes]), starts, max(1, len(counts) - len(seen)))


def new_weights(vocabulary: Vocabulary, seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    size = len(vocabulary.classes)
    # The last row of places is added whatever the window holds.
    shapes = {"tokens": (0.3, size), "places": (0.5, len(PLACES) + 1)}
    weights = {name: random.normal(0, spread, (n, WIDTH)).astype(np.float32) for name, (spread, n) in shapes.items()}
    outputs = {"classes": len(vocabulary.starts) - 1, "members": size}
    return weights | {name: np.zeros((n, WIDTH), np.float32) for name, n in outputs.items()}


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_bytes, ids, turn) for each row of ``docs``, mixed; ``turn`` tells them apart."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    ids = sentencepiece.encode(sized, model_path, keep=["doc_id", "n_bytes"])
    return store(ids.hint("rebalance").withColumn("turn", F.monotonically_increasing_id()), "document-tokens")


def _streams(batch: pa.RecordBatch, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ranks of the tokens of many texts in a row, ``SIDE`` zeros around each, and where each text starts."""
    for at in range(0, batch.num_rows, ROWS):
        ids = batch["ids"].slice(at, ROWS)
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        starts = SIDE + np.cumsum([0, *(sizes[:-1] + SIDE)])
        stream = np.zeros(starts[-1] + sizes[-1] + SIDE, np.int64)
        gaps = np.repeat(np.arange(1, len(sizes) + 1) * SIDE, sizes)
        stream[np.arange(len(gaps)) + gaps] = ranks[ids.flatten().to_numpy()]
        yield stream, starts


def _hidden(weights: Weights, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the network makes of the window around each position, and the numbers of all tokens.

    Each number is the sum of the neighbours' numbers, weighted by place, kept
    within -1 and 1.  The last one is always 1.
    """
    tokens, places, size = weights["tokens"].take(around, 0), weights["places"], len(around) - 2 * SIDE
    hidden = np.repeat(places[-1:], size, axis=0)
    for place, p in zip(places, PLACES):
        hidden += tokens[p : p + size] * place
    np.clip(hidden, -1, 1, out=hidden)
    hidden[:, -1] = 1
    return hidden, tokens


def _chances(hidden: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    values = hidden @ outputs.T
    # No hidden value is beyond 1, so this keeps all exponentials finite.
    values -= max(0, np.abs(outputs).sum(1).max() - 80)
    np.exp(values, out=values)
    values /= (values @ np.ones(len(outputs), np.float32))[:, None]
    return values


def _by_class(vocabulary: Vocabulary, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
    """Positions that hold a token, ordered by its class, their classes, and (positions, ranks) of each class with a choice."""
    held = np.flatnonzero(targets)
    classes = vocabulary.classes[targets[held]].astype(np.uint16)
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    bounds = np.searchsorted(classes, np.arange(len(vocabulary.starts))).tolist()
    ranks = vocabulary.starts.tolist()
    parts = [(slice(a, b), slice(c, d)) for a, b, c, d in zip(bounds, bounds[1:], ranks, ranks[1:]) if a < b and d - c > 1]
    return held[order], classes, parts


def _improve(model: Model, stream: np.ndarray, squares: Weights, rate: float) -> None:
    """One step of Adagrad on all positions of ``stream`` but the ``SIDE`` at each end."""
    vocabulary, weights = model

    def step(name: str, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
        total = squares[name][rows] + gradient**2
        squares[name][rows] = total
        weights[name][rows] -= rate * gradient / np.sqrt(total + 1e-10)

    targets = stream[SIDE:-SIDE]
    held, classes, parts = _by_class(vocabulary, targets)
    if not len(held):
        return
    every, tokens = _hidden(weights, stream)
    hidden, targets = every[held], targets[held]
    error = _chances(hidden, weights["classes"])
    error[np.arange(len(held)), classes] -= 1
    error /= len(held)
    inner = error @ weights["classes"]
    step("classes", slice(None), error.T @ hidden)
    for own, ranks in parts:
        error = _chances(hidden[own], weights["members"][ranks])
        error[np.arange(len(error)), targets[own] - ranks.start] -= 1
        error /= len(held)
        inner[own] += error @ weights["members"][ranks]
        step("members", ranks, error.T @ hidden[own])

    back = np.zeros_like(every)
    back[held] = inner * (np.abs(hidden) < 1)
    size, places, ones = len(back), weights["places"], np.ones(len(back), np.float32)
    by_place = [ones @ (back * tokens[p : p + size]) for p in PLACES]
    by_token = np.zeros_like(tokens)
    for place, p in zip(places, PLACES):
        by_token[p : p + size] += back * place
    step("places", slice(None), np.stack([*by_place, ones @ back]))
    present, index = np.unique(stream, return_inverse=True)
    summed = [np.bincount(index, column, len(present)) for column in by_token.T]
    step("tokens", present, np.stack(summed, 1).astype(np.float32))


def _count(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` token ids occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch["ids"].flatten().to_numpy(), minlength=size)
        present = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def train(tokens: DataFrame, vocabulary_size: int, rounds: int = ROUNDS, seed: int = 0) -> Model:
    """Fit the network to all ``tokens`` (ids, turn), each row in one of the ``rounds``."""
    counts = _count(tokens, vocabulary_size)
    vocabulary, total = vocabulary_of(counts), int(counts.sum())
    weights = new_weights(vocabulary, seed)
    size = min(STEP, max(64, total // STEPS))
    schema = pa.schema([("total", pa.int64()), ("weights", pa.list_(pa.float32()))])
    columns = "total bigint, weights array<float>"

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, summed = 0, 0.0
        for batch in batches:
            for one, flat in zip(batch["total"].to_pylist(), batch["weights"]):
                total, summed = total + one, summed + flat.values.to_numpy().astype(float) * one
        if total:
            yield pa.RecordBatch.from_pydict({"total": [total], "weights": [(summed / total).astype(np.float32)]}, schema)

    for number in range(rounds if total else 0):
        start = weights

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Model(vocabulary, {name: w.copy() for name, w in start.items()})
            squares, trained = {name: np.zeros_like(w) for name, w in start.items()}, 0
            for batch in batches:
                for stream, _ in _streams(batch, vocabulary.ranks):
                    for at in range(0, len(stream) - 2 * SIDE, size):
                        _improve(own, stream[at : at + size + 2 * SIDE], squares, LEARNING_RATE / (1 + number))
                    trained += np.count_nonzero(stream)
            if trained:
                flat = np.concatenate([w.ravel() for w in own.weights.values()])
                yield pa.RecordBatch.from_pydict({"total": [trained], "weights": [flat]}, schema)

        tasks = max(1, total // rounds // TASK_TOKENS)
        found = tokens.where(F.col("turn") % rounds == number).select("ids").coalesce(tasks).mapInArrow(improve, columns)
        # Averages of averages, until few are left for the driver.
        while tasks > BRANCHES:
            tasks = -(-tasks // BRANCHES)
            found = found.repartition(tasks).mapInArrow(average, columns)
        for result in average(iter(found.toArrow().to_batches())):
            parts = np.split(result["weights"][0].values.to_numpy(), np.cumsum([w.size for w in weights.values()])[:-1])
            weights = {name: part.reshape(w.shape) for (name, w), part in zip(start.items(), parts)}
    return Model(vocabulary, weights)


def _log_chances(model: Model, stream: np.ndarray) -> np.ndarray:
    """The log-probability of each token of ``stream``, 0 where there is none."""
    vocabulary, weights = model
    out = np.zeros(len(stream))
    for at in range(0, len(stream) - 2 * SIDE, STEP):
        around = stream[at : at + STEP + 2 * SIDE]
        targets = around[SIDE:-SIDE]
        held, classes, parts = _by_class(vocabulary, targets)
        hidden, targets = _hidden(weights, around)[0][held], targets[held]
        chances = _chances(hidden, weights["classes"])[np.arange(len(held)), classes]
        for own, ranks in parts:
            shares = _chances(hidden[own], weights["members"][ranks])
            chances[own] *= shares[np.arange(len(shares)), targets[own] - ranks.start]
        chances[targets == len(vocabulary.classes) - 1] /= vocabulary.unseen
        out[at + SIDE + held] = np.log(chances + 1e-30)
    return out


def score(tokens: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_bytes, log_likelihood, score) for each row of ``tokens`` (doc_id, n_bytes, ids).

    ``log_likelihood`` is the sum over all tokens of the text, ``score`` that
    sum for each byte, higher for more predictable text.  Null and empty texts
    have no bytes, sum 0 and a null score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.add.reduceat(_log_chances(model, s), starts) for s, starts in _streams(batch, model.vocabulary.ranks)]
            arrays = [batch["doc_id"], batch["n_bytes"], pa.array(np.concatenate([np.empty(0), *sums]))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "log_likelihood"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    scored = tokens.select("doc_id", "n_bytes", "ids").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, log_likelihood double")
    return scored.withColumn("score", F.when(F.col("n_bytes") > 0, F.col("log_likelihood") / F.col("n_bytes")))


def score_corpus(docs: DataFrame, rounds: int = ROUNDS, model_path: str | None = None) -> DataFrame:
    """Train on all of ``docs`` and score each of them; ``model_path`` is the SentencePiece model that encodes them."""
    model_path = model_path or sentencepiece.default_model()
    tokens = encoded(docs, model_path)
    return score(tokens, train(tokens, sentencepiece.vocabulary_size(model_path), rounds))
