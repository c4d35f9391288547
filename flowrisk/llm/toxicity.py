"""Score documents for toxicity with a weighted lexicon learned from labelled rows.

Texts are folded first: look-alike letters of other alphabets, digits and
signs standing for letters, and accents become plain letters.  The lexicon
holds whole words and beginnings of words that are far more common in toxic
documents than in others, so inflected and compounded forms match too.  One
Aho-Corasick automaton finds them, exception phrases take back the matches they
cover, and the weights' sum, normalised by the text's length, goes through a
logistic curve.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowrisk.llm.common import store

# Letters of other alphabets that look like Latin ones, then digits and signs used for letters.
LOOK_ALIKE = dict(zip("авеикмнорстухіјѕԁɡαβεικνορτυχ", "abeukmhopctyxijsdgabeikvoptux"))
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
STEM_LETTERS = (4, 5, 6)  # beginnings of words that may become lexicon entries
TRAINING_ROWS = 20_000  # labelled rows the lexicon is learned from
MIN_ODDS = 20.0  # entries must be at least so many times as common in toxic rows as in others
CHANCE_ENTRIES = 0.05  # share of entries that may be there by chance
THRESHOLD = 0.3


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters are met; None drops accents."""

    def __missing__(self, code: int) -> str | None:
        out = []
        for c in unicodedata.normalize("NFKD", chr(code)).lower():
            c = LOOK_ALIKE.get(c, SUBSTITUTES.get(c, c))
            if c.isalpha():
                out.append(c)
            elif not unicodedata.combining(c) and unicodedata.category(c) != "Cf":  # soft hyphens vanish as well
                out.append(" ")
        self[code] = "".join(out)
        return self[code]


FOLDING = _Folding()


def fold(text: str) -> list[str]:
    """The text's words in folded letters."""
    return text.translate(FOLDING).split()


@dataclass(frozen=True)
class Lexicon:
    """``weights``: entries as " word " or " beginning"; ``exceptions``: word pairs in which a match is harmless."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (entry, weight))
        if self.weights:
            found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, words: list[str]) -> Iterator[tuple[float, str, str]]:
    """(weight, pair with the word before, pair with the word after) for each word that an entry matches."""
    if not words or not len(automaton):
        return
    line = f" {' '.join(words)} "
    best: dict[int, float] = {}
    for end, (entry, weight) in automaton.iter(line):
        start = end - len(entry) + 2
        best[start] = max(weight, best.get(start, weight))
    for start, weight in best.items():
        stop = line.index(" ", start)
        before = line.rfind(" ", 0, start - 1) + 1 if start > 1 else start
        after = line.find(" ", stop + 1)
        yield weight, line[before:stop] if before < start else "", line[start:after] if after > 0 else ""


def weigh(automaton: ahocorasick.Automaton, exceptions: frozenset[str], words: list[str]) -> float:
    """Sum of the matched weights without excepted ones, for a text of 100 words; longer texts count less a match."""
    total = sum(w for w, before, after in matches(automaton, words) if before not in exceptions and after not in exceptions)
    return total / np.log10(10 + 0.9 * len(words)) if total else 0.0


def _counted(rows: DataFrame, extractor: Callable[[], Callable[[list[str]], set[str]]]) -> DataFrame:
    """(feature, toxic, clean): in how many toxic and in how many other rows each feature occurs.

    ``extractor`` is called once in each task and returns the function that gives a row's features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = extractor()
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update(features(fold(text)))
        names = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(names), 100_000):
            part = names[at : at + 100_000]
            yield pa.RecordBatch.from_pydict(
                {"feature": part, "toxic": [counts[1][f] for f in part], "clean": [counts[0][f] for f in part]}
            )

    counted = rows.mapInArrow(run, "feature string, toxic bigint, clean bigint").groupBy("feature")
    return counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fewest_rows(counts: pd.DataFrame, share: float) -> int:
    """In how many toxic rows an entry must occur, so that few entries are there by chance.

    ``counts`` has, for each number of ``rows``, how many features occur in so
    many rows and how many of them are ``found``: all but only in toxic ones.
    If toxic rows are a ``share`` of all, chance alone puts a feature of n rows
    into toxic rows only with probability share ** n.
    """
    counts = counts.sort_values("rows", ascending=False)
    by_chance = (counts["features"] * share ** counts["rows"]).cumsum()
    enough = counts["rows"][by_chance <= CHANCE_ENTRIES * counts["found"].cumsum()]
    return int(enough.min()) if len(enough) else int(max(counts["rows"], default=0)) + 1


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on both."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * weights
        weights -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn entries, exceptions and the curve from the texts of ``docs`` and the marks in ``labels``.

    ``labels`` has doc_id and toxic (0 or 1; other rows are left out).  About
    ``rows`` of them are used at most, taken by a hash of doc_id; their texts also
    bound the number of entries and exceptions.  Without toxic rows the lexicon
    is empty and every score is 0.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    sample = store(sample, "toxicity-training")
    sizes = dict(sample.groupBy("toxic").count().toArrow().to_pandas().itertuples(index=False))
    if not sizes.get(1):
        return Lexicon({})

    def entries() -> Callable[[list[str]], set[str]]:
        return lambda words: {f" {w} " for w in words} | {f" {w[:n]}" for w in set(words) for n in STEM_LETTERS if len(w) > n}

    share_of = lambda column, rows: (F.col(column) + F.lit(0.5)) / F.lit(float(rows + 1))
    odds = share_of("toxic", sizes[1]) / share_of("clean", sizes.get(0, 0))
    counted = store(_counted(sample, entries).withColumn("odds", odds), "toxicity-features")
    # One row for each number of rows that a feature can occur in.
    found = F.count(F.when((F.col("odds") >= MIN_ODDS) & (F.col("toxic") > F.col("clean")), 1)).alias("found")
    spread = counted.groupBy((F.col("toxic") + F.col("clean")).alias("rows")).agg(F.count("*").alias("features"), found)
    least = fewest_rows(spread.toPandas(), sizes[1] / sum(sizes.values()))
    chosen = counted.where((F.col("toxic") >= least) & (F.col("odds") >= MIN_ODDS)).toPandas()
    weights: dict[str, float] = {}
    for entry, weight in sorted(zip(chosen["feature"], np.log(chosen["odds"])), key=lambda e: len(e[0].rstrip())):
        if not any(f" {entry.strip()[:n]}" in weights for n in STEM_LETTERS):  # a shorter beginning covers it
            weights[entry] = float(weight)

    found = Lexicon(weights)

    def pairs() -> Callable[[list[str]], set[str]]:
        automaton = found.automaton()
        return lambda words: {pair for _, *both in matches(automaton, words) for pair in both if pair}

    harmless = _counted(sample, pairs).where(f"clean >= {least} and toxic = 0")
    exceptions = frozenset(r.feature for r in harmless.toLocalIterator())
    seen = sample.select("toxic", text_weight(Lexicon(weights, exceptions)).alias("weight")).toPandas()
    slope, offset = _logistic(seen["weight"].to_numpy(), seen["toxic"].to_numpy())
    return Lexicon(weights, exceptions, max(slope, 0.0), offset)


def text_weight(lexicon: Lexicon, text: str = "text") -> Column:
    """The weight of each text's matches; 0 for null and empty texts as for any text without a match."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield texts.map(lambda t: weigh(automaton, lexicon.exceptions, fold(t or ""))).astype(float)

    return run(F.col(text)) if lexicon.weights else F.lit(0.0)


def toxicity_score(lexicon: Lexicon, text: str = "text") -> Column:
    """A score from 0 to 1 for each text, higher for more likely toxic ones; THRESHOLD and above is toxic."""
    curve = F.lit(lexicon.slope) * text_weight(lexicon, text) + F.lit(lexicon.offset)
    return 1 / (1 + F.exp(-curve)) if lexicon.weights else F.lit(0.0)


def held_out() -> Column:
    """Whether a row is kept for testing: the CRC-32 of its doc_id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
