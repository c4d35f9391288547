"""Scan documents for licence notices and identifier tags.

One Aho-Corasick automaton finds all phrases in a single pass over each text.
Where it meets an identifier tag, a shunting-yard parser reads the licence
expression behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.llm.common import words_of

# Words of well-known notices, and the label each stands for.
NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([A-Za-z0-9.+\-() \t]+)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+\-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Identifiers that allow use in training data with no more than attribution.
OPEN = frozenset("mit apache-2.0 bsd-2-clause bsd-3-clause isc zlib unlicense cc0-1.0 cc-by-4.0 0bsd".split())
# Other identifiers that stand behind tags; a word that is none of all these ends an expression.
RESTRICTED = frozenset(
    """
    afl-3.0 agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.1 artistic-2.0 bsd-4-clause bsl-1.0 busl-1.1
    cc-by-2.0 cc-by-3.0 cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0 cc-by-sa-3.0 cc-by-sa-4.0
    cddl-1.0 cddl-1.1 ecl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.3 gfdl-1.3-only gfdl-1.3-or-later
    gpl-1.0 gpl-2.0 gpl-2.0+ gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0+ gpl-3.0-only gpl-3.0-or-later
    lgpl-2.0 lgpl-2.0-only lgpl-2.0-or-later lgpl-2.1 lgpl-2.1+ lgpl-2.1-only lgpl-2.1-or-later
    lgpl-3.0 lgpl-3.0+ lgpl-3.0-only lgpl-3.0-or-later mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl ncsa odbl-1.0 ofl-1.1
    openssl osl-3.0 postgresql psf-2.0 python-2.0 ruby sspl-1.0 upl-1.0 vim w3c wtfpl x11 zpl-2.1
    """.split()
)
OWN_TERMS = "licenseref-"  # begins identifiers of terms that only the document's source knows


def _is_name(token: str, exception: bool) -> bool:
    """Whether ``token`` names a licence or, behind ``with``, an exception."""
    return "exception" in token if exception else token in OPEN or token in RESTRICTED or token.startswith(OWN_TERMS)


def evaluate(expression: str, allowed: frozenset[str] = OPEN) -> tuple[bool, list[str]] | None:
    """Whether an expression of identifiers, and, or, with and brackets leaves an allowed choice; its identifiers.

    ``with`` binds closest and adds an exception, which only widens what the
    licence on its left allows; then ``and``, then ``or``.  The expression ends
    before the first word that has no place in it, and an operator left without
    its right side is ignored; None if there is no valid start.
    """
    values: list[bool] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), operators.pop()
        values.append(left if operator == "with" else left and right if operator == "and" else left or right)

    operand_next = True
    for token in map(str.lower, TOKEN.findall(expression)):
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and _is_name(token, exception=bool(operators) and operators[-1] == "with"):
            values.append(token in allowed)
            if not operators or operators[-1] != "with":
                names.append(token)
            operand_next = False
        elif not operand_next and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif not operand_next and token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            operand_next = True
        else:
            break
    if not values:
        return None
    if operand_next:  # an operator without its right side
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0], names


def scan_licences(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licence findings for each row of ``docs``; a null text counts as empty.

    ``phrases`` maps the caller's own phrases to labels.  Returns doc_id,
    n_words, starts (first word of every place where such a phrase stands,
    ascending), base_labels, labels (with those of notices and identifier
    tags), open (whether every licence expression leaves an open choice; null
    without one) and score (0 to 1: how surely the document carries licence
    terms; half for each kind of finding, one more half of the rest for the
    next).  Label lists are distinct and sorted.
    """
    automaton = ahocorasick.Automaton()
    for phrase in {*phrases, *notices, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    found_kind = (
        "n_words bigint, starts array<bigint>, base_labels array<string>, labels array<string>, open boolean, score double"
    )

    def scan(text: bytes) -> tuple:
        words = words_of(text)
        line = f" {b' '.join(words).decode()} "
        starts, base, labels, choices, at, n = [], set(), set(), None, 0, 0
        for end, phrase in automaton.iter(line):
            start = end - len(phrase) - 1
            if phrase in phrases:
                n += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
                at = start
                starts.append(n)
                base.add(phrases[phrase])
            if phrase in notices:
                labels.add(notices[phrase])
            if phrase == TAG and choices is None:  # one search finds all tags of the text
                choices = [e for m in TAG_LINE.finditer(text.decode()) if (e := evaluate(m[1]))]
                labels.update(name for _, names in choices for name in names)
        labels |= base
        allowed = all(c for c, _ in choices) if choices else None
        return len(words), sorted(starts), sorted(base), sorted(labels), allowed, 1 - 0.5 ** len(labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.bool_(), pa.float64())
        names = ["doc_id", "n_words", "starts", "base_labels", "labels", "open", "score"]
        for batch in batches:
            rows = [scan(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch["text"]]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(list(c), k) for c, k in zip(columns, kinds))], names)

    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {found_kind}")
