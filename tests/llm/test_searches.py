"""Operators with one exact answer, held against plain Python on the shared tables and on small odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from flowrisk.llm import common, decontamination, licences, queries, repeated_bytes, simhash, top_k
from flowrisk.llm.common import read
from tests.llm.conftest import ODD_ROWS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark, folder):
    docs = {r.doc_id: plain_fingerprint(r.text) for r in read(spark, folder, "documents").collect()}
    prints = sorted({*docs.values()})
    parent = {p: p for p in prints}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    smallest = {}
    for doc, value in sorted(docs.items()):
        smallest.setdefault(root(value), doc)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, folder).collect()}
    assert found == {doc: (f"{value:016x}", smallest[root(value)]) for doc, value in docs.items()}


def test_links_reach_across_segments_and_within_them(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ 1, base ^ 3, base ^ (1 << 63), base ^ (1 << 63) ^ (1 << 20)]
    far = [base ^ 0b111 << 40, base ^ (1 << 33) ^ (1 << 44) ^ (1 << 55)]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in [base, *near, *far]]
    edges = simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()
    linked = {frozenset((e.a % 2**64, e.b % 2**64)) for e in edges}
    assert {v for pair in linked for v in pair} == {base, *near}
    assert simhash.links(spark.createDataFrame(signed, "fingerprint long"), 0).isEmpty()


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect())
    assert found == {(1, 1): 1, (2, 1): 1, (3, 1): 1, (4, 4): 2, (None, None): 1, (5, 5): 1, (6, 6): 1}
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 4: 1, None: 1, 5: 1, 6: 1}
    assert simhash.near_duplicates(odd_docs.limit(0)).isEmpty()
    assert simhash.keep_one_of_each(odd_docs.limit(0)).isEmpty()


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(30)) for w in ("north", "south", "west"))
    rows = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (None, third), (3, third), (1, third)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == {(1, first): 1, (None, second): 1, (1, third): 1}


def plain_contamination(docs: dict, items: list, n: int) -> dict:
    windows = defaultdict(set)
    for item_id, text in items:
        found = words(text)
        for i in range(max(1, len(found) - n + 1) if found else 0):
            windows[tuple(found[i : i + n])].add(item_id)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs.items():
        found, hit, hit_items = words(text), set(), set()
        for length in lengths:
            for i in range(len(found) - length + 1):
                if tuple(found[i : i + length]) in windows:
                    hit |= {*range(i, i + length)}
                    hit_items |= windows[tuple(found[i : i + length])]
        names = ",".join(sorted(map(str, hit_items - {None})))
        out[doc] = (len(found), len(hit), len(hit_items - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return out


@pytest.mark.parametrize("set_bytes", [1 << 25, 3000])
def test_contamination_matches_comparing_all_windows(spark, folder, set_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "SET_BYTES", set_bytes)  # a small one deals the benchmark into several sets
    docs = {r.doc_id: r.text for r in read(spark, folder, "documents").collect()}
    items = [(r.item_id, r.text) for r in read(spark, folder, "benchmark").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()}
    assert found == plain_contamination(docs, items, 10)
    assert any(row[-1] for row in found.values())


def test_contamination_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(7, "ONE, two"), (8, None), (None, "three"), (9, " "), (7, "ONE, two")], "item_id long, text string")
    rows = decontamination.find_contamination(odd_docs, items).collect()
    assert Counter((r.doc_id, tuple(tuple(h) for h in r.hits), tuple(r["items"])) for r in rows) == {
        (1, (), ()): 1, (2, (), ()): 1, (3, (), ()): 1, (4, (), ()): 2, (5, (), ()): 1, (None, ((0, 2),), ("7",)): 1, (6, ((0, 3),), ("7",)): 1,
    }
    kept = decontamination.remove_contamination(odd_docs, items)
    assert kept.columns == odd_docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(r for r in ODD_ROWS if r[0] not in (None, 6))
    none = decontamination.find_contamination(odd_docs, items.limit(0))
    assert none.where(F.size("hits") > 0).isEmpty() and none.count() == len(ODD_ROWS)


def test_only_the_passage_is_cut(spark):
    item = "the quick brown fox jumps over the lazy dog again and again"
    docs = spark.createDataFrame([(1, f"Before it. {item.upper()}! After, äöü it.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.remove_contamination(docs, items).first().text == "Before it. ! After, äöü it."


def test_licence_phrases_match_looking_at_every_word(spark, folder):
    expected = {}
    for row in read(spark, folder, "documents").collect():
        found, places, labels = words(row.text), [], set()
        for phrase, label in queries.LICENCE_PHRASES.items():
            phrase = phrase.split()
            at = [i for i in range(len(found)) if found[i : i + len(phrase)] == phrase]
            places += at
            labels |= {label} if at else set()
        expected[row.doc_id] = (len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
    rows = queries.licence_findings(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected
    assert all(0 <= r.score <= 1 and {*filter(None, r.base_labels.split(","))} <= {*r.labels.split(",")} for r in rows)


@pytest.mark.parametrize(
    ("expression", "result"),
    [
        ("MIT", (True, ["mit"])),
        ("GPL-2.0 OR MIT", (True, ["gpl-2.0", "mit"])),
        ("GPL-2.0 AND MIT OR GPL-3.0", (False, ["gpl-2.0", "mit", "gpl-3.0"])),
        ("MIT OR GPL-2.0 AND GPL-3.0", (True, ["mit", "gpl-2.0", "gpl-3.0"])),
        ("(MIT OR GPL-2.0) AND GPL-3.0", (False, ["mit", "gpl-2.0", "gpl-3.0"])),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR ISC", (True, ["gpl-2.0", "isc"])),
        ("MIT and more words", (True, ["mit"])),
        ("GPL-2.0 AND LicenseRef-House-Terms", (False, ["gpl-2.0", "licenseref-house-terms"])),
        ("MIT OR", (True, ["mit"])),
        ("((MIT", (True, ["mit"])),
        (") OR", None),
        ("", None),
    ],
)
def test_licence_expressions(expression, result):
    assert licences.evaluate(expression) == result


def test_licences_of_odd_rows(spark, odd_docs):
    tagged = spark.createDataFrame([(9, "# SPDX-License-Identifier: MIT OR GPL-2.0\nCC BY, cc-by CC. BY")], "doc_id long, text string")
    row = licences.scan_licences(tagged, {"cc by": "cc-by"}).first()
    assert (row.starts, row.base_labels, row.labels, row.open) == ([8, 10, 12], ["cc-by"], ["cc-by", "gpl-2.0", "mit"], True)
    assert licences.scan_licences(odd_docs, {"one": "x"}).where("size(starts) = 1").count() == 4
    assert licences.scan_licences(odd_docs.limit(0), {}).isEmpty()


def plain_removal(texts: dict[int, bytes], length: int) -> dict:
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[doc] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_match_comparing_all_strings(spark, folder):
    texts = {r.doc_id: (r.text or "").encode() for r in read(spark, folder, "documents").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in queries.repeated_string_removal(spark, folder).collect()}
    assert found == plain_removal(texts, 400)


def test_repeated_strings_in_periodic_and_segmented_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SEGMENT", 128)
    passage = "".join(chr(97 + i * i % 23) for i in range(150))
    texts = {1: "a" * 64, 2: "b" * 65, 3: "ab" * 300, 4: f"{passage}-1-{passage[20:]}é", 5: f"x{passage[:90]}", 6: "", 7: passage[60:130] + "é" * 40}
    docs = spark.createDataFrame([*texts.items(), (8, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_bytes.remove_repeated_strings(docs, 64).collect()}
    assert found == plain_removal({i: t.encode() for i, t in texts.items()} | {8: b""}, 64)


def test_repeated_strings_when_files_are_dealt_anew_between_reads(spark, monkeypatch):
    def store(df, name):
        if name == "judged-pieces":
            spark.conf.set("spark.sql.files.minPartitionNum", 1)
        return common.store(df, name)

    monkeypatch.setattr(repeated_bytes, "store", store)
    passage = "".join(chr(97 + i * i * i % 25) for i in range(300))
    texts = {i: f"{i * 7919} {passage[i * 5 : 200 + i * 9]} {i * 104729}" for i in range(10)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(8)
    try:
        rows = repeated_bytes.remove_repeated_strings(docs, 64).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert found == plain_removal({i: t.encode() for i, t in texts.items()}, 64)


def test_repeated_strings_of_odd_rows(spark, odd_docs):
    rows = repeated_bytes.remove_repeated_strings(odd_docs, 400).collect()
    assert Counter((r.doc_id, r.n_removed) for r in rows) == {(1, 0): 1, (2, 0): 1, (3, 0): 1, (4, 0): 2, (None, 0): 1, (5, 5000): 1, (6, 0): 1}
    assert repeated_bytes.remove_repeated_strings(odd_docs.limit(0), 400).isEmpty()


def plain_top(vectors: list, query_ids: set, k: int) -> set:
    out = set()
    for query_id, query in vectors:
        if query_id in query_ids:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id)
            out |= {(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def test_nearest_embeddings_match_comparing_all(spark, folder):
    rows = read(spark, folder, "embeddings").collect()
    finite = lambda v: v is not None and all(x is not None and abs(x) < float("inf") for x in v)
    vectors = [(r.vec_id, [int(x * 256 // 1) for x in r.embedding]) for r in rows if finite(r.embedding)]
    found = {tuple(r) for r in queries.nearest_embeddings(spark, folder).collect()}
    assert found == plain_top(vectors, {i for i, _ in vectors if i % 50 == 0}, 5)


def test_nearest_of_ties_large_numbers_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TILE_ROWS", 3)
    monkeypatch.setattr(top_k, "BLOCK_VALUES", 2)
    rows = [(i, [i % 2, 5]) for i in range(20)] + [(50, [2**28, 2**29]), (51, [2**28, -(2**29)])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = {tuple(r) for r in top_k.top_k(frame, frame.where("vec_id in (0, 3, 50)"), 4).collect()}
    assert found == plain_top(rows, {0, 3, 50}, 4)
    few = frame.where("vec_id < 2")
    assert top_k.top_k(few, few, 4).count() == 2
    assert top_k.top_k(frame, frame.limit(0), 4).isEmpty()
    uneven = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3, 4]), (3, [5, 6])], "vec_id long, vector array<long>")
    with pytest.raises(ValueError, match="from 2 to 4 components"):
        top_k.top_k(uneven, uneven, 4)
    with pytest.raises(Exception, match="must have 2 components"):
        top_k.top_k(uneven, uneven.where("vec_id = 1"), 4).collect()


def test_only_passages_of_the_full_length_are_removed(spark):
    # Made up for the test: passages of 399 and 400 bytes that two documents share, and a document of its own.
    passage = "".join(chr(97 + i * i % 23) + chr(97 + i % 19) for i in range(200))
    texts = [f"{i}a {passage[: n - 4]} z{i}" for i, n in enumerate((399, 399, 400, 400))] + ["nothing like it " * 3]
    texts[0], texts[1] = texts[0].upper(), texts[1].upper()
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_strings(docs, 400).collect()}
    assert found == {0: 0, 1: 0, 2: 400, 3: 400, 4: 0}


def test_phrase_numbers_leave_room_for_blocks(spark):
    task, row = (1 << 24) - 1, (1 << repeated_bytes.PHRASE_BITS) - 1
    ids = spark.createDataFrame([((task << 33) + row,), (row,), (1 << 33,)], "id long")
    numbers = [r.n for r in ids.select(repeated_bytes.phrase_number(F.col("id")).alias("n")).collect()]
    assert len({*numbers}) == 3
    assert max(numbers) * repeated_bytes.OFFSETS * 2 * repeated_bytes.BLOCK < 1 << 63
    with pytest.raises(Exception, match="smaller splits"):
        ids.select(repeated_bytes.phrase_number(F.col("id") + 1)).collect()


def test_many_tags_and_words_behind_them(spark):
    many = "SPDX-License-Identifier: see file " * 20_000
    rows = [(1, "SPDX-License-Identifier: MIT and this file is"), (2, many), (3, f"{many}\nSPDX-License-Identifier: Apache-2.0")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), {}).collect()
    assert {r.doc_id: (r.labels, r.open) for r in found} == {1: (["mit"], True), 2: ([], None), 3: (["apache-2.0"], True)}
