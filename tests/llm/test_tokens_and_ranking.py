"""Ranked search, packed sequences and aligned tokens, held against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece as sp
from tokenizers import Tokenizer

from flowrisk.llm import alignment, byte_bpe, packing, queries, ranked_search, sentencepiece
from flowrisk.llm.common import read
from tests.llm.test_searches import words

# Made up for the tests: special tokens as text, odd spaces, a character that stands for a space, one long word.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\n\n line\r\n end ", "<|endoftext|> and <s> </s>", "▁ is a space", "é ñ ß 日本 🙂​",
    "don't 12 345,67 !?", "xy" * 30_000, "one two three " * 3000, " no break wide", "nul\x00l",
]


@pytest.fixture
def odd_texts(spark):
    rows = [(i % 12, text, "a", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, start int")


def plain_ranking(docs: list, items: list, k: int) -> dict:
    held = [(doc, Counter(words(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    terms = defaultdict(set)
    for item, text in items:
        if item is not None:
            terms[item] |= {*words(text)}
    out = {}
    for item, found in terms.items():
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) for w in found}
        scores = []
        for doc, counts in held:
            m = 50 + 50 * counts.total() * n_docs // max(total, 1)
            score = sum(weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 20 * m)) for w in found if w in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_matches_scoring_every_document(spark, folder):
    docs, items = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    expected = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    found = queries.ranked_documents(spark, folder)
    assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()} == expected


def test_ranking_in_small_blocks_and_parts_with_ties(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 8)
    items = spark.createDataFrame([("a", "ONE"), ("b", "two three"), ("b", "one"), (None, "one"), ("c", None), ("d", "none")], "item_id string, text string")
    docs = odd_docs.unionByName(odd_docs.limit(5)).coalesce(1)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = plain_ranking(rows, [tuple(r) for r in items.collect()], 3)
    found = {(r.item_id, r.rank): (r.doc_id, r.score) for r in ranked_search.search(docs, items, k=3).collect()}
    assert found == expected and ("b", 3) in found
    assert ranked_search.search(docs.limit(0), items).isEmpty() and ranked_search.search(docs, items.limit(0)).isEmpty()


def test_blocks_of_few_postings_hold_every_document(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 5)
    monkeypatch.setattr(ranked_search, "BLOCK_BITS", 2)
    terms = [[0, 1], [1], [0, 1, 2, 3, 4, 5, 6], [2], [3], [4], [5], [0, 2]]
    arrays = [pa.array(range(8)), pa.array([9] * 8), pa.array(terms, pa.list_(pa.int32())), pa.array([[1] * len(t) for t in terms])]
    batch = pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "terms", "times"])
    blocks = [*ranked_search._blocks(iter([batch, batch]), np.ones(7, np.int64), 8, 72)]
    assert [i for b in blocks for i in b.doc_ids.tolist()] == [*range(8)] * 2
    assert all(len(b.doc_ids) <= 4 and (len(b.keys) <= 6 or len(b.doc_ids) == 1) for b in blocks)


def check_packing(rows: list, expected: list[np.ndarray], capacity: int, most_padding: int) -> None:
    """``expected``: every document's ids, the last one included."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4"), r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert capacity - most_padding <= at <= capacity or at & at - 1 == 0
    found = Counter()
    for parts in pieces.values():
        # Documents that share an id are told apart by their number of tokens here.
        for tokens in {p[2] for p in parts}:
            ids = np.concatenate([p[1] for p in sorted(parts, key=lambda p: p[0]) if p[2] == tokens])
            found[ids.tobytes()] += 1
    assert found == Counter(e.astype("<u4").tobytes() for e in expected)


def test_packed_pieces_hold_each_token_once(spark, folder):
    docs = read(spark, folder, "documents")
    path = byte_bpe.default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {d: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], np.uint32) for d, t in texts.items()}
    check_packing(packing.pack(docs, path).collect(), [*ids.values()], 1024, 4)
    found = queries.packed_sequences(spark, folder).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in found)
    assert {r.doc_id: r.doc_tokens for r in found} == {d: len(i) for d, i in ids.items()}
    tokens = sum(map(len, ids.values()))
    lengths = Counter()
    for r in found:
        lengths[r.sequence_id] += r.length
    assert sum(1024 - n for n in lengths.values() if n & n - 1) < 0.002 * tokens


@pytest.mark.parametrize("capacity, slack", [(1024, 4), (64, 0), (100, 3), (1, 0)])
def test_packing_of_odd_texts(spark, odd_texts, capacity, slack):
    path = byte_bpe.default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    expected = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 7]) for t in ODD_TEXTS]
    one_task = odd_texts.coalesce(1)
    check_packing(packing.pack(one_task, path, capacity, slack, end_id=7).collect(), expected, capacity, slack)
    assert packing.pack(odd_texts.limit(0), path).isEmpty()


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum and the groups, from whole texts and every pair of tokens."""
    first = Tokenizer.from_file(byte_bpe.default_vocabulary())
    first.encode_special_tokens = True
    letters = byte_bpe.byte_letters()
    second = sp.SentencePieceProcessor(model_file=sentencepiece.default_model())
    rows, holding = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(([], [], 0, "", []))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]), np.cumsum([*map(len, b_bytes)])
        both = np.intersect1d(a_ends, b_ends)
        groups = [([], []) for _ in both]
        for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
            for i, group in zip(ids, np.searchsorted(both, ends)):
                groups[group][side].append(str(i))
        # Between two neighbouring ends of any kind stands the overlap of exactly one pair of tokens.
        ends = np.union1d(a_ends, b_ends)
        links = [*zip(np.array(a)[np.searchsorted(a_ends, ends)].tolist(), np.array(b)[np.searchsorted(b_ends, ends)].tolist())]
        holding.update({*links})
        rows.append((a, b, len(both), ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups), links))
    best = Counter()
    for (a, _), n in holding.items():
        best[a] = max(best[a], n)
    return [
        (len(a), len(b), n, len(links), sum(holding[x] == best[x[0]] for x in links), sum(holding[x] for x in links), groups)
        for a, b, n, groups, links in rows
    ]


def test_alignment_matches_whole_texts(spark, folder, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BITS", 5)  # many blocks, so counts come from several
    docs = [(r.doc_id, r.text) for r in read(spark, folder, "documents").collect()]
    found = {r.doc_id: r for r in queries.aligned_tokens(spark, folder).collect()}
    assert len(found) == len(docs)
    for (doc, _), (*numbers, groups) in zip(docs, plain_alignment([t for _, t in docs])):
        r = found[doc]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum] == numbers, doc
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_alignment_of_odd_texts(spark, odd_texts):
    rows = alignment.align(odd_texts, byte_bpe.default_vocabulary(), sentencepiece.default_model())
    found = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in alignment.link_support(rows).collect()]
    expected = plain_alignment(ODD_TEXTS)
    assert Counter(found) == Counter(row[:-1] for row in expected)
    groups = {r.groups for r in rows.collect()}
    assert {row[-1] for row in expected} == groups
    assert alignment.link_support(rows.limit(0)).isEmpty()


def test_a_vocabulary_that_changes_texts_is_refused():
    with pytest.raises(ValueError):
        byte_bpe.encoding_of(byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
