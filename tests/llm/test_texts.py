"""Operators that change, encode or score texts: round trips, planted cases and held-out accuracy."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowrisk.llm import language_model, line_dedup, queries, sentencepiece, toxicity, warc
from flowrisk.llm.common import read
from tests.conftest import data_dir
from tests.llm.conftest import ODD_ROWS

MODEL = sentencepiece.default_model()
# Made up for the tests: pieces that make awkward texts when strung together.
BITS = ["the", " ", "  ", "a", "aa", "ing", "\n", "é", "２", "▁", "lo", "tion", " of", "日本", "\x00", "<s>", " " * 9]


def awkward(seed: int, pieces: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(BITS) for _ in range(pieces))


def test_ids_are_those_of_the_model(spark):
    texts = {i: awkward(i, 15 * i) for i in range(40)} | {40: "ab" * 3000, 41: "", 42: " "}
    docs = spark.createDataFrame([*texts.items(), (43, None), (40, texts[40])], "doc_id long, text string")
    encoder = sentencepiece.Encoder(sentencepiece.read_model(MODEL)).model
    rows = sentencepiece.encode(docs, MODEL, giant=100, chunk=64).collect()
    assert len(rows) == 45
    assert all(r.ids == (encoder.encode(texts[r.doc_id]) if r.doc_id != 43 else None) for r in rows)


def test_decoding_restores_every_document(spark, folder):
    docs = read(spark, folder, "documents")
    assert sentencepiece.round_trip(docs, MODEL).where("restored").count() == docs.count()


def test_texts_are_encoded_and_decoded_by_one_python_worker(spark, folder):
    coded = sentencepiece.round_trip(read(spark, folder, "documents"), MODEL)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def test_decoded_texts_of_long_and_short_documents(spark):
    texts = {1: awkward(1, 15), 2: awkward(2, 300), 3: "", 4: None}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    decode = sentencepiece.Encoder(sentencepiece.read_model(MODEL)).model.decode
    rows = sentencepiece.encode(docs, MODEL, giant=100, chunk=64, decoded=True).collect()
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: None if r.ids is None else decode(r.ids) for r in rows}
    assert {r.doc_id for r in rows if r.text is None} == {4}


def test_odd_rows_are_encoded(spark, odd_docs):
    assert sentencepiece.round_trip(odd_docs, MODEL).where("restored").count() == len(ODD_ROWS)
    assert sentencepiece.round_trip(odd_docs.limit(0), MODEL).isEmpty()


def test_language_model_prefers_text_to_shuffled_letters(spark, folder):
    docs = read(spark, folder, "documents").where("text is not null")
    known, unseen = docs.where("doc_id % 5 != 0"), docs.where("doc_id % 5 = 0 and length(text) > 200").limit(60).collect()
    model = language_model.train(language_model.encoded(known, MODEL), sentencepiece.vocabulary_size(MODEL), rounds=3)
    draw = random.Random(0)
    shuffled = [(r.doc_id, "".join(draw.sample(r.text, len(r.text)))) for r in unseen]
    tokens = lambda rows: language_model.encoded(spark.createDataFrame(rows, "doc_id long, text string"), MODEL)
    score = lambda rows: {r.doc_id: r.score for r in language_model.score(tokens(rows), model).collect()}
    clean, noise = score([(r.doc_id, r.text) for r in unseen]), score(shuffled)
    assert sum(clean[i] > noise[i] for i in clean) >= 0.95 * len(clean)


def test_language_model_prefers_text_to_shuffled_words(spark):
    # Made up for the test: each word follows from the one before, and all words begin and end alike.
    order = [f"st{a}{b}st" for a in "bdfgklmn" for b in "aou"]
    draw = random.Random(0)
    texts = {i: [order[(i + j) % len(order)] for j in range(40 + i % 7)] for i in range(600)}
    texts |= {1000 + i: draw.sample(texts[i], len(texts[i])) for i in range(30)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_corpus(docs).collect()}
    assert len(found) == len(texts)
    assert all(found[i] > found[1000 + i] for i in range(30))


def test_language_model_scores_equal_a_plain_computation():
    draw = np.random.default_rng(5)
    vocabulary = language_model.vocabulary_of(draw.integers(0, 9, 300))
    weights = {name: draw.normal(0, 0.5, w.shape).astype(np.float32) for name, w in language_model.new_weights(vocabulary).items()}
    ranks = [0] * 4 + [int(r) for r in draw.choice(vocabulary.ranks, 60)] + [0] * 4

    def chance(at):
        places = [at + d for d in (-4, -3, -2, -1, 1, 2, 3, 4)]
        window = sum(weights["tokens"][ranks[p]] * w for p, w in zip(places, weights["places"])) + weights["places"][-1]
        window = [*np.clip(window, -1, 1)[:-1], 1]
        own = vocabulary.classes[ranks[at]]
        classes = np.exp(weights["classes"] @ window)
        members = np.exp(weights["members"] @ window)
        share = members[ranks[at]] / members[vocabulary.starts[own] : vocabulary.starts[own + 1]].sum()
        return classes[own] / classes.sum() * share / (vocabulary.unseen if ranks[at] == max(vocabulary.ranks) else 1)

    found = language_model._log_chances(language_model.Model(vocabulary, weights), np.array(ranks))
    assert np.allclose(found[4:-4], [np.log(chance(at)) for at in range(4, 64)], atol=1e-4)


def test_language_model_of_odd_rows(spark, odd_docs, monkeypatch):
    rows = {(r.doc_id, r.n_bytes): r.score for r in language_model.score_corpus(odd_docs, rounds=1).collect()}
    assert rows[1, 0] is None and rows[2, 0] is None and rows[5, 5000] < 0
    vocabulary = language_model.vocabulary_of(np.array([0, 5, 2, 9, 0]))
    model = language_model.Model(vocabulary, language_model.new_weights(vocabulary))
    model.weights["members"][:] = np.random.default_rng(0).normal(size=model.weights["members"].shape)
    stream = np.array([0] * 4 + [1, 2, 3, 4] * 12 + [1, 2] + [0] * 4)
    whole = language_model._log_chances(model, stream)
    assert np.count_nonzero(whole) == 50
    monkeypatch.setattr(language_model, "STEP", 16)  # a text in many pieces has the same windows
    assert np.allclose(language_model._log_chances(model, stream), whole, atol=1e-5)
    each = [language_model._log_chances(model, np.array([0] * 4 + [rank] + [0] * 4))[4] for rank in vocabulary.ranks]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-5)
    assert language_model.score_corpus(odd_docs.limit(0)).isEmpty()


def test_toxicity_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(read(spark, folder, "labels"), "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in scored.collect())
    assert counts[1, 1] >= 0.8 * (counts[1, 0] + counts[1, 1])
    assert counts[0, 1] <= 0.01 * counts[0, 0]


def test_folding_exceptions_and_length(spark):
    assert toxicity.fold("Ｉԁіоt 1d10t, IDÍOT!") == ["idiot", "idiot", "idiot"]
    lexicon = toxicity.Lexicon({" clown ": 2.0, " idio": 3.0}, frozenset({"clown fish"}))
    weigh = lambda text: toxicity.weigh(lexicon.automaton(), lexicon.exceptions, toxicity.fold(text))
    assert weigh("a clown fish swims") == 0 == weigh("") == weigh("the clowns")
    assert weigh("you clown") > 0 and weigh("idiotic") > weigh("clown")
    assert weigh("clown " + "word " * 500) < weigh("clown " + "word " * 5)


def test_few_labels_still_tell_toxic_documents(spark):
    folder = data_dir("sf0.001")
    scored = queries.toxicity_scores(spark, folder).join(read(spark, folder, "labels"), "doc_id")
    mean = {(r.held_out, r.toxic): r.mean for r in scored.groupBy("held_out", "toxic").agg(F.avg("score").alias("mean")).collect()}
    assert mean[False, 1] > 2 * mean[False, 0] and mean[True, 1] > 2 * mean[True, 0]
    assert scored.where("toxic = 0 and predicted = 1").isEmpty()


def test_toxicity_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (4, None), (99, 1), (4, 5)], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        lexicon = toxicity.learn_lexicon(odd_docs, marks)
        assert odd_docs.where(toxicity.toxicity_score(lexicon) < 0.3).count() == len(ODD_ROWS)


def passage(name: str, lines: int, words: int = 10) -> list[str]:
    return [" ".join(f"{name}{i}w{w}" for w in range(words)) for i in range(lines)]


def test_later_copies_of_passages_go(spark):
    shared, short = passage("s", 7), passage("k", 4)
    texts = {
        1: ["one", *shared, "two"],
        2: [*shared, "three", *short],
        3: ["four", "", " " + shared[0] + "\t", "", *shared[1:], "five"],
        4: [*short, "six"],
        5: shared,
        6: [*shared[1:6], "seven"],
        7: [*passage("l", 1, 60), "eight"],
        8: ["nine", *passage("l", 1, 60)],
        9: ["x y"] * 100,
    }
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    left = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == {
        1: texts[1], 2: ["three", *short], 3: ["four", "", "", "five"], 4: texts[4], 6: ["seven"], 7: texts[7], 8: ["nine"], 9: ["x y"] * 25,
    }


def test_line_dedup_of_odd_rows(spark, odd_docs):
    kept = line_dedup.remove_repeated_lines(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(ODD_ROWS)
    assert line_dedup.remove_repeated_lines(odd_docs.limit(0)).isEmpty()


def test_archives_give_every_page_back(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in read(spark, folder, "pages").collect()}
    largest = {}
    for page, html in pages.items():
        largest[html] = max(page, largest.get(html, page))
    found = {r.page_id: tuple(r)[1:5] for r in queries.warc_round_trip(spark, folder).collect()}
    expected = {}
    for page, html in pages.items():
        revisit = len(html) >= 1000 and largest[html] != page
        expected[page] = (len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", largest[html] if revisit else None)
    assert found == expected


def test_archives_of_odd_pages(spark, tmp_path):
    html = "<p>WARC/1.1\r\n\r\n" + "é" * 600
    rows = [(1, None, html), (None, "a b\r\nc", html), (2, "u", html), (2, "u", html), (3, None, None), (3, "", "")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    records = warc.read_archives(spark, f"{tmp_path}/a", with_payload=True).collect()
    assert Counter(r.type for r in records) == {"response": 4, "revisit": 2}
    assert {r.payload.decode() for r in records if r.type == "response"} == {html, ""}
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").isEmpty()


def record(text: str) -> bytes:
    digest = hashlib.sha1(text.encode()).hexdigest()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(text)}\r\n\r\n"
    return f"{head}{text}\r\n\r\n".encode()


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "members"])
def test_damaged_archives_are_salvaged(spark, tmp_path, pack):
    # Made up for the test: one record overwritten in the middle, one cut short, garbage between two others.
    good = [pack(record(f"page {i} " + " ".join(str(j * j * (i + 7)) for j in range(200)))) for i in range(6)]
    damaged = good[1][:150] + bytes(20) + good[1][170:]
    archive = b"".join([good[0], damaged, good[2], good[3][:-40], good[4], b"garbage", good[5]])
    (tmp_path / "a.warc").write_bytes(archive)
    rows = warc.read_archives(spark, str(tmp_path), with_payload=True).collect()
    assert [r.payload[:6].decode() for r in rows if r.type == "response"] == ["page 0", "page 2", "page 4", "page 5"]
    gaps = [(r.at, r.bytes) for r in rows if r.type == "quarantined"]
    assert [size for _, size in gaps] == [len(damaged), len(good[3]) - 40, 7]
    assert sum(r.bytes for r in rows) == len(archive)


def test_one_damaged_record_does_not_cost_its_gzip_member(spark, tmp_path):
    # Made up for the test: archives of one member, with a record overwritten, cut short, and overwritten after packing.
    good = [record(f"page {i} " + " ".join(str(j * j * (i + 7)) for j in range(2000))) for i in range(6)]
    whole = gzip.compress(b"".join([*good[:2], good[2][:150] + bytes(20) + good[2][170:], *good[3:]]))
    packed = gzip.compress(b"".join(good))
    at = len(packed) * 3 // 4
    archives = {"a": whole, "b": packed[:at] + gzip.compress(good[0]), "c": packed[:at] + b"\xff" * 200 + packed[at + 200 :]}
    for name, archive in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(archive)
    found = {name: [] for name in archives}
    for r in warc.read_archives(spark, str(tmp_path), with_payload=True).collect():
        found[r.file[-9]].append((r.payload or b"gap")[:6].decode())
    pages = [f"page {i}" for i in range(6)]
    assert found["a"] == [*pages[:2], "gap", *pages[3:]]
    assert found["b"] == [*pages[:4], "gap", "page 0"]
    assert found["c"] == [*pages[:4], "gap"]
