"""Jobs that run each operator over a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.llm import (
    alignment,
    byte_bpe,
    decontamination,
    language_model,
    licences,
    line_dedup,
    packing,
    ranked_search,
    repeated_bytes,
    sentencepiece,
    simhash,
    top_k,
    toxicity,
    warc,
)
from flowrisk.llm.common import read
from flowrisk.session import scratch_location

LICENCE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def sentencepiece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    model_path = model_path or sentencepiece.default_model()
    docs = read(spark, data_dir, "documents")
    return sentencepiece.round_trip(docs, model_path)


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document's tokens are from their surroundings, by a network trained on all documents."""
    return language_model.score_corpus(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id it is linked to by near-equal fingerprints."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and which items occur."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), n=10)
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifier tags in each document."""
    found = licences.scan_licences(read(spark, data_dir, "documents"), LICENCE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("bigint").alias("n_base"),
        F.try_element_at("starts", F.lit(1)).alias("first_word"),
        F.try_element_at("starts", F.lit(-1)).alias("last_word"),
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
        "open",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a lexicon learned from the labelled rows that are not held out."""
    docs = read(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, read(spark, data_dir, "labels").where(~toxicity.held_out()))
    scored = docs.select("doc_id", toxicity.held_out().alias("held_out"), toxicity.toxicity_score(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def warc_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages as WARC archives, equal pages as revisits, and list the records read back."""
    path = path or scratch_location(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("bigint")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        F.element_at(F.split("file", "/"), -1).alias("file"),
        "at",
        "bytes",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of passages of whole lines that have 50 words or more."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"), min_words=50)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return repeated_bytes.remove_repeated_strings(read(spark, data_dir, "documents"), length=400).drop("kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every fiftieth embedding."""
    rows = read(spark, data_dir, "embeddings").where(top_k.usable(F.col("embedding")))
    vectors = rows.select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by the words they share."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents' tokens in sequences of 1024: each piece's place, with a checksum in place of its ids."""
    vocabulary_path = vocabulary_path or byte_bpe.default_vocabulary()
    pieces = packing.pack(read(spark, data_dir, "documents"), vocabulary_path, capacity=1024)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / packing.WIDTH).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """How two tokenizers' ids for each document line up, with a digest in place of the groups."""
    vocabulary_path = vocabulary_path or byte_bpe.default_vocabulary()
    model_path = model_path or sentencepiece.default_model()
    rows = alignment.align(read(spark, data_dir, "documents"), vocabulary_path, model_path)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return alignment.link_support(rows.withColumn("groups_sha256", digest).drop("groups"))
