"""Jobs do no more work for each row when tables grow, and give the same results."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowrisk import session
from flowrisk.operators import graph
from flowrisk.plans import checks
from flowrisk.sources.tables import PAYMENTS_SCHEMA
from tests.conftest import data_dir


def test_settled_components_take_no_further_round(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(1) or session.materialize(df))
    edges = spark.range(1, 50).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    members = graph.connected_components(spark.range(60).withColumnRenamed("id", "node"), edges)
    assert {tuple(r) for r in members.collect()} == {(n, 0 if n < 50 else n) for n in range(60)}
    assert len(stored) == 1


def test_a_chain_is_one_component(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    members = graph.connected_components(spark.range(41).withColumnRenamed("id", "node"), edges)
    assert {r.component for r in members.collect()} == {0} and members.count() == 41


def test_stored_tables_are_compressed_columns(spark):
    stored = session.materialize(spark.range(1000).withColumn("text", F.lit("the same text in each row")))
    assert all(f.endswith(".parquet") for f in stored.inputFiles()) and stored.inputFiles()
    assert stored.count() == 1000


def test_reach_follows_links_that_repeat(spark):
    links = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (2, 3), (3, 4), (4, 5)], "src long, dst long")
    seeds = spark.createDataFrame([(1,)], "node long")
    reached = graph.reach_downstream(seeds, links, 3)
    assert sorted(map(tuple, reached.collect())) == [(1, 1), (2, 2), (3, 3)]


def test_loops_join_the_links_once(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2), (5, 6)], "src long, dst long")
    loops = graph.closed_loops(links)
    assert sorted(map(tuple, loops.collect())) == [(1, 0, 1), (2, 1, 1), (3, 1, 1)]
    plan = loops._jdf.queryExecution().optimizedPlan().toString()
    assert "__key_" not in plan


def test_copies_are_found_with_any_number_of_repeated_hashes(spark, monkeypatch):
    d = data_dir("odd")
    report = lambda: sorted(map(tuple, checks.rerun_duplicate_report(spark, d).collect()))
    few = report()
    monkeypatch.setattr(checks, "MAX_REPEATED_HASHES", 0)
    assert few and report() == few


def test_copies_are_removed_with_any_number_of_repeated_hashes(spark, monkeypatch):
    d = data_dir("odd")
    few = checks.payments_dedup(spark, d)
    monkeypatch.setattr(checks, "MAX_REPEATED_HASHES", 0)
    many = checks.payments_dedup(spark, d)
    assert few.exceptAll(many).isEmpty() and few.count() == many.count()


def test_only_possible_copies_are_grouped_when_many_hashes_repeat(spark, monkeypatch):
    monkeypatch.setattr(checks, "MAX_REPEATED_HASHES", 0)
    columns = {f.name: F.lit(None).cast(f.dataType) for f in PAYMENTS_SCHEMA}
    columns |= {"transaction_id": F.col("id"), "from_account": (F.col("id") % 4990).cast("string")}
    payments = spark.range(5000).select(*[value.alias(name) for name, value in columns.items()])
    candidates, singles = checks.repeated_candidates(payments)
    assert 20 <= candidates.count() < 30
    assert candidates.unionByName(singles).exceptAll(payments).isEmpty() and candidates.count() + singles.count() == 5000
    assert checks.deduplicate(payments).agg(F.count("*"), F.max("transaction_id")).first() == (4990, 4989)
