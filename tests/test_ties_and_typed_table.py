"""The range of results over tied rows, and the typed table with bounded text."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowrisk.plans import ties, typed_table
from flowrisk.sources.tables import read_payments
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tie_range_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(ties.risk_tie_range(spark, folder), ties.RISK_TIE_RANGE_SQL, folder)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_typed_table_holds_payments_once(spark, request, scale):
    folder = request.getfixturevalue(scale)
    for _ in range(2):
        assert_matches_sql(typed_table.typed_payments_table(spark, folder), typed_table.TYPED_PAYMENTS_TABLE_SQL, folder)


def test_typed_table_refuses_long_text_and_stays_as_it_was(spark, odd):
    name, folder = "typed_table_test.payments", os.path.join(tempfile.mkdtemp(prefix="flowrisk-typed-"), "payments")
    payments = read_payments(spark, odd)
    rows = typed_table.replace_payments_table(spark, payments, name, folder).count()
    columns = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    assert all(c in columns for c in ("from_bank VARCHAR(20)", "to_account VARCHAR(40)", "payment_format VARCHAR(30)"))
    long = payments.withColumn("from_bank", F.lit("ü" * 21))
    with pytest.raises(Exception, match="(?i)exceeds.*length|length.*limit"):
        typed_table.replace_payments_table(spark, long, name, folder)
    assert spark.table(name).count() == rows
    fitting = payments.limit(1).withColumn("from_bank", F.lit("ü" * 20))
    assert typed_table.replace_payments_table(spark, fitting, name, folder).first().from_bank == "ü" * 20
    assert [t.name for t in spark.catalog.listTables("typed_table_test")] == ["payments"]
