"""Case files equal their SQL, read only slices with case senders, and hold up with a hub account."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from flowrisk.plans import cases
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(cases.sender_case_files(spark, d), cases.SENDER_CASE_FILES_SQL, d)


def rewritten(spark, source: str, change) -> str:
    """A data folder whose payments are changed for the test."""
    folder = tempfile.mkdtemp(prefix="flowrisk-cases-")
    change(spark.read.parquet(f"{source}/payments.parquet")).write.parquet(f"{folder}/payments.parquet")
    return folder
