"""Tables that the operators are tried on."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir

# Made up for the tests: empty, blank, null and repeated texts, repeated and missing ids, a text of one long word.
ODD_ROWS = [(1, ""), (2, None), (3, " \t "), (4, "one"), (4, "one"), (None, "one two"), (5, "x" * 5000), (6, "one two three")]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, "a", "b", 0, 7) for i, t in ODD_ROWS]
    names = "doc_id long, text string, doc_key string, hits string, n long, score int"
    return spark.createDataFrame(rows, names)
