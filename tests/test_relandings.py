"""Files that land again: each file's latest valid landing counts, whatever the order and however often it is read."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest
from flowrisk.sources.relandings import RelandingLoad
from flowrisk.sources.versions import ConcurrentWriteError
from tests.conftest import data_dir


def account_days(expected: dict) -> dict:
    days = defaultdict(lambda: [0, 0])
    for _, fields in expected.values():
        time = dt.datetime.strptime(fields[0], "%Y/%m/%d %H:%M")
        if time < dt.datetime(2022, 9, 11):
            days[time.date(), fields[1], fields[2]][0] += 1
            days[time.date(), fields[1], fields[2]][1] += int(fields[10])
    return {key: tuple(n) for key, n in days.items()}


def new_load(spark) -> RelandingLoad:
    return RelandingLoad(spark, os.path.join(tempfile.mkdtemp(prefix="flowrisk-relandings-"), "payments"))


def test_corrected_broken_and_emptied_files(spark):
    # Made up for the test: one file lands four times, another only broken.
    def lines(name: str, hour: int, *data: str) -> list[tuple]:
        at = dt.datetime(2022, 9, 1, hour)
        return [(name, i, at, line) for i, line in enumerate(["header", *data], 1)]

    good = "2022/9/1 7:5,001,A,02,B,1.005,Euro,1,Euro,Cash,{}"
    schema = "file_name string, line_no long, landed_at timestamp_ntz, line string"
    steps = [
        (lines("a", 1, good.format(0), good.format(0)), [0, 0]),
        (lines("a", 3, good.format(1)) * 2, [1]),
        (lines("a", 2, good.format(5)), [1]),
        (lines("a", 4, good.format("yes")) + lines("b", 1, "1,2"), [1]),
        (lines("a", 5, ""), []),
    ]
    load = new_load(spark)
    for rows, labels in steps:
        load.process(spark.createDataFrame(rows, schema))
        assert [r.is_laundering for r in load.payments().collect()] == labels
        assert [r.daily_laundering_count for r in load.account_days().collect()] == ([sum(labels)] if labels else [])
    assert sorted((r.file_name, r.line_no, r.reason) for r in load.invalid_lines().collect()) == [("a", 2, "bad_label"), ("b", 2, "field_count")]


def test_two_writers_cannot_add_the_same_version(spark):
    table = new_load(spark).table
    table.commit(0, {"x": []})
    with pytest.raises(ConcurrentWriteError):
        table.commit(0, {"x": ["lost"]})
    assert table.current() == (1, {"x": []})
