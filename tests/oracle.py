"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("payments", "daily_sender_stats", "feed_lines", "result_exports")


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", "" if v is None else "x" + str(v)) if v is not None else ("n",)


def normalized_rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """The Spark DataFrame holds exactly the rows (and column names) of the SQL."""
    names, expected = run_sql(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    else:
        a, e = normalized_rows(actual), normalized_rows(expected)
        if a != e:
            missing = [r for r in e if r not in a][:5]
            extra = [r for r in a if r not in e][:5]
            raise AssertionError(
                f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
            )
