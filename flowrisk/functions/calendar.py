"""Calendar helpers on wall-clock (time-zone free) payment times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The main period ends, and the sparse tail begins, at midnight on this date.
DEFAULT_CUTOFF = dt.datetime(2022, 9, 11, 0, 0)


def cutoff_literal(cutoff: dt.datetime | dt.date | str = DEFAULT_CUTOFF) -> Column:
    """The cutoff as a TIMESTAMP_NTZ literal, so comparisons never shift by a zone."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    elif isinstance(cutoff, dt.date) and not isinstance(cutoff, dt.datetime):
        cutoff = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    return F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def calendar_date(time_col: str | Column = "transaction_time") -> Column:
    """The calendar date of a wall-clock time (NULL stays NULL)."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.to_date(c)


def in_main_period(cutoff=DEFAULT_CUTOFF, time_col: str = "transaction_time") -> Column:
    """Strictly before the cutoff; NULL times are in neither period."""
    return F.col(time_col) < cutoff_literal(cutoff)


def in_tail(cutoff=DEFAULT_CUTOFF, time_col: str = "transaction_time") -> Column:
    """At or after the cutoff; a payment at exactly the cutoff minute is tail."""
    return F.col(time_col) >= cutoff_literal(cutoff)


def period_label(cutoff=DEFAULT_CUTOFF, time_col: str = "transaction_time") -> Column:
    return (
        F.when(in_main_period(cutoff, time_col), F.lit("main"))
        .when(in_tail(cutoff, time_col), F.lit("tail"))
    )


def whole_minutes(later: str, earlier: str) -> Column:
    """Whole minutes from one wall-clock time to a later one, rounded down."""
    parts = (("DAY", 1440), ("HOUR", 60), ("MINUTE", 1))
    return F.expr(" + ".join(f"extract({part} FROM {later} - {earlier}) * {n}L" for part, n in parts))


def microseconds(time: str) -> Column:
    """A wall-clock time as microseconds since 1970, whatever the session's time zone."""
    parts = (("DAY", 86_400_000_000), ("HOUR", 3_600_000_000), ("MINUTE", 60_000_000), ("SECOND", 1_000_000))
    since = f"{time} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(" + ".join(f"CAST(extract({part} FROM {since}) * {n}L AS BIGINT)" for part, n in parts))
