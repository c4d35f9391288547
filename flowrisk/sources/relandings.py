"""Load a feed whose files land again, corrected or broken.

A landing is one file at one time.  Of each file the latest valid landing
counts, and it counts whole.  Landings may be handed over one by one or many at
once, in any order and repeatedly: one that is not later than the file's
counting landing changes nothing.  Rows, the list of counting landings, the
account-day summary and the invalid lines of rejected landings appear together,
as one version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowrisk.functions.calendar import DEFAULT_CUTOFF, in_main_period
from flowrisk.functions.feed_rules import invalid_reason, typed_columns
from flowrisk.operators.aggregates import account_day_stats
from flowrisk.operators.joins import join_on_keys
from flowrisk.session import materialize
from flowrisk.sources.feed import with_fields
from flowrisk.sources.tables import ACCOUNT_DAY_SCHEMA, FEED_LINES_SCHEMA, PAYMENTS_SCHEMA, conform
from flowrisk.sources.versions import VersionedTable

_LANDING = [f for f in FEED_LINES_SCHEMA.fields if f.name in ("file_name", "landed_at")]
LANDINGS_SCHEMA = T.StructType(_LANDING)
LANDED_PAYMENTS_SCHEMA = T.StructType([f for f in FEED_LINES_SCHEMA.fields if f.name != "line"] + PAYMENTS_SCHEMA.fields[1:])
INVALID_LINES_SCHEMA = T.StructType([*_LANDING, T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType())])
LANDING = LANDINGS_SCHEMA.names
DAY_KEYS = ACCOUNT_DAY_SCHEMA.names[:3]
DAY_COUNTS = ACCOUNT_DAY_SCHEMA.names[3:]


def _parsed(feed_lines: DataFrame) -> DataFrame:
    """Data lines, each once, with their typed columns and the first rule they break."""
    lines = feed_lines.where((F.col("line_no") > 1) & (F.col("line") != "")).distinct()
    fields = F.col("fields")
    return with_fields(lines).select(*LANDING, "line_no", invalid_reason(fields).alias("reason"), *typed_columns(fields))


class RelandingLoad:
    """The payments of a relanding feed, stored below ``path``.

    ``cutoff`` ends the period that the account-day summary covers; keep it the
    same for one ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff=DEFAULT_CUTOFF):
        self.table, self.cutoff = VersionedTable(spark, path), cutoff

    def _read(self, parts: dict, name: str, schema: T.StructType) -> DataFrame:
        return self.table.read(parts.get(name, []), schema)

    def _payments(self, parts: dict) -> DataFrame:
        """Rows of counting landings; folders may also hold rows of landings that were replaced later."""
        return join_on_keys(
            self._read(parts, "payments", LANDED_PAYMENTS_SCHEMA), self._read(parts, "landings", LANDINGS_SCHEMA), LANDING, "left_semi"
        )

    def process(self, feed_lines: DataFrame) -> None:
        """Take in all landings among ``feed_lines`` (file_name, line_no, landed_at, line), or none if stopped."""
        version, parts = self.table.current()
        known = self._read(parts, "landings", LANDINGS_SCHEMA)
        parsed = materialize(_parsed(feed_lines))
        invalid = parsed.where("reason is not null").select(*LANDING, "line_no", "reason")
        landings = feed_lines.select(*LANDING).distinct()
        valid = join_on_keys(landings, invalid.select(*LANDING).distinct(), LANDING, "left_anti")
        # A file's latest valid landing, unless the one that counts already is as late.
        latest = valid.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
        latest = latest.groupBy("file_name").agg(F.max(F.struct("landed_at", "known")).alias("last"))
        latest = materialize(latest.select("file_name", "last.*"))
        counting = latest.where("not known").select(*LANDING)
        payments = join_on_keys(parsed.drop("reason"), counting, LANDING, "left_semi")
        added = self.table.write(conform(payments, LANDED_PAYMENTS_SCHEMA), "payments")

        replaced = join_on_keys(known, counting.select("file_name"), ["file_name"], "left_semi")
        gone = join_on_keys(self._read(parts, "payments", LANDED_PAYMENTS_SCHEMA), replaced, LANDING, "left_semi")
        summary = self._changed_summary(parts, gone, self.table.read([added], LANDED_PAYMENTS_SCHEMA))
        seen = self._read(parts, "invalid_lines", INVALID_LINES_SCHEMA)
        news = join_on_keys(invalid, seen.select(*LANDING).distinct(), LANDING, "left_anti")
        self.table.commit(version, {
            "payments": [*parts.get("payments", []), added],
            "landings": [self.table.write(latest.select(*LANDING), "landings")],
            "account_days": [self.table.write(summary, "account-days")],
            "invalid_lines": [*parts.get("invalid_lines", []), self.table.write(news, "invalid-lines")],
        })

    def _changed_summary(self, parts: dict, gone: DataFrame, added: DataFrame) -> DataFrame:
        """The stored summary less the account-days of ``gone`` payments, plus those of ``added`` ones."""
        counted = in_main_period(self.cutoff)
        less = account_day_stats(gone.where(counted)).select(*DAY_KEYS, *[(-F.col(c)).alias(c) for c in DAY_COUNTS])
        changes = self._read(parts, "account_days", ACCOUNT_DAY_SCHEMA).unionByName(less)
        changes = changes.unionByName(account_day_stats(added.where(counted)))
        totals = changes.groupBy(*DAY_KEYS).agg(*[F.sum(c).alias(c) for c in DAY_COUNTS])
        return conform(totals.where(F.col(DAY_COUNTS[0]) > 0), ACCOUNT_DAY_SCHEMA)

    def compact(self) -> None:
        """Write the counting rows into one folder, without those that were replaced."""
        version, parts = self.table.current()
        self.table.commit(version, parts | {"payments": [self.table.write(self._payments(parts), "payments")]})

    def payments(self) -> DataFrame:
        """One row for each data line of the counting landings."""
        return self._payments(self.table.current()[1])

    def account_days(self) -> DataFrame:
        """Payments and labelled payments per day and sender before the cutoff."""
        return self._read(self.table.current()[1], "account_days", ACCOUNT_DAY_SCHEMA)

    def invalid_lines(self) -> DataFrame:
        """Every invalid line of every rejected landing, with the first rule it breaks."""
        return self._read(self.table.current()[1], "invalid_lines", INVALID_LINES_SCHEMA)
