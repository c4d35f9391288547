"""The report step: lifts, side-by-side periods, the summary table and result files.

* ``risk_lift``: for each exported result file, top rate over baseline rate
  as printed (the rates are already rounded), rounded to 2 places.
* ``period_comparison``: both groups' rates and the lift for the main period
  (stored summary) and for all dates (summary plus tail).
* ``risk_summary``: the three analyses in one table, counts beside each lift.
* ``risk_results_export``: the three analyses written as headered CSV files.
* ``result_file_scan`` / ``select_report_groups``: exported files read back
  by header name, and each file's baseline and top group in report order.
A file that lacks one of its two groups is set aside and listed by
``incomplete_result_files``; a fresh analysis missing a group fails the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowrisk.functions.rates import rounded_lift
from flowrisk.operators.joins import join_on_keys
from flowrisk.plans import risk
from flowrisk.session import scratch_location
from flowrisk.sources.results import (
    analysis_of,
    file_completeness,
    read_result_lines,
    scan_result_lines,
    top_group_of,
    write_result_lines,
)
from flowrisk.sources.tables import read_result_exports

# Exported analyses: file stem and the query whose rows it holds.
EXPORTS = [
    ("large_transaction_risk", risk.large_transaction_risk),
    ("high_frequency_risk", risk.high_frequency_risk),
    ("sensitivity_analysis", risk.tail_sensitivity),
]


def result_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every exported result file, columns bound by header name."""
    return scan_result_lines(read_result_exports(spark, data_dir))


def _complete_files(scanned: DataFrame) -> DataFrame:
    return file_completeness(scanned).where("complete").select("file_name")


def incomplete_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported files lacking their baseline or their top group."""
    found = file_completeness(result_file_scan(spark, data_dir)).drop("analysis")
    files = read_result_exports(spark, data_dir).select("file_name").distinct()
    # A file of nothing but a header has no rows to judge, so the list of files decides what is reported.
    judged = files.join(found, "file_name", "left").where(~F.coalesce("complete", F.lit(False)))
    return judged.select(
        "file_name",
        analysis_of("file_name").alias("analysis"),
        F.coalesce("has_other", F.lit(False)).alias("has_other"),
        F.coalesce("has_top", F.lit(False)).alias("has_top"),
    )


def _report_rows(scanned: DataFrame) -> DataFrame:
    top = top_group_of(F.col("analysis"))
    position = F.when(F.col("group_name") == "other", F.lit(1)).when(F.col("group_name") == top, F.lit(2))
    chosen = scanned.withColumn("position", position.cast("int")).where(F.col("position").isNotNull())
    return join_on_keys(chosen, _complete_files(scanned), ["file_name"], "left_semi")


def select_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline (position 1) and top group (position 2) of each complete result file."""
    rows = _report_rows(result_file_scan(spark, data_dir))
    return rows.select(
        "file_name", "position", "group_name", "transaction_count", "laundering_count", "laundering_rate_pct"
    ).orderBy("file_name", "position")


def risk_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rate over baseline rate per complete result file, as the report prints it."""
    rows = _report_rows(result_file_scan(spark, data_dir))
    per_file = rows.groupBy("file_name").agg(
        F.max(F.when(F.col("position") == 1, F.col("laundering_rate_pct"))).alias("other_rate_pct"),
        F.max(F.when(F.col("position") == 2, F.col("laundering_rate_pct"))).alias("top_rate_pct"),
    )
    return per_file.withColumn("lift", rounded_lift("top_rate_pct", "other_rate_pct"))


def _group_pairs(tagged: DataFrame, key: str, expected: list[str], top_name: str) -> DataFrame:
    """One row per ``expected`` value of ``key`` with the other and top groups' counts and rates side by side.

    Reading any of these columns fails the job if the group has no row.
    """
    spark = tagged.sparkSession
    keys = spark.createDataFrame([(e,) for e in expected], f"{key} string")
    # A row without a group for each expected key, so that an analysis without any result is noticed too.
    rows = tagged.unionByName(keys, allowMissingColumns=True)

    def pick(group: str, col: str) -> F.Column:
        chosen = F.col("group_type") == group
        missing = F.raise_error(F.concat(F.lit(f"missing group {group} of "), F.col(key)))
        value = F.max(F.when(chosen, F.col(col)))
        return F.when(F.count(F.when(chosen, 1)) == 0, missing).otherwise(value)

    columns = ("count", "transaction_count"), ("laundering_count", "laundering_count"), ("rate_pct", "laundering_rate_pct")
    return rows.groupBy(key).agg(
        *[pick(group, col).alias(f"{prefix}_{name}") for prefix, group in (("other", "other"), ("top", top_name)) for name, col in columns]
    )


def _tag(df: DataFrame, key: str, value: str, type_col: str) -> DataFrame:
    return df.select(F.lit(value).alias(key), F.col(type_col).alias("group_type"), "transaction_count",
                     "laundering_count", "laundering_rate_pct")


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and high-frequency rates with the lift, main period and all dates."""
    tagged = _tag(risk.high_frequency_risk(spark, data_dir), "period", "main", "frequency_type").unionByName(
        _tag(risk.tail_sensitivity(spark, data_dir), "period", "all", "frequency_type")
    )
    pairs = _group_pairs(tagged, "period", ["main", "all"], "high_frequency")
    return pairs.select(
        "period",
        F.col("other_rate_pct"),
        F.col("top_rate_pct").alias("high_frequency_rate_pct"),
        rounded_lift("top_rate_pct", "other_rate_pct").alias("lift"),
    ).orderBy(F.col("period").desc())


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three analyses side by side: counts, baseline and top rates, lift."""
    return side_by_side(
        risk.large_transaction_risk(spark, data_dir), risk.high_frequency_risk(spark, data_dir), risk.tail_sensitivity(spark, data_dir)
    )


def side_by_side(large_payments: DataFrame, busy_senders: DataFrame, with_tail: DataFrame) -> DataFrame:
    """One row for each of the three analyses; an analysis without one of its groups fails the job."""
    parts = [
        _tag(large_payments, "analysis", "large_transaction_risk", "amount_type")
        .withColumn("group_type", F.when(F.col("group_type") == "large", "top").otherwise(F.col("group_type"))),
        _tag(busy_senders, "analysis", "high_frequency_risk", "frequency_type"),
        _tag(with_tail, "analysis", "tail_sensitivity", "frequency_type"),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn(
        "group_type", F.when(F.col("group_type") == "high_frequency", "top").otherwise(F.col("group_type"))
    )
    pairs = _group_pairs(tagged, "analysis", ["large_transaction_risk", "high_frequency_risk", "tail_sensitivity"], "top")
    order = F.when(F.col("analysis") == "large_transaction_risk", 1).when(
        F.col("analysis") == "high_frequency_risk", 2).otherwise(3)
    return pairs.select(
        "analysis",
        F.col("other_count").cast("long"),
        F.col("other_laundering_count").cast("long"),
        "other_rate_pct",
        F.col("top_count").cast("long"),
        F.col("top_laundering_count").cast("long"),
        "top_rate_pct",
        rounded_lift("top_rate_pct", "other_rate_pct").alias("lift"),
    ).orderBy(order)


def _csv_lines(result: DataFrame, file_name: str) -> DataFrame:
    """Header line then one line per row: plain integers, rates to four places, NULL empty."""
    def text(field) -> F.Column:
        if field.name == "laundering_rate_pct":
            value = F.format_string("%.4f", F.col(field.name))
        else:
            value = F.col(field.name).cast("string")
        return F.coalesce(value, F.lit(""))

    fields = result.schema.fields
    header = ",".join(f.name for f in fields)
    type_col = fields[0].name
    body = result.select(
        F.lit(file_name).alias("file_name"),
        F.concat_ws(",", *[text(f) for f in fields]).alias("line"),
        F.col(type_col).alias("__group"),
    )
    # A result holds one row per group, so ordering it in a single window is cheap.
    numbered = body.withColumn(
        "line_no", (F.row_number().over(Window.orderBy(F.col("__group").asc())) + 1).cast("long")
    ).drop("__group")
    head = result.sparkSession.createDataFrame([(file_name, 1, header)], "file_name string, line_no long, line string")
    return head.unionByName(numbered.select("file_name", "line_no", "line"))


def risk_results_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the three analyses as headered CSV files; return every written line."""
    folder = output_dir or scratch_location(spark, "risk-results")
    return export_results(spark, {f"{stem}.csv": query(spark, data_dir) for stem, query in EXPORTS}, folder)


def export_results(spark: SparkSession, results: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each result as the headered CSV file of that name in ``folder``; return every written line."""
    lines = reduce(DataFrame.unionByName, [_csv_lines(result, name) for name, result in results.items()])
    write_result_lines(spark, lines, folder, [*results])
    return read_result_lines(spark, folder, [*results])


_SCAN_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM result_exports),
h AS (
  SELECT file_name,
         list_transform(string_split(line, ','), lambda x: CASE x WHEN '交易总数' THEN 'transaction_count'
                                                            WHEN '洗钱交易数' THEN 'laundering_count'
                                                            WHEN '洗钱率%' THEN 'laundering_rate_pct' ELSE x END) AS names
  FROM l WHERE line_no = 1
),
b AS (SELECT l.file_name, string_split(l.line, ',') AS f, h.names FROM l JOIN h USING (file_name) WHERE l.line_no > 1)
SELECT file_name,
       regexp_replace(regexp_replace(file_name, '^.*/', ''), '\.csv$', '') AS analysis,
       coalesce(f[nullif(list_position(names, 'amount_type'), 0)], f[nullif(list_position(names, 'frequency_type'), 0)])
         AS group_name,
       TRY_CAST(f[nullif(list_position(names, 'account_day_count'), 0)] AS BIGINT) AS account_day_count,
       TRY_CAST(f[nullif(list_position(names, 'transaction_count'), 0)] AS BIGINT) AS transaction_count,
       TRY_CAST(f[nullif(list_position(names, 'laundering_count'), 0)] AS BIGINT) AS laundering_count,
       TRY_CAST(f[nullif(list_position(names, 'laundering_rate_pct'), 0)] AS DOUBLE) AS laundering_rate_pct
FROM b
"""

RESULT_FILE_SCAN_SQL = _SCAN_SQL

_CHOSEN_SQL = f"""
WITH s AS ({_SCAN_SQL}),
c AS (
  SELECT *, CASE WHEN group_name = 'other' THEN 1
                 WHEN group_name = CASE WHEN analysis = 'large_transaction_risk' THEN 'large' ELSE 'high_frequency' END
                 THEN 2 END AS position
  FROM s
),
complete AS (SELECT file_name FROM c GROUP BY 1 HAVING count(*) FILTER (WHERE position = 1) > 0
                                                   AND count(*) FILTER (WHERE position = 2) > 0)
SELECT c.* FROM c JOIN complete USING (file_name) WHERE position IS NOT NULL
"""

SELECT_REPORT_GROUPS_SQL = f"""
SELECT file_name, position::INTEGER AS position, group_name, transaction_count, laundering_count, laundering_rate_pct
FROM ({_CHOSEN_SQL}) ORDER BY file_name, position
"""


def _lift_sql(top: str, base: str) -> str:
    ut, ub = f"round({top} * 10000)::HUGEINT", f"round({base} * 10000)::HUGEINT"
    return f"CASE WHEN {ub} = 0 OR {ub} IS NULL THEN NULL ELSE ((200 * {ut} + {ub}) // (2 * {ub}))::DOUBLE / 100 END"


RISK_LIFT_SQL = f"""
SELECT file_name, max(laundering_rate_pct) FILTER (WHERE position = 1) AS other_rate_pct,
       max(laundering_rate_pct) FILTER (WHERE position = 2) AS top_rate_pct,
       {_lift_sql('max(laundering_rate_pct) FILTER (WHERE position = 2)', 'max(laundering_rate_pct) FILTER (WHERE position = 1)')}
         AS lift
FROM ({_CHOSEN_SQL}) GROUP BY 1
"""

PERIOD_COMPARISON_SQL = f"""
WITH t AS (
  SELECT 'main' AS period, frequency_type, laundering_rate_pct FROM ({risk.HIGH_FREQUENCY_RISK_SQL})
  UNION ALL
  SELECT 'all', frequency_type, laundering_rate_pct FROM ({risk.TAIL_SENSITIVITY_SQL})
),
p AS (
  SELECT period, max(laundering_rate_pct) FILTER (WHERE frequency_type = 'other') AS o,
         max(laundering_rate_pct) FILTER (WHERE frequency_type = 'high_frequency') AS h
  FROM t GROUP BY 1
)
SELECT period, o AS other_rate_pct, h AS high_frequency_rate_pct, {_lift_sql('h', 'o')} AS lift
FROM p ORDER BY period DESC
"""

RISK_SUMMARY_SQL = f"""
WITH t AS (
  SELECT 1 AS k, 'large_transaction_risk' AS analysis, CASE amount_type WHEN 'other' THEN 'other' ELSE 'top' END AS g,
         transaction_count, laundering_count, laundering_rate_pct FROM ({risk.LARGE_TRANSACTION_RISK_SQL})
  UNION ALL
  SELECT 2, 'high_frequency_risk', CASE frequency_type WHEN 'other' THEN 'other' ELSE 'top' END,
         transaction_count, laundering_count, laundering_rate_pct FROM ({risk.HIGH_FREQUENCY_RISK_SQL})
  UNION ALL
  SELECT 3, 'tail_sensitivity', CASE frequency_type WHEN 'other' THEN 'other' ELSE 'top' END,
         transaction_count, laundering_count, laundering_rate_pct FROM ({risk.TAIL_SENSITIVITY_SQL})
),
p AS (
  SELECT k, analysis,
         max(transaction_count) FILTER (WHERE g = 'other') AS other_count,
         max(laundering_count) FILTER (WHERE g = 'other') AS other_laundering_count,
         max(laundering_rate_pct) FILTER (WHERE g = 'other') AS other_rate_pct,
         max(transaction_count) FILTER (WHERE g = 'top') AS top_count,
         max(laundering_count) FILTER (WHERE g = 'top') AS top_laundering_count,
         max(laundering_rate_pct) FILTER (WHERE g = 'top') AS top_rate_pct
  FROM t GROUP BY 1, 2
)
SELECT analysis, other_count, other_laundering_count, other_rate_pct, top_count, top_laundering_count, top_rate_pct,
       {_lift_sql('top_rate_pct', 'other_rate_pct')} AS lift
FROM p ORDER BY k
"""
