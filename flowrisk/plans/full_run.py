"""The whole job in one run, from landed files to result files.

Everything is written below one output folder: ``payments``, the accepted
files' rows; ``rejected_lines``, why the other files were left out;
``account_days`` and ``all_account_days``, the summaries before the cutoff and
of all dates; and the analyses as CSV files in ``results``.  Running the job
again replaces all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowrisk.functions.calendar import DEFAULT_CUTOFF
from flowrisk.plans.common import main_period_account_days, timed_account_days
from flowrisk.plans.loads import checked_load
from flowrisk.plans.report import export_results, side_by_side
from flowrisk.plans.risk import amount_comparison, frequency_comparison
from flowrisk.session import materialize, scratch_location
from flowrisk.sources import feed
from flowrisk.sources.publish import replace_directory
from flowrisk.sources.tables import read_feed_lines


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    replace_directory(spark, path, lambda p: df.write.parquet(p))
    return spark.read.schema(df.schema).parquet(path)


def feed_to_risk_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Load the landed files, check the load, and compare the risk groups of what was loaded.

    Stops before any analysis if the loaded table doesn't match its source, and
    fails if an analysis lacks one of its groups.
    """
    folder = (output_dir or scratch_location(spark, "risk-report")).rstrip("/")
    lines = read_feed_lines(spark, data_dir)
    _stored(spark, feed.line_validation(lines), f"{folder}/rejected_lines")
    payments, _ = checked_load(spark, lines, f"{folder}/payments")
    main = _stored(spark, main_period_account_days(payments, cutoff), f"{folder}/account_days")
    everything = _stored(spark, timed_account_days(payments), f"{folder}/all_account_days")
    # Two rows each, used for the files and for the result.
    large, busy, with_tail = map(materialize, (amount_comparison(payments), frequency_comparison(main), frequency_comparison(everything)))
    summary = materialize(side_by_side(large, busy, with_tail))
    results = {"large_transaction_risk.csv": large, "high_frequency_risk.csv": busy, "sensitivity_analysis.csv": with_tail}
    export_results(spark, results, f"{folder}/results")
    return summary
