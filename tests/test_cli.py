"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from flowrisk.__main__ import main


def test_runs_a_job_into_a_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "profile")
    main(["currency_profile", sf001, "--output", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() > 0 and "transaction_share_pct" in back.columns
