"""Run one job from the command line and show or store its result.

    python -m flowrisk high_frequency_risk /data/warehouse
    python -m flowrisk currency_profile /data/warehouse --output /data/out/currencies --format csv
    python -m flowrisk tail_sensitivity /data/warehouse --set cutoff=2022-09-10
    python -m flowrisk feed_to_risk_report /data/landing --set output_dir=/data/report --set cutoff=2022-09-10

The session is built from the usual spark-submit settings; set
``spark.checkpoint.dir`` to a folder the whole cluster shares.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from flowrisk.plans import (
    approx, balances, cases, certainty, checks, comparisons, forwarding, full_run, history, loads, network, profiles, report, risk, signs, storage,
    streams, ties, tiles, typed_table,
)

MODULES = [
    risk, tiles, checks, profiles, report, loads, storage, streams, approx, network, comparisons, ties, typed_table, cases, forwarding, full_run,
    history, balances, signs, certainty,
]


def jobs() -> dict:
    """Every public job: a plan function taking (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def setting(text: str) -> int | float | str:
    """A job parameter as a number if it is written as one."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            continue
    return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m flowrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as n or cutoff")
    args = parser.parse_args(argv)
    settings = {name: setting(value) for name, value in (part.split("=", 1) for part in args.set)}
    spark = SparkSession.builder.appName(f"flowrisk-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **settings)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
