"""flowrisk: money-laundering risk analytics for payment data on Apache Spark.

The library loads landed payment files into typed Parquet tables, checks the
loads, keeps a per-sender daily summary, and compares the laundering-label rate
of the largest payments and the busiest senders with everything else.  Every
job is a DataFrame plan; see README.md for the list of jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
