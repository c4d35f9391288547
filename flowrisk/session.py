"""Session-level helpers: where reliable checkpoints and job scratch output go.

Checkpoints and intermediate tables must live in a folder every executor can
reach.  The folder is read from the session (``spark.checkpoint.dir``); only a
local-mode session with no setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, configuring it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowrisk-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` as Parquet below the reliable checkpoint folder and continue from the stored copy.

    Used where a derived table (for example account-days aggregated from
    payments) feeds several passes: the aggregation then runs once, and a lost
    executor re-reads the stored copy instead of recomputing its lineage.  The
    files are compressed, and a pass reads only the columns it uses.
    """
    path = scratch_location(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism if it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)
