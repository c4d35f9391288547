"""Publishing written tables so readers see the old table or the new one, never a mix.

Spark writes into a fresh staging folder next to the target; the staging
folder is then renamed into place (one directory rename).  An append is a new
sub-folder renamed into the table folder, so a failed job adds nothing.
Spark's readers skip names that start with ``_``, unless they also hold a ``=``,
so a staging folder that a stopped job leaves behind is never read.
A version being replaced is moved, never deleted, into a ``_replaced`` folder
beside it; Spark's readers skip folders whose names start with ``_``, and
removing old versions is left to whoever owns the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def move_aside(spark: SparkSession, path: str):
    """Move an existing ``path`` into ``_replaced`` beside it; return where it went (or None)."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    keep = jvm.org.apache.hadoop.fs.Path(p.getParent(), "_replaced")
    fs.mkdirs(keep)
    moved = jvm.org.apache.hadoop.fs.Path(keep, f"{p.getName()}-{uuid.uuid4().hex}")
    if not fs.rename(p, moved):
        raise OSError(f"could not move {path} aside")
    return moved


def replace_directory(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Run ``write(staging_path)``, then swap the staging folder in for ``target``."""
    target = target.rstrip("/")
    fs, tgt, jvm = _fs(spark, target)
    staging = str(jvm.org.apache.hadoop.fs.Path(tgt.getParent(), f"_staging-{uuid.uuid4().hex}"))
    write(staging)
    stg = jvm.org.apache.hadoop.fs.Path(staging)
    previous = move_aside(spark, target)
    if not fs.rename(stg, tgt):
        if previous is not None:
            fs.rename(previous, tgt)
        raise OSError(f"could not publish {target}")


def append_directory(spark: SparkSession, table: str, name: str, write: Callable[[str], None]) -> str:
    """Write one unit into ``table/name`` atomically; an existing unit of that name is replaced."""
    target = f"{table.rstrip('/')}/{name}"
    fs, tbl, _ = _fs(spark, table)
    fs.mkdirs(tbl)
    replace_directory(spark, target, write)
    return target
