"""Tables kept in versions, so that a reader finds the old table or the new one at any moment.

Data goes into folders with names of their own, which are never changed again.
A version is a small file that names the folders it consists of.  Versions are
numbered, the highest number counts, and a version appears in one rename: a
job that stops earlier has changed nothing, and of two jobs that started from the same
version only one can add the next.  Folders of earlier versions stay for
readers that still use them; removing those is up to whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has added a version in the meantime; nothing was changed."""


class VersionedTable:
    """The versions below ``path``; each has named parts, and each part a list of folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._log = self._path(f"{self.path}/_versions")
        self._fs = self._log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _pointer(self, number: int):
        return self._path(self._log, f"{number:020d}.json")

    def current(self) -> tuple[int, dict[str, list[str]]]:
        """Number and parts of the version that counts; (0, {}) before the first."""
        if not self._fs.exists(self._log):
            return 0, {}
        names = [s.getPath().getName() for s in self._fs.listStatus(self._log)]
        number = max((int(n.removesuffix(".json")) for n in names if n[0].isdigit()), default=0)
        if not number:
            return 0, {}
        return number, json.loads(self.spark.read.text(str(self._pointer(number))).first()[0])

    def write(self, df: DataFrame, name: str) -> str:
        """Write ``df`` into a folder of its own; no version holds it yet."""
        folder = f"{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def commit(self, after: int, parts: dict[str, list[str]]) -> None:
        """Make ``parts`` the version that follows number ``after``."""
        self._fs.mkdirs(self._log)
        draft = self._path(self._log, f"_draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft)
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        target = self._pointer(after + 1)
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise ConcurrentWriteError(f"{self.path} has a version {after + 1} already")
