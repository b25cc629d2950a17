"""A log of committed work whose reading doesn't get dearer with its length.

Every commit adds one small file. After ``MOST_FILES`` of them the writer stores the whole log in one
file and goes on from there. Readers take the newest whole log and the entries after it, so they see
the same rows before, during and after that. Folders appear under their final name only when they are
complete. One job writes to a log at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from playstar.session import file_system

MOST_FILES = 50


def new_id() -> str:
    """Sortable by time, and unique."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class CommitLog:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _files(self) -> list[str]:
        system, path = file_system(self.spark, self.path)
        names = [f.getPath().getName() for f in system.listStatus(path(self.path))] if system.exists(path(self.path)) else []
        whole = max((n for n in names if n.startswith("through-")), default=None)
        last = whole.removeprefix("through-") if whole else ""
        return ([whole] if whole else []) + sorted(n for n in names if n.startswith("entry-") and n.removeprefix("entry-") > last)

    def read(self) -> DataFrame:
        files = self._files()
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in files])

    def _store(self, rows: DataFrame, name: str) -> None:
        system, path = file_system(self.spark, self.path)
        draft = f"{self.path}/draft-{uuid.uuid4().hex}"
        rows.coalesce(1).write.parquet(draft)
        if not system.rename(path(draft), path(f"{self.path}/{name}")):
            raise RuntimeError(f"can't commit to {self.path}")

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``, all at once."""
        entry = new_id()
        self._store(rows, f"entry-{entry}")
        if len(self._files()) > MOST_FILES:
            self._store(self.read(), f"through-{entry}")

    def commit(self, *row: object) -> None:
        self.append(self.spark.createDataFrame([row], self.schema))
