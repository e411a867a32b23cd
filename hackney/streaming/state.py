"""Batch-versioned tables for ``foreachBatch`` streams.

Each micro-batch writes its output and state tables to fresh folders and
then writes one small commit entry naming them.  A table written but not
committed (the batch failed half way) is never read; a micro-batch replayed
after a restart finds its commit entry and is skipped, so replays change
nothing.  Nothing is ever overwritten or deleted.

Entries lie in folders of a thousand batches.  Looking up one batch lists one
folder and reads one entry, so the cost of a micro-batch does not grow with the
number of batches before it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

_FOLDER_BATCHES = 1000

COMMIT_SCHEMA = StructType([StructField("batch_id", LongType(), False),
                            StructField("name", StringType(), False),
                            StructField("path", StringType(), False)])


class BatchStore:
    """Committed per-batch tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"
        self.last: int | None = None

    def _entry_path(self, batch_id: int, attempt: str) -> str:
        return f"{self.log}/{batch_id // _FOLDER_BATCHES:06d}/batch={batch_id:09d}-{attempt}"

    def _read_log(self, pattern: str) -> list[tuple[int, str, str]]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(pattern).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r.batch_id, r.name, r.path) for r in rows)

    def entry(self, batch_id: int) -> dict[str, str]:
        """Tables committed by one batch, by name (empty when not committed)."""
        return {n: p for _, n, p in self._read_log(self._entry_path(batch_id, "*"))}

    def commits(self) -> list[tuple[int, str, str]]:
        return self._read_log(f"{self.log}/*/batch=*")

    def is_committed(self, batch_id: int) -> bool:
        return bool(self.entry(batch_id))

    def paths(self, name: str) -> list[tuple[int, str]]:
        return [(b, p) for b, n, p in self.commits() if n == name]

    def latest(self, name: str, before: int | None = None) -> str | None:
        """Path of ``name`` from the newest committed batch before ``before``.

        Batches commit in order, so the previous batch is tried first; only
        when it is missing is the whole log read.  Without ``before``, the
        search starts at the last batch that this store committed itself.
        """
        if before is None and self.last is not None:
            before = self.last + 1
            while self.is_committed(before):
                before += 1
        if before is not None and before > 0:
            prev = self.entry(before - 1)
            if name in prev:
                return prev[name]
        found = [p for b, p in self.paths(name) if before is None or b < before]
        return found[-1] if found else None

    def read_latest(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        path = self.latest(name, before)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_all(self, name: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
        paths = [p for _, p in self.paths(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(fmt).schema(schema).load(paths)

    def commit(self, batch_id: int, tables: dict[str, DataFrame],
               formats: dict[str, str] | None = None) -> None:
        """Write every table of one batch, then its commit entry."""
        attempt = uuid.uuid4().hex[:12]
        written = []
        for name, df in tables.items():
            path = f"{self.root}/{name}/batch={batch_id:09d}-{attempt}"
            df.write.format((formats or {}).get(name, "parquet")).save(path)
            written.append((batch_id, name, path))
        (self.spark.createDataFrame(written, COMMIT_SCHEMA).coalesce(1)
         .write.parquet(self._entry_path(batch_id, attempt)))
        self.last = batch_id
