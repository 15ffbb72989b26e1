"""Versioned Parquet tables with an atomic publish step.

Plain Parquet folders cannot be updated in place, so every change writes new
segment folders and then records them in one manifest commit. A commit is a
small Parquet folder under ``_manifest``; Spark's output committer makes it
appear whole or not at all, so readers switch to new segments only after every
segment of the commit has been written. Earlier segments are never removed, so
earlier versions stay readable.

A table's current content is its latest ``replace`` segment plus every later
``append`` segment.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.session import work_root

MANIFEST = "_manifest"


@dataclass(frozen=True)
class Segment:
    table: str
    path: str
    mode: str  # "replace" or "append"


def _version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession) -> Warehouse:
        """A new warehouse in the session's shared folder; jobs that build on each other share one explicitly."""
        return cls(spark, os.path.join(work_root(spark), f"warehouse-{_version()}"))

    def stage(self, table: str, df: DataFrame, mode: str = "replace") -> Segment:
        """Write ``df`` as a new, not yet visible segment of ``table``."""
        if mode not in ("replace", "append"):
            raise ValueError(mode)
        path = f"{self.root}/{table}/seg-{_version()}"
        df.write.mode("errorifexists").parquet(path)
        return Segment(table, path, mode)

    def commit(self, segments: list[Segment], job: str = "", batch: int | None = None) -> str:
        """Publish staged segments together; returns the commit version."""
        version = _version()
        rows = F.array(*[F.struct(F.lit(s.table).alias("table_name"), F.lit(s.path).alias("path"),
                                  F.lit(s.mode).alias("mode"), F.lit(job).alias("job"),
                                  F.lit(batch).cast("bigint").alias("batch")) for s in segments])
        (self.spark.range(1).select(F.inline(rows))
         .write.mode("errorifexists").parquet(f"{self.root}/{MANIFEST}/commit={version}"))
        return version

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{MANIFEST}")
        except Exception as err:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def committed(self, job: str, batch: int) -> bool:
        """Whether ``job`` already published ``batch`` (for idempotent retries)."""
        m = self._manifest()
        return m is not None and not m.where((F.col("job") == job) & (F.col("batch") == batch)).isEmpty()

    def segments(self, table: str) -> list[str]:
        """Paths of the current segments of ``table``, oldest first."""
        m = self._manifest()
        if m is None:
            return []
        # The manifest is metadata: one row per segment ever published.
        rows = sorted((r.commit, r.path, r.mode) for r in
                      m.where(F.col("table_name") == table).select("commit", "path", "mode").collect())
        cut = max((i for i, r in enumerate(rows) if r[2] == "replace"), default=0)
        return [path for _, path, _ in rows[cut:]]

    def read(self, table: str, schema=None) -> DataFrame:
        """Current content of ``table``."""
        paths = self.segments(table)
        if not paths:
            raise FileNotFoundError(f"table {table} has no committed segments under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def exists(self, table: str) -> bool:
        return bool(self.segments(table))
