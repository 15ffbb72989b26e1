"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from examhall.session import work_root


class Scratch:
    """Tables that one run writes under ``spark.checkpoint.dir`` and reads again.

    A stored table cuts the lineage: a lost executor costs a re-read of the files, not a re-run of
    the steps before them, and every later step sees the same rows. ``drop`` removes only tables
    that this object wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{work_root(spark)}/llm-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def store(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return the stored table; ``zstd`` makes large tables smaller."""
        if name in self.written:
            raise ValueError(f"{name} is already stored")
        self.written.add(name)
        path = f"{self.root}/{name}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a stored table that no later step reads."""
        self.written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
