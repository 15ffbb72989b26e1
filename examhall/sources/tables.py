"""Read the assessment tables from a folder of Parquet files or folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from examhall.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; column pruning and filters push to the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for every table under one root: ``Tables(spark, root).exam_answer``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
