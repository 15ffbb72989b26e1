"""Exported tables whose files do not all have the same columns."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from examhall.operators.changes import conform_rows
from examhall.sources.schemas import SCHEMAS


def read_export(spark: SparkSession, table: str, folder: str, now: str | datetime | None = None) -> DataFrame:
    """Rows of ``table`` from all Parquet files under ``folder``; a column that a file lacks takes its default.

    Reading such files together would turn lacking columns into nulls, which could no longer be told from stored
    ones. So files are grouped by the columns they have, and each group is read with just those. Only file names
    and footers are looked at beforehand.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(folder).select("path")
    fields, groups = SCHEMAS[table].fields, defaultdict(list)
    for row in files.collect():
        has = set(spark.read.parquet(row.path).columns)
        groups[tuple(f.name for f in fields if f.name in has)].append(row.path)
    parts = []
    for columns, paths in sorted(groups.items()):
        rows = spark.read.schema(StructType([f for f in fields if f.name in columns])).parquet(*paths)
        parts.append(conform_rows(table, rows, now))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SCHEMAS[table])
