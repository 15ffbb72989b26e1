"""Read tables from the relational database the application runs on.

The read is split into ``partitions`` parallel range queries on a numeric
column, so a large table is read by many tasks at once. Tables are read with
their declared column names and cast to the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.sources.schemas import PRIMARY_KEYS, SCHEMAS


def read_database_table(spark: SparkSession, url: str, name: str, lower: int, upper: int, partitions: int,
                        properties: dict | None = None, split_column: str | None = None) -> DataFrame:
    """Range-partitioned read of ``name``; the split column defaults to the table's first key column."""
    column = split_column or PRIMARY_KEYS[name][0]
    raw = spark.read.jdbc(url, name, column=column, lowerBound=lower, upperBound=upper,
                          numPartitions=partitions, properties=properties or {})
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lowered[f.name]).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
