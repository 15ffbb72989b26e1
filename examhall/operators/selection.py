"""The first n rows of a group by a hash, without sorting the group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examhall.session import broadcast_if_small


def leading_rows(rows: DataFrame, group: Sequence[str], bucket: Column, n: Column) -> DataFrame:
    """Rows in the first buckets of their group that together hold its first ``n`` rows (or all of them).

    ``bucket`` grows with the order wanted and takes some ten thousand values at most; ``n`` is a constant or depends
    on the group alone. Rows per bucket are counted first, so at most one bucket of rows too many is kept for the exact
    ranking that follows. Rows with a null in ``group`` are left out.
    """
    keys = list(group)
    placed = rows.withColumn("__bucket", bucket)
    counts = placed.groupBy(*keys, "__bucket").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(*keys).orderBy("__bucket")) - F.col("__n")
    last = counts.withColumn("__before", before).where(F.col("__before") < n).groupBy(*keys).agg(F.max("__bucket").alias("__last"))
    # One row per group. Without the broadcast, the join would gather each group on its key.
    return placed.join(broadcast_if_small(last), keys).where("__bucket <= __last").select(*rows.columns)
