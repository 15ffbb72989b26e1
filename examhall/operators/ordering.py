"""The next row of the same group in a total order, without gathering a group in one task.

``lead()`` over ``Window.partitionBy(group)`` sorts each group inside one task,
so a group holding a large share of the rows becomes one huge task. Here the
rows are range-partitioned on (group, order), which cuts a large group into
consecutive slices. ``lead()`` runs per (group, slice). The last row of each
slice then takes the first row of the group's next slice, found with a
window over a table that has one row per (group, slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examhall.session import work_root

_PID = "__slice"


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str],
              prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value in the group's next row by ``order``.

    ``order`` must be total within a group; the group's last row gets NULLs.
    """
    group, order, values = list(group), list(order), list(values)
    work_root(df.sparkSession)
    sliced = (df.repartitionByRange(*group, *order)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = Window.partitionBy(*group, _PID).orderBy(*order)
    local = sliced.select("*", *[F.lead(v).over(in_slice).alias(prefix + v) for v in values],
                          F.lead(F.lit(1)).over(in_slice).isNull().alias("__last"))
    firsts = sliced.groupBy(*group, _PID).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("__first"))
    per_group = Window.partitionBy(*group).orderBy(_PID)
    carried = firsts.select(*group, _PID, F.lead("__first").over(per_group).alias("__carry"))
    joined = local.join(carried, [*group, _PID], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("__last"), F.col(f"__carry.{v}")).otherwise(F.col(prefix + v)).alias(prefix + v)
          for v in values])
