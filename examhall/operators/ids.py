"""Dense, ordered ids and positions without a single-task global sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on the ordering and sorted inside each
partition; a row's position is its offset inside its partition plus the row
counts of all earlier partitions. The per-partition counts form a table with
one row per partition, so its size is bounded by the partition count, not by
the data, and it is broadcast to every task.

The ordering must be total (end it with a unique column); then the result is
the same under any input partitioning. The range-partitioned, sorted rows are
checkpointed to the session's checkpoint folder first, so the count pass and
the numbering pass see the same partitions even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examhall.session import work_root

_PID = "__range_pid"
_ROW = "__range_row"


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                   start: int | Column = 0) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based place of the row in ``order`` over the whole DataFrame.

    Plain column names sort ascending with NULLs last; pass Columns for other orders.
    """
    cols = _order_columns(order)
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    # After the sort, the low 33 bits of the generated id count rows within the partition.
    tagged = ranged.select(
        "*", F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .alias(_ROW),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (base + F.col("__offset") + F.col(_ROW) + 1).cast("bigint"))
            .drop(_PID, _ROW, "__offset"))


def running_total(df: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all rows before it in ``order`` over the whole DataFrame.

    Rows that tie in ``order`` may take each other's places.
    """
    work_root(df.sparkSession)
    ranged = (df.withColumn("__value", value).repartitionByRange(*order).withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    so_far = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(_PID).agg(F.sum("__value").alias("__sum"))
    offsets = sums.select(_PID, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    return (ranged.withColumn(name, F.sum("__value").over(so_far)).join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col(name) + F.col("__offset")).drop(_PID, "__value", "__offset"))


def assign_ids(rows: DataFrame, order: Sequence[str | Column], existing_max: int | Column = 0,
               name: str = "new_id") -> DataFrame:
    """Dense increasing ids after ``existing_max`` in ``order``, independent of partitioning."""
    return with_positions(rows, order, name=name, start=existing_max)

