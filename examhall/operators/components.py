"""Connected groups of overlapping exam spans (clash chains).

On a line, the groups of an interval-overlap graph are the connected pieces of
the union of the closed spans: sorted by start, a new piece begins whenever a
span starts after every earlier span has ended. That sweep needs a global
order, which must not be one task, so it runs in three steps:

1. Range-partition the spans by start and sweep each partition on its own
   (pandas over Arrow batches), giving each span a local piece number.
2. Per partition, the largest end among all earlier partitions (a table with
   one row per partition) tells which leading local pieces continue the piece
   left open by earlier partitions; such a prefix takes that piece's label.
3. Pieces are then grouped by label to find each group's smallest exam id and
   size, and the result is joined back to the spans.

Only the per-partition summary is ordered in a single window; its size is the
partition count, not the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examhall.functions.times import EPOCH, ts_lit
from examhall.session import ship_by_value, work_root

_SWEEP_SCHEMA = "exam_id bigint, pid int, k bigint, s bigint, e bigint"


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Local piece numbers within one start-sorted partition; state carries across Arrow batches."""
    running_end = None
    piece = -1
    for pdf in batches:
        if pdf.empty:
            continue
        s = pdf["s"].to_numpy(dtype=np.int64)
        e = pdf["e"].to_numpy(dtype=np.int64)
        cummax = np.maximum.accumulate(e)
        if running_end is not None:
            cummax = np.maximum(cummax, running_end)
        before = np.empty_like(cummax)
        before[1:] = cummax[:-1]
        before[0] = running_end if running_end is not None else np.iinfo(np.int64).min
        starts = s > before
        if running_end is None:
            starts[0] = True
        k = piece + np.cumsum(starts)
        piece = int(k[-1])
        running_end = int(cummax[-1])
        yield pd.DataFrame({"exam_id": pdf["exam_id"].to_numpy(dtype=np.int64), "pid": pdf["pid"].to_numpy(),
                            "k": k.astype(np.int64), "s": s, "e": e})


def span_components(spans: DataFrame) -> DataFrame:
    """Group (exam_id, span_start, span_end) closed spans into overlap groups.

    Returns exam_id, component_id (smallest exam_id of the group) and
    component_size. Spans that touch at one instant are in the same group.
    """
    work_root(spans.sparkSession)
    ship_by_value(__name__)
    micros = spans.select(
        "exam_id",
        F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col("span_start")).alias("s"),
        F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col("span_end")).alias("e"))
    ordered = micros.repartitionByRange("s", "exam_id").sortWithinPartitions("s", "exam_id") \
        .withColumn("pid", F.spark_partition_id())
    swept = ordered.mapInPandas(_sweep, _SWEEP_SCHEMA).checkpoint(eager=True)

    pieces = swept.groupBy("pid", "k").agg(
        F.min("s").alias("first_s"), F.max("e").alias("max_e"),
        F.min("exam_id").alias("min_id"), F.count(F.lit(1)).alias("cnt"))
    parts = pieces.groupBy("pid").agg(F.max("max_e").alias("pmax"), F.count(F.lit(1)).alias("n_pieces"))
    earlier = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("carry", F.max("pmax").over(earlier))
    merged = (pieces.join(parts.select("pid", "carry"), "pid").where(F.col("first_s") <= F.col("carry"))
              .groupBy("pid").agg(F.max("k").alias("last_merged")))
    parts = (parts.join(merged, "pid", "left")
             .withColumn("last_merged", F.coalesce(F.col("last_merged"), F.lit(-1)).cast("bigint"))
             .withColumn("root", F.when(F.col("last_merged") < F.col("n_pieces") - 1,
                                        F.struct(F.col("pid"), (F.col("n_pieces") - 1).alias("k")))))
    parts = parts.withColumn("incoming", F.last("root", ignorenulls=True).over(earlier))
    labels = pieces.join(F.broadcast(parts.select("pid", "last_merged", "incoming")), "pid").select(
        "pid", "k", "min_id", "cnt",
        F.when(F.col("k") <= F.col("last_merged"), F.col("incoming"))
        .otherwise(F.struct(F.col("pid"), F.col("k"))).alias("label"))
    groups = labels.groupBy("label").agg(F.min("min_id").alias("component_id"),
                                         F.sum("cnt").alias("component_size"))
    # Pieces meet their groups first, so the exams of a long chain never gather on its label.
    return (swept.select("exam_id", "pid", "k")
            .join(labels.select("pid", "k", "label").join(groups, "label"), ["pid", "k"])
            .select("exam_id", "component_id", F.col("component_size").cast("bigint")))


def clash_components(exam: DataFrame) -> DataFrame:
    """Scheduled exams with a known time and non-negative duration, grouped into clash chains."""
    nodes = exam.where((F.col("exam_type") == "Scheduled") & F.col("exam_time").isNotNull()
                       & (F.col("exam_duration") >= 0))
    spans = nodes.select("exam_id", F.col("exam_time").alias("span_start"),
                         F.timestamp_add("MINUTE", F.col("exam_duration"), F.col("exam_time")).alias("span_end"))
    return span_components(spans)
