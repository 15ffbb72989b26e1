"""Audit rows appended as change events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examhall.operators.history import audit_rows

# Change event: op (INSERT, UPDATE, DELETE), before and after images, action_time.
CHANGE_SCHEMA = ("op string, before struct<teacher_id:bigint,{key}:bigint>, "
                 "after struct<teacher_id:bigint,{key}:bigint>, action_time timestamp_ntz")


def stream_audit(changes: DataFrame, key: str, sink: str, checkpoint: str, available_now: bool = True):
    """Append one audit row per arriving change to the Parquet folder ``sink`` (exactly once)."""
    writer = (audit_rows(changes, key).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
