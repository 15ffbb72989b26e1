"""Run each streaming job over a table folder to completion and return its current result.

Every run gets its own sink and checkpoint folder under the session's shared
checkpoint folder, so a run can be stopped and resumed from its checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.session import work_root
from examhall.sources.tables import Tables
from examhall.streaming import jobs, scores, sessions
from examhall.streaming.audit import CHANGE_SCHEMA
from examhall.streaming.audit import stream_audit as start_audit
from examhall.streaming.sources import table_stream


def run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(work_root(spark), "streams", name, uuid.uuid4().hex[:12])


def stream_grading(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grade exam_answer as a stream; the result is the sink's rows."""
    t = Tables(spark, root)
    out = out or run_folder(spark, "stream_grading")
    jobs.run(jobs.stream_grading(spark, table_stream(spark, root, "exam_answer"), t.question, t.exam,
                                 t.question_set_question, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def stream_cutoff(spark: SparkSession, root: str, grace_minutes: int = 0, out: str | None = None) -> DataFrame:
    """Label posted forms on time, late or unknown as they arrive."""
    t = Tables(spark, root)
    out = out or run_folder(spark, "stream_cutoff")
    jobs.run(jobs.stream_cutoff(spark, table_stream(spark, root, "exam_submission"), t.exam, f"{out}/sink",
                                f"{out}/rejects", f"{out}/checkpoint", grace_minutes))
    return spark.read.parquet(f"{out}/sink").select("submission_id", "exam_id", "submitted_at", "exam_end",
                                                    "status")


def stream_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pair login and logout events as they arrive; the current session list."""
    out = out or run_folder(spark, "stream_sessions")
    jobs.run(sessions.stream_sessions(table_stream(spark, root, "session_event"), f"{out}/sink",
                                      f"{out}/checkpoint"))
    return sessions.current_sessions(sessions.read_sink(spark, f"{out}/sink"))


def stream_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept posted forms as they arrive; the current decision of every form."""
    t = Tables(spark, root)
    out = out or run_folder(spark, "stream_scores")
    jobs.run(scores.stream_scores(table_stream(spark, root, "exam_submission"), t.exam_participation,
                                  t.question, t.exam, t.question_set_question, f"{out}/sink",
                                  f"{out}/checkpoint"))
    return scores.current(f"{out}/sink", spark).select(
        "submission_id", "student_id", "exam_id", "status", "answer_count", "obtained_marks")


def stream_audit(spark: SparkSession, changes_root: str, key: str, out: str | None = None) -> DataFrame:
    """Append audit rows for the change events stored as ``<changes_root>/<key>_changes`` files."""
    out = out or run_folder(spark, "stream_audit")
    src = (spark.readStream.schema(CHANGE_SCHEMA.format(key=key))
           .parquet(os.path.join(changes_root, f"{key}_changes")))
    jobs.run(start_audit(src, key, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink").where(F.col("action").isNotNull())
