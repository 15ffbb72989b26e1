"""Answer files become assignment submissions: a replay-safe merge of an upload log into stored submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.sources.schemas import SCHEMAS

PAIR = ["student_id", "assignment_id"]
ANSWER_NAME = r"(?s)\Aassignment_answer_([0-9]+)_([0-9]+)(?:\..*)?\z"
QUESTION_NAME = r"(?s)\Aassignment_questions_([0-9]+)(?:\..*)?\z"


def named_uploads(uploads: DataFrame, assignment: DataFrame, student: DataFrame) -> DataFrame:
    """Each upload with the assignment and student that its name gives, and ``reason`` when it cannot be used.

    ``unreadable name``: neither an answer nor a question file. ``unknown id``: no such assignment or
    student. An upload that was delivered twice counts once.
    """
    name = F.col("file_name")
    number = lambda pattern, group: F.regexp_extract(name, pattern, group).try_cast("bigint")
    answer, question = F.coalesce(name.rlike(ANSWER_NAME), F.lit(False)), F.coalesce(name.rlike(QUESTION_NAME), F.lit(False))
    files = uploads.select("upload_id", "file_name", "uploaded_at").distinct().select(
        "*", answer.alias("is_answer"), question.alias("is_question"),
        F.when(answer, number(ANSWER_NAME, 1)).otherwise(number(QUESTION_NAME, 1)).alias("assignment_id"),
        F.when(answer, number(ANSWER_NAME, 2)).alias("student_id"))
    known = (files.join(assignment.select("assignment_id", F.lit(True).alias("has_assignment")).distinct(), "assignment_id", "left")
             .join(student.select("student_id", F.lit(True).alias("has_student")).distinct(), "student_id", "left"))
    missing = F.col("has_assignment").isNull() | (F.col("is_answer") & F.col("has_student").isNull())
    return known.select("upload_id", "file_name", "uploaded_at", *PAIR, "is_answer",
                        F.when(~F.col("is_answer") & ~F.col("is_question"), "unreadable name").when(missing, "unknown id").alias("reason"))


def register_uploads(submissions: DataFrame, answer_files: DataFrame) -> DataFrame:
    """Stored submissions with their new attempts, one row per pair: the submission columns and ``file_name``.

    An upload is a new attempt when it came after the pair's stored submission time, or when none is
    stored. The latest new attempt moves that time, so the same uploads applied again change nothing.
    Of repeated rows of a pair the latest counts. ``file_name`` names the pair's latest upload, new or not.

    Uploads are added up per pair before they meet the submissions' other columns, so a file that was
    uploaded again and again travels as one row.
    """
    values = [f.name for f in SCHEMAS["assignment_submission"].fields if f.name not in PAIR]
    stored = submissions.groupBy(*PAIR).agg(F.max(F.struct("submission_time", "submission_attempt", *(
        c for c in values if c not in ("submission_time", "submission_attempt")))).alias("row"))
    times = stored.select(*PAIR, F.col("row.submission_time").alias("stored_time"))
    new = F.col("stored_time").isNull() | (F.col("uploaded_at") > F.col("stored_time"))
    attempts = answer_files.join(times, PAIR, "left").groupBy(*PAIR).agg(
        F.count_if(new).cast("int").alias("new_attempts"), F.max(F.when(new, F.col("uploaded_at"))).alias("new_time"),
        F.max_by("file_name", F.struct("uploaded_at", "upload_id")).alias("file_name"))
    kept = [c for c in values if c not in ("submission_time", "submission_attempt")]
    return stored.join(attempts, PAIR, "full").select(
        *PAIR, *(F.col(f"row.{c}").alias(c) for c in kept),
        F.coalesce("new_time", "row.submission_time").alias("submission_time"),
        (F.coalesce("row.submission_attempt", F.lit(0)) + F.coalesce("new_attempts", F.lit(0))).cast("int").alias("submission_attempt"),
        "file_name")


# Expected-result SQL (DuckDB dialect).
REGISTER_UPLOADS_SQL = r"""
WITH named AS (
  SELECT upload_id, file_name, uploaded_at, CAST(regexp_extract(file_name, '^assignment_answer_([0-9]+)_([0-9]+)', 1) AS BIGINT) AS assignment_id,
         CAST(regexp_extract(file_name, '^assignment_answer_([0-9]+)_([0-9]+)', 2) AS BIGINT) AS student_id
  FROM uploaded_file WHERE regexp_full_match(file_name, 'assignment_answer_[0-9]+_[0-9]+(\..*)?')),
f AS (SELECT n.*, s.submission_time AS stored FROM named n SEMI JOIN assignment USING (assignment_id) SEMI JOIN student USING (student_id)
      LEFT JOIN assignment_submission s USING (student_id, assignment_id)),
u AS (SELECT student_id, assignment_id, COUNT(*) FILTER (stored IS NULL OR uploaded_at > stored) AS added,
             MAX(uploaded_at) FILTER (stored IS NULL OR uploaded_at > stored) AS latest,
             LAST(file_name ORDER BY uploaded_at, upload_id) AS file_name FROM f GROUP BY ALL)
SELECT student_id, assignment_id, CAST(COALESCE(submission_attempt, 0) + COALESCE(added, 0) AS INTEGER) AS submission_attempt,
       COALESCE(latest, submission_time) AS submission_time, marks_obtained, file_name
FROM assignment_submission FULL JOIN u USING (student_id, assignment_id)
"""
