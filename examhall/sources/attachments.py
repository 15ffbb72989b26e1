"""Catalogue of uploaded assignment files.

Uploads are stored with the key in the file name:
``assignment_questions_{assignment_id}.{ext}`` for a teacher's question file and
``assignment_answer_{assignment_id}_{student_id}.{ext}`` for a student's answer.
One question file per assignment and one answer file per (assignment, student)
is current: the newest upload wins, whatever its extension. Uploads are files in
a folder or rows of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.operators.uploads import ANSWER_NAME, QUESTION_NAME


def _described(files: DataFrame, name: Column) -> DataFrame:
    """Uploads (path, bytes, uploaded_at) with the kind, keys and extension that ``name`` gives; other files are left out."""
    is_q, is_a = name.rlike(QUESTION_NAME), name.rlike(ANSWER_NAME)
    pattern = lambda group: F.coalesce(F.when(is_q, F.regexp_extract(name, QUESTION_NAME, 1)), F.regexp_extract(name, ANSWER_NAME, group))
    return files.where(is_q | is_a).select(
        "path", F.when(is_q, "question").otherwise("answer").alias("kind"), pattern(1).try_cast("bigint").alias("assignment_id"),
        F.when(is_a, F.regexp_extract(name, ANSWER_NAME, 2).try_cast("bigint")).alias("student_id"),
        F.regexp_extract(name, r"(?s)\A[^.]*\.(.*)\z", 1).alias("extension"), "bytes", "uploaded_at")


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload under ``folder``; contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", F.col("length").alias("bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at")))
    return _described(files, F.regexp_extract("path", r"([^/]+)$", 1))


def table_uploads(uploaded_file: DataFrame) -> DataFrame:
    """Every upload of a table that keeps files as rows."""
    files = uploaded_file.select(F.col("file_name").alias("path"), F.octet_length("content").cast("bigint").alias("bytes"), "uploaded_at")
    return _described(files, F.col("path"))


def current_attachments(uploads: DataFrame) -> DataFrame:
    """The newest upload per (kind, assignment, student); ties go to the larger path."""
    keys = ["kind", "assignment_id", "student_id"]
    newest = uploads.groupBy(*keys).agg(
        F.max_by(F.struct("path", "extension", "bytes", "uploaded_at"), F.struct("uploaded_at", "path"))
        .alias("f"), F.count(F.lit(1)).alias("uploads"))
    return newest.select(*keys, "f.path", "f.extension", "f.bytes", "f.uploaded_at", "uploads")


def known_attachments(uploads: DataFrame, assignment: DataFrame) -> DataFrame:
    """Current uploads of known assignments."""
    return current_attachments(uploads.join(assignment.select("assignment_id").distinct(), "assignment_id", "left_semi"))


# Expected-result SQL (DuckDB dialect) for uploads kept as rows.
KNOWN_ATTACHMENTS_SQL = r"""
WITH u AS (SELECT *, regexp_extract(file_name, '^assignment_(answer|questions)_', 1) AS k,
                  regexp_extract(file_name, '^assignment_[a-z]+_([0-9]+)', 1) AS a, regexp_extract(file_name, '^assignment_answer_[0-9]+_([0-9]+)', 1) AS s
           FROM uploaded_file WHERE regexp_full_match(file_name, 'assignment_(answer_[0-9]+_[0-9]+|questions_[0-9]+)(\..*)?')),
n AS (SELECT CASE WHEN k = 'answer' THEN 'answer' ELSE 'question' END AS kind, CAST(a AS BIGINT) AS assignment_id,
             TRY_CAST(NULLIF(s, '') AS BIGINT) AS student_id, file_name AS path, regexp_extract(file_name, '^[^.]*\.(.*)$', 1) AS extension,
             octet_length(content) AS bytes, uploaded_at FROM u)
SELECT *, COUNT(*) OVER (PARTITION BY kind, assignment_id, student_id) AS uploads FROM n SEMI JOIN assignment USING (assignment_id)
QUALIFY row_number() OVER (PARTITION BY kind, assignment_id, student_id ORDER BY uploaded_at DESC, path DESC) = 1
"""
