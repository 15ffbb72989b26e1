"""Jobs around stored results: register uploaded answers, regrade after key corrections, publish result sheets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.operators import grading, regrade, sheets, uploads
from examhall.operators.changes import conform_rows, snapshot_time
from examhall.operators.history import audit_rows, change_feed
from examhall.plans.warehouse import Warehouse
from examhall.sources.tables import Tables


def register_uploads(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Turn uploaded answer files into submissions; files that cannot be used are quarantined with their reason.

    A later run in the same warehouse starts from the submissions stored by the one before.
    """
    t = Tables(spark, root)
    wh = warehouse or Warehouse.default(spark)
    stored = wh.read("assignment_submission") if wh.exists("assignment_submission") else t.assignment_submission
    files = wh.stage("upload_named", uploads.named_uploads(t.uploaded_file, t.assignment, t.student))
    named = spark.read.parquet(files.path)
    merged = wh.stage("upload_register", uploads.register_uploads(stored, named.where("is_answer and reason is null")))
    result = spark.read.parquet(merged.path)
    snapshot = wh.stage("assignment_submission", conform_rows("assignment_submission", result))
    rejects = wh.stage("upload_quarantine", named.where("reason is not null").select("upload_id", "file_name", "uploaded_at", "reason"))
    wh.commit([files, merged, snapshot, rejects], job="register_uploads")
    return result.select("student_id", "assignment_id", "submission_attempt", "submission_time", "marks_obtained", "file_name")


def regrade_exams(spark: SparkSession, root: str, warehouse: Warehouse | None = None, corrections: DataFrame | None = None,
                  now: str | datetime | None = None) -> DataFrame:
    """Apply key corrections (question_id, new_key), by default trimmed keys, and list the sittings whose total changes.

    Totals come from the stored results if the warehouse has them. Otherwise the totals of the sittings with a
    regraded answer are computed, and of no others.
    """
    t = Tables(spark, root)
    wh = warehouse or Warehouse.default(spark)
    question = wh.read("question") if wh.exists("question") else t.question
    corrected = wh.stage("key_correction", regrade.trimmed_keys(question) if corrections is None else corrections)
    corrections = spark.read.parquet(corrected.path)
    answers = wh.stage("regraded_answer", regrade.regraded_answers(t.exam_answer, question, t.exam, t.question_set_question, corrections))
    regraded = spark.read.parquet(answers.path)
    if wh.exists("scored_participation"):
        scores = wh.read("scored_participation")
    else:
        moved = regraded.where("old_marks <> obtained_marks").select(*grading.SITTING).distinct()
        scores = grading.exam_scores(t.exam_participation.join(moved, grading.SITTING, "left_semi"),
                                     t.exam_answer.join(moved, grading.SITTING, "left_semi"), question, t.exam, t.question_set_question)
    totals = wh.stage("regraded_total", regrade.moved_totals(scores, regraded))
    new_keys = corrections.withColumn("corrected", F.lit(True))
    key = F.when(F.col("corrected"), F.col("new_key")).otherwise(F.col("correct_answer"))
    questions = wh.stage("question", question.join(new_keys, "question_id", "left").withColumn("correct_answer", key).select(*question.columns))
    changed = question.join(corrections, "question_id", "left_semi")
    log = wh.stage("question_log", audit_rows(change_feed(changed, "UPDATE", "question_id"), "question_id", snapshot_time(now)), mode="append")
    segments = [corrected, answers, totals, questions, log]
    if wh.exists("scored_participation"):
        new = spark.read.parquet(totals.path).select(*grading.SITTING, "new_marks")
        scored = scores.join(new, grading.SITTING, "left").withColumn("obtained_marks", F.coalesce("new_marks", "obtained_marks"))
        segments.append(wh.stage("scored_participation", scored.select(*scores.columns)))
    wh.commit(segments, job="regrade_exams")
    return spark.read.parquet(totals.path)


def publish_result_sheets(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write one result document per sitting."""
    t = Tables(spark, root)
    wh = warehouse or Warehouse.default(spark)
    written = wh.stage("result_sheet", sheets.result_sheets(t.exam_participation, t.exam, t.teacher, t.question_set, t.exam_answer,
                                                            t.question, t.question_set_question))
    wh.commit([written], job="publish_result_sheets")
    return spark.read.parquet(written.path)
