"""Change jobs: compute the change, write new snapshots and logs, publish them in one commit.

Each function takes the current tables and the change requests as DataFrames
plus a ``Warehouse`` for the output, and returns the per-request report read
back from the written files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.operators import changes
from examhall.operators.history import audit_rows, change_feed
from examhall.plans.warehouse import Warehouse


def _report(wh: Warehouse, name: str, df: DataFrame):
    seg = wh.stage(name, df)
    return seg, wh.spark.read.parquet(seg.path)


def import_accounts(wh: Warehouse, requests: DataFrame, existing: DataFrame, order, request_id: str,
                    account_cols: list[str], table: str = "student") -> DataFrame:
    """Append accepted accounts (no password column) and record rejected requests with their reason."""
    seg, result = _report(wh, "account_import", changes.import_accounts(requests, existing, order, request_id))
    accepted = result.where(F.col("status") == "accepted").select(
        F.col("new_id").alias(request_id), *[c for c in account_cols if c != request_id and c != "password"])
    rejected = result.where(F.col("status") != "accepted")
    wh.commit([seg, wh.stage(table, accepted, mode="append"),
               wh.stage("account_rejects", rejected, mode="append")], job="import_accounts")
    return result


def import_catalog(wh: Warehouse, topic: DataFrame, question: DataFrame) -> DataFrame:
    """Write the catalogue snapshot with the topic names questions use but it lacks."""
    seg, result = _report(wh, "topic_import", changes.import_catalog(topic, question))
    wh.commit([seg, wh.stage("topic", result.drop("is_new"))], job="import_catalog")
    return result


def add_topics(wh: Warehouse, forms: DataFrame, topic: DataFrame) -> DataFrame:
    """Append added topics with their subject, after those stored before; record rejected forms with their reason."""
    seg, result = _report(wh, "topic_add", changes.add_topics(forms, _with_stored(wh, "topic", topic)))
    added = changes.conform_rows("topic", result.where("outcome = 'added'"))
    wh.commit([seg, wh.stage("topic", added, mode="append"),
               wh.stage("topic_rejects", result.where("outcome <> 'added'"), mode="append")], job="add_topics")
    return result


def import_teachers(wh: Warehouse, forms: DataFrame, teacher: DataFrame, order: list[str],
                    now: str | datetime | None = None) -> DataFrame:
    """Append accepted sign-ups as unapproved teachers, after those stored before; record the others with their reason."""
    seg, result = _report(wh, "teacher_import", changes.import_teachers(forms, _with_stored(wh, "teacher", teacher), order, now))
    accepted = result.where("outcome = 'accepted'").withColumn("teacher_id", F.col("new_id"))
    wh.commit([seg, wh.stage("teacher", changes.conform_rows("teacher", accepted, now), mode="append"),
               wh.stage("teacher_rejects", result.where("outcome <> 'accepted'"), mode="append")], job="import_teachers")
    return result


def _with_stored(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` and what earlier jobs stored in the warehouse, so that new ids follow both."""
    return rows.unionByName(wh.read(table), allowMissingColumns=True) if wh.exists(table) else rows


def create_questions(wh: Warehouse, forms: DataFrame, question: DataFrame,
                     now: str | datetime | None = None) -> DataFrame:
    """Append new questions and one INSERT audit row per question."""
    seg, created = _report(wh, "question_create", changes.create_questions(forms, _with_stored(wh, "question", question)))
    rows = created.withColumnRenamed("new_id", "question_id").drop("form_id")
    log = audit_rows(change_feed(rows, "INSERT", "question_id"), "question_id", changes.snapshot_time(now))
    wh.commit([seg, wh.stage("question", rows, mode="append"), wh.stage("question_log", log, mode="append")],
              job="create_questions")
    return created


def create_exams(wh: Warehouse, forms: DataFrame, exam: DataFrame) -> DataFrame:
    """Append exams from posted forms; ids follow the given and the stored exams."""
    return _append_rows(wh, "exam", "exam_create", changes.create_exams(forms, _with_stored(wh, "exam", exam)), "exam_id", "create_exams")


def create_assignments(wh: Warehouse, forms: DataFrame, assignment: DataFrame) -> DataFrame:
    """Append assignments from posted forms; ids follow the given and the stored assignments."""
    created = changes.create_assignments(forms, _with_stored(wh, "assignment", assignment))
    return _append_rows(wh, "assignment", "assignment_create", created, "assignment_id", "create_assignments")


def _append_rows(wh: Warehouse, table: str, report_name: str, created: DataFrame, id_col: str,
                job: str) -> DataFrame:
    """Append created rows (``new_id`` becomes ``id_col``) and keep the creation report."""
    seg, result = _report(wh, report_name, created)
    rows = result.withColumnRenamed("new_id", id_col).drop("form_id")
    wh.commit([seg, wh.stage(table, rows, mode="append")], job=job)
    return result


def replace_table(wh: Warehouse, table: str, report_name: str, result: DataFrame, table_cols: list[str],
                  job: str, extra: list | None = None) -> DataFrame:
    """Write a report and the table's new snapshot (the report's ``table_cols``) in one commit."""
    seg, written = _report(wh, report_name, result)
    wh.commit([seg, wh.stage(table, written.select(*table_cols)), *(extra or [])], job=job)
    return written


def soft_delete_questions(wh: Warehouse, question: DataFrame, ids: DataFrame,
                          now: str | datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Set is_deleted on requested questions, append one UPDATE audit row per question; (report, log)."""
    report, snapshot, changed = changes.soft_delete_questions(question, ids)
    rep_seg, rep = _report(wh, "question_delete", report)
    log = audit_rows(change_feed(changed, "UPDATE", "question_id"), "question_id", changes.snapshot_time(now))
    log_seg = wh.stage("question_log", log, mode="append")
    wh.commit([rep_seg, wh.stage("question", snapshot), log_seg], job="soft_delete_questions")
    return rep, wh.spark.read.parquet(log_seg.path)


def delete_catalog(wh: Warehouse, topic: DataFrame, question: DataFrame, assignment: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """Delete subjects by pattern; write new topic and question snapshots."""
    report, new_topic, new_question = changes.delete_catalog(topic, question, assignment, requests)
    seg, rep = _report(wh, "catalog_delete", report)
    wh.commit([seg, wh.stage("topic", new_topic), wh.stage("question", new_question)], job="delete_catalog")
    return rep


def delete_with_actions(wh: Warehouse, exam: DataFrame, exam_participation: DataFrame, exam_answer: DataFrame,
                        requests: DataFrame) -> DataFrame:
    """Delete exams under the key rules; write new exam and answer snapshots."""
    report, new_exam, new_answer = changes.delete_with_actions(exam, exam_participation, exam_answer, requests)
    seg, rep = _report(wh, "exam_delete", report)
    wh.commit([seg, wh.stage("exam", new_exam), wh.stage("exam_answer", new_answer)], job="delete_with_actions")
    return rep
