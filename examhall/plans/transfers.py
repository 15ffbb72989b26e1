"""Jobs that take over, merge or hand out whole databases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.operators import accounts, release, transfer
from examhall.operators.changes import conform_rows
from examhall.operators.grading import SITTING, exam_scores
from examhall.plans.warehouse import Warehouse
from examhall.sources.exports import read_export
from examhall.sources.tables import Tables

MERGED = ("student", "exam_participation", "exam_answer", "assignment_submission", "session_event")


def merge_accounts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge repeated student accounts with all their records; one row per account merged away.

    Tables that the warehouse holds are taken from there, so a second run finds nothing to merge. Dropped records
    go to a table of their own.
    """
    wh, t = warehouse or Warehouse.default(spark), Tables(spark, root)
    now = {name: wh.read(name) if wh.exists(name) else t[name] for name in MERGED}
    segments = []

    def stored(name: str, rows: DataFrame) -> DataFrame:
        segments.append(wh.stage(name, rows))
        return spark.read.parquet(segments[-1].path)

    repeated = stored("account_merge", accounts.repeated_accounts(now["student"]))
    found = accounts.merge_records(repeated, now["exam_participation"], now["exam_answer"], now["assignment_submission"])
    records = {name: stored(f"{name}_merge", rows) for name, rows in found.items()}
    report = stored("account_merge_report", accounts.merge_report(repeated, records))
    stored("student", now["student"].join(repeated.where("student_id <> kept_id"), "student_id", "left_anti").select(*now["student"].columns))
    for name, rows in records.items():
        stored(name, accounts.merged_table(now[name], repeated, rows))
        segments.append(wh.stage(f"{name}_dropped", rows.where("not kept").drop("kept"), mode="append"))
    stored("session_event", accounts.merged_events(now["session_event"], repeated))
    wh.commit(segments, job="merge_accounts")
    return report


def merge_schools(wh: Warehouse, ours: Tables, theirs: Tables) -> DataFrame:
    """Store the rows of another school's database after ours, under new ids; one row per sitting taken over.

    New ids follow our largest in each table, also those that earlier runs stored. Scores are computed from the rows
    as stored. One commit publishes all tables with their rejects and the lists of old and new ids.
    """
    spark, segments, stored, ids = wh.spark, [], {}, {}

    def staged(name: str, rows: DataFrame, mode: str = "append") -> DataFrame:
        segments.append(wh.stage(name, rows, mode))
        return spark.read.parquet(segments[-1].path)

    for name in transfer.ENTITIES:
        key = f"{name}_id"
        existing = ours[name].select(key).unionByName(wh.read(name).select(key)) if wh.exists(name) else ours[name]
        ids[name] = staged(f"{name}_id_map", transfer.new_ids(theirs[name], existing, key))
    for name in (*transfer.ENTITIES, *transfer.LINKS):
        carried = staged(f"{name}_transfer", transfer.carry_over(name, theirs[name], ids))
        stored[name] = staged(name, conform_rows(name, carried.where("reason is null")))
        staged(f"{name}_rejects", carried.where("reason is not null"))
        if name == "exam_participation":
            sittings = carried
    scores = exam_scores(stored["exam_participation"], stored["exam_answer"], stored["question"], stored["exam"], stored["question_set_question"])
    fine = F.col("reason").isNull()
    outcome = sittings.join(scores, SITTING, "left").select(
        F.col("old.student_id").alias("student_id"), F.col("old.exam_id").alias("exam_id"), F.when(fine, "stored").otherwise("rejected").alias("outcome"),
        F.when(fine, F.col("student_id")).alias("new_student_id"), F.when(fine, F.col("exam_id")).alias("new_exam_id"), F.when(fine, F.col("obtained_marks")).alias("obtained_marks"))
    report = staged("school_merge", outcome)
    wh.commit(segments, job="merge_schools")
    return report


def release_research_data(spark: SparkSession, root: str, warehouse: Warehouse | None = None, secret: str = "release-1:") -> DataFrame:
    """Write exam results for researchers. Give each release a ``secret`` of your own: who knows it can look up students."""
    wh, t = warehouse or Warehouse.default(spark), Tables(spark, root)
    written = wh.stage("research_release", release.research_release(
        t.exam_participation, t.student, t.exam_answer, t.question, t.exam, t.question_set_question, secret))
    wh.commit([written], job="release_research_data")
    return spark.read.parquet(written.path)


def load_coursework(wh: Warehouse, folders: dict[str, str], now: str | datetime | None = None) -> DataFrame:
    """Load exported students, assignments and submissions (``folders`` by table name); submissions with the dates around them.

    Columns that a file lacks take their default as of ``now``; stored nulls stay null.
    """
    segments = [wh.stage(name, read_export(wh.spark, name, folders[name], now)) for name in ("student", "assignment", "assignment_submission")]
    wh.commit(segments, job="load_coursework")
    student, assignment, submission = (wh.spark.read.parquet(s.path) for s in segments)
    return submission.join(student.select("student_id", "registered_date"), "student_id", "left").join(
        assignment.select("assignment_id", "submission_deadline"), "assignment_id", "left").select(
        "student_id", "assignment_id", "registered_date", "submission_deadline", "submission_time", "submission_attempt", "marks_obtained")
