"""Merged accounts, another school's database, and exports that lack columns. All rows that the tests build are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from examhall.operators import accounts, grading, transfer
from examhall.plans import transfers
from examhall.plans.warehouse import Warehouse
from examhall.session import work_root
from examhall.sources.exports import read_export
from examhall.sources.tables import Tables
from tests.compare import diff, duck
from tests.tables import df


def test_merge_accounts_once(spark, sf001):
    wh = Warehouse.default(spark)
    assert diff(transfers.merge_accounts(spark, sf001, wh), duck(sf001), accounts.MERGE_ACCOUNTS_SQL) is None
    t = Tables(spark, sf001)
    dropped = wh.read("exam_participation_dropped").count()
    assert wh.read("exam_participation").count() + dropped == t.exam_participation.count()
    assert wh.read("session_event").count() == t.session_event.count()
    assert transfers.merge_accounts(spark, sf001, wh).count() == 0


def test_the_account_that_sat_the_exam_wins(spark):
    """Accounts 1, 2 and 3 are one person: 1 only left answers in exam 5, which 2 and 3 sat."""
    student = df(spark, "student", [(s, "A", None, mail, 20, "Primary", None) for s, mail in ((1, "a@x"), (2, "A@x"), (3, "a@X"), (4, "a@x "))])
    same = accounts.repeated_accounts(student)
    assert {tuple(r) for r in same.collect()} == {(1, 1), (2, 1), (3, 1)}
    found = accounts.merge_records(same, df(spark, "exam_participation", [(2, 5, None), (3, 5, None), (4, 5, None)]),
                                   df(spark, "exam_answer", [(1, 5, 1, "x"), (2, 5, 1, "y"), (2, 5, 1, "y"), (3, 6, 1, "z")]),
                                   df(spark, "assignment_submission", [(3, 8, None, None, None, None, 1), (2, 8, None, None, None, None, 1)]))
    report = {r.student_id: tuple(r)[2:] for r in accounts.merge_report(same, found).collect()}
    assert report == {2: (1, 0, 1, 0, 1, 0), 3: (0, 1, 1, 0, 0, 1)}


def test_merge_schools_twice(spark, sf001):
    """The second copy gets ids after the first one's."""
    wh, t = Warehouse.default(spark), Tables(spark, sf001)
    assert diff(transfers.merge_schools(wh, t, t), duck(sf001), transfer.MERGE_SCHOOLS_SQL) is None
    transfers.merge_schools(wh, t, t)
    exams = wh.read("exam")
    assert exams.count() == exams.select("exam_id").distinct().count() == 2 * t.exam.count()


def test_lost_references(spark):
    ids = {"student": spark.createDataFrame([(1, 11)], "old_id long, new_id long"), "exam": spark.createDataFrame([(5, 55)], "old_id long, new_id long"),
           "teacher": spark.createDataFrame([], "old_id long, new_id long")}
    sat = transfer.carry_over("exam_participation", df(spark, "exam_participation", [(1, 5, "a"), (1, 5, "a"), (2, 5, None)]), ids)
    assert {(r.student_id, r.exam_id, r.old.student_id, r.reason) for r in sat.collect()} == {(11, 55, 1, None), (None, 55, 2, "no row for student_id")}
    exam = transfer.carry_over("exam", df(spark, "exam", [(5, "Scheduled", 9, None, None, 10, None)]), ids).first()
    assert (exam.exam_id, exam.scheduled_by, exam.reason) == (55, None, None)


def test_large_tables_are_taken_over_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(grading, "SMALL_ROWS", 100)
    monkeypatch.setattr(grading, "TASK_ROWS", 20)
    ids = {name: spark.range(1000).selectExpr("id AS old_id", "id + 1000 AS new_id") for name in ("student", "exam")}
    sat = df(spark, "exam_participation", [(s, 5, None) for s in range(1000)])
    rows = transfer.carry_over("exam_participation", sat, ids)
    assert rows.select(F.spark_partition_id()).distinct().count() > 30


def test_lacking_columns_take_defaults(spark):
    folder = f"{work_root(spark)}/exports-of-this-test"
    rows = df(spark, "assignment_submission", [(1, 1, None, None, None, None, None)])
    rows.write.mode("append").parquet(folder)
    rows.drop("submission_time", "submission_attempt").write.mode("append").parquet(folder)
    found = read_export(spark, "assignment_submission", folder, "2024-06-03 10:00:00")
    assert {(r.submission_time, r.submission_attempt) for r in found.collect()} == {(None, None), (datetime(2024, 6, 3, 10), 0)}
