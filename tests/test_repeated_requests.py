"""Change requests that repeat, large draws, and jobs that run twice in one warehouse. All rows are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from examhall.functions.forms import parse_answers
from examhall.operators import changes, papers
from examhall.plans import jobs, reports
from examhall.plans.warehouse import Warehouse
from examhall.sources.schemas import SCHEMAS


def test_large_and_equal_draws(spark):
    pool = spark.range(2000).select(F.col("id").alias("question_id"), F.lit("t").alias("topic_name"), F.lit("l").alias("level_name"))
    asked = spark.createDataFrame([("t", "l", n, Decimal(1)) for n in (1500, 3, 5, 5)],
                                  "topic_name string, level_name string, n int, mark decimal(12,2)")
    rows = papers.random_set_by_topic(asked, pool).collect()
    assert sorted(len(set(r.question_ids)) for r in rows) == [3, 5, 5, 1500]
    assert all(len(r.question_ids) == r.member_count == r.n for r in rows)


def test_last_patch_of_each_field_wins(spark):
    table = spark.createDataFrame([(1, "a", datetime(2024, 1, 1), Decimal(5))],
                                  "assignment_id long, assignment_name string, submission_deadline timestamp_ntz, total_marks decimal(12,2)")
    patches = spark.createDataFrame([(1, "", "7", 1), (1, None, "9", 3), (1, "2024-05-01T10:00", "", 2)],
                                    "assignment_id long, newDeadline string, newMark string, seq int")
    row, = changes.patch_assignments(table, patches).collect()
    assert (row.outcome, row.total_marks, row.submission_deadline) == ("patched", 9, datetime(2024, 5, 1, 10))


def test_last_mark_wins(spark):
    subs = spark.createDataFrame([(1, 2, None)], "student_id long, assignment_id long, marks_obtained decimal(12,2)")
    marks = spark.createDataFrame([(1, 2, 4, 2), (1, 2, 9, 1)], "student_id long, assignment_id long, marks_obtained int, seq int")
    row, = changes.mark_submissions(subs, marks).collect()
    assert row.marks_obtained == 4 and row.updated


def test_new_teachers_follow_the_largest_id(spark):
    existing = spark.createDataFrame([(300, "a@x")], "teacher_id long, email string")
    asked = spark.createDataFrame([(1, "b@x", None)], "request long, email string, age int")
    assert changes.import_accounts(asked, existing, ["request"], "request").first().new_id == 301


def test_exams_keep_paper_and_level(spark):
    forms = spark.createDataFrame([(1, "teacher", 4, "2024-05-01T10:00", "30", 8, "Primary")],
                                  "form_id long, role string, teacher_id long, examDate string, examDuration string, question_set_id long, level_name string")
    exam = changes.create_exams(forms, spark.createDataFrame([], SCHEMAS["exam"])).first()
    assert (exam.question_set_id, exam.level_name) == (8, "Primary")


@pytest.mark.parametrize("payload,valid", [
    ('[{"QUESTION_ID": "1"}]', True), ("[]", True), ('[{"QUESTION_ID": "1"}] tail', False), ('[{"QUESTION_ID": "1"}]}', False),
    ("[{'QUESTION_ID': '1'}]", False), ('{"QUESTION_ID": "1"}', False), ("[1]", False), ("", False), (None, False)])
def test_payloads_must_be_json_arrays_of_objects(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "p string").select(parse_answers(F.col("p")).isNotNull()).first()
    assert row[0] is valid


def test_second_run_adds_no_sitting_and_refresh_keeps_forms(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = jobs.submit_exams(spark, sf001, wh)
    accepted = first.where("status = 'accepted'").count()
    assert accepted and jobs.submit_exams(spark, sf001, wh).where("status = 'accepted'").count() == 0
    sittings = wh.read("scored_participation")
    assert sittings.count() == sittings.select("student_id", "exam_id").distinct().count() == accepted
    forms = wh.read("graded_answer").where("submission_id is not null").count()
    jobs.store_exam_results(spark, sf001, wh)
    assert wh.read("graded_answer").where("submission_id is not null").count() == forms > 0
    assert wh.read("scored_participation").join(first.where("status = 'accepted'"), ["student_id", "exam_id"]).count() == accepted


def test_submissions_are_listed_from_a_uri(spark, sf001):
    plain = reports.assignment_submissions(spark, sf001)
    assert plain.where("student_id is not null").count() > 0
    assert reports.assignment_submissions(spark, "file:" + sf001).count() == plain.count()
