"""Uploads, regrading and result sheets. All rows that the tests build are made up."""

from datetime import datetime
from decimal import Decimal

import pytest

from examhall.operators import regrade, sheets, uploads
from examhall.plans import jobs, results
from examhall.plans.warehouse import Warehouse
from examhall.sources.tables import Tables
from tests.compare import diff, duck
from tests.tables import df

T = lambda hour: datetime(2024, 5, 1, hour)


@pytest.mark.parametrize("job,sql", [(results.register_uploads, uploads.REGISTER_UPLOADS_SQL), (results.regrade_exams, regrade.REGRADE_EXAMS_SQL),
                                     (results.publish_result_sheets, sheets.RESULT_SHEETS_SQL)])
def test_equal_to_sql(spark, sf001, job, sql):
    assert diff(job(spark, sf001), duck(sf001), sql) is None


def test_uploads_count_once(spark):
    files = [(1, "assignment_answer_7_1.pdf", T(9), b""), (2, "assignment_answer_7_1.docx", T(11), b""), (3, "assignment_answer_7_1.pdf", T(12), b""),
             (3, "assignment_answer_7_1.pdf", T(12), b""), (4, "assignment_answer_7_2", T(8), b""), (5, "assignment_answer_7_2x.pdf", T(8), b""),
             (6, "assignment_answer_8_2.pdf", T(8), b""), (7, "assignment_questions_7.pdf", T(8), b""), (8, "assignment_answer_7_9.pdf", T(8), b""), (9, None, T(8), b"")]
    assignment = df(spark, "assignment", [(7, "a", None, None, None, None, None, None)])
    student = df(spark, "student", [(k, "s", None, None, None, None, None) for k in (1, 2, 3)])
    stored = df(spark, "assignment_submission", [(1, 7, "text", "ok", Decimal(5), T(10), 2), (3, 7, None, None, None, None, None)])
    named = uploads.named_uploads(df(spark, "uploaded_file", files), assignment, student)
    assert {r.upload_id: r.reason for r in named.where("reason is not null").collect()} == {
        5: "unreadable name", 6: "unknown id", 8: "unknown id", 9: "unreadable name"}
    answers = named.where("is_answer and reason is null")
    once = uploads.register_uploads(stored, answers)
    rows = {r.student_id: (r.submission_attempt, r.submission_time, r.marks_obtained, r.feedback, r.file_name) for r in once.collect()}
    assert rows == {1: (4, T(12), Decimal(5), "ok", "assignment_answer_7_1.pdf"), 2: (1, T(8), None, None, "assignment_answer_7_2"),
                    3: (0, None, None, None, None)}
    assert sorted(uploads.register_uploads(once.drop("file_name"), answers).collect()) == sorted(once.collect())


def test_second_registration_changes_nothing(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = results.register_uploads(spark, sf001, wh).collect()
    assert sorted(results.register_uploads(spark, sf001, wh).collect(), key=str) == sorted(first, key=str)


def test_regrade_moves_stored_totals(spark, sf001, tmp_path):
    """Totals moved by the difference equal a full refresh under the corrected keys, and a second run finds nothing."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.store_exam_results(spark, sf001, wh)
    moved = results.regrade_exams(spark, sf001, wh, now="2024-06-03 10:00:00")
    assert diff(moved, duck(sf001), regrade.REGRADE_EXAMS_SQL) is None and moved.count()
    stored = wh.read("scored_participation").join(moved, ["student_id", "exam_id"])
    assert stored.where("obtained_marks <> new_marks").count() == 0 and stored.count() == moved.count()
    assert wh.read("question_log").count() == wh.read("key_correction").count() > 0
    assert results.regrade_exams(spark, sf001, wh).count() == 0


def test_sheet_marks_add_up(spark, sf001):
    sheet = results.publish_result_sheets(spark, sf001)
    wrong = sheet.where("aggregate(answers, cast(0 as decimal(12,2)), (a, x) -> cast(a + x.obtained_marks as decimal(12,2))) <> obtained_marks")
    assert sheet.count() and wrong.count() == 0


def test_question_texts_do_not_travel_with_answers(spark, sf001):
    t = Tables(spark, sf001)
    found = sheets.result_sheets(t.exam_participation, t.exam, t.teacher, t.question_set, t.exam_answer, t.question, t.question_set_question)
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [student_id" in line]
    assert grouped and not any("question_body" in line for line in grouped)
