"""An exam round, new topics and teachers, and ids over two runs. All rows are made up."""

from datetime import datetime
from decimal import Decimal

import pytest

from examhall.operators import changes
from examhall.operators.changes import patch_assignments
from examhall.plans import changes as jobs
from examhall.plans import rounds
from examhall.plans.warehouse import Warehouse
from examhall.sources.schemas import SCHEMAS
from tests.tables import df


def questions(spark, ids):
    return df(spark, "question", [(q, "FIB", "?", None, None, None, None, "a", None, "1", 1, "T", 0) for q in ids])


def round_forms(spark):
    papers = [(1, '{"questionSetName": "P", "selectedQuestions": [{"questionId": "1", "mark": "2.5"}, {"questionId": "2", "mark": "4"},'
                  ' {"questionId": "1", "mark": "2.5"}, {"questionId": "3", "mark": "0"}, {"questionId": "9", "mark": "1"}, {"questionId": "x", "mark": "1"}]}'),
              (2, '{"questionSetName": "empty"}')]
    exams = [(1, "Primary", "2024-05-01T09:00", "1"), (2, "Primary", "soon", "1"), (3, None, "", ""), (4, "Primary", "2024-05-01T09:00", "7"), (5, None, "", "2")]
    answer = '[{"QUESTION_ID": "1", "GIVEN_ANSWER": "a"}, {"QUESTION_ID": "3", "GIVEN_ANSWER": "a"}]'
    posted = [(1, 1, 1, datetime(2024, 5, 1, 10), answer), (2, 1, 1, datetime(2024, 5, 1, 9), "[]"), (3, 2, 1, datetime(2024, 5, 1, 9), answer),
              (4, 2, 2, datetime(2024, 5, 1, 9), answer), (5, 3, 3, datetime(2024, 5, 1, 9), answer), (6, 4, 1, datetime(2024, 5, 1, 9), None)]
    return (spark.createDataFrame(papers, "question_set_id long, payload string"),
            spark.createDataFrame(exams, "exam_id long, level_name string, exam_time string, question_set_id string"), df(spark, "exam_submission", posted))


def test_posted_marks_reach_the_score(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    papers, exams, posted = round_forms(spark)
    rows = {r.exam_id: tuple(r)[1:] for r in rounds.run_exam_round(wh, papers, exams, posted, questions(spark, [1, 2, 3])).collect()}
    assert rows == {1: ("created", "Primary", Decimal("6.50"), 2, Decimal("2.50")), 2: ("rejected", None, None, None, None),
                    3: ("created", None, 0, 1, 0), 4: ("rejected", None, None, None, None), 5: ("created", None, 0, 0, 0)}
    assert {r.reason for r in wh.read("question_set_question_rejects").collect()} == {"mark not positive", "no question", "unreadable"}
    assert {(r.exam_id, r.reason) for r in wh.read("exam_rejects").collect()} == {(2, "unreadable exam_time"), (4, "no paper")}


def test_failed_round_leaves_nothing_visible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    papers, exams, posted = round_forms(spark)
    with pytest.raises(Exception):
        rounds.run_exam_round(wh, papers, exams, posted.withColumnRenamed("payload", "other"), questions(spark, [1]))
    assert not any(wh.exists(t) for t in ("question_set", "question_set_question", "exam", "graded_answer", "scored_participation"))


def test_topics_need_a_subject_and_a_free_name(spark, tmp_path):
    topic = df(spark, "topic", [("Optics", "Physics", None)])
    forms = spark.createDataFrame([(1, "Waves", "physics"), (2, "Waves", "Physics"), (3, "Waves", "Physics"), (4, "Optics", "Physics"), (5, "optics", "Physics"),
                                   (6, None, "Physics"), (7, "Heat", None)], "form_id long, topic_name string, subject_name string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    want = {1: "no_subject", 2: "added", 3: "taken", 4: "taken", 5: "added", 6: "added", 7: "no_subject"}
    assert {r.form_id: r.outcome for r in jobs.add_topics(wh, forms, topic).collect()} == want
    assert {r.outcome for r in jobs.add_topics(wh, forms.where("topic_name is not null"), topic).collect()} == {"no_subject", "taken"}


def test_teachers_wait_for_approval(spark, tmp_path):
    teacher = df(spark, "teacher", [(300, 1, "A", None, "a@x", 1, None, None)])
    forms = spark.createDataFrame([(1, "B", "b@x"), (2, "C", "b@x"), (3, "", "c@x"), (4, "D", "c@x"), (5, "E", "A@x"), (6, "F", "a@x")],
                                  "form long, first_name string, email string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = {r.form: (r.outcome, r.new_id, r.approval_status) for r in jobs.import_teachers(wh, forms, teacher, ["form"], "2024-06-03 10:00:00").collect()}
    assert rows == {1: ("accepted", 301, 0), 2: ("taken", None, None), 3: ("invalid", None, None), 4: ("accepted", 302, 0),
                    5: ("accepted", 303, 0), 6: ("taken", None, None)}
    stored = wh.read("teacher").collect()
    assert {(r.teacher_id, r.is_admin, r.registered_date) for r in stored} == {(k, 0, datetime(2024, 6, 3, 10)) for k in (301, 302, 303)}


def test_second_run_repeats_no_id(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    forms = spark.createDataFrame([(k, "FIB", "?", "a", "Primary", "T", 1, []) for k in range(5)],
                                  "form_id long, type_name string, question_body string, correct_answer string, level_name string, topic_name string,"
                                  " teacher_id long, options array<string>")
    exams = spark.createDataFrame([(1, "teacher", 1, "2024-05-01T10:00", "30")], "form_id long, role string, teacher_id long, examDate string, examDuration string")
    for _ in range(2):
        jobs.create_questions(wh, forms, questions(spark, [7]), "2024-06-03 10:00:00")
        jobs.create_exams(wh, exams, spark.createDataFrame([], SCHEMAS["exam"]))
    assert sorted(r.question_id for r in wh.read("question").collect()) == list(range(8, 18))
    assert sorted(r.exam_id for r in wh.read("exam").collect()) == [1, 2]


def test_unreadable_patches_are_rejected(spark):
    table = spark.createDataFrame([(k, None, Decimal(5)) for k in range(4)], "assignment_id long, submission_deadline timestamp_ntz, total_marks decimal(12,2)")
    patches = spark.createDataFrame([(0, "soon", "7"), (1, "", "many"), (2, "", "7")], "assignment_id long, newDeadline string, newMark string")
    assert {r.assignment_id: (r.outcome, r.total_marks) for r in patch_assignments(table, patches).collect()} == {
        0: ("rejected", 5), 1: ("rejected", 5), 2: ("patched", 7), 3: ("unchanged", 5)}


def test_omitted_columns_take_their_defaults(spark):
    row = changes.conform_rows("teacher", spark.createDataFrame([(1,)], "teacher_id long"), "2024-06-03 10:00:00").first()
    assert (row.is_admin, row.approval_status, row.email) == (0, 0, None)
