from decimal import Decimal

import pytest

from examhall.operators import grading
from examhall.plans import reports
from tests.compare import diff, duck
from tests.tables import df, seed_scenario


def test_seed_scenario_scores(spark):
    t = seed_scenario(spark)
    got = {(r.student_id, r.exam_id): r.obtained_marks for r in grading.exam_scores(
        t["exam_participation"], t["exam_answer"], t["question"], t["exam"], t["question_set_question"]).collect()}
    # student 2 answers 17 questions, one of them wrong: 16 x 10
    assert got == {(1, 1): Decimal("190.00"), (2, 1): Decimal("170.00")}


def test_grading_edge_rows(spark):
    """Repeats count once; an answer outside the paper is right but earns nothing; no trimming."""
    question = df(spark, "question", [
        (1, "FIB", "half?", None, None, None, None, "0.5", "L", "1", 1, "T", 0),
        (2, "TF", "true?", "TRUE", "FALSE", None, None, "TRUE", "L", "1", 1, "T", 1),
        (3, "MCQ", "pick", "x", "y", "z", "w", None, "L", "1", 1, "T", 0),
        (4, "FIB", "word", None, None, None, None, "cat ", "L", "1", 1, "T", 0),
    ])
    members = df(spark, "question_set_question", [
        (10, 1, Decimal("2.00")), (10, 1, Decimal("2.00")), (10, 2, Decimal("-1.00")), (10, 3, Decimal("5.00")),
        (10, 4, Decimal("3.00")), (11, 1, Decimal("7.00"))])
    exam = df(spark, "exam", [(100, "Scheduled", 1, 10, None, 30, "L"), (101, "Practice", 1, None, None, 30, "L")])
    answers = df(spark, "exam_answer", [
        (1, 100, 1, "0.5"), (1, 100, 1, "0.5"), (1, 100, 2, "TRUE"), (1, 100, 3, None), (1, 100, 4, "cat"),
        (2, 100, 1, "1/2"), (2, 101, 1, "0.5"), (3, 999, 1, "0.5"), (4, 100, 77, "x")])
    graded = {(r.student_id, r.exam_id, r.question_id): (r.is_correct, r.obtained_marks)
              for r in grading.grade_answers(answers, question, exam, members).collect()}
    assert len(graded) == 8
    assert graded[(1, 100, 1)] == (1, Decimal("2.00"))
    assert graded[(1, 100, 2)] == (1, Decimal("-1.00"))
    assert graded[(1, 100, 3)] == (0, Decimal("0.00"))
    assert graded[(1, 100, 4)] == (0, Decimal("0.00"))
    assert graded[(2, 100, 1)] == (0, Decimal("0.00"))
    assert graded[(2, 101, 1)] == (1, Decimal("0.00"))
    assert graded[(3, 999, 1)] == (1, Decimal("0.00"))
    assert graded[(4, 100, 77)] == (0, Decimal("0.00"))
    part = df(spark, "exam_participation", [(1, 100, None), (2, 101, None), (9, 100, "none")])
    scores = {(r.student_id, r.exam_id): r.obtained_marks
              for r in grading.exam_scores(part, answers, question, exam, members).collect()}
    assert scores == {(1, 100): Decimal("1.00"), (2, 101): Decimal("0.00"), (9, 100): Decimal("0.00")}


SQL_CHECKS = [
    ("grade_answers", reports.grade_answers, grading.GRADE_ANSWERS_SQL),
    ("exam_scores", reports.exam_scores, grading.EXAM_SCORES_SQL),
    ("exam_roster", reports.exam_roster, grading.EXAM_ROSTER_SQL),
    ("answer_sheet", reports.answer_sheet, grading.ANSWER_SHEET_SQL),
    ("result_summary", reports.result_summary, grading.RESULT_SUMMARY_SQL),
    ("exam_paper", reports.exam_paper, grading.EXAM_PAPER_SQL),
    ("participation_flag", reports.participation_flag, grading.PARTICIPATION_FLAG_SQL),
    ("first_attempts", reports.first_attempts, grading.FIRST_ATTEMPTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKS, ids=[c[0] for c in SQL_CHECKS])
def test_matches_expected_sql(spark, sf001, odd, name, job, sql):
    for root in (sf001, odd):
        assert diff(job(spark, root), duck(root), sql) is None


def test_score_plan_shuffles_answers_once(spark, sf001):
    """Dedup and per-sitting sum share one hash partitioning of the scoring answers."""
    totals = grading.sitting_totals(*(reports.Tables(spark, sf001)[n] for n in
                                      ("exam_answer", "question", "exam", "question_set_question")))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(student_id") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
