"""Report cards, the register and reliability. All rows that the tests build are made up."""

from decimal import Decimal

import pytest

from examhall.operators import grading, records
from examhall.plans import reports
from examhall.sources.tables import Tables
from tests.compare import diff, duck
from tests.tables import df


@pytest.mark.parametrize("report,sql", [(reports.report_cards, records.REPORT_CARDS_SQL), (reports.exam_reliability, records.EXAM_RELIABILITY_SQL),
                                        (reports.student_register, records.STUDENT_REGISTER_SQL)])
def test_equal_to_sql(spark, sf001, report, sql):
    assert diff(report(spark, sf001), duck(sf001), sql) is None


def small_exam(spark):
    """Two questions of 1 mark; students 1 and 2 get both, 3 only the first, 4 none; exam 2 has no paper."""
    question = df(spark, "question", [(q, "FIB", "?", None, None, None, None, "a", None, "1", 1, "T" if q == 1 else "other", 0) for q in (1, 2)])
    members = df(spark, "question_set_question", [(1, 1, Decimal(1)), (1, 2, Decimal(1)), (1, 2, Decimal(1)), (1, 9, Decimal(5))])
    exam = df(spark, "exam", [(1, None, None, 1, None, None, None), (2, None, None, None, None, None, None)])
    sat = df(spark, "exam_participation", [(s, 1, None) for s in (1, 2, 3, 4)] + [(1, 2, None)])
    answers = df(spark, "exam_answer", [(1, 1, 1, "a"), (1, 1, 1, "a"), (1, 1, 2, "a"), (2, 1, 1, "a"), (2, 1, 2, "a"), (3, 1, 1, "a"), (3, 1, 2, "A"), (5, 1, 1, "a")])
    return exam, sat, answers, question, members


def test_reliability_by_hand(spark):
    """Variances 0.1875 and 0.25, of the totals 0.6875: alpha = 2 (1 - 0.4375 / 0.6875)."""
    rows = {r.exam_id: tuple(r)[1:] for r in records.exam_reliability(*small_exam(spark)).collect()}
    assert rows == {1: (4, 2, pytest.approx(2 * (1 - 0.4375 / 0.6875))), 2: (1, 0, None)}


def test_cards_keep_unknown_topics(spark):
    exam, sat, answers, question, members = small_exam(spark)
    topic = df(spark, "topic", [("T", "Science", None)])
    assignment = df(spark, "assignment", [(1, "a", "T", None, None, None, Decimal(10), None), (2, "b", "T", None, None, None, None, None)])
    handed_in = df(spark, "assignment_submission", [(9, 1, None, None, Decimal(12), None, 1), (9, 2, None, None, Decimal(3), None, 1), (8, 1, None, None, None, None, 1)])
    rows = {(r.student_id, r.subject_name): tuple(r)[2:] for r in records.report_cards(sat, exam, members, question, topic, answers, assignment, handed_in).collect()}
    assert rows[3, "Science"] == (1, 1, 0, 0, 100.0) and rows[3, None] == (0, 1, 0, 0, 0.0) and rows[9, "Science"] == (0, 0, 12, 10, 120.0)
    assert len(rows) == 9


@pytest.mark.parametrize("report", [reports.report_cards, reports.exam_reliability, reports.seen_questions])
def test_partitions_grow_with_the_answers(spark, sf001, monkeypatch, report):
    monkeypatch.setattr(grading, "SMALL_ROWS", 1000)
    monkeypatch.setattr(grading, "TASK_ROWS", 2000)
    answers = Tables(spark, sf001).exam_answer.count()
    plan = report(spark, sf001)._jdf.queryExecution().toString()
    assert f"{answers // 2000}), REPARTITION_BY_NUM" in plan
