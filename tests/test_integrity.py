"""Copied answers, seen questions and the research release. All rows that the tests build are made up."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest

from examhall.operators import integrity, release
from examhall.plans import reports, transfers
from tests.compare import diff, duck
from tests.tables import df


@pytest.mark.parametrize("job,sql", [(reports.find_copied_answers, integrity.COPIED_ANSWERS_SQL), (reports.seen_questions, integrity.SEEN_QUESTIONS_SQL),
                                     (transfers.release_research_data, release.RESEARCH_RELEASE_SQL)])
def test_equal_to_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert diff(job(spark, root), duck(root), sql) is None


def test_copied_answers_equal_all_pairs(spark):
    """120 students of one exam of 12 questions guess or copy; every pair is compared in Python."""
    rng = random.Random(5)
    given = {}
    for s in range(120):
        source = given[rng.randrange(s)] if s and rng.random() < 0.5 else {}
        given[s] = {q: source[q] if q in source and rng.random() < 0.8 else rng.choice("abcd") for q in range(12) if rng.random() < 0.9}
    question = df(spark, "question", [(q, "MCQ", "?", *"abcd", "a", None, "1", 1, None, 0) for q in range(12)])
    members = df(spark, "question_set_question", [(1, q, Decimal(1)) for q in range(12)])
    exam = df(spark, "exam", [(1, None, None, 1, None, None, None)])
    answers = df(spark, "exam_answer", [(s, 1, q, a) for s, row in given.items() for q, a in row.items()] + [(0, 1, 99, "b"), (1, 1, 3, None)])
    wrong = {s: {(q, a) for q, a in row.items() if a != "a"} for s, row in given.items()}
    want = {(a, b, len(wrong[a] & wrong[b])) for a, b in combinations(wrong, 2)
            if len(wrong[a] & wrong[b]) >= max(3, len(wrong[a]) / 2, len(wrong[b]) / 2)}
    found = integrity.copied_answers(answers, exam, question, members).collect()
    assert want and {(r.student_a, r.student_b, r.shared) for r in found} == want and len(found) == len(want)


def test_pairs_are_decided_where_they_meet(spark, sf001):
    """Pairs that met by chance grow with the square of an exam, so nothing is shuffled after students have met."""
    plan = reports.find_copied_answers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    meeting = next(k for k, line in enumerate(lines) if "Join" in line and "triple" in line)
    assert not any("Exchange" in line for line in lines[:meeting])


def test_seen_only_in_strictly_earlier_exams(spark):
    """Exams 1 and 2 start together, 3 later, 4 has no time; all use the same question."""
    nine = datetime(2024, 3, 7, 9)
    exam = df(spark, "exam", [(1, None, None, 1, nine, 10, None), (2, None, None, 1, nine, 10, None),
                              (3, None, None, 1, nine.replace(hour=10), 10, None), (4, None, None, 1, None, 10, None)])
    members = df(spark, "question_set_question", [(1, 1, Decimal(2)), (1, 1, Decimal(2)), (1, 9, Decimal(5))])
    question = df(spark, "question", [(1, "FIB", "?", None, None, None, None, "x", None, "1", 1, None, 0)])
    sat = df(spark, "exam_participation", [(7, e, None) for e in (1, 2, 3, 4, 5)])
    answers = df(spark, "exam_answer", [(7, 1, 1, "x"), (7, 3, 1, "x"), (7, 3, 1, "x")])
    rows = {r.exam_id: tuple(r)[2:] for r in integrity.seen_questions(sat, exam, members, question, answers).collect()}
    assert rows == {1: (1, 0, 0, 2), 2: (1, 0, 0, 0), 3: (1, 1, 2, 0), 4: (1, 0, 0, 0), 5: (0, 0, 0, 0)}


def test_release_has_no_small_group(spark, sf001):
    rows = transfers.release_research_data(spark, sf001, secret="another").collect()
    assert min(Counter((r.exam_id, r.level_name, r.age_band) for r in rows).values()) >= 5
    assert {len(r.pseudonym) for r in rows} == {64}
