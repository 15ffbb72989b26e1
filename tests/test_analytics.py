import math

import pytest
from pyspark.sql import functions as F

from examhall.operators import analytics, history
from examhall.plans import reports
from examhall.sources.tables import Tables
from tests.compare import diff, duck

SQL_CHECKS = [
    ("question_item_stats", reports.question_item_stats, analytics.QUESTION_ITEM_STATS_SQL),
    ("exam_score_stats", reports.exam_score_stats, analytics.EXAM_SCORE_STATS_SQL),
    ("exam_rank", reports.exam_rank, analytics.EXAM_RANK_SQL),
    ("student_progress", reports.student_progress, analytics.STUDENT_PROGRESS_SQL),
    ("teacher_activity", reports.teacher_activity, analytics.TEACHER_ACTIVITY_SQL),
    ("login_sessions", reports.login_sessions, history.LOGIN_SESSIONS_SQL),
    ("daily_login_activity", reports.daily_login_activity, history.DAILY_LOGIN_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKS, ids=[c[0] for c in SQL_CHECKS])
def test_matches_expected_sql(spark, sf001, odd, name, job, sql):
    for root in (sf001, odd):
        assert diff(job(spark, root), duck(root), sql) is None


def test_percentiles_within_rank_error(spark, sf001):
    scores = reports._scores(Tables(spark, sf001))
    per_exam = {}
    for r in scores.collect():
        per_exam.setdefault(r.exam_id, []).append(r.obtained_marks)
    for r in reports.score_percentiles_approx(spark, sf001).collect():
        values = sorted(per_exam[r.exam_id])
        n = len(values)
        assert r.sitters == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (r.exam_id, got)
            tol = math.ceil(0.01 * n)
            assert min(abs(p - exact) for p in positions) <= tol


def test_distinct_students_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = (t.exam_answer.join(t.exam.where(F.col("exam_time").isNotNull()), "exam_id")
             .groupBy(F.trunc(F.col("exam_time").cast("date"), "month").alias("month"))
             .agg(F.count_distinct("student_id").alias("n")))
    want = {r.month: r.n for r in exact.collect()}
    got = {r.month: r.approx_students for r in reports.distinct_students_approx(spark, sf001).collect()}
    assert set(got) == set(want)
    for month, n in want.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_rank_ties_skip(spark):
    scores = spark.createDataFrame(
        [(1, 7, 5.0), (2, 7, 5.0), (3, 7, 3.0), (4, 7, 9.0), (5, 8, 1.0)],
        "student_id bigint, exam_id bigint, obtained_marks double")
    got = {r.student_id: (r.score_rank, r.sitters) for r in analytics.exam_rank(scores).collect()}
    assert got == {4: (1, 4), 1: (2, 4), 2: (2, 4), 3: (4, 4), 5: (1, 1)}
