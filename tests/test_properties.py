from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examhall.operators import changes, schedule
from examhall.plans import reports
from examhall.sources.tables import Tables
from tests.tables import df
from tests.test_schedule import direct_pairs

BASE = datetime(2024, 6, 3, 8, 0)
span = st.tuples(st.integers(0, 3000), st.one_of(st.none(), st.integers(-30, 400)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(span, min_size=1, max_size=25), st.integers(1, 240))
def test_bucketed_join_equals_direct(spark, spans, width):
    rows = [(i + 1, "Scheduled", 1, 1, BASE + timedelta(minutes=s), d, "L") for i, (s, d) in enumerate(spans)]
    exam = df(spark, "exam", rows)
    windows = schedule.exam_windows(exam)
    got = schedule.colliding_exams(windows, exam, bucket_minutes=width).select(
        F.col("window_exam_id").alias("window_id"), "exam_id", "by_endpoint", "by_overlap")
    assert sorted(got.collect()) == sorted(direct_pairs(windows, exam).collect())


def test_scores_never_exceed_positive_paper_marks(spark, sf001):
    t = Tables(spark, sf001)
    positive = (t.exam.join(t.question_set_question.distinct().where(F.col("mark_of_question") > 0),
                            "question_set_id")
                .groupBy("exam_id").agg(F.sum("mark_of_question").alias("cap")))
    scores = reports.exam_scores(spark, sf001).join(positive, "exam_id", "left")
    assert scores.where(F.col("obtained_marks") > F.coalesce(F.col("cap"), F.lit(0))).count() == 0


def test_batch_report_plans_stay_in_the_jvm(spark, sf001):
    jobs = [reports.exam_scores, reports.grade_answers, reports.answer_sheet, reports.result_summary,
            reports.exam_rank, reports.student_progress, reports.question_item_stats, reports.check_references,
            reports.join_lists, reports.teacher_activity, reports.distinct_students_approx]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (job.__name__, python_node)


def test_mark_submissions_is_uncapped_and_ignores_unknown(spark):
    subs = df(spark, "assignment_submission", [(1, 10, None, None, None, None, 0), (2, 10, None, None,
                                                                                    Decimal("3.00"), None, 0)])
    marks = spark.createDataFrame([(1, 10, Decimal("150.00")), (9, 10, Decimal("1.00"))],
                                  "student_id bigint, assignment_id bigint, marks_obtained decimal(12,2)")
    got = {(r.student_id, r.assignment_id): (r.marks_obtained, r.updated)
           for r in changes.mark_submissions(subs, marks).collect()}
    assert got == {(1, 10): (Decimal("150.00"), True), (2, 10): (Decimal("3.00"), False)}
