from datetime import datetime
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from examhall.operators import changes, irt, papers, quality
from examhall.plans import reports
from examhall.sources.tables import Tables
from tests.compare import diff, duck
from tests.tables import df

def test_check_rows_and_references_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert diff(reports.answer_key_issues(spark, root), duck(root), quality.ANSWER_KEY_ISSUES_SQL) is None
        assert diff(reports.paper_quality(spark, root), duck(root), quality.PAPER_QUALITY_SQL) is None
        assert diff(reports.check_rows(spark, root), duck(root), quality.CHECK_ROWS_SQL) is None
        assert diff(reports.check_references(spark, root), duck(root), quality.CHECK_REFERENCES_SQL) is None


def test_check_unique_finds_planted_repeats(spark, sf001):
    got = {(r.table_name, r.key_name, r.key_value): r.copies for r in reports.check_unique(spark, sf001).collect()}
    t = Tables(spark, sf001)
    emails = t.student.groupBy("email").count().where("count > 1").collect()
    for r in emails:
        assert got[("student", "email", r.email)] == r["count"]
    answers = t.exam_answer.groupBy("student_id", "exam_id", "question_id").count().where("count > 1").count()
    assert sum(1 for k in got if k[0] == "exam_answer") == answers


def test_import_accounts_rules(spark):
    # Made-up sign-ups.
    rows = df(spark, "student", [
        (1, "A", None, "a@x.example", 20, "Primary", datetime(2024, 1, 1)),
        (2, "B", None, "A@x.example", 20, "Primary", datetime(2024, 1, 2)),
        (3, "C", None, "a@x.example", 30, "Primary", datetime(2024, 1, 3)),
        (4, "D", None, "d@x.example", 200, "Primary", datetime(2024, 1, 1)),
        (5, "E", None, "d@x.example", None, "Primary", datetime(2024, 1, 4)),
        (6, "F", None, "f@x.example", 5, "Primary", datetime(2023, 1, 1))])
    got = {r.student_id: (r.status, r.new_id) for r in changes.import_accounts(
        rows, spark.createDataFrame([], rows.schema), ["registered_date", "student_id"], "student_id").collect()}
    assert got == {1: ("accepted", 1), 2: ("accepted", 2), 3: ("rejected_email", None),
                   4: ("rejected_age", None), 5: ("accepted", 3), 6: ("rejected_age", None)}


def test_delete_with_actions_cascades_and_restricts(spark):
    exam = df(spark, "exam", [(1, "Scheduled", 1, None, None, 10, "L"), (2, "Scheduled", 1, None, None, 10, "L"),
                              (3, "Scheduled", 1, 5, None, 10, "L")])
    part = df(spark, "exam_participation", [(7, 2, None)])
    ans = df(spark, "exam_answer", [(7, 1, 1, "a"), (7, 1, 1, "a"), (7, 2, 1, "a"), (8, 3, 1, "b")])
    report, new_exam, new_ans = changes.delete_with_actions(exam, part, ans, spark.createDataFrame(
        [(1,), (2,), (1,)], "exam_id bigint"))
    assert {(r.exam_id, r.status, r.answers_removed) for r in report.collect()} == {(1, "deleted", 2),
                                                                                   (2, "blocked", 0)}
    assert sorted(r.exam_id for r in new_exam.collect()) == [2, 3]
    assert sorted(r.exam_id for r in new_ans.collect()) == [2, 3]


def test_patch_assignments(spark):
    a = df(spark, "assignment", [(1, "a", None, "L", None, datetime(2024, 1, 1, 9, 30), Decimal("10"), None),
                                 (2, "b", None, "L", None, None, None, None)])
    patches = spark.createDataFrame([(1, "2024-01-02T09:30", ""), (2, "", "")],
                                    "assignment_id bigint, newDeadline string, newMark string")
    got = {r.assignment_id: (r.outcome, r.submission_deadline, r.total_marks)
           for r in changes.patch_assignments(a, patches).collect()}
    assert got == {1: ("patched", datetime(2024, 1, 2, 9, 30), Decimal("10.00")), 2: ("rejected", None, None)}


def test_random_draws_are_repeatable_and_in_pool(spark, sf001):
    t = Tables(spark, sf001)
    requests = (t.topic.select("topic_name", F.explode(F.array(F.lit("Undergraduate"), F.lit("Primary")))
                               .alias("level_name"))
        .withColumn("n", F.lit(3)).withColumn("mark", F.lit(Decimal("5.00"))))
    a = {(r.topic_name, r.level_name): r for r in papers.random_set_by_topic(requests, t.question, 7, 3).collect()}
    b = {(r.topic_name, r.level_name): r for r in papers.random_set_by_topic(
        requests.repartition(5), t.question.repartition(9), 7, 3).collect()}
    c = {(r.topic_name, r.level_name): r for r in papers.random_set_by_topic(requests, t.question, 8, 3).collect()}
    pool = {}
    for r in t.question.collect():
        pool.setdefault((r.topic_name, r.level_name), set()).add(r.question_id)
    assert a == b
    assert any(a[k].question_ids != c[k].question_ids for k in a if a[k].pool_size > 3)
    for k, r in a.items():
        ids = r.question_ids
        assert ids == sorted(set(ids)) and set(ids) <= pool.get(k, set())
        assert r.pool_size == len(pool.get(k, ())) and r.member_count == min(3, r.pool_size) == len(ids)
        assert r.no_of_questions == 3 and r.total_marks == Decimal("15.00")


def test_rasch_steps_match_numpy(spark):
    rng = np.random.default_rng(3)
    # Made-up responses from a known model.
    theta, beta = rng.normal(size=30), rng.normal(size=12)
    rows = [(s, q, float(rng.random() < 1 / (1 + np.exp(beta[q] - theta[s])))) for s in range(30) for q in range(12)]
    data = spark.createDataFrame(rows, "student_id bigint, question_id bigint, y double")
    th_df, be_df = irt.fit_rasch(data, iterations=5, penalty=0.1, tolerance=None)
    th, be = np.zeros(30), np.zeros(12)
    y = np.zeros((30, 12))
    for s, q, v in rows:
        y[s, q] = v
    for _ in range(5):
        p = 1 / (1 + np.exp(be[None, :] - th[:, None]))
        th = th + ((y - p).sum(1) - 0.1 * th) / ((p * (1 - p)).sum(1) + 0.1)
        p = 1 / (1 + np.exp(be[None, :] - th[:, None]))
        be = be - ((y - p).sum(0) + 0.1 * be) / ((p * (1 - p)).sum(0) + 0.1)
        th, be = th - be.mean(), be - be.mean()
    got_th = {r.student_id: r.theta for r in th_df.collect()}
    got_be = {r.question_id: r.beta for r in be_df.collect()}
    assert np.allclose([got_th[i] for i in range(30)], th) and np.allclose([got_be[i] for i in range(12)], be)
    assert np.corrcoef(be, beta)[0, 1] > 0.5


def test_delete_with_rules_cascade_restrict_set_null(spark):
    from examhall.operators.cascade import delete_with_rules

    tables = {
        "teacher": df(spark, "teacher", [(1, 1, "T", None, "t1@x.example", 1, None, datetime(2024, 1, 1)),
                                         (2, 0, "U", None, "t2@x.example", 1, 1, datetime(2024, 1, 1))]),
        "question": df(spark, "question", [(10, "MCQ", "q", None, None, None, None, "a", "L", "1", 2, "T", 0),
                                           (11, "MCQ", "q", None, None, None, None, "a", "L", "1", 1, "T", 0)]),
        "question_set": df(spark, "question_set", [(5, "p", "1", 2, None, None, "L")]),
        "question_set_question": df(spark, "question_set_question", [(5, 10, Decimal("1")), (5, 11, Decimal("1"))]),
        "exam": df(spark, "exam", [(7, "Scheduled", 2, 5, None, 10, "L"), (8, "Scheduled", 2, None, None, 10, "L")]),
        "exam_participation": df(spark, "exam_participation", [(100, 8, None)]),
        "exam_answer": df(spark, "exam_answer", [(100, 7, 10, "a"), (100, 7, 10, "a"), (100, 8, 11, "a")]),
    }
    # Deleting question 10 cascades to its paper row and answers; deleting exam 8 is restricted by a sitting.
    report, new = delete_with_rules(tables, "question", spark.createDataFrame([(1, 10)], "request_id int, question_id bigint"))
    r = report.first()
    assert (r.status, r.question_removed, r.question_set_question_removed, r.exam_answer_removed) == ("deleted", 1, 1, 2)
    assert sorted(x.question_id for x in new["question"].collect()) == [11]
    assert [(x.exam_id, x.question_id) for x in new["exam_answer"].collect()] == [(8, 11)]
    report, _ = delete_with_rules(tables, "exam", spark.createDataFrame([(1, 8), (2, 7)], "request_id int, exam_id bigint"))
    assert {(x.request_id, x.status, x.exam_answer_removed) for x in report.collect()} == {(1, "blocked", 0), (2, "deleted", 2)}
    # Deleting teacher 2 is restricted by teacher 1? No: teacher 2 approved nobody; papers and exams lose the teacher.
    report, new = delete_with_rules(tables, "teacher", spark.createDataFrame([(1, 2)], "request_id int, teacher_id bigint"))
    assert report.first().status == "deleted"
    assert {x.scheduled_by for x in new["exam"].collect()} == {None}
    assert new["question_set"].first().teacher_id is None
    report, _ = delete_with_rules(tables, "teacher", spark.createDataFrame([(1, 1)], "request_id int, teacher_id bigint"))
    assert report.first().status == "blocked"


def test_answer_key_issues(spark):
    # Made-up questions with broken keys.
    q = df(spark, "question", [
        (1, "MCQ", "q", "a", "b", "c", "d", "a", "L", "1", 1, "T", 0),
        (2, "MCQ", "q", "a", "b", "c", None, "z", "L", "1", 1, "T", 0),
        (3, "TF", "q", "TRUE", "FALSE", None, None, "true", "L", "1", 1, "T", 0),
        (4, "TF", "q", "TRUE", None, None, None, None, "L", "1", 1, "T", 0),
        (5, "FIB", "q", None, None, None, None, "0.5", "L", "1", 1, "T", 0)])
    got = sorted((r.question_id, r.issue) for r in quality.answer_key_issues(q).collect())
    assert got == [(2, "key_not_an_option"), (2, "options_missing"), (3, "tf_key_not_boolean"),
                   (4, "key_missing"), (4, "options_missing")]


def test_rasch_step_leaves_responses_in_place(spark):
    """Made-up responses: abilities come to the kept responses, which are not shuffled again."""
    data = spark.createDataFrame([(s, q, float((s + q) % 2)) for s in range(6) for q in range(4)], "student_id bigint, question_id bigint, y double")
    kept = irt._by_student(data)
    theta = data.select("student_id").distinct().withColumn("theta", F.lit(0.0))
    beta = data.select("question_id").distinct().withColumn("beta", F.lit(0.0))
    plan = irt._step(kept, theta, F.broadcast(beta), "student", 0.1)._jdf.queryExecution().executedPlan().toString()
    kept.unpersist()
    step = plan.split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in step and "y#" not in "".join(line for line in step.splitlines() if "Exchange" in line)
    assert "SortMergeJoin [student_id" in step and not any(
        "InMemoryTableScan" in below for line, below in zip(step.splitlines(), step.splitlines()[1:]) if "Exchange hashpartitioning" in line)
