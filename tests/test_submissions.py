from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from examhall.functions import forms
from examhall.operators import papers, submissions
from examhall.plans import jobs
from examhall.plans.warehouse import Warehouse
from tests.tables import df, seed_scenario

# Made-up posted forms, including broken and odd payloads.
FORMS = [
    (1, 1, 1, datetime(2024, 3, 7, 9, 10), '[{"QUESTION_ID": "1", "GIVEN_ANSWER": "a"}, '
                                            '{"QUESTION_ID": " 2", "GIVEN_ANSWER": "a"}, '
                                            '{"QUESTION_ID": "1", "GIVEN_ANSWER": "b"}]'),
    (2, 1, 1, datetime(2024, 3, 7, 9, 5), '[{"QUESTION_ID": "3", "GIVEN_ANSWER": "a"}]'),
    (3, 5, 1, datetime(2024, 3, 7, 9, 5), '[{"QUESTION_ID": "3", "GIVEN_ANSWER": "a"'),
    (4, 6, 1, datetime(2024, 3, 7, 9, 5), None),
    (5, 7, 1, datetime(2024, 3, 7, 9, 5), "[]"),
    (6, 2, 1, datetime(2024, 3, 7, 9, 5), '[{"QUESTION_ID": "4", "GIVEN_ANSWER": "a"}]'),
    (7, 8, 1, datetime(2024, 3, 7, 9, 5), '[{"QUESTION_ID": "x1", "GIVEN_ANSWER": "a"}, '
                                            '{"GIVEN_ANSWER": "a"}, {"QUESTION_ID": "5", "GIVEN_ANSWER": "\\"a\\""}]'),
    (8, 9, 1, datetime(2024, 3, 7, 9, 5), '{"QUESTION_ID": "5"}'),
    (9, 9, 1, datetime(2024, 3, 7, 9, 6), '[1, 2]'),
]


def test_explode_payloads(spark):
    subs = df(spark, "exam_submission", FORMS)
    rows = {(r.submission_id, r.position): (r.question_text, r.question_id, r.given_answer)
            for r in submissions.explode_payloads(subs).collect()}
    assert rows[(1, 2)] == (" 2", 2, "a")
    assert rows[(1, 3)] == ("1", 1, "b")
    assert rows[(7, 1)] == ("x1", None, "a")
    assert rows[(7, 2)] == (None, None, "a")
    assert rows[(7, 3)] == ("5", 5, '"a"')
    assert {s for s, _ in rows} == {1, 2, 6, 7}
    assert {r.submission_id for r in submissions.invalid_payloads(subs).collect()} == {3, 4, 8, 9}


def test_submit_exams_rules(spark):
    t = seed_scenario(spark)
    subs = df(spark, "exam_submission", FORMS)
    results, graded, sittings = submissions.submit_exams(
        subs, t["exam_participation"], t["question"], t["exam"], t["question_set_question"])
    got = {r.submission_id: (r.status, r.answer_count, r.obtained_marks) for r in results.collect()}
    assert got[2] == ("accepted", 1, Decimal("10.00")) or got[2][0] == "repeat"
    # Student 1 and 2 already sat exam 1: every valid form of theirs is a repeat.
    assert got[1] == ("repeat", None, None) and got[2] == ("repeat", None, None) and got[6][0] == "repeat"
    assert got[3] == ("invalid", None, None) and got[4] == ("invalid", None, None)
    assert got[8] == ("invalid", None, None) and got[9] == ("invalid", None, None)
    assert got[5] == ("accepted", 0, Decimal("0.00"))
    assert got[7] == ("accepted", 1, Decimal("0.00"))
    assert sittings.count() == 2


def test_first_valid_form_wins(spark):
    t = seed_scenario(spark)
    subs = df(spark, "exam_submission", [
        (10, 30, 1, datetime(2024, 3, 7, 9, 20), '[{"QUESTION_ID": "1", "GIVEN_ANSWER": "a"}]'),
        (11, 30, 1, datetime(2024, 3, 7, 9, 10), '[{"QUESTION_ID": "1", "GIVEN_ANSWER": "a"}, '
                                                   '{"QUESTION_ID": "2", "GIVEN_ANSWER": "a"}]'),
        (12, 30, 1, datetime(2024, 3, 7, 9, 0), '[{"QUESTION_ID": "1"'),
        (13, 30, 1, datetime(2024, 3, 7, 9, 10), '[]')])
    results, graded, _ = submissions.submit_exams(subs, t["exam_participation"], t["question"], t["exam"],
                                                  t["question_set_question"])
    got = {r.submission_id: (r.status, r.answer_count, r.obtained_marks) for r in results.collect()}
    assert got == {10: ("repeat", None, None), 11: ("accepted", 2, Decimal("20.00")),
                   12: ("invalid", None, None), 13: ("repeat", None, None)}
    assert graded.count() == 2


def test_submit_job_writes_and_publishes(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    result = jobs.submit_exams(spark, sf001, wh)
    accepted = result.where(F.col("status") == "accepted")
    assert wh.read("scored_participation").count() == accepted.count()
    assert wh.read("graded_answer").count() == accepted.agg(F.sum("answer_count")).first()[0]
    assert wh.read("submission_quarantine").count() == result.count() - accepted.count()


def test_store_exam_results_is_repeatable(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = sorted(jobs.store_exam_results(spark, sf001, wh).collect())
    answers_v1 = wh.segments("graded_answer")
    second = sorted(jobs.store_exam_results(spark, sf001, wh).collect())
    assert first == second
    assert wh.segments("graded_answer") != answers_v1
    assert spark.read.parquet(*answers_v1).count() == wh.read("graded_answer").count()


def test_paper_selection_and_form_coercion(spark):
    from examhall.functions.forms import coerce_form, parse_paper_selection

    # Made-up posted paper.
    posted = spark.createDataFrame([('{"questionSetName": "Mid-term", "selectedQuestions": '
                                     '[{"questionId": " 4", "mark": "2.5"}, {"questionId": "x", "mark": "1"}]}',),
                                    ("not json",)], "payload string")
    got = [r.p for r in posted.select(parse_paper_selection(F.col("payload")).alias("p")).collect()]
    assert got[0].name == "Mid-term"
    assert [(m.question_id, m.mark_of_question) for m in got[0].members] == [(4, Decimal("2.50")), (None, Decimal("1.00"))]
    assert got[1] is None
    forms = spark.createDataFrame([("1", "10"), ("", "x"), ("3", "")], "id string, minutes string")
    ok, bad = coerce_form(forms, {"minutes": "int"})
    assert sorted((r.id, r.minutes) for r in ok.collect()) == [("1", 10), ("3", None)]
    assert [(r.id, r.bad_fields) for r in bad.collect()] == [("", ["minutes"])]


def test_conform_rows_fills_defaults(spark):
    from examhall.operators.changes import conform_rows

    rows = spark.createDataFrame([(5, "A", "a@x.example", None)], "teacher_id bigint, first_name string, email string, approved_by bigint")
    r = conform_rows("teacher", rows, "2024-06-03 10:00:00").first()
    assert (r.is_admin, r.approval_status, r.approved_by, r.registered_date) == (0, 0, None, datetime(2024, 6, 3, 10, 0))
    a = conform_rows("assignment", spark.createDataFrame([(1, "x")], "assignment_id bigint, assignment_name string"),
                     "2024-06-03 10:00:00").first()
    assert a.submission_deadline == datetime(2024, 6, 10, 10, 0)


def test_jobs_match_expected_sql(spark, sf001, odd, tmp_path):
    from examhall.operators import grading
    from examhall.plans import ingest, reports
    from tests.compare import diff, duck

    for i, root in enumerate((sf001, odd)):
        wh = Warehouse(spark, str(tmp_path / f"wh{i}"))
        con = duck(root)
        assert diff(jobs.submit_exams(spark, root, wh), con, submissions.SUBMIT_EXAMS_SQL) is None
        # In a warehouse of its own: a refresh after accepted forms also keeps those.
        refreshed = jobs.store_exam_results(spark, root, Warehouse(spark, str(tmp_path / f"refresh{i}")))
        assert diff(refreshed, con, grading.STORE_EXAM_RESULTS_SQL) is None
        assert diff(reports.explode_payloads(spark, root), con, submissions.EXPLODE_PAYLOADS_SQL) is None
        assert diff(ingest.ingest_tables(spark, root, wh), con, ingest.INGEST_TABLES_SQL) is None
        clean = wh.read("exam_answer")
        assert clean.count() == clean.distinct().count()


def test_form_is_parsed_once(spark):
    """Made-up form: the parser stands once in the plan, not once for each use of its result."""
    form = '[{"QUESTION_ID": "1", "GIVEN_ANSWER": "a"}, {"QUESTION_ID": " 1", "GIVEN_ANSWER": "b"}, {"QUESTION_ID": "2"}]'
    items = forms.first_per_question(forms.answer_items(forms.parse_answers(F.col("payload"))))
    found = spark.createDataFrame([(form,), ("no form",), (None,)], "payload string").select(items.alias("items"))
    assert found._jdf.queryExecution().analyzed().toString().count("from_json(") == 1
    assert [r["items"] and [(x.question_id, x.given_answer) for x in r["items"]] for r in found.collect()] == [[(1, "a"), (2, None)], None, None]


def test_paper_requests_are_computed_once(spark):
    """Made-up requests; each computation of one adds to a counter, as parsing a posted form takes most of the time."""
    made = spark.sparkContext.accumulator(0)

    def chosen(request):
        made.add(1)
        return [request, None, request, 7]

    requests = spark.range(1, 41).select(F.col("id").alias("request_id"), F.lit("Set").alias("question_set_name"),
                                         F.udf(chosen, "array<bigint>")("id").alias("question_ids"))
    requests = requests.select("request_id", "question_set_name", F.explode(F.array("question_ids")).alias("question_ids"))
    created = papers.create_question_sets(requests, spark.createDataFrame([(5,)], "question_set_id long")).collect()
    assert {(r.request_id, r.question_set_id, r.member_count) for r in created} == {(k, k + 5, 1 if k == 7 else 2) for k in range(1, 41)}
    assert made.value == 40
