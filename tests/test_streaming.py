import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from examhall.plans import jobs as batch_jobs
from examhall.plans import reports
from examhall.sources.tables import Tables
from examhall.streaming import jobs, runs, scores, sessions
from tests.tables import df, seed_scenario


def split_arrivals(spark, root, name, order, parts, out, first=1, last=None):
    """Copy a table into ``parts`` files by arrival order, so a stream sees several micro-batches.

    Only parts ``first``..``last`` are written, so a test can add the rest later.
    """
    t = Tables(spark, root)[name]
    ranked = t.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    folder = os.path.join(out, f"{name}.parquet")
    for i in range(first, (last or parts) + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))
    return folder


def as_stream(spark, folder, name):
    from examhall.sources.schemas import SCHEMAS
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_grading_stream_equals_batch_with_restart(spark, sf001, tmp_path):
    folder = split_arrivals(spark, sf001, "exam_answer", ["student_id", "exam_id", "question_id"], 4, str(tmp_path))
    t = Tables(spark, sf001)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    q = jobs.stream_grading(spark, as_stream(spark, folder, "exam_answer"), t.question, t.exam,
                            t.question_set_question, sink, ck, available_now=False)
    q.processAllAvailable()
    q.stop()
    # Restart from the checkpoint: nothing is lost or repeated.
    jobs.run(jobs.stream_grading(spark, as_stream(spark, folder, "exam_answer"), t.question, t.exam,
                                 t.question_set_question, sink, ck))
    streamed = spark.read.parquet(sink)
    assert streamed.count() == t.exam_answer.count()
    assert sorted(streamed.distinct().collect()) == sorted(reports.grade_answers(spark, sf001).collect())


def test_session_stream_equals_batch(spark, sf001, tmp_path):
    order = ["received_at", "event_id"]
    folder = split_arrivals(spark, sf001, "session_event", order, 5, str(tmp_path), last=3)
    out, ck = str(tmp_path / "s"), str(tmp_path / "ck")
    jobs.run(sessions.stream_sessions(as_stream(spark, folder, "session_event"), out, ck))
    # The rest arrives after the stop; the restart resumes from the checkpoint.
    split_arrivals(spark, sf001, "session_event", order, 5, str(tmp_path), first=4)
    jobs.run(sessions.stream_sessions(as_stream(spark, folder, "session_event"), out, ck))
    got = sessions.current_sessions(sessions.read_sink(spark, out))
    assert sorted(got.collect()) == sorted(reports.login_sessions(spark, sf001).collect())


def test_no_user_outlives_the_lateness_bound(spark, tmp_path):
    """Made-up events: user 1 never logs out; ten days later only user 2 is still held."""
    day = lambda d: datetime(2024, 5, d, 9)
    parts = [[(1, "student", 1, "login", day(1), day(1)), (2, "student", 3, "login", day(1), day(1))],
             [(3, "student", 2, "login", day(11), day(11))], [(4, "student", 2, "logout", day(12), day(12)), (5, "student", 1, "logout", day(12), day(12))]]
    folder, out = str(tmp_path / "session_event.parquet"), str(tmp_path / "s")
    for k, rows in enumerate(parts):
        df(spark, "session_event", rows).coalesce(1).write.parquet(f"{folder}/b{k}")
        query = sessions.stream_sessions(as_stream(spark, folder, "session_event"), out, str(tmp_path / "ck"))
        jobs.run(query)
        if k == 1:
            pairing = query.lastProgress["stateOperators"][0]
            assert pairing["numRowsTotal"] == 1
    found = {r.login_event_id: r.logout_time for r in sessions.current_sessions(sessions.read_sink(spark, out)).collect()}
    assert found == {1: day(12), 2: None, 3: day(12)}


def test_late_first_form_replaces_the_winner(spark, tmp_path):
    """Made-up forms: the earliest arrives last, after a restart."""
    tables = seed_scenario(spark)
    answer = '[{"QUESTION_ID": "1", "GIVEN_ANSWER": "%s"}]'
    forms = [[(1, 7, 1, datetime(2024, 5, 1, 10), answer % "a"), (2, 7, 1, datetime(2024, 5, 1, 11), answer % "a"), (3, 1, 1, datetime(2024, 5, 1, 9), answer % "a")],
             [(4, 7, 1, datetime(2024, 5, 1, 9), answer % "b"), (5, 7, 1, datetime(2024, 5, 1, 8), "no form")]]
    folder, out = str(tmp_path / "exam_submission.parquet"), str(tmp_path / "s")
    for k, rows in enumerate(forms):
        df(spark, "exam_submission", rows).coalesce(1).write.parquet(f"{folder}/b{k}")
        jobs.run(scores.stream_scores(as_stream(spark, folder, "exam_submission"), tables["exam_participation"], tables["question"], tables["exam"],
                                      tables["question_set_question"], out, str(tmp_path / "ck")))
    found = {r.submission_id: (r.status, r.obtained_marks) for r in scores.current(out, spark).collect()}
    assert found == {1: ("repeat", None), 2: ("repeat", None), 3: ("repeat", None), 4: ("accepted", 0), 5: ("invalid", None)}
    assert [r.submission_id for r in scores.current(out, spark, "participations").collect()] == [4]


def test_score_stream_equals_batch(spark, sf001, tmp_path):
    folder = split_arrivals(spark, sf001, "exam_submission", ["submission_id"], 4, str(tmp_path), last=2)
    t = Tables(spark, sf001)
    out, ck = str(tmp_path / "sc"), str(tmp_path / "ck")
    for step in (1, 2):
        jobs.run(scores.stream_scores(as_stream(spark, folder, "exam_submission"), t.exam_participation,
                                      t.question, t.exam, t.question_set_question, out, ck))
        if step == 1:  # later forms arrive after the stop
            split_arrivals(spark, sf001, "exam_submission", ["submission_id"], 4, str(tmp_path), first=3)
    got = scores.current(out, spark).select("submission_id", "student_id", "exam_id", "status", "answer_count",
                                           "obtained_marks")
    want = batch_jobs.submit_exams(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())


def test_cutoff_stream_labels(spark, sf001):
    got = runs.stream_cutoff(spark, sf001)
    assert got.count() == Tables(spark, sf001).exam_submission.count()
    assert {r.status for r in got.select("status").distinct().collect()} <= {"on_time", "late", "unknown"}


def test_users_share_state_groups(spark, tmp_path):
    """Made-up logins of 400 users: the state has few groups, so a large stream needs few calls."""
    at = datetime(2024, 5, 1, 9)
    folder, out = str(tmp_path / "session_event.parquet"), str(tmp_path / "s")
    df(spark, "session_event", [(k, "student", k, "login", at, at) for k in range(400)]).coalesce(1).write.parquet(f"{folder}/b0")
    query = jobs.run(sessions.stream_sessions(as_stream(spark, folder, "session_event"), out, str(tmp_path / "ck")))
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= sessions.BUCKETS < 400
    assert sessions.current_sessions(sessions.read_sink(spark, out)).count() == 400
