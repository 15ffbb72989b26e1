import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from examhall.operators import schedule
from examhall.plans import reports
from examhall.sources.schemas import SCHEMAS
from examhall.sources.tables import Tables
from tests.tables import df

NOW = "2024-06-03 10:00:00"


def exams(spark):
    return df(spark, "exam", [
        (1, "Scheduled", 1, 1, datetime(2024, 6, 3, 9, 0), 90, "L"),      # running
        (2, "Scheduled", 2, 1, datetime(2024, 6, 3, 10, 0), 60, "L"),     # starts now
        (3, "Practice", 1, None, datetime(2024, 6, 3, 8, 0), 120, "L"),   # ends now
        (4, "scheduled", 1, 1, datetime(2024, 6, 2, 9, 0), 30, "L"),      # malformed type
        (5, "Scheduled", 1, 1, datetime(2024, 6, 3, 9, 30), None, "L"),   # null duration
        (6, None, None, None, None, 30, "L"),                              # null time
        (7, "Scheduled", 1, 1, datetime(2024, 6, 3, 9, 59), -5, "L"),     # negative duration
        (8, "Scheduled", 1, 1, datetime(2024, 6, 1, 9, 0), 50, "L"),      # open only when read as hours
    ])


def test_status_flags(spark):
    got = {r.exam_id: (r.ongoing, r.upcoming, r.past) for r in schedule.exam_status(exams(spark), NOW).collect()}
    assert got[1] == (True, False, False)
    assert got[2] == (True, True, False)
    assert got[3] == (True, False, False)
    assert got[5] == (False, False, True)
    assert got[6] == (False, False, True)
    assert got[7] == (False, False, True)


def test_available_hours_and_minutes(spark):
    got = {r.exam_id: r.by_minutes for r in schedule.available_exams(exams(spark), NOW).collect()}
    assert got == {1: True, 2: True, 8: False}


def test_clock_and_remaining(spark):
    clock = {r.exam_id: (r.seconds_left, r.clock) for r in schedule.exam_clock(exams(spark), NOW).collect()}
    assert clock == {1: (1800, "30:00 Minutes"), 2: (3600, "60:00 Minutes")}
    long_exam = df(spark, "exam", [(9, "Scheduled", 1, 1, datetime(2024, 6, 3, 10, 0), 125, "L")])
    assert schedule.exam_clock(long_exam, NOW).first().clock == "125:00 Minutes"
    a = df(spark, "assignment", [
        (1, "a", None, "L", None, datetime(2024, 6, 4, 11, 1, 2), None, None),
        (2, "b", None, "L", None, datetime(2024, 6, 3, 8, 58, 59), None, None),
        (3, "c", None, "L", None, None, None, None)])
    rem = {r.assignment_id: (r.gap_seconds, r.remaining) for r in schedule.remaining_time(a, NOW).collect()}
    assert rem == {1: (90062, "1 days, 1 hours, 1 minutes"), 2: (3661, "1 hours, 1 minutes, 1 seconds")}
    status = {r.assignment_id: (r.status, r.upload_open) for r in schedule.assignment_status(a, NOW).collect()}
    assert status == {1: ("due", True), 2: ("past", False), 3: ("past", False)}


def test_format_times(spark):
    e = df(spark, "exam", [(1, "Scheduled", 1, 1, datetime(2024, 3, 7, 9, 0), 20, "L"),
                           (2, "Scheduled", 1, 1, datetime(2024, 5, 1, 12, 5), 20, "L"),
                           (3, "Scheduled", 1, 1, datetime(2024, 9, 11, 0, 30, 15), 20, "L")])
    got = {r.exam_id: (r.iso_text, r.long_text) for r in schedule.format_times(e).collect()}
    assert got[1] == ("2024-03-07 09:00:00", "09:00 AM on Thursday , 07 March    , 2024")
    assert got[2] == ("2024-05-01 12:05:00", "12:05 PM on Wednesday, 01 May      , 2024")
    assert got[3] == ("2024-09-11 00:30:15", "12:30 AM on Wednesday, 11 September, 2024")


def direct_pairs(windows, exam):
    """Brute force: every (window, exam) pair tested with the plain predicates."""
    c = exam.where(F.col("exam_time").isNotNull()).select(
        "exam_id", "exam_time", schedule.exam_end().alias("e_end"))
    w = windows.where(F.col("window_end") >= F.col("window_start"))
    start, end = F.col("exam_time"), F.col("e_end")
    ws, we = F.col("window_start"), F.col("window_end")
    endpoint = start.between(ws, we) | F.coalesce(end.between(ws, we), F.lit(False))
    overlap = (start <= we) & (F.coalesce(end, start) >= ws)
    pairs = w.crossJoin(c).select("window_id", "exam_id", endpoint.alias("by_endpoint"), overlap.alias("by_overlap"))
    return pairs.where("by_endpoint OR by_overlap")


def test_bucketed_interval_join_equals_direct(spark, sf001, odd):
    for root in (sf001, odd):
        exam = Tables(spark, root).exam
        windows = schedule.exam_windows(exam)
        for width in (15, 60, 1440):
            got = schedule.colliding_exams(windows, exam, bucket_minutes=width).select(
                F.col("window_exam_id").alias("window_id"), "exam_id", "by_endpoint", "by_overlap")
            want = direct_pairs(windows, exam)
            assert sorted(got.collect()) == sorted(want.collect())


def test_interval_join_plan_has_no_nested_loop(spark, sf001):
    exam = Tables(spark, sf001).exam
    plan = schedule.colliding_exams(schedule.exam_windows(exam), exam)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_long_window_and_enclosing_exam(spark):
    e = df(spark, "exam", [(1, "Scheduled", 1, 1, datetime(2024, 6, 3, 8, 0), 600, "L"),
                           (2, "Scheduled", 1, 1, datetime(2024, 6, 3, 10, 0), 0, "L"),
                           (3, "Scheduled", 1, 1, datetime(2024, 6, 3, 12, 0), 60, "L")])
    w = schedule.proposed_windows(spark, [(1, "2024-06-03 09:00:00", 60), (2, "2024-06-03 10:00:00", 120),
                                          (3, "2024-06-03 13:00:00", -5)])
    got = {(r.window_exam_id, r.exam_id): (r.by_endpoint, r.by_overlap)
           for r in schedule.colliding_exams(w, e).collect()}
    assert got == {(1, 1): (False, True), (1, 2): (True, True), (2, 1): (False, True), (2, 2): (True, True),
                   (2, 3): (True, True)}
    counts = {r.window_exam_id: (r.clashes, r.clash) for r in schedule.collision_count(w, e).collect()}
    assert counts == {1: (1, 1), 2: (2, 1), 3: (0, 0)}


def test_reports_run(spark, sf001):
    assert reports.exam_end_times(spark, sf001).count() == Tables(spark, sf001).exam.count()


def test_exam_concurrency_matches_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        exam = Tables(spark, root).exam
        rows = exam.where((F.col("exam_type") == "Scheduled") & F.col("exam_time").isNotNull()
                          & (F.coalesce(F.col("exam_duration"), F.lit(0)) >= 0)).select(
            "exam_time", F.timestamp_add("MINUTE", F.coalesce(F.col("exam_duration"), F.lit(0)),
                                         F.col("exam_time")).alias("e")).collect()
        spans = [(r.exam_time, r.e) for r in rows]
        want = {}
        for s, _ in spans:
            n = sum(1 for a, b in spans if a <= s <= b)
            day = s.date()
            if day not in want or n > want[day][0] or (n == want[day][0] and s < want[day][1]):
                want[day] = (n, s)
        got = {r.day: (r.peak_concurrent, r.peak_at) for r in schedule.exam_concurrency(exam).collect()}
        assert got == want


def test_teacher_double_bookings_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        exam = Tables(spark, root).exam
        rows = exam.where((F.col("exam_type") == "Scheduled") & F.col("exam_time").isNotNull()
                          & F.col("scheduled_by").isNotNull()
                          & (F.coalesce(F.col("exam_duration"), F.lit(0)) >= 0)).select(
            "exam_id", "scheduled_by", "exam_time",
            F.timestamp_add("MINUTE", F.coalesce(F.col("exam_duration"), F.lit(0)), F.col("exam_time")).alias("e")
        ).collect()
        want = {(a.exam_id, b.exam_id) for a in rows for b in rows
                if a.scheduled_by == b.scheduled_by and a.exam_id < b.exam_id
                and a.exam_time <= b.e and b.exam_time <= a.e}
        got = {(r.exam_id, r.other_exam_id) for r in schedule.teacher_double_bookings(exam).collect()}
        assert got == want


def test_clashes_of_odd_spans_match_brute_force(spark):
    """Made-up exams: short, negative, missing and enormous durations, and times that tie."""
    rng = random.Random(6)
    base = datetime(2024, 6, 3)
    rows = [(k, "Scheduled", 1, 1, None if k % 17 == 0 else base + timedelta(minutes=rng.randrange(0, 900, 15)),
             rng.choice([None, 0, 15, 30, 90, 600, -30, -600, 100_000_000])) for k in range(120)]
    exam = spark.createDataFrame([(*r, None) for r in rows], SCHEMAS["exam"])
    windows = schedule.exam_windows(exam)
    end = {r.window_id: (r.window_start, r.window_end) for r in windows.collect()}
    lies = lambda at, a, b: at is not None and a <= at <= b
    counts, pairs = {}, set()
    for w, (a, b) in end.items():
        usable = a is not None and b is not None and a <= b
        hits = [e for e, (s, t) in end.items() if usable and s is not None and (lies(s, a, b) or lies(t, a, b))]
        counts[w] = len(hits)
        pairs |= {(w, e) for e in hits} | {(w, e) for e, (s, t) in end.items() if usable and s is not None and s <= b and (t or s) >= a}
    assert {r.window_exam_id: r.clashes for r in schedule.collision_count(windows, exam).collect()} == counts
    assert {(r.window_exam_id, r.exam_id) for r in schedule.colliding_exams(windows, exam).collect()} == pairs


def test_planted_double_booking(spark):
    """Made-up exams: teacher 1 has two at once, a third right after, and one shared time with teacher 2."""
    at = lambda hour: datetime(2024, 6, 3, hour)
    exam = df(spark, "exam", [(1, "Scheduled", 1, 1, at(9), 90, None), (2, "Scheduled", 1, 1, at(10), 60, None), (3, "Scheduled", 1, 1, at(11), 60, None),
                              (4, "Scheduled", 2, 1, at(9), 90, None), (5, "Practice", 1, 1, at(9), 90, None)])
    assert {(r.exam_id, r.other_exam_id) for r in schedule.teacher_double_bookings(exam).collect()} == {(1, 2), (2, 3)}
