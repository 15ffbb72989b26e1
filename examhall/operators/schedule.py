"""Exam timetable operators: end times, status flags, clocks, and schedule clashes.

Clash detection is an interval join. A bare range condition would plan as a
nested-loop join, so both sides are cut into fixed time buckets and joined on
the bucket (an equi-join that hashes and shuffles like any other), then the
exact range test runs on the candidate pairs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.functions.text import full_name
from examhall.functions.times import (
    EPOCH,
    clock_text,
    epoch_seconds,
    iso_text,
    long_text,
    plus_hours,
    plus_minutes,
    remaining_text,
    seconds_between,
    ts_lit,
)
from examhall.operators.ids import running_total

WINDOW_COLS = ["window_id", "window_start", "window_end"]
# Microseconds that ``collision_count`` can tell apart, halved around the epoch: 4,500 years to either side.
TIME_BITS = 58


def exam_end(exam_time: str = "exam_time", duration: str = "exam_duration") -> Column:
    """exam_time plus exam_duration minutes; NULL if either is NULL."""
    return plus_minutes(F.col(exam_time), F.col(duration))


def exam_end_times(exam: DataFrame) -> DataFrame:
    return exam.select("exam_id", "exam_time", exam_end().alias("exam_end"))


def exam_status(exam: DataFrame, now: str | datetime) -> DataFrame:
    """Ongoing, upcoming and past flags; a NULL duration counts as 0 and a NULL time as past."""
    t = ts_lit(now)
    start = F.col("exam_time")
    end = plus_minutes(start, F.coalesce(F.col("exam_duration"), F.lit(0)))
    return exam.select(
        "exam_id",
        F.coalesce((start <= t) & (t <= end), F.lit(False)).alias("ongoing"),
        F.coalesce(start >= t, F.lit(False)).alias("upcoming"),
        F.coalesce((t >= start) & (t > end), F.lit(True)).alias("past"),
    )


def available_exams(exam: DataFrame, now: str | datetime) -> DataFrame:
    """Scheduled exams open at ``now`` reading the duration as hours, with the minutes reading beside it."""
    t = ts_lit(now)
    start = F.col("exam_time")
    open_hours = (start <= t) & (t <= plus_hours(start, F.col("exam_duration")))
    open_minutes = (start <= t) & (t <= exam_end())
    return (exam.where((F.col("exam_type") == "Scheduled") & open_hours)
            .select("exam_id", "exam_type", "scheduled_by", "question_set_id", "exam_time",
                    "exam_duration", open_minutes.alias("by_minutes")))


def exam_clock(exam: DataFrame, now: str | datetime) -> DataFrame:
    """Seconds left and 'MM:SS Minutes' text of every exam running at ``now``."""
    t = ts_lit(now)
    running = exam.where((F.col("exam_time") <= t) & (t < exam_end()))
    left = seconds_between(t, exam_end())
    return running.select("exam_id", left.alias("seconds_left"), clock_text(left).alias("clock"))


def remaining_time(assignment: DataFrame, now: str | datetime) -> DataFrame:
    """Whole seconds and readable text between ``now`` and each known deadline."""
    gap = F.abs(seconds_between(ts_lit(now), F.col("submission_deadline")))
    return (assignment.where(F.col("submission_deadline").isNotNull())
            .select("assignment_id", gap.alias("gap_seconds"))
            .withColumn("remaining", remaining_text(F.col("gap_seconds"))))


def assignment_status(assignment: DataFrame, now: str | datetime) -> DataFrame:
    """'due' while now ≤ deadline, else 'past'; uploads are open exactly while due."""
    due = F.coalesce(ts_lit(now) <= F.col("submission_deadline"), F.lit(False))
    return assignment.select("assignment_id", F.when(due, "due").otherwise("past").alias("status"),
                             due.alias("upload_open"))


def format_times(exam: DataFrame) -> DataFrame:
    """Exam start times in the ISO-like and the long 12-hour print styles."""
    return (exam.where(F.col("exam_time").isNotNull())
            .select("exam_id", iso_text(F.col("exam_time")).alias("iso_text"),
                    long_text(F.col("exam_time")).alias("long_text")))


def _bucket(ts: Column, width_seconds: Column) -> Column:
    return F.floor(epoch_seconds(ts) / width_seconds).cast("bigint")


def clash_pairs(windows: DataFrame, exams: DataFrame, bucket_minutes: int = 60,
                overlap: bool = True, group: str | None = None) -> DataFrame:
    """Distinct (window_id, exam_id) pairs where an exam's start or end lies in a window,
    or (with ``overlap``) where an exam's span contains the window's start.

    ``windows`` has window_id, window_start, window_end; windows with a NULL bound
    or a negative length match nothing. ``exams`` has exam_id, exam_time,
    exam_duration. Every pair with either clash flag true is among the result.
    With ``group`` (a column on both sides), only pairs in the same group are
    formed: the group joins the bucket in the equi-join key.

    Buckets come in widths that grow fourfold. A span is filed under the first
    width that is no shorter than itself, so it takes two buckets at most, however
    long it is. An instant is looked up in the widths that the spans use.
    """
    width = bucket_minutes * 60
    by = ["level", "bucket"] + ([group] if group else [])

    def spread(spans: DataFrame, start: str, stop: str) -> DataFrame:
        length = epoch_seconds(F.col(stop)) - epoch_seconds(F.col(start))
        level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(length, F.lit(1)) / width) / 2)).cast("int")
        sized = spans.withColumn("level", level)
        return sized.withColumn("bucket", F.explode(F.sequence(_bucket(F.col(start), _width("level")), _bucket(F.col(stop), _width("level")))))

    def _width(level: str) -> Column:
        return (F.lit(width) * F.pow(F.lit(4), F.col(level))).cast("bigint")

    def filed(instants: DataFrame, at: str, spans: DataFrame) -> DataFrame:
        levels = spans.agg(F.collect_set("level")).scalar()
        return instants.withColumn("level", F.explode(levels)).withColumn("bucket", _bucket(F.col(at), _width("level")))

    extra = [group] if group else []
    wins = windows.where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
                         & (F.col("window_end") >= F.col("window_start")))
    cands = exams.where(F.col("exam_time").isNotNull()).select(
        "exam_id", *extra, F.col("exam_time").alias("start"), exam_end().alias("end"))
    # Endpoints (start, and end when known) bucketed; windows exploded over their buckets.
    points = cands.select("exam_id", *extra, F.explode(F.array("start", "end")).alias("point")).where(
        F.col("point").isNotNull())
    win_buckets = spread(wins.select(*WINDOW_COLS, *extra), "window_start", "window_end")
    by_point = (win_buckets.join(filed(points, "point", win_buckets), by)
                .where(F.col("point").between(F.col("window_start"), F.col("window_end")))
                .select("window_id", "exam_id"))
    if not overlap:
        return by_point.distinct()
    # Spans that enclose a window's start: explode each span, bucket each window start.
    spans = cands.select("exam_id", *extra, "start", F.greatest("start", F.coalesce("end", "start")).alias("stop"))
    span_buckets = spread(spans, "start", "stop")
    starts = wins.select("window_id", *extra, "window_start")
    by_span = (filed(starts, "window_start", span_buckets).join(span_buckets, by)
               .where((F.col("start") <= F.col("window_start")) & (F.col("stop") >= F.col("window_start")))
               .select("window_id", "exam_id"))
    return by_point.unionByName(by_span).distinct()


def colliding_exams(windows: DataFrame, exam: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Every exam clashing with each window, by the endpoint test and by span overlap."""
    exams = exam.select("exam_id", "exam_type", "scheduled_by", "exam_time", "exam_duration")
    pairs = clash_pairs(windows, exams, bucket_minutes)
    start, end = F.col("exam_time"), exam_end()
    ws, we = F.col("window_start"), F.col("window_end")
    by_endpoint = start.between(ws, we) | F.coalesce(end.between(ws, we), F.lit(False))
    by_overlap = (start <= we) & (F.coalesce(end, start) >= ws)
    return (pairs.join(windows.select(*WINDOW_COLS), "window_id").join(exams, "exam_id")
            .select(F.col("window_id").alias("window_exam_id"), "exam_id", "exam_type", "scheduled_by",
                    "exam_time", "exam_duration", by_endpoint.alias("by_endpoint"),
                    by_overlap.alias("by_overlap"))
            .where(F.col("by_endpoint") | F.col("by_overlap")))


def collision_count(windows: DataFrame, exam: DataFrame) -> DataFrame:
    """Per window: number of exams whose start or end lies in it, and a 0/1 clash flag.

    No pair is built. Starts and ends in the window are counted, and spans that lie inside it, counted twice
    by then, are taken off again. Each count is a difference of running totals over one sorted list of all
    exam times and window bounds. Spans inside a window begin at its start or later and stop by its end. For the
    first condition, the times from a start on are cut into halves, quarters and so on of the time line; each
    part lists its spans by their end.
    """
    micros = lambda at: F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), at)
    wins = windows.where("window_start <= window_end").select("window_id", micros(F.col("window_start")).alias("a"), micros(F.col("window_end")).alias("b"))
    spans = exam.where("exam_time is not null").select(micros(F.col("exam_time")).alias("start"), micros(exam_end()).alias("end"))
    both = spans.where("end is not null").select(F.least("start", "end").alias("low"), F.greatest("start", "end").alias("high"))
    bits = F.sequence(F.lit(0), F.lit(TIME_BITS - 1))
    part = lambda value: F.call_function("shiftrightunsigned", value + F.lit(1 << (TIME_BITS - 1)), F.col("level"))
    listed = lambda rows, level, part, at: rows.select(F.lit(level).alias("level") if isinstance(level, int) else level, part.alias("part"), at.alias("at"))
    none = F.lit(0).cast("bigint")
    points = listed(spans, -2, none, F.col("start")).unionByName(listed(spans.where("end is not null"), -1, none, F.col("end"))).unionByName(
        listed(both.withColumn("level", F.explode(bits)).where(part(F.col("low")) % 2 == 1), F.col("level"), part(F.col("low")), F.col("high")))
    points = points.select("*", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("window_id"), F.lit(0).alias("sign"))

    def asked(rows: DataFrame, low: Column, high: Column, sign: int) -> DataFrame:
        """Two places in a list: after everything up to ``high``, and before everything from ``low`` on."""
        place = lambda at, kind, sign: F.struct(at.cast("bigint").alias("at"), F.lit(kind).alias("kind"), F.lit(sign).alias("sign"))
        return rows.select("level", "part", "window_id", F.inline(F.array(place(high, 2, sign), place(low, 0, -sign))))

    ends = wins.withColumn("level", F.explode(F.array(F.lit(-2), F.lit(-1)))).withColumn("part", none)
    # Of the parts beside the way down to the last instant before the window, the later ones hold all later times.
    before = part(F.col("a") - 1)
    later = wins.withColumn("level", F.explode(bits)).where(before % 2 == 0).withColumn("part", before + 1)
    places = asked(ends, F.col("a"), F.col("b"), 1).unionByName(asked(later, F.lit(-(1 << TIME_BITS)), F.col("b"), -1))
    ranked = running_total(points.unionByName(places), ["level", "part", "at", "kind"], (F.col("kind") == 1).cast("bigint"), "total")
    counts = ranked.where("sign <> 0").groupBy("window_id").agg(F.sum(F.col("sign") * F.col("total")).alias("clashes"))
    return (windows.select("window_id").join(counts, "window_id", "left")
            .select(F.col("window_id").alias("window_exam_id"), F.coalesce("clashes", F.lit(0)).cast("bigint").alias("clashes"))
            .withColumn("clash", (F.col("clashes") > 0).cast("int")))


def scheduled_collisions(windows: DataFrame, exam: DataFrame, teacher: DataFrame,
                         bucket_minutes: int = 60) -> DataFrame:
    """Scheduled exams whose start or end lies in a proposed window, with the scheduler's full name."""
    scheduled = exam.where(F.col("exam_type") == "Scheduled").select(
        "exam_id", "scheduled_by", "exam_time", "exam_duration")
    pairs = clash_pairs(windows, scheduled, bucket_minutes, overlap=False)
    teachers = teacher.select(F.col("teacher_id").alias("scheduled_by"),
                              full_name(F.col("first_name"), F.col("last_name")).alias("teacher_name"))
    return (pairs.join(scheduled, "exam_id").join(teachers, "scheduled_by")
            .select("window_id", "exam_id", "scheduled_by", "teacher_name", "exam_time", "exam_duration"))


def exam_windows(exam: DataFrame) -> DataFrame:
    """Each exam's own span as a window: (window_id = exam_id, exam_time, end)."""
    return exam.select(F.col("exam_id").alias("window_id"), F.col("exam_time").alias("window_start"),
                       exam_end().alias("window_end"))


def proposed_windows(spark, rows: list[tuple[int, str, int]]) -> DataFrame:
    """Windows from (window_id, start text, minutes) triples."""
    df = spark.createDataFrame(rows, "window_id int, start string, minutes int")
    start = F.col("start").cast("timestamp_ntz")
    return df.select("window_id", start.alias("window_start"),
                     plus_minutes(start, F.col("minutes")).alias("window_end"))


# Expected-result SQL (DuckDB dialect) for the cut-off labels with no grace period.
CUTOFF_SQL = """
SELECT s.submission_id, s.exam_id, s.submitted_at, e.exam_time + to_minutes(e.exam_duration) AS exam_end,
       CASE WHEN e.exam_time + to_minutes(e.exam_duration) IS NULL THEN 'unknown'
            WHEN s.submitted_at > e.exam_time + to_minutes(e.exam_duration) THEN 'late' ELSE 'on_time' END AS status
FROM exam_submission s LEFT JOIN exam e ON e.exam_id = s.exam_id
"""


def exam_concurrency(exam: DataFrame) -> DataFrame:
    """Per day with Scheduled exam starts: the largest number of Scheduled exams running at once.

    Exams count with their closed span [start, start + duration]; a NULL
    duration is a zero-length span and negative durations are left out. Every
    instant adds the exams that start and, after those, subtracts the exams that
    end, so a running total gives the exams running at each start. No exams are
    paired. ``peak_at`` is the earliest instant reaching the day's peak.
    """
    nodes = exam.where((F.col("exam_type") == "Scheduled") & F.col("exam_time").isNotNull()
                       & (F.coalesce(F.col("exam_duration"), F.lit(0)) >= 0)).select(
        "exam_time", F.coalesce(F.col("exam_duration"), F.lit(0)).alias("exam_duration"))
    instants = lambda when, ends: nodes.groupBy(when.alias("instant"), F.lit(ends).alias("ends")).agg(F.count("*").alias("exams"))
    steps = instants(F.col("exam_time"), False).unionByName(instants(exam_end(), True))
    change = F.when(F.col("ends"), -F.col("exams")).otherwise(F.col("exams"))
    running = running_total(steps, ["instant", "ends"], change, "running").where(~F.col("ends"))
    return running.groupBy(F.col("instant").cast("date").alias("day")).agg(
        F.max("running").alias("peak_concurrent"),
        F.min_by("instant", F.struct(-F.col("running"), F.col("instant"))).alias("peak_at"),
        F.sum("exams").alias("exams_starting"))


def teacher_double_bookings(exam: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Pairs of Scheduled exams by the same teacher whose closed spans overlap (touching counts).

    A NULL duration is a zero-length span; negative durations are left out.
    Each pair appears once, with ``exam_id`` < ``other_exam_id``. Teacher and
    time bucket together form the join key, so only concurrent exams of one
    teacher are ever paired.
    """
    nodes = exam.where((F.col("exam_type") == "Scheduled") & F.col("exam_time").isNotNull()
                       & F.col("scheduled_by").isNotNull() & (F.coalesce(F.col("exam_duration"), F.lit(0)) >= 0)
                       ).select("exam_id", "scheduled_by", "exam_time",
                                F.coalesce(F.col("exam_duration"), F.lit(0)).alias("exam_duration"))
    windows = nodes.select(F.col("exam_id").alias("window_id"), "scheduled_by",
                           F.col("exam_time").alias("window_start"), exam_end().alias("window_end"))
    pairs = clash_pairs(windows, nodes, bucket_minutes, group="scheduled_by").where(
        F.col("window_id") < F.col("exam_id"))
    first = nodes.select(F.col("exam_id").alias("window_id"), "scheduled_by", F.col("exam_time").alias("start_1"),
                         exam_end().alias("end_1"))
    second = nodes.select("exam_id", F.col("exam_time").alias("start_2"), exam_end().alias("end_2"))
    return (pairs.join(first, "window_id").join(second, "exam_id")
            .select("scheduled_by", F.col("window_id").alias("exam_id"), F.col("exam_id").alias("other_exam_id"),
                    "start_1", "end_1", "start_2", "end_2"))
