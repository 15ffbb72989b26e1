"""Table changes as set operations: each takes change requests and returns results and new table state.

Parquet tables are not updated in place; a change is a join that produces a
new snapshot plus a report per request. Ids for new rows follow the largest
existing id in a stated order (see ``examhall.operators.ids``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.functions.forms import form_number, spread_options
from examhall.functions.text import like_no_escape
from examhall.functions.times import parse_form_time, ts_lit
from examhall.operators.cascade import delete_with_rules
from examhall.operators.grading import SITTING, sitting_totals
from examhall.operators.ids import assign_ids
from examhall.session import broadcast_if_small
from examhall.sources.schemas import MARKS, SCHEMAS

MIN_AGE, MAX_AGE = 6, 119


def _max_id(table: DataFrame, col: str) -> Column:
    """The largest existing id as a scalar subquery; 0 for an empty table."""
    return table.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def settled(requests: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One request per key: for each field the last non-null value in ``seq`` order, if the requests have a ``seq``.

    Without ``seq`` the largest value wins, so that repeated requests still give one row.
    """
    order = "seq" if "seq" in requests.columns else None
    last = [(F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))) if order else F.max(c)).alias(c) for c in fields]
    return requests.groupBy(*keys).agg(*last)


def import_accounts(requests: DataFrame, existing: DataFrame, order: Sequence[str],
                    request_id: str) -> DataFrame:
    """Sign-up requests to accounts: status (accepted, rejected_age, rejected_email) and new_id.

    Ages outside 6..119 are rejected (NULL passes); an email already taken by an
    existing account or by an earlier accepted request (exact, case-sensitive)
    is rejected. Accepted requests get ids after the existing maximum in
    ``order``. The first valid request of an email is found by a two-phase
    ``min`` aggregation, so a popular email does not gather in one task.
    """
    age = F.col("age")
    age_ok = age.isNull() | age.between(MIN_AGE, MAX_AGE)
    rank = F.struct(*[F.col(c) for c in order])
    first = (requests.where(age_ok).groupBy("email").agg(F.min(rank).alias("_first")))
    taken = existing.select("email").distinct().withColumn("_taken", F.lit(True))
    status = (F.when(~age_ok, "rejected_age")
              .when(F.coalesce(F.col("_taken"), F.lit(False)) | (rank != F.col("_first")), "rejected_email")
              .otherwise("accepted"))
    classified = (requests.join(first, "email", "left").join(taken, "email", "left")
                  .withColumn("status", status).drop("_first", "_taken"))
    own_id = next((c for c in ("student_id", "teacher_id") if c in existing.columns), None)
    accepted = assign_ids(classified.where(F.col("status") == "accepted"), order,
                          _max_id(existing, own_id) if own_id else 0)
    ids = accepted.select(request_id, "new_id")
    return classified.join(ids, request_id, "left")


def import_catalog(topic: DataFrame, question: DataFrame) -> DataFrame:
    """The catalogue plus every trimmed question topic name it lacks, flagged ``is_new``."""
    known = topic.select(F.trim("topic_name").alias("topic_name"))
    new = (question.where(F.col("topic_name").isNotNull())
           .select(F.trim("topic_name").alias("topic_name")).distinct()
           .join(known, "topic_name", "left_anti")
           .select("topic_name", F.lit(None).cast("string").alias("subject_name"),
                   F.lit(None).cast("string").alias("topic_description"), F.lit(True).alias("is_new")))
    return topic.select("topic_name", "subject_name", "topic_description", F.lit(False).alias("is_new")) \
        .unionByName(new)


def _first_of(forms: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """(key, first): the place of the first form of each key, by a two-phase minimum."""
    return forms.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))


def add_topics(forms: DataFrame, topic: DataFrame) -> DataFrame:
    """Posted topics (form_id, topic_name, subject_name) with their ``outcome``, checked in form_id order.

    ``no_subject``: the catalogue has no such subject; ``taken``: the catalogue or an earlier added form has the
    name; else ``added``. Names are compared exactly.
    """
    subjects = topic.select("subject_name", F.lit(True).alias("_subject")).where("subject_name is not null").distinct()
    names = topic.select("topic_name", F.lit(True).alias("_name")).distinct()
    checked = forms.select("form_id", "topic_name", "subject_name").join(subjects, "subject_name", "left")
    first = _first_of(checked.where("_subject"), "topic_name", ["form_id"])
    outcome = (F.when(F.col("_subject").isNull(), "no_subject")
               .when(F.col("_name").isNotNull() | (F.col("_first.form_id") != F.col("form_id")), "taken").otherwise("added"))
    return (checked.join(names, "topic_name", "left").join(first, "topic_name", "left")
            .select("form_id", "topic_name", "subject_name", outcome.alias("outcome")))


def import_teachers(forms: DataFrame, teacher: DataFrame, order: Sequence[str], now: str | datetime | None = None) -> DataFrame:
    """Posted teacher sign-ups with their ``outcome``; accepted ones get a new id and wait for approval.

    ``order`` names the columns that identify a form and tell which came first. ``invalid``: an empty first name
    or email; ``taken``: a teacher or an earlier accepted form has exactly the same email; else ``accepted``.
    """
    empty = F.coalesce((F.col("first_name") == "") | (F.col("email") == ""), F.lit(False))
    taken = teacher.select("email", F.lit(True).alias("_taken")).distinct()
    first = _first_of(forms.where(~empty), "email", order)
    earlier = F.coalesce(F.struct(*order) != F.col("_first"), F.lit(False))
    outcome = F.when(empty, "invalid").when(F.col("_taken").isNotNull() | earlier, "taken").otherwise("accepted")
    decided = forms.join(taken, "email", "left").join(first, "email", "left").withColumn("outcome", outcome).drop("_taken", "_first")
    accepted = F.col("outcome") == "accepted"
    ids = assign_ids(decided.where(accepted).select(*order), order, _max_id(teacher, "teacher_id"))
    defaults = column_defaults("teacher", snapshot_time(now))
    return decided.join(ids, list(order), "left").select(
        "*", *(F.when(accepted, value).alias(name) for name, value in defaults.items()))


def create_questions(forms: DataFrame, question: DataFrame) -> DataFrame:
    """Posted question forms to new question rows.

    ``forms`` has form_id, type_name, question_body, correct_answer, level_name,
    topic_name, teacher_id and ``options`` (array). Options are kept by type;
    accessibility is '1' and is_deleted 0; ids follow the largest question_id
    in form_id order.
    """
    rows = forms.select(
        "form_id", "type_name", "question_body", *spread_options(F.col("type_name"), F.col("options")),
        "correct_answer", "level_name", F.lit("1").alias("accessibility_level"),
        F.col("teacher_id").cast("bigint"), "topic_name", F.lit(0).alias("is_deleted"))
    return assign_ids(rows, ["form_id"], _max_id(question, "question_id"))


def create_exams(forms: DataFrame, exam: DataFrame, practice_teacher: int = 1) -> DataFrame:
    """Posted exam forms to new exams: teachers schedule, students practise (credited to ``practice_teacher``).

    ``forms`` has form_id, role ('teacher' or 'student'), teacher_id, examDate
    and examDuration as posted text. The paper and level of a form
    (question_set_id, level_name) go with the exam. Clashes are not checked.
    """
    carried = [c for c in ("question_set_id", "level_name") if c in forms.columns]
    teacher = F.col("role") == "teacher"
    rows = forms.select(
        "form_id",
        F.when(teacher, "Scheduled").otherwise("Practice").alias("exam_type"),
        F.when(teacher, F.col("teacher_id")).otherwise(F.lit(practice_teacher)).cast("bigint").alias("scheduled_by"),
        parse_form_time(F.col("examDate")).alias("exam_time"),
        form_number(F.col("examDuration"), "int").alias("exam_duration"), *carried)
    return assign_ids(rows, ["form_id"], _max_id(exam, "exam_id"))


def create_assignments(forms: DataFrame, assignment: DataFrame) -> DataFrame:
    """Posted assignment forms to new assignments with parsed deadline and marks."""
    rows = forms.select(
        "form_id", "assignment_name", "topic_name", "level_name", "assignment_details",
        parse_form_time(F.col("deadline")).alias("submission_deadline"),
        form_number(F.col("total_marks"), "decimal(12,2)").alias("total_marks"),
        F.col("teacher_id").cast("bigint"))
    return assign_ids(rows, ["form_id"], _max_id(assignment, "assignment_id"))


def patch_assignments(assignment: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (assignment_id, newDeadline, newMark) patches; both empty or one unreadable is 'rejected', else 'patched'.

    Each non-empty field replaces its column; an empty one keeps the old value.
    Several patches of one assignment count as one, field by field (see ``settled``).
    Assignments without a patch are 'unchanged'.
    """
    filled = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("newDeadline", "newMark")]
    others = [c for c in patches.columns if c in ("assignment_id", "seq")]
    patches = settled(patches.select(*others, *filled), ["assignment_id"], ["newDeadline", "newMark"])
    deadline = parse_form_time(F.col("newDeadline"))
    mark = form_number(F.col("newMark"), "decimal(12,2)")
    unreadable = ((F.col("newDeadline").isNotNull() & deadline.isNull()) | (F.col("newMark").isNotNull() & mark.isNull()))
    p = patches.select("assignment_id", deadline.alias("_deadline"), mark.alias("_mark"),
                       (unreadable | (F.col("newDeadline").isNull() & F.col("newMark").isNull())).alias("_empty"),
                       F.lit(True).alias("_patched"))
    j = assignment.join(p, "assignment_id", "left")
    applied = F.coalesce(F.col("_patched"), F.lit(False)) & ~F.coalesce(F.col("_empty"), F.lit(False))
    outcome = F.when(~F.coalesce(F.col("_patched"), F.lit(False)), "unchanged") \
        .when(F.col("_empty"), "rejected").otherwise("patched")
    cols = [c for c in assignment.columns if c not in ("submission_deadline", "total_marks")]
    return j.select(
        *cols, outcome.alias("outcome"),
        F.when(applied, F.coalesce(F.col("_deadline"), F.col("submission_deadline")))
        .otherwise(F.col("submission_deadline")).alias("submission_deadline"),
        F.when(applied, F.coalesce(F.col("_mark"), F.col("total_marks")))
        .otherwise(F.col("total_marks")).cast(MARKS).alias("total_marks"))


def set_feedback(exam_participation: DataFrame, reviews: DataFrame, exam_answer: DataFrame,
                 question: DataFrame, exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Apply (student_id, exam_id, feedback) reviews and recompute the totals of the sittings changed.

    Only answers of reviewed sittings are graded: a semi-join narrows the
    answers before any grading shuffle. The last review of a sitting wins.
    """
    reviews = settled(reviews, SITTING, ["feedback"])
    exam_participation = exam_participation.select(*SITTING, "feedback")
    revs = reviews.select(*SITTING, F.col("feedback").alias("_new"), F.lit(True).alias("_hit"))
    answers = exam_answer.join(reviews.select(*SITTING), SITTING, "left_semi")
    totals = sitting_totals(answers, question, exam, question_set_question)
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (exam_participation.join(revs, SITTING, "left").join(totals, SITTING, "left")
            .select(*SITTING,
                    F.when(hit, F.col("_new")).otherwise(F.col("feedback")).alias("feedback"),
                    hit.alias("updated"),
                    F.when(hit, F.coalesce(F.col("obtained_marks"), F.lit(0).cast(MARKS))).cast(MARKS)
                    .alias("obtained_marks")))


def mark_submissions(submissions: DataFrame, marks: DataFrame) -> DataFrame:
    """Set (student_id, assignment_id, marks_obtained) on existing submissions; no cap at the total.

    Unknown submissions change nothing. Returns every submission with ``updated``.
    The last mark given to a submission wins.
    """
    keys = ["student_id", "assignment_id"]
    marks = settled(marks, keys, ["marks_obtained"])
    m = marks.select(*keys, F.col("marks_obtained").cast(MARKS).alias("_mark"), F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [c for c in submissions.columns if c != "marks_obtained"]
    return submissions.join(m, keys, "left").select(
        *cols, F.when(hit, F.col("_mark")).otherwise(F.col("marks_obtained")).cast(MARKS).alias("marks_obtained"),
        hit.alias("updated"))


def soft_delete_questions(question: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Soft-delete requested question ids.

    Returns (report of each requested id as 'deleted' or 'missing', the new
    question snapshot with is_deleted set, the changed rows before and after).
    Repeating a delete is harmless: it reports 'deleted' again.
    """
    req = ids.select("question_id").where(F.col("question_id").isNotNull()).distinct()
    existing = question.select("question_id", "teacher_id").join(req, "question_id")
    report = req.join(existing.select("question_id", F.lit("deleted").alias("status")), "question_id", "left") \
        .select("question_id", F.coalesce(F.col("status"), F.lit("missing")).alias("status"))
    flag = req.withColumn("_del", F.lit(True))
    snapshot = question.join(flag, "question_id", "left").withColumn(
        "is_deleted", F.when(F.col("_del"), F.lit(1)).otherwise(F.col("is_deleted"))).drop("_del") \
        .select(*question.columns)
    return report, snapshot, existing


def delete_catalog(topic: DataFrame, question: DataFrame, assignment: DataFrame,
                   requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete subjects matching each request's LIKE pattern, with their topics.

    A request whose topics are used by an assignment is 'blocked' and changes
    nothing. Otherwise its topics go and their questions keep their rows with a
    NULL topic. Returns (report, new topic snapshot, new question snapshot).
    The pattern test runs against the catalogue, which is small by nature.
    """
    catalogue = broadcast_if_small(topic.select("topic_name", "subject_name"))
    matched = (requests.select("request_id", "pattern")
               .join(catalogue, like_no_escape(F.col("subject_name"), F.col("pattern")))
               .select("request_id", "topic_name"))
    used = assignment.select("topic_name").where(F.col("topic_name").isNotNull()).distinct()
    blocked = matched.join(used, "topic_name", "left_semi").select("request_id").distinct() \
        .withColumn("_blocked", F.lit(True))
    live = matched.join(blocked, "request_id", "left_anti")
    gone_topics = live.select("topic_name").distinct()
    cleared = (question.select("topic_name").join(live, "topic_name")
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("questions_cleared")))
    topics_deleted = live.groupBy("request_id").agg(F.count(F.lit(1)).alias("topics_deleted"))
    is_blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    report = (requests.join(blocked, "request_id", "left").join(topics_deleted, "request_id", "left")
              .join(cleared, "request_id", "left")
              .select("request_id", "pattern",
                      F.when(is_blocked, "blocked").otherwise("deleted").alias("status"),
                      F.when(is_blocked, 0).otherwise(F.coalesce("topics_deleted", F.lit(0))).cast("bigint")
                      .alias("topics_deleted"),
                      F.when(is_blocked, 0).otherwise(F.coalesce("questions_cleared", F.lit(0))).cast("bigint")
                      .alias("questions_cleared")))
    new_topic = topic.join(gone_topics, "topic_name", "left_anti").select(*topic.columns)
    mark = gone_topics.withColumn("_gone", F.lit(True))
    new_question = (question.join(mark, "topic_name", "left")
                    .withColumn("topic_name", F.when(F.col("_gone"), F.lit(None)).otherwise(F.col("topic_name")))
                    .select(*question.columns))
    return report, new_topic, new_question


def delete_with_actions(exam: DataFrame, exam_participation: DataFrame, exam_answer: DataFrame,
                        requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete exams by id under the key rules: a sitting blocks (restrict), answers cascade.

    Returns (report with status and answers_removed, new exam snapshot, new
    answer snapshot). See ``examhall.operators.cascade`` for the rule engine.
    """
    tables = {"exam": exam, "exam_participation": exam_participation, "exam_answer": exam_answer}
    reqs = requests.select("exam_id").distinct().withColumn("request_id", F.col("exam_id"))
    report, new = delete_with_rules(tables, "exam", reqs)
    report = report.select(F.col("request_id").alias("exam_id"), "status",
                           F.col("exam_answer_removed").alias("answers_removed"))
    return report, new.get("exam", exam), new.get("exam_answer", exam_answer)


def snapshot_time(now: str | datetime | None) -> Column:
    """``now`` as a timestamp literal, or the current time without a zone."""
    return ts_lit(now) if now is not None else F.current_timestamp().cast("timestamp_ntz")


def column_defaults(table: str, now: Column) -> dict[str, Column]:
    """Values a column takes when an insert omits it (an explicit NULL stays NULL)."""
    week = F.timestamp_add("DAY", F.lit(7), now)
    return {
        "teacher": {"is_admin": F.lit(0), "approval_status": F.lit(0), "registered_date": now},
        "student": {"registered_date": now},
        "question": {"is_deleted": F.lit(0)},
        "assignment": {"submission_deadline": week},
        "assignment_submission": {"submission_time": now, "submission_attempt": F.lit(0)},
    }.get(table, {})


def conform_rows(table: str, rows: DataFrame, now: str | datetime | None = None) -> DataFrame:
    """Rows for an insert into ``table``: declared column order and types, defaults for omitted columns."""
    defaults = column_defaults(table, snapshot_time(now))
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)
