"""Declared schemas of the assessment tables.

Tables are always read with these schemas, never inferred. Timestamps carry no
time zone (``TIMESTAMP_NTZ``), marks are exact decimals and ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MARKS = DecimalType(12, 2)
TS = TimestampNTZType()


def _schema(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


def _s(name: str, nullable: bool = True):
    return (name, StringType(), nullable)


def _l(name: str, nullable: bool = True):
    return (name, LongType(), nullable)


def _i(name: str, nullable: bool = True):
    return (name, IntegerType(), nullable)


def _t(name: str, nullable: bool = True):
    return (name, TS, nullable)


def _m(name: str, nullable: bool = True):
    return (name, MARKS, nullable)


SCHEMAS: dict[str, StructType] = {
    "topic": _schema(_s("topic_name"), _s("subject_name"), _s("topic_description")),
    "teacher": _schema(
        _l("teacher_id"), _i("is_admin"), _s("first_name"), _s("last_name"), _s("email"),
        _i("approval_status"), _l("approved_by"), _t("registered_date"),
    ),
    "student": _schema(
        _l("student_id"), _s("first_name"), _s("last_name"), _s("email"), _i("age"),
        _s("level_name"), _t("registered_date"),
    ),
    "question": _schema(
        _l("question_id"), _s("type_name"), _s("question_body"), _s("option_1"), _s("option_2"),
        _s("option_3"), _s("option_4"), _s("correct_answer"), _s("level_name"),
        _s("accessibility_level"), _l("teacher_id"), _s("topic_name"), _i("is_deleted"),
    ),
    "question_set": _schema(
        _l("question_set_id"), _s("question_set_name"), _s("accessibility_level"), _l("teacher_id"),
        _i("no_of_questions"), _m("total_marks"), _s("level_name"),
    ),
    "question_set_question": _schema(_l("question_set_id"), _l("question_id"), _m("mark_of_question")),
    "exam": _schema(
        _l("exam_id"), _s("exam_type"), _l("scheduled_by"), _l("question_set_id"), _t("exam_time"),
        _i("exam_duration"), _s("level_name"),
    ),
    "exam_participation": _schema(_l("student_id"), _l("exam_id"), _s("feedback")),
    "exam_answer": _schema(_l("student_id"), _l("exam_id"), _l("question_id"), _s("given_answer")),
    "exam_submission": _schema(
        _l("submission_id"), _l("student_id"), _l("exam_id"), _t("submitted_at"), _s("payload"),
    ),
    "assignment": _schema(
        _l("assignment_id"), _s("assignment_name"), _s("topic_name"), _s("level_name"),
        _s("assignment_details"), _t("submission_deadline"), _m("total_marks"), _l("teacher_id"),
    ),
    "assignment_submission": _schema(
        _l("student_id"), _l("assignment_id"), _s("submission_details"), _s("feedback"), _m("marks_obtained"),
        _t("submission_time"), _i("submission_attempt"),
    ),
    "uploaded_file": _schema(_l("upload_id"), _s("file_name"), _t("uploaded_at"), ("content", BinaryType(), True)),
    "session_event": _schema(
        _l("event_id"), _s("user_role"), _l("user_id"), _s("kind"), _t("event_time"), _t("received_at"),
    ),
}

# Primary keys of the stored tables (audit logs excluded).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "topic": ("topic_name",),
    "teacher": ("teacher_id",),
    "student": ("student_id",),
    "question": ("question_id",),
    "question_set": ("question_set_id",),
    "question_set_question": ("question_set_id", "question_id"),
    "exam": ("exam_id",),
    "exam_participation": ("student_id", "exam_id"),
    "exam_answer": ("student_id", "exam_id", "question_id"),
    "exam_submission": ("submission_id",),
    "assignment": ("assignment_id",),
    "assignment_submission": ("student_id", "assignment_id"),
    "uploaded_file": ("upload_id",),
    "session_event": ("event_id",),
}

# Tables every data set holds; assignment_submission and uploaded_file are optional.
CORE_TABLES = ["topic", "teacher", "student", "question", "question_set", "question_set_question", "exam",
               "exam_participation", "exam_answer", "exam_submission", "assignment", "session_event"]

# Schemas of tables this library writes.
GRADED_ANSWER = _schema(
    _l("student_id"), _l("exam_id"), _l("question_id"), _s("given_answer"), _i("is_correct"),
    _m("obtained_marks"),
)
SCORED_PARTICIPATION = _schema(_l("student_id"), _l("exam_id"), _m("obtained_marks"), _s("feedback"))
QUESTION_LOG = _schema(_l("teacher_id"), _l("question_id"), _s("action"), _t("action_time"))
QUESTION_SET_LOG = _schema(_l("teacher_id"), _l("question_set_id"), _s("action"), _t("action_time"))

# The five academic levels, lowest first.
LEVELS = ("Primary", "Lower Secondary", "Upper Secondary", "Undergraduate", "Postgraduate")
