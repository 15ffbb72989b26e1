"""Read-only report jobs over the tables under ``root``.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per
name (see ``examhall.sources.tables``), and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from examhall.operators import (
    analytics,
    catalog,
    components,
    grading,
    history,
    ids,
    integrity,
    irt,
    quality,
    records,
    schedule,
    submissions,
)
from examhall.sources import attachments
from examhall.sources.schemas import CORE_TABLES
from examhall.sources.tables import Tables


def grade_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored answer, graded against its question and exam paper."""
    t = Tables(spark, root)
    return grading.grade_answers(t.exam_answer, t.question, t.exam, t.question_set_question)


def exam_scores(spark: SparkSession, root: str) -> DataFrame:
    """Total score of every exam sitting."""
    t = Tables(spark, root)
    return grading.exam_scores(t.exam_participation, t.exam_answer, t.question, t.exam,
                               t.question_set_question)


def answer_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Answer sheet of every sitting."""
    t = Tables(spark, root)
    return grading.answer_sheet(t.exam_answer, t.exam, t.question, t.question_set_question)


def result_summary(spark: SparkSession, root: str) -> DataFrame:
    """Result header of every sitting with a non-empty answer sheet."""
    t = Tables(spark, root)
    return grading.result_summary(t.exam_participation, t.exam, t.teacher, t.question_set,
                                  t.exam_answer, t.question, t.question_set_question)


def exam_paper(spark: SparkSession, root: str) -> DataFrame:
    """Paper of every exam."""
    t = Tables(spark, root)
    return grading.exam_paper(t.exam, t.question_set_question, t.question)


def exam_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster of every exam with scores and feedback."""
    t = Tables(spark, root)
    return grading.exam_roster(t.exam_participation, t.exam_answer, t.question, t.exam,
                               t.question_set_question)


def participation_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each (student, exam) pair with a posted submission already sat the exam."""
    t = Tables(spark, root)
    return grading.participation_flag(t.exam_submission, t.exam_participation)


def first_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Posted submissions whose student may still start an attempt."""
    t = Tables(spark, root)
    subs = t.exam_submission.select("submission_id", "student_id", "exam_id")
    return grading.first_attempts(subs, t.exam_participation)


def practice_bank(spark: SparkSession, root: str) -> DataFrame:
    """Every question with type, body, options and key, soft-deleted ones included."""
    return catalog.practice_bank(Tables(spark, root).question)


def questions_by_topics(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose topic is one of the catalogue's topic names."""
    t = Tables(spark, root)
    return catalog.questions_by_topics(t.question, t.topic)


def questions_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Number of questions per topic, largest first."""
    return catalog.questions_per_topic(Tables(spark, root).question)


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """Topic and subject of every catalogue row."""
    return catalog.catalog_listing(Tables(spark, root).topic)


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Student rows of every student who posted an exam submission."""
    t = Tables(spark, root)
    return catalog.lookup_by_key(t.student, t.exam_submission, "student_id")


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Full name and approval text of every teacher."""
    return catalog.display_labels(Tables(spark, root).teacher)


def join_lists(spark: SparkSession, root: str) -> DataFrame:
    """Display lists of paper members and of each subject's topics."""
    t = Tables(spark, root)
    return catalog.join_lists(t.question_set_question, t.topic)


def question_set_totals(spark: SparkSession, root: str) -> DataFrame:
    """Actual question count and marks of every paper beside the header's claims."""
    t = Tables(spark, root)
    return catalog.question_set_totals(t.question_set, t.question_set_question)


def ordered_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paper members numbered in paper, then question order, NULLs last."""
    members = Tables(spark, root).question_set_question.distinct()
    numbered = ids.with_positions(members, ["question_set_id", "question_id", "mark_of_question"])
    return numbered.select("position", "question_set_id", "question_id", "mark_of_question")


def exam_end_times(spark: SparkSession, root: str) -> DataFrame:
    """End time of every exam."""
    return schedule.exam_end_times(Tables(spark, root).exam)


def format_times(spark: SparkSession, root: str) -> DataFrame:
    """Exam start times as display text."""
    return schedule.format_times(Tables(spark, root).exam)


def question_item_stats(spark: SparkSession, root: str) -> DataFrame:
    """Item analysis of every answered question."""
    t = Tables(spark, root)
    return analytics.question_item_stats(t.exam_answer, t.question)


def _scores(t: Tables) -> DataFrame:
    return grading.exam_scores(t.exam_participation, t.exam_answer, t.question, t.exam,
                               t.question_set_question)


def exam_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per exam: sitters, lowest, highest and mean score, and the paper's full marks."""
    t = Tables(spark, root)
    return analytics.exam_score_stats(_scores(t), t.exam, t.question_set_question)


def exam_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every sitting within its exam."""
    return analytics.exam_rank(_scores(Tables(spark, root)))


def score_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile score of every exam."""
    return analytics.score_percentiles_approx(_scores(Tables(spark, root)))


def distinct_students_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct students answering exams per calendar month."""
    t = Tables(spark, root)
    return analytics.distinct_students_approx(t.exam_answer, t.exam)


def student_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per student: exams sat, marks obtained and possible, and the percentage."""
    t = Tables(spark, root)
    return analytics.student_progress(_scores(t), t.exam, t.question_set_question)


def teacher_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher: questions, papers, exams and assignments."""
    t = Tables(spark, root)
    return analytics.teacher_activity(t.teacher, t.question, t.question_set, t.exam, t.assignment)


def login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Login sessions paired from login and logout events."""
    return history.login_sessions(Tables(spark, root).session_event)


def daily_login_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day and role: sessions, users, closed sessions and their length."""
    return history.daily_login_activity(history.login_sessions(Tables(spark, root).session_event))


def explode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per answered question of every valid posted form (read-only)."""
    return submissions.explode_payloads(Tables(spark, root).exam_submission)


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the schema's value rules, per table and rule."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [quality.check_rows(name, t[name]) for name in quality.rules()])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary keys and repeated emails in every table."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [quality.check_unique(name, t[name], key)
                                          for name in CORE_TABLES for key in quality.unique_keys(name)])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL references without a parent row, per foreign key."""
    return quality.check_all_references(Tables(spark, root))


def clash_components(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled exams grouped into chains of overlapping spans."""
    return components.clash_components(Tables(spark, root).exam)


def item_difficulty_model(spark: SparkSession, root: str) -> DataFrame:
    """Rasch difficulty of every answered question and ability of every answering student."""
    t = Tables(spark, root)
    return irt.item_difficulty_model(t.exam_answer, t.question)


def assignment_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Each assignment with its submissions, shown even when there are none."""
    t = Tables(spark, root)
    return catalog.assignment_submissions(t.assignment, t.assignment_submission)


def answer_key_issues(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose key can never be matched: missing, not an option, or not TRUE/FALSE."""
    return quality.answer_key_issues(Tables(spark, root).question)


def exam_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per day the largest number of Scheduled exams running at once."""
    return schedule.exam_concurrency(Tables(spark, root).exam)


def paper_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per paper: members that cannot be answered right, are soft-deleted or have no question row."""
    t = Tables(spark, root)
    return quality.paper_quality(t.question_set, t.question_set_question, t.question)


def teacher_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one teacher's Scheduled exams that overlap in time."""
    return schedule.teacher_double_bookings(Tables(spark, root).exam)


def report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Marks of every student and subject, from exams and coursework."""
    t = Tables(spark, root)
    return records.report_cards(t.exam_participation, t.exam, t.question_set_question, t.question, t.topic, t.exam_answer, t.assignment,
                                t.assignment_submission)


def exam_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How consistently the questions of every exam rank its students."""
    t = Tables(spark, root)
    return records.exam_reliability(t.exam, t.exam_participation, t.exam_answer, t.question, t.question_set_question)


def student_register(spark: SparkSession, root: str) -> DataFrame:
    """Every student with sign-up time, exams sat and latest login."""
    t = Tables(spark, root)
    return records.student_register(t.student, t.exam_participation, t.session_event)


def ingest_attachments(spark: SparkSession, root: str) -> DataFrame:
    """The current question file of every assignment and answer file of every student."""
    t = Tables(spark, root)
    return attachments.known_attachments(attachments.table_uploads(t.uploaded_file), t.assignment)


def find_copied_answers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of students who share at least half of their wrong answers in an exam."""
    t = Tables(spark, root)
    return integrity.copied_answers(t.exam_answer, t.exam, t.question, t.question_set_question)


def seen_questions(spark: SparkSession, root: str) -> DataFrame:
    """How much of each sitting's paper the student had met in earlier exams."""
    t = Tables(spark, root)
    return integrity.seen_questions(t.exam_participation, t.exam, t.question_set_question, t.question, t.exam_answer)
