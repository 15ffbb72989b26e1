"""Regrading after answer keys are corrected: only answers to corrected questions are graded again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.grading import as_marks, correct_flag, won_marks
from examhall.operators.grading import SITTING, paper_members


def trimmed_keys(question: DataFrame) -> DataFrame:
    """Corrections (question_id, new_key) of the keys that start or end with a blank; an all-blank key becomes NULL."""
    key = F.trim("correct_answer")
    return question.where(F.col("correct_answer") != key).select("question_id", F.when(key != "", key).alias("new_key"))


def regraded_answers(exam_answer: DataFrame, question: DataFrame, exam: DataFrame, question_set_question: DataFrame,
                     corrections: DataFrame) -> DataFrame:
    """Distinct answers to corrected questions with their verdict and marks under the old and the new key.

    The corrected questions lead: first to the papers that hold them, then to those papers' exams, and only
    then to the answers, so the answer table meets a small side and nearly all of its rows end at that join.
    """
    keys = question.select("question_id", F.col("correct_answer").alias("old_key")).join(corrections, "question_id")
    exams = exam.where("question_set_id is not null").select("exam_id", "question_set_id")
    marks = paper_members(question_set_question).join(keys.select("question_id"), "question_id", "left_semi").join(exams, "question_set_id")
    answers = exam_answer.select(*SITTING, "question_id", "given_answer").join(keys, "question_id").distinct()
    graded = answers.join(marks.select("exam_id", "question_id", "mark_of_question"), ["exam_id", "question_id"], "left")
    verdict = {side: correct_flag(F.col("given_answer"), F.col(f"{side}_key")) for side in ("old", "new")}
    return graded.select(
        *SITTING, "question_id", "given_answer", verdict["new"].alias("is_correct"),
        won_marks(verdict["old"], F.col("mark_of_question")).alias("old_marks"),
        won_marks(verdict["new"], F.col("mark_of_question")).alias("obtained_marks"))


def moved_totals(scores: DataFrame, regraded: DataFrame) -> DataFrame:
    """Sittings whose total changes (student_id, exam_id, old_marks, new_marks): the stored total moved by the difference.

    ``scores`` holds the totals with the old keys (``obtained_marks``). Answers without a sitting change nothing.
    """
    moved = regraded.groupBy(*SITTING).agg(F.sum(F.col("obtained_marks") - F.col("old_marks")).alias("difference"))
    return scores.join(moved.where("difference <> 0"), SITTING).select(
        *SITTING, F.col("obtained_marks").alias("old_marks"), as_marks(F.col("obtained_marks") + F.col("difference")).alias("new_marks"))


# Expected-result SQL (DuckDB dialect): both totals in full.
REGRADE_EXAMS_SQL = """
WITH q AS (SELECT question_id, correct_answer AS old_key, NULLIF(trim(correct_answer, ' '), '') AS new_key FROM question),
m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
a AS (SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer),
s AS (SELECT a.student_id, a.exam_id, COALESCE(SUM(mark_of_question) FILTER (given_answer = old_key), 0) AS old_marks,
             COALESCE(SUM(mark_of_question) FILTER (given_answer = new_key), 0) AS new_marks
      FROM a JOIN exam e USING (exam_id) JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
      JOIN q ON q.question_id = a.question_id GROUP BY ALL)
SELECT student_id, exam_id, CAST(old_marks AS DECIMAL(12,2)) AS old_marks, CAST(new_marks AS DECIMAL(12,2)) AS new_marks
FROM exam_participation JOIN s USING (student_id, exam_id) WHERE old_marks <> new_marks
"""
