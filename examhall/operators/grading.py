"""Grading, scoring and result reports.

An answer is right when it equals its question's key exactly. Its marks come
from the paper its exam points to: the mark belongs to the (paper, question)
pair, not to the question, so one question can earn different marks in
different exams. Exact repeated answer rows count once.

Shuffle plan: paper keys (exam x members x question key) are small next to the
answers, so adaptive execution broadcasts them when their measured size allows
and falls back to a sort-merge join on (exam_id, question_id) otherwise; that
key spreads a popular exam over its questions. Answers are then hashed once on
(student_id, exam_id), and deduplication, the per-sitting sum and the join to
the sittings all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.grading import as_marks, correct_flag, won_marks

SITTING = ["student_id", "exam_id"]
# Rows that a task may sort or group at once, and tables so small that adaptive execution may size their partitions.
TASK_ROWS, SMALL_ROWS = 500_000, 4_000_000


def spread(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """``df``, which has about ``rows`` rows, hashed on ``keys`` into partitions of bounded length.

    Adaptive execution joins partitions by their compressed size. Ids and marks compress so well that a task would
    hold ever more rows of a growing table, up to many millions.
    """
    if rows <= SMALL_ROWS:
        return df.repartition(*keys)
    return df.repartition(max(rows // TASK_ROWS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def distinct_answers(exam_answer: DataFrame) -> DataFrame:
    """Stored answers with exact repeats removed, hash-partitioned by sitting.

    Hashing on (student_id, exam_id) first lets the dedup run after a single
    shuffle without a map-side pass over nearly unique rows, and leaves the
    rows grouped by sitting for per-sitting work downstream.
    """
    cols = ["student_id", "exam_id", "question_id", "given_answer"]
    return exam_answer.select(*cols).repartition(*SITTING).distinct()


def paper_members(question_set_question: DataFrame) -> DataFrame:
    """Distinct (paper, question, mark) membership rows."""
    return question_set_question.select("question_set_id", "question_id", "mark_of_question").distinct()


def exam_paper_marks(exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """(exam_id, question_id, mark_of_question) for every member of every exam's paper."""
    exams = exam.where(F.col("question_set_id").isNotNull()).select("exam_id", "question_set_id")
    return exams.join(paper_members(question_set_question), "question_set_id").drop("question_set_id")


def paper_keys(exam: DataFrame, question_set_question: DataFrame, question: DataFrame,
               extra_question_cols: tuple[str, ...] = ()) -> DataFrame:
    """Paper members that have a question row, with the question's key: what a sitting can score."""
    q = question.select("question_id", "correct_answer", *extra_question_cols)
    return exam_paper_marks(exam, question_set_question).join(q, "question_id")


def grade_answers(exam_answer: DataFrame, question: DataFrame, exam: DataFrame,
                  question_set_question: DataFrame) -> DataFrame:
    """Every distinct stored answer with ``is_correct`` and ``obtained_marks``.

    A correct answer to a question outside its exam's paper keeps ``is_correct``
    = 1 and earns 0.00; marks are taken as stored, even 0 or negative.
    """
    answers = distinct_answers(exam_answer)
    keys = question.select("question_id", "correct_answer")
    marks = exam_paper_marks(exam, question_set_question)
    graded = (answers.join(keys, "question_id", "left")
              .join(marks, ["exam_id", "question_id"], "left")
              .withColumn("is_correct", correct_flag(F.col("given_answer"), F.col("correct_answer"))))
    return graded.select(
        "student_id", "exam_id", "question_id", "given_answer", "is_correct",
        won_marks(F.col("is_correct"), F.col("mark_of_question")).alias("obtained_marks"),
    )


def sitting_totals(exam_answer: DataFrame, question: DataFrame, exam: DataFrame,
                   question_set_question: DataFrame, with_sheet_count: bool = False) -> DataFrame:
    """Per sitting with scoring answers: ``obtained_marks`` (and ``sheet_answers`` on request).

    Only answers on the exam's paper can score, so the paper keys are an inner
    join. Without ``with_sheet_count`` only correct answers travel to the
    aggregation, which keeps the shuffle small.
    """
    keys = paper_keys(exam, question_set_question, question)
    on_paper = exam_answer.select("student_id", "exam_id", "question_id", "given_answer").join(
        keys, ["exam_id", "question_id"])
    ok = correct_flag(F.col("given_answer"), F.col("correct_answer")) == 1
    if not with_sheet_count:
        on_paper = on_paper.where(ok)
    won = on_paper.select(
        "student_id", "exam_id", "question_id", "given_answer",
        F.when(ok, F.col("mark_of_question")).alias("won"),
    )
    # Rows that pass the correctness filter for one key carry the same answer,
    # so the key and mark identify a distinct row; the sheet count needs the text.
    if not with_sheet_count:
        won = won.drop("given_answer")
    # One hash on the sitting serves the dedup of exact repeats and the sum.
    deduped = won.repartition(*SITTING).distinct()
    aggs = [as_marks(F.sum("won")).alias("obtained_marks")]
    if with_sheet_count:
        aggs.append(F.count(F.lit(1)).alias("sheet_answers"))
    return deduped.groupBy(*SITTING).agg(*aggs)


def exam_scores(exam_participation: DataFrame, exam_answer: DataFrame, question: DataFrame,
                exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Score of every sitting: the sum of marks won, 0.00 when nothing scored."""
    totals = sitting_totals(exam_answer, question, exam, question_set_question)
    return (exam_participation.select(*SITTING)
            .join(totals, SITTING, "left")
            .select(*SITTING, as_marks(F.col("obtained_marks")).alias("obtained_marks")))


def scored_participations(exam_participation: DataFrame, exam_answer: DataFrame, question: DataFrame,
                          exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Every sitting with its feedback and its computed score."""
    totals = sitting_totals(exam_answer, question, exam, question_set_question)
    return (exam_participation.select("student_id", "exam_id", "feedback")
            .join(totals, SITTING, "left")
            .select(*SITTING, "feedback", as_marks(F.col("obtained_marks")).alias("obtained_marks")))


def exam_roster(exam_participation: DataFrame, exam_answer: DataFrame, question: DataFrame,
                exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Each student who sat each exam, with score and feedback."""
    scored = scored_participations(exam_participation, exam_answer, question, exam, question_set_question)
    return scored.select("exam_id", "student_id", "obtained_marks", "feedback")


def answer_sheet(exam_answer: DataFrame, exam: DataFrame, question: DataFrame,
                 question_set_question: DataFrame) -> DataFrame:
    """Each distinct answer on its exam's paper with question, key, verdict and marks."""
    keys = paper_keys(exam, question_set_question, question, ("question_body",))
    sheet = distinct_answers(exam_answer).join(keys, ["exam_id", "question_id"])
    verdict = correct_flag(F.col("given_answer"), F.col("correct_answer"))
    return sheet.select(
        "student_id", "exam_id", "question_id", "question_body", "given_answer", "correct_answer",
        verdict.alias("is_correct"), "mark_of_question",
        won_marks(verdict, F.col("mark_of_question")).alias("obtained_marks"),
    )


def result_summary(exam_participation: DataFrame, exam: DataFrame, teacher: DataFrame,
                   question_set: DataFrame, exam_answer: DataFrame, question: DataFrame,
                   question_set_question: DataFrame) -> DataFrame:
    """Result header of every sitting whose answer sheet has rows."""
    totals = sitting_totals(exam_answer, question, exam, question_set_question, with_sheet_count=True)
    exams = exam.select("exam_id", "exam_type", "exam_time", "exam_duration", "level_name",
                        "scheduled_by", "question_set_id")
    teachers = teacher.select(F.col("teacher_id").alias("scheduled_by"), "first_name", "last_name")
    sets = question_set.select("question_set_id", "question_set_name", "total_marks")
    rows = (exam_participation.select("student_id", "exam_id", "feedback")
            .join(totals, SITTING)
            .join(exams, "exam_id")
            .join(teachers, "scheduled_by")
            .join(sets, "question_set_id"))
    return rows.select(
        "student_id", "exam_id", "exam_type", "exam_time", "exam_duration", "level_name",
        F.col("scheduled_by").alias("teacher_id"), "first_name", "last_name", "question_set_id",
        "question_set_name", "total_marks", "obtained_marks", "feedback",
    )


def exam_paper(exam: DataFrame, question_set_question: DataFrame, question: DataFrame) -> DataFrame:
    """The questions of every exam's paper with their marks, as shown to a sitting student."""
    q = question.select("question_id", "type_name", "question_body", "option_1", "option_2",
                        "option_3", "option_4", "correct_answer")
    return exam_paper_marks(exam, question_set_question).join(q, "question_id").select(
        "exam_id", "question_id", "mark_of_question", "type_name", "question_body", "option_1",
        "option_2", "option_3", "option_4", "correct_answer",
    )


def participation_flag(pairs: DataFrame, exam_participation: DataFrame) -> DataFrame:
    """For each distinct (student, exam) pair: 1 if that student sat that exam, else 0."""
    sat = exam_participation.select(*SITTING).distinct().withColumn("sat", F.lit(1))
    return (pairs.select(*SITTING).distinct()
            .join(sat, SITTING, "left")
            .select(*SITTING, F.coalesce(F.col("sat"), F.lit(0)).alias("sat")))


def first_attempts(requests: DataFrame, exam_participation: DataFrame) -> DataFrame:
    """Requests whose student has not sat the exam yet."""
    return requests.join(exam_participation.select(*SITTING), SITTING, "left_anti").select(*requests.columns)


# Expected-result SQL (DuckDB dialect, tables registered as views under their names),
# written in the direct form with plain predicates, used to test the operators.
_DISTINCT_ANSWERS = "SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer"
_MEMBERS = "SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question"

GRADE_ANSWERS_SQL = f"""
WITH a AS ({_DISTINCT_ANSWERS}), m AS ({_MEMBERS}),
g AS (
  SELECT a.*, CASE WHEN a.given_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct,
         (SELECT m.mark_of_question FROM exam e JOIN m ON m.question_set_id = e.question_set_id
           WHERE e.exam_id = a.exam_id AND m.question_id = a.question_id) AS mark
  FROM a LEFT JOIN question q ON q.question_id = a.question_id)
SELECT student_id, exam_id, question_id, given_answer, is_correct,
       CAST(CASE WHEN is_correct = 1 AND mark IS NOT NULL THEN mark ELSE 0 END AS DECIMAL(12,2)) AS obtained_marks
FROM g
"""

_SITTING_SCORE = f"""
WITH a AS ({_DISTINCT_ANSWERS}), m AS ({_MEMBERS}),
won AS (
  SELECT a.student_id, a.exam_id, m.mark_of_question AS mark
  FROM a JOIN question q ON q.question_id = a.question_id
  JOIN exam e ON e.exam_id = a.exam_id
  JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
  WHERE a.given_answer = q.correct_answer),
tot AS (SELECT student_id, exam_id, SUM(mark) AS s FROM won GROUP BY ALL),
scored AS (
  SELECT p.student_id, p.exam_id, p.feedback, CAST(COALESCE(t.s, 0) AS DECIMAL(12,2)) AS obtained_marks
  FROM exam_participation p LEFT JOIN tot t ON t.student_id = p.student_id AND t.exam_id = p.exam_id)
"""

EXAM_SCORES_SQL = _SITTING_SCORE + "SELECT student_id, exam_id, obtained_marks FROM scored"

EXAM_ROSTER_SQL = _SITTING_SCORE + "SELECT exam_id, student_id, obtained_marks, feedback FROM scored"

ANSWER_SHEET_SQL = f"""
WITH a AS ({_DISTINCT_ANSWERS}), m AS ({_MEMBERS})
SELECT a.student_id, a.exam_id, a.question_id, q.question_body, a.given_answer, q.correct_answer,
       CASE WHEN a.given_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct,
       m.mark_of_question,
       CAST(CASE WHEN a.given_answer = q.correct_answer THEN m.mark_of_question ELSE 0 END AS DECIMAL(12,2))
         AS obtained_marks
FROM a JOIN exam e ON e.exam_id = a.exam_id
JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
JOIN question q ON q.question_id = a.question_id
"""

RESULT_SUMMARY_SQL = _SITTING_SCORE + f""",
sheet AS (
  SELECT DISTINCT a.student_id, a.exam_id FROM ({_DISTINCT_ANSWERS}) a
  JOIN exam e ON e.exam_id = a.exam_id
  JOIN ({_MEMBERS}) m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
  JOIN question q ON q.question_id = a.question_id)
SELECT s.student_id, s.exam_id, e.exam_type, e.exam_time, e.exam_duration, e.level_name,
       t.teacher_id, t.first_name, t.last_name, qs.question_set_id, qs.question_set_name, qs.total_marks,
       s.obtained_marks, s.feedback
FROM scored s JOIN exam e ON e.exam_id = s.exam_id
JOIN teacher t ON t.teacher_id = e.scheduled_by
JOIN question_set qs ON qs.question_set_id = e.question_set_id
WHERE EXISTS (SELECT 1 FROM sheet WHERE sheet.student_id = s.student_id AND sheet.exam_id = s.exam_id)
"""

EXAM_PAPER_SQL = f"""
SELECT e.exam_id, q.question_id, m.mark_of_question, q.type_name, q.question_body, q.option_1, q.option_2,
       q.option_3, q.option_4, q.correct_answer
FROM exam e JOIN ({_MEMBERS}) m ON m.question_set_id = e.question_set_id
JOIN question q ON q.question_id = m.question_id
"""

PARTICIPATION_FLAG_SQL = """
SELECT DISTINCT s.student_id, s.exam_id,
  CASE WHEN EXISTS (SELECT 1 FROM exam_participation p WHERE p.student_id = s.student_id
                    AND p.exam_id = s.exam_id) THEN 1 ELSE 0 END AS sat
FROM exam_submission s
"""

FIRST_ATTEMPTS_SQL = """
SELECT s.submission_id, s.student_id, s.exam_id FROM exam_submission s
WHERE NOT EXISTS (SELECT 1 FROM exam_participation p WHERE p.student_id = s.student_id AND p.exam_id = s.exam_id)
"""

STORE_EXAM_RESULTS_SQL = _SITTING_SCORE + "SELECT student_id, exam_id, feedback, obtained_marks FROM scored"

# Streaming grading grades every arriving row, repeats included.
GRADE_EVERY_ROW_SQL = f"""
WITH m AS ({_MEMBERS})
SELECT a.student_id, a.exam_id, a.question_id, a.given_answer,
       CASE WHEN a.given_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct,
       CAST(CASE WHEN a.given_answer = q.correct_answer THEN COALESCE(
         (SELECT m.mark_of_question FROM exam e JOIN m ON m.question_set_id = e.question_set_id
           WHERE e.exam_id = a.exam_id AND m.question_id = a.question_id), 0) ELSE 0 END AS DECIMAL(12,2))
         AS obtained_marks
FROM exam_answer a LEFT JOIN question q ON q.question_id = a.question_id
"""
