"""Posted answer forms: flatten, validate, accept first attempts, grade and total.

A submission is applied only when its payload is a JSON array of objects and
its (student, exam) pair has no sitting yet; of several valid submissions for a
new pair, the earliest (by submitted_at, then submission_id) is accepted.
Payload items are handled inside each row with array functions; only the
acceptance test (one small group per pair) and the grading joins shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.forms import answer_items, first_per_question, parse_answers
from examhall.functions.grading import as_marks, correct_flag, won_marks
from examhall.operators.grading import SITTING, exam_paper_marks

RESULT_COLS = ["submission_id", "student_id", "exam_id", "status", "answer_count", "obtained_marks"]


def explode_payloads(exam_submission: DataFrame) -> DataFrame:
    """One row per element of every valid payload: position, raw id text, id and answer."""
    items = exam_submission.select("submission_id", answer_items(parse_answers(F.col("payload"))).alias("i"))
    return items.select("submission_id", F.inline("i")).select(
        "submission_id", "position", "question_text", "question_id", "given_answer")


def invalid_payloads(exam_submission: DataFrame) -> DataFrame:
    """Submissions whose payload is NULL or not a JSON array of objects."""
    return exam_submission.where(parse_answers(F.col("payload")).isNull())


def classify_submissions(exam_submission: DataFrame, exam_participation: DataFrame) -> DataFrame:
    """Each submission with ``status`` (accepted, repeat or invalid) and its kept answer items."""
    subs = exam_submission.select(
        "submission_id", "student_id", "exam_id", "submitted_at",
        parse_answers(F.col("payload")).alias("parsed"))
    subs = subs.select("*", F.col("parsed").isNotNull().alias("valid"),
                       first_per_question(answer_items(F.col("parsed"))).alias("items")).drop("parsed")
    first_valid = (subs.where("valid").groupBy(*SITTING)
                   .agg(F.min(F.struct("submitted_at", "submission_id")).alias("first")))
    sat = exam_participation.select(*SITTING).distinct().withColumn("sat", F.lit(True))
    status = (F.when(~F.col("valid"), "invalid")
              .when(F.col("sat") | (F.col("first.submission_id") != F.col("submission_id")), "repeat")
              .otherwise("accepted"))
    return (subs.join(first_valid, SITTING, "left").join(sat, SITTING, "left")
            .withColumn("sat", F.coalesce(F.col("sat"), F.lit(False)))
            .select("submission_id", "student_id", "exam_id", "submitted_at", status.alias("status"), "items"))


def graded_items(accepted: DataFrame, question: DataFrame, exam: DataFrame,
                 question_set_question: DataFrame) -> DataFrame:
    """The kept answers of accepted submissions, graded as stored answers are."""
    answers = accepted.select("submission_id", "student_id", "exam_id", F.inline("items")).select(
        "submission_id", "student_id", "exam_id", "question_id", "given_answer")
    keys = question.select("question_id", "correct_answer")
    marks = exam_paper_marks(exam, question_set_question)
    g = (answers.join(keys, "question_id", "left").join(marks, ["exam_id", "question_id"], "left")
         .withColumn("is_correct", correct_flag(F.col("given_answer"), F.col("correct_answer"))))
    return g.select("submission_id", "student_id", "exam_id", "question_id", "given_answer", "is_correct",
                    won_marks(F.col("is_correct"), F.col("mark_of_question")).alias("obtained_marks"))


def submission_results(classified: DataFrame, graded: DataFrame) -> DataFrame:
    """One row per submission: status, and for accepted ones the answer count and total."""
    totals = graded.groupBy("submission_id").agg(F.sum("obtained_marks").alias("total"))
    accepted = F.col("status") == "accepted"
    return classified.join(totals, "submission_id", "left").select(
        "submission_id", "student_id", "exam_id", "status",
        F.when(accepted, F.size("items")).cast("int").alias("answer_count"),
        F.when(accepted, as_marks(F.col("total"))).alias("obtained_marks"),
    )


def submit_exams(exam_submission: DataFrame, exam_participation: DataFrame, question: DataFrame,
                 exam: DataFrame, question_set_question: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply posted forms: returns (per-submission results, graded answers with their submission_id,
    new participations)."""
    classified = classify_submissions(exam_submission, exam_participation)
    graded = graded_items(classified.where(F.col("status") == "accepted"), question, exam,
                          question_set_question)
    results = submission_results(classified, graded)
    participations = results.where(F.col("status") == "accepted").select(
        "student_id", "exam_id", "obtained_marks", F.lit(None).cast("string").alias("feedback"))
    return results, graded, participations


# Expected-result SQL (DuckDB dialect) for flattening posted forms.
_VALID_PAYLOAD = """json_valid(payload) AND json_type(payload) = 'ARRAY'
  AND list_bool_and(list_transform(CAST(json_extract(payload, '$[*]') AS JSON[]),
                                   lambda x: json_type(x) = 'OBJECT'))"""

EXPLODE_PAYLOADS_SQL = f"""
WITH v AS (SELECT submission_id, CAST(json_extract(payload, '$[*]') AS JSON[]) AS items FROM exam_submission
           WHERE {_VALID_PAYLOAD}),
e AS (SELECT submission_id, i AS position, items[i] AS item FROM v, range(1, len(items) + 1) r(i))
SELECT submission_id, CAST(position AS INTEGER) AS position,
       json_extract_string(item, '$.QUESTION_ID') AS question_text,
       TRY_CAST(trim(json_extract_string(item, '$.QUESTION_ID')) AS BIGINT) AS question_id,
       json_extract_string(item, '$.GIVEN_ANSWER') AS given_answer
FROM e
"""

SUBMIT_EXAMS_SQL = f"""
WITH v AS (SELECT s.*, CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                            THEN COALESCE(list_bool_and(list_transform(CAST(json_extract(payload, '$[*]') AS JSON[]),
                                                                       lambda x: json_type(x) = 'OBJECT')), true)
                            ELSE false END AS valid FROM exam_submission s),
firsts AS (SELECT student_id, exam_id, arg_min(submission_id, (submitted_at, submission_id)) AS first_id
           FROM v WHERE valid GROUP BY ALL),
st AS (SELECT v.*, CASE WHEN NOT valid THEN 'invalid'
                        WHEN EXISTS (SELECT 1 FROM exam_participation p WHERE p.student_id = v.student_id
                                     AND p.exam_id = v.exam_id) OR f.first_id <> v.submission_id THEN 'repeat'
                        ELSE 'accepted' END AS status
       FROM v LEFT JOIN firsts f ON f.student_id = v.student_id AND f.exam_id = v.exam_id),
items AS (SELECT submission_id, exam_id, i,
                 TRY_CAST(trim(json_extract_string(items[i], '$.QUESTION_ID')) AS BIGINT) AS qid,
                 json_extract_string(items[i], '$.GIVEN_ANSWER') AS given
          FROM (SELECT *, CAST(json_extract(payload, '$[*]') AS JSON[]) AS items FROM st WHERE status = 'accepted'),
               range(1, len(items) + 1) r(i)),
kept AS (SELECT * FROM items WHERE qid IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY submission_id, qid ORDER BY i) = 1),
m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
g AS (SELECT k.submission_id,
             CASE WHEN k.given = q.correct_answer THEN COALESCE(
               (SELECT m.mark_of_question FROM exam e JOIN m ON m.question_set_id = e.question_set_id
                 WHERE e.exam_id = k.exam_id AND m.question_id = k.qid), 0) ELSE 0 END AS won
      FROM kept k LEFT JOIN question q ON q.question_id = k.qid)
SELECT st.submission_id, st.student_id, st.exam_id, st.status,
  CASE WHEN st.status = 'accepted' THEN CAST((SELECT COUNT(*) FROM kept WHERE kept.submission_id = st.submission_id)
                                             AS INTEGER) END AS answer_count,
  CASE WHEN st.status = 'accepted' THEN CAST(COALESCE((SELECT SUM(won) FROM g WHERE g.submission_id = st.submission_id), 0)
                                             AS DECIMAL(12,2)) END AS obtained_marks
FROM st
"""
