"""Result sheets: one document per sitting with every answer, as a student reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.functions.grading import as_marks, correct_flag, won_marks
from examhall.operators.grading import SITTING, distinct_answers, paper_keys

ANSWER = ["question_id", "question_body", "options", "given_answer", "correct_answer", "obtained_marks", "full_marks", "verdict"]


def result_sheets(exam_participation: DataFrame, exam: DataFrame, teacher: DataFrame, question_set: DataFrame,
                  exam_answer: DataFrame, question: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Every sitting whose answer sheet has rows: its header, and ``answers``, an array ordered by question.

    A sitting's answers are bounded by its paper, so one array holds them; a popular exam is spread over its
    students. Answers travel as ids and given texts only. The paper with its question texts is put together once per
    exam and meets whole sittings. The total is summed over the finished array, so the answers' marks always add up to
    it. Options belong to multiple-choice questions only. Sittings without a known teacher or paper header are left
    out, as in the result summary.
    """
    options = F.when(F.col("type_name") == "MCQ", F.array("option_1", "option_2", "option_3", "option_4"))
    extra = ("question_body", "type_name", "option_1", "option_2", "option_3", "option_4")
    members = paper_keys(exam, question_set_question, question, extra).groupBy("exam_id").agg(F.collect_list(F.struct(
        "question_id", "question_body", options.alias("options"), "correct_answer", "mark_of_question")).alias("members"))
    exams = exam.select("exam_id", "exam_time", "exam_duration", "level_name", F.col("scheduled_by").alias("teacher_id"), "question_set_id")
    headers = (exams.join(teacher.select("teacher_id", "first_name", F.col("email").alias("teacher_email")), "teacher_id")
               .join(question_set.select("question_set_id", "question_set_name", "no_of_questions", "total_marks"), "question_set_id")
               .join(members, "exam_id"))
    given = distinct_answers(exam_answer).groupBy(*SITTING).agg(F.collect_list(F.struct("question_id", "given_answer")).alias("given"))

    def marked(answer: Column, member: Column) -> Column:
        verdict = correct_flag(answer["given_answer"], member["correct_answer"])
        values = [member["question_id"], member["question_body"], member["options"], answer["given_answer"], member["correct_answer"],
                  won_marks(verdict, member["mark_of_question"]), member["mark_of_question"],
                  F.when(verdict == 1, "CORRECT").otherwise("WRONG")]
        return F.struct(*(value.alias(name) for name, value in zip(ANSWER, values)))

    answers = F.flatten(F.transform("given", lambda answer: F.transform(
        F.filter("members", lambda member: member["question_id"] == answer["question_id"]), lambda member: marked(answer, member))))
    # Exploding an array of one computes the sheet once for the filter, the total and the document.
    sheets = (exam_participation.select(*SITTING, "feedback").join(given, SITTING).join(headers, "exam_id")
              .select("*", F.explode(F.array(F.array_sort(answers))).alias("answers")).where(F.size("answers") > 0))
    total = F.aggregate("answers", F.lit(0).cast("decimal(22,2)"), lambda sum_, x: (sum_ + x["obtained_marks"]).cast("decimal(22,2)"))
    return sheets.select(*SITTING, "first_name", "teacher_email", "exam_time", "exam_duration", "level_name", "question_set_name",
                         "no_of_questions", "total_marks", as_marks(total).alias("obtained_marks"), "feedback", "answers")


# Expected-result SQL (DuckDB dialect).
RESULT_SHEETS_SQL = """
WITH a AS (SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer),
m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
r AS (SELECT a.student_id, a.exam_id, q.question_id, q.question_body,
             CASE WHEN q.type_name = 'MCQ' THEN [option_1, option_2, option_3, option_4] END AS options, given_answer, correct_answer,
             CAST(CASE WHEN given_answer = correct_answer THEN mark_of_question ELSE 0 END AS DECIMAL(12,2)) AS obtained_marks,
             mark_of_question AS full_marks, CASE WHEN given_answer = correct_answer THEN 'CORRECT' ELSE 'WRONG' END AS verdict
      FROM a JOIN exam e USING (exam_id) JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
      JOIN question q ON q.question_id = a.question_id),
s AS (SELECT student_id, exam_id, CAST(SUM(obtained_marks) AS DECIMAL(12,2)) AS obtained_marks,
             LIST((question_id, question_body, options, given_answer, correct_answer, obtained_marks, full_marks, verdict) ORDER BY question_id) AS answers
      FROM r GROUP BY ALL)
SELECT p.student_id, p.exam_id, t.first_name, t.email AS teacher_email, e.exam_time, e.exam_duration, e.level_name, question_set_name,
       no_of_questions, total_marks, obtained_marks, feedback, answers
FROM exam_participation p JOIN s USING (student_id, exam_id) JOIN exam e USING (exam_id)
JOIN teacher t ON t.teacher_id = e.scheduled_by JOIN question_set h ON h.question_set_id = e.question_set_id
"""
