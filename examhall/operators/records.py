"""School records: report cards, the student register, and how reliable exams are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.grading import correct_flag
from examhall.functions.text import full_name
from examhall.functions.times import register_text
from examhall.operators.grading import SITTING, paper_keys, spread

TOTAL = "decimal(18,2)"


def won_on_paper(exam_participation: DataFrame, exam_answer: DataFrame, keys: DataFrame) -> DataFrame:
    """Marks of every right answer of a sitting to a question of its paper, repeats once: ``keys`` columns and student_id."""
    right = exam_answer.select(*SITTING, "question_id", "given_answer").join(keys, ["exam_id", "question_id"]).where(
        correct_flag(F.col("given_answer"), F.col("correct_answer")) == 1).drop("given_answer", "correct_answer")
    return spread(right, exam_answer.count(), SITTING).distinct().join(exam_participation.select(*SITTING), SITTING, "left_semi")


def report_cards(exam_participation: DataFrame, exam: DataFrame, question_set_question: DataFrame, question: DataFrame, topic: DataFrame,
                 exam_answer: DataFrame, assignment: DataFrame, assignment_submission: DataFrame) -> DataFrame:
    """Marks won and possible of every student and subject, from exams and marked coursework.

    What an exam offers in a subject is added up once per exam, so sittings never meet single questions. Items
    whose topic is not in the catalogue form one group with a null subject.
    """
    subjects = topic.select("topic_name", "subject_name").dropDuplicates(["topic_name"])
    keys = paper_keys(exam, question_set_question, question, ("topic_name",)).join(subjects, "topic_name", "left").drop("topic_name")
    offered = keys.groupBy("exam_id", "subject_name").agg(F.sum("mark_of_question").alias("possible"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c)
    item = lambda **sums: [sums.get(c, F.lit(None)).cast(TOTAL).alias(c) for c in ("exam_won", "exam_possible", "coursework_won", "coursework_possible")]
    sat = exam_participation.select(*SITTING).join(offered, "exam_id").select("student_id", "subject_name", *item(exam_possible=F.col("possible")))
    won = won_on_paper(exam_participation, exam_answer, keys).groupBy(*SITTING, "subject_name").agg(F.sum("mark_of_question").alias("won")).select(
        "student_id", "subject_name", *item(exam_won=F.col("won")))
    marked = assignment_submission.where("marks_obtained is not null").join(
        assignment.where("total_marks is not null").select("assignment_id", "topic_name", "total_marks"), "assignment_id").join(subjects, "topic_name", "left")
    coursework = marked.select("student_id", "subject_name", *item(coursework_won=F.col("marks_obtained"), coursework_possible=F.col("total_marks")))
    # A sitting has items of several subjects.
    items = spread(sat.unionByName(won).unionByName(coursework), 8 * exam_participation.count(), ["student_id", "subject_name"])
    cards = items.groupBy("student_id", "subject_name").agg(
        *(money(c) for c in ("exam_won", "exam_possible", "coursework_won", "coursework_possible")))
    possible = (F.col("exam_possible") + F.col("coursework_possible")).cast("double")
    return cards.withColumn("percent", F.when(possible != 0, 100 * (F.col("exam_won") + F.col("coursework_won")).cast("double") / possible))


def exam_reliability(exam: DataFrame, exam_participation: DataFrame, exam_answer: DataFrame, question: DataFrame,
                     question_set_question: DataFrame) -> DataFrame:
    """Cronbach's alpha of every exam that was sat: (exam_id, sittings, questions, alpha).

    Variances come from exact sums of marks and of their squares over right answers; all other scores are 0 and
    add nothing. So neither a question's answers nor an exam's sittings are gathered. ``alpha`` is null for fewer
    than two questions or when all totals are equal.
    """
    keys = paper_keys(exam, question_set_question, question)
    won = won_on_paper(exam_participation, exam_answer, keys)
    square = lambda c: (F.col(c) * F.col(c)).cast("decimal(24,4)")
    n = exam.select("exam_id").join(exam_participation.groupBy("exam_id").agg(F.count("*").alias("sittings")), "exam_id")
    spread = lambda total, squares: (F.col("sittings") * F.col(squares).cast("decimal(28,4)")).cast("decimal(38,4)") - \
        (F.col(total).cast("decimal(19,2)") * F.col(total).cast("decimal(19,2)")).cast("decimal(38,4)")
    questions = won.groupBy("exam_id", "question_id").agg(F.sum("mark_of_question").alias("total"), F.sum(square("mark_of_question")).alias("squares"))
    items = questions.join(n, "exam_id").groupBy("exam_id").agg(F.sum(spread("total", "squares")).alias("items"))
    sums = won.groupBy(*SITTING).agg(F.sum("mark_of_question").alias("mark")).groupBy("exam_id").agg(
        F.sum("mark").alias("total"), F.sum(square("mark")).alias("squares"))
    members = keys.groupBy("exam_id").agg(F.count_distinct("question_id").alias("questions"))
    found = n.join(members, "exam_id", "left").join(items, "exam_id", "left").join(sums, "exam_id", "left").withColumn("totals", spread("total", "squares"))
    k = F.col("questions").cast("double")
    alpha = k / (k - 1) * (1 - F.col("items").cast("double") / F.col("totals").cast("double"))
    return found.select("exam_id", "sittings", F.coalesce("questions", F.lit(0)).cast("bigint").alias("questions"),
                        F.when((F.col("questions") > 1) & (F.col("totals") != 0), F.round(alpha, 10)).alias("alpha"))


def student_register(student: DataFrame, exam_participation: DataFrame, session_event: DataFrame) -> DataFrame:
    """Every student's name, printed sign-up time, number of exams sat and latest login."""
    sat = exam_participation.groupBy("student_id").agg(F.count("*").alias("exams_sat"))
    logins = session_event.where("user_role = 'student' and kind = 'login'").groupBy(F.col("user_id").alias("student_id")).agg(
        F.max("event_time").alias("last_login"))
    return student.join(sat, "student_id", "left").join(logins, "student_id", "left").select(
        "student_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), register_text(F.col("registered_date")).alias("registered_text"),
        F.coalesce("exams_sat", F.lit(0)).alias("exams_sat"), "last_login")


# Expected-result SQL (DuckDB dialect).
_WON = """m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
k AS (SELECT e.exam_id, q.question_id, q.topic_name, q.correct_answer, m.mark_of_question FROM exam e JOIN m USING (question_set_id) JOIN question q USING (question_id)),
g AS (SELECT p.student_id, k.*, EXISTS (SELECT 1 FROM exam_answer a WHERE a.student_id = p.student_id AND a.exam_id = p.exam_id
                                        AND a.question_id = k.question_id AND a.given_answer = k.correct_answer) AS won
      FROM exam_participation p JOIN k USING (exam_id)),"""

REPORT_CARDS_SQL = f"""
WITH {_WON}
i AS (SELECT student_id, topic_name, CASE WHEN won THEN mark_of_question ELSE 0 END AS exam_won, mark_of_question AS exam_possible, 0 AS coursework_won, 0 AS coursework_possible FROM g
      UNION ALL SELECT student_id, topic_name, 0, 0, marks_obtained, total_marks FROM assignment_submission JOIN assignment USING (assignment_id)
      WHERE marks_obtained IS NOT NULL AND total_marks IS NOT NULL),
s AS (SELECT student_id, subject_name, SUM(exam_won) AS exam_won, SUM(exam_possible) AS exam_possible, SUM(coursework_won) AS coursework_won,
             SUM(coursework_possible) AS coursework_possible FROM i LEFT JOIN topic USING (topic_name) GROUP BY ALL)
SELECT *, 100.0 * CAST(exam_won + coursework_won AS DOUBLE) / NULLIF(CAST(exam_possible + coursework_possible AS DOUBLE), 0) AS percent FROM s
"""

EXAM_RELIABILITY_SQL = f"""
WITH {_WON}
x AS (SELECT *, CAST(CASE WHEN won THEN mark_of_question ELSE 0 END AS DOUBLE) AS score FROM g),
v AS (SELECT exam_id, SUM(v) AS items, COUNT(*) AS questions FROM (SELECT exam_id, question_id, var_pop(score) AS v FROM x GROUP BY ALL) GROUP BY exam_id),
t AS (SELECT exam_id, var_pop(total) AS v FROM (SELECT exam_id, student_id, SUM(score) AS total FROM x GROUP BY ALL) GROUP BY exam_id)
SELECT exam_id, COUNT(*) AS sittings, COALESCE(ANY_VALUE(questions), 0) AS questions,
       CASE WHEN ANY_VALUE(questions) > 1 AND ANY_VALUE(t.v) > 1e-9 THEN ROUND(ANY_VALUE(questions / (questions - 1) * (1 - items / t.v)), 10) END AS alpha
FROM exam_participation JOIN exam USING (exam_id) LEFT JOIN v USING (exam_id) LEFT JOIN t USING (exam_id) GROUP BY exam_id
"""

STUDENT_REGISTER_SQL = """
SELECT student_id, first_name || ' ' || COALESCE(last_name, '') AS full_name,
       strftime(registered_date, '%I:%M %p on ') || rpad(dayname(registered_date), 9, ' ') || strftime(registered_date, '-%d-') ||
       rpad(monthname(registered_date), 9, ' ') || strftime(registered_date, '-%Y') AS registered_text,
       (SELECT COUNT(*) FROM exam_participation p WHERE p.student_id = s.student_id) AS exams_sat,
       (SELECT MAX(event_time) FROM session_event v WHERE v.user_id = s.student_id AND user_role = 'student' AND kind = 'login') AS last_login
FROM student s
"""
