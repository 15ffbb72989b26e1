"""Exam integrity: students who share wrong answers, and papers that repeat questions a student has met before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examhall.functions.grading import as_marks
from examhall.operators.grading import SITTING, paper_keys, spread
from examhall.operators.records import won_on_paper

# Wrong answers that a pair must share at least.
LEAST_SHARED = 3


def wrong_answers(exam_answer: DataFrame, exam: DataFrame, question: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Distinct wrong answers to questions of the exam's paper: (exam_id, student_id, item).

    ``item`` is the question with the text given, so equal items are the same mistake. Blanks and questions
    without a key are not wrong answers.
    """
    keys = paper_keys(exam, question_set_question, question).select("exam_id", "question_id", "correct_answer").distinct()
    wrong = exam_answer.join(keys, ["exam_id", "question_id"]).where("given_answer <> correct_answer")
    return wrong.select("exam_id", "student_id", F.concat_ws(":", F.col("question_id").cast("string"), "given_answer").alias("item")).distinct()


def _triples(items: Column) -> Column:
    """A hash for every three items of an array, in their order."""
    after = lambda start: F.slice(items, start, F.greatest(F.size(items) - start + 1, F.lit(0)))
    return F.flatten(F.transform(items, lambda a, i: F.flatten(F.transform(
        after(i + 2), lambda b, j: F.transform(after(i + j + 3), lambda c: F.xxhash64(a, b, c))))))


def copied_answers(exam_answer: DataFrame, exam: DataFrame, question: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Pairs of students with at least three wrong answers in common that are at least half of each one's wrong answers.

    The students of an exam are never all paired. Everyone's mistakes are listed rarest first. Of a student with w
    mistakes, a partner must share at least t = max(3, w / 2), so the first three common mistakes are among the
    first w - t + 3 of each list. Students meet in every such triple and bring their full lists. A pair is
    decided where it meets in its first three common mistakes, so pairs that only met by chance are never stored or
    sent: what is shuffled grows with the students and not with their pairs.
    A mistake that one student alone made cannot be shared: it counts in w but makes no triple.
    """
    # Rows without a student make no pair. Left out here, both uses of the table have the same plan and share its shuffles.
    wrong = wrong_answers(exam_answer.where("student_id is not null"), exam, question, question_set_question)
    rarest = F.row_number().over(Window.partitionBy("exam_id").orderBy("n", "item"))
    common = wrong.groupBy("exam_id", "item").agg(F.count("*").alias("n")).where("n > 1").select("exam_id", "item", rarest.alias("number"))
    listed = wrong.join(common, ["exam_id", "item"], "left").groupBy("exam_id", "student_id").agg(
        F.count("*").alias("wrong"), F.array_sort(F.collect_list("number")).alias("items"))
    needed = F.greatest(F.lit(LEAST_SHARED), F.ceil(F.col("wrong") / 2))
    # Mistakes of one student alone are the rarest, so they take up the first places of the list.
    places = (F.size("items") - needed + LEAST_SHARED).cast("int")
    bits = F.expr("aggregate(items, 0L, (found, number) -> found | shiftleft(1L, number % 64))")
    met = listed.where(F.size("items") >= needed).select(
        "exam_id", "student_id", "wrong", "items", bits.alias("bits"),
        F.explode(F.array_distinct(_triples(F.slice("items", F.lit(1), places)))).alias("triple"))
    side = lambda name: met.select("exam_id", "triple", *(F.col(c).alias(f"{c}_{name}") for c in ("student_id", "wrong", "items", "bits")))
    # Bits in common, and the mistakes of one list that share a bit, are never fewer than the mistakes in common.
    pairs = side("a").join(side("b"), ["exam_id", "triple"]).where(
        "student_id_a < student_id_b and wrong_a <= 2 * wrong_b and wrong_b <= 2 * wrong_a and "
        "2 * (bit_count(bits_a & bits_b) + size(items_a) - bit_count(bits_a)) >= greatest(wrong_a, wrong_b)")
    # At most one number: how many mistakes the pair shares, if it is a pair to return and this is its first triple.
    enough = lambda both: ((F.size(both) >= LEAST_SHARED) & (2 * F.size(both) >= F.greatest("wrong_a", "wrong_b"))
                           & (F.xxhash64(*(F.get(both, F.lit(i)) for i in range(3))) == F.col("triple")))
    shared = F.transform(F.filter(F.array(F.array_intersect("items_a", "items_b")), enough), lambda both: F.size(both).cast("bigint"))
    found = pairs.select("exam_id", "student_id_a", "student_id_b", F.explode(shared).alias("shared"), "wrong_a", "wrong_b")
    return found.select("exam_id", F.col("student_id_a").alias("student_a"), F.col("student_id_b").alias("student_b"), "shared", "wrong_a", "wrong_b",
                        (F.col("shared") / (F.col("wrong_a") + F.col("wrong_b") - F.col("shared"))).alias("similarity"))


def seen_questions(exam_participation: DataFrame, exam: DataFrame, question_set_question: DataFrame, question: DataFrame,
                   exam_answer: DataFrame) -> DataFrame:
    """Per sitting: its paper's questions, how many were in an earlier exam of the student, and the marks won on those and on the others.

    A question was seen if the student's first exam with it started before this one. So one minimum per (student,
    question) replaces a comparison of every sitting with every earlier one. Exams without a time are never earlier.
    """
    keys = paper_keys(exam, question_set_question, question).join(exam.select("exam_id", "exam_time"), "exam_id")
    none = F.lit(0).cast("decimal(12,2)")
    asked = exam_participation.select(*SITTING).join(keys.select("exam_id", "question_id", "exam_time").distinct(), "exam_id").select(
        *SITTING, "question_id", "exam_time", F.lit(1).alias("asked"), none.alias("won"))
    right = won_on_paper(exam_participation, exam_answer, keys).select(
        *SITTING, "question_id", "exam_time", F.lit(0).alias("asked"), F.col("mark_of_question").alias("won"))
    first = F.min("exam_time").over(Window.partitionBy("student_id", "question_id"))
    # Hashed by student, the rows serve the minimum and the sums per sitting.
    rows = spread(asked.unionByName(right), 2 * exam_answer.count(), ["student_id"]).withColumn("seen", F.coalesce(first < F.col("exam_time"), F.lit(False)))
    sums = rows.groupBy(*SITTING).agg(
        F.sum("asked").alias("questions"), F.sum(F.when(F.col("seen"), F.col("asked"))).alias("seen"),
        F.sum(F.when(F.col("seen"), F.col("won"))).alias("seen_marks"), F.sum(F.when(~F.col("seen"), F.col("won"))).alias("new_marks"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return exam_participation.select(*SITTING).join(sums, SITTING, "left").select(
        *SITTING, count("questions"), count("seen"), as_marks(F.col("seen_marks")).alias("seen_marks"), as_marks(F.col("new_marks")).alias("new_marks"))


# Expected-result SQL (DuckDB dialect), in the direct form: all pairs, and every earlier exam.
COPIED_ANSWERS_SQL = """
WITH w AS (SELECT DISTINCT a.exam_id, a.student_id, a.question_id, a.given_answer
           FROM exam_answer a JOIN exam e USING (exam_id) JOIN question q USING (question_id)
           JOIN question_set_question m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
           WHERE a.given_answer <> q.correct_answer),
n AS (SELECT exam_id, student_id, COUNT(*) AS n FROM w GROUP BY ALL),
p AS (SELECT a.exam_id, a.student_id AS student_a, b.student_id AS student_b, COUNT(*) AS shared
      FROM w a JOIN w b USING (exam_id, question_id, given_answer) WHERE a.student_id < b.student_id GROUP BY ALL)
SELECT p.*, x.n AS wrong_a, y.n AS wrong_b, shared / CAST(x.n + y.n - shared AS DOUBLE) AS similarity
FROM p JOIN n x ON x.exam_id = p.exam_id AND x.student_id = student_a JOIN n y ON y.exam_id = p.exam_id AND y.student_id = student_b
WHERE shared >= 3 AND 2 * shared >= x.n AND 2 * shared >= y.n
"""

SEEN_QUESTIONS_SQL = """
WITH k AS (SELECT DISTINCT e.exam_id, e.exam_time, q.question_id, q.correct_answer, m.mark_of_question
           FROM exam e JOIN question_set_question m USING (question_set_id) JOIN question q USING (question_id)),
s AS (SELECT p.student_id, k.* FROM exam_participation p JOIN k USING (exam_id)),
g AS (SELECT s.*, EXISTS (SELECT 1 FROM s o WHERE o.student_id = s.student_id AND o.question_id = s.question_id AND o.exam_time < s.exam_time) AS old,
             CASE WHEN EXISTS (SELECT 1 FROM exam_answer a WHERE a.student_id = s.student_id AND a.exam_id = s.exam_id AND a.question_id = s.question_id
                               AND a.given_answer = s.correct_answer) THEN mark_of_question ELSE 0 END AS won FROM s)
SELECT p.student_id, p.exam_id, COUNT(g.question_id) AS questions, COUNT(*) FILTER (old) AS seen,
       CAST(COALESCE(SUM(won) FILTER (old), 0) AS DECIMAL(12,2)) AS seen_marks, CAST(COALESCE(SUM(won) FILTER (NOT old), 0) AS DECIMAL(12,2)) AS new_marks
FROM exam_participation p LEFT JOIN g USING (student_id, exam_id) GROUP BY ALL
"""
