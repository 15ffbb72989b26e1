"""Score statistics, item analysis, rankings and activity counts.

Every statistic is an aggregation that Spark computes in two phases (partial
per task, then final per key), so a popular exam or question never has to fit
in one task. Ranks within an exam come from a per-(exam, score) histogram
instead of a window over all of the exam's sittings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examhall.functions.grading import correct_flag
from examhall.operators.grading import distinct_answers, exam_paper_marks

MONEY18 = "decimal(18,2)"


def question_item_stats(exam_answer: DataFrame, question: DataFrame) -> DataFrame:
    """Per answered question: attempts, blanks, correct answers and the correct rate among non-blank."""
    keys = question.select("question_id", "correct_answer")
    # Equal answers are counted before they meet the key, so a popular question brings few rows to the join.
    given = distinct_answers(exam_answer).groupBy("question_id", "given_answer").agg(F.count("*").alias("n"))
    stats = given.join(keys, "question_id", "left").groupBy("question_id").agg(
        F.sum("n").alias("answers"),
        F.coalesce(F.sum(F.when(F.col("given_answer").isNull(), F.col("n"))), F.lit(0)).alias("blanks"),
        F.sum(correct_flag(F.col("given_answer"), F.col("correct_answer")) * F.col("n")).alias("correct"),
    )
    attempted = F.col("answers") - F.col("blanks")
    return stats.withColumn(
        "correct_rate", F.when(attempted > 0, F.col("correct") / attempted).cast("double"))


def paper_full_marks(exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """(exam_id, full_marks): the sum of marks over the distinct members of each exam's paper."""
    return (exam_paper_marks(exam, question_set_question).groupBy("exam_id")
            .agg(F.sum("mark_of_question").cast("decimal(12,2)").alias("full_marks")))


def exam_score_stats(scores: DataFrame, exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Per exam with sittings: sitters, lowest, highest and mean score, and the paper's full marks."""
    stats = scores.groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("sitters"),
        F.min("obtained_marks").alias("min_score"),
        F.max("obtained_marks").alias("max_score"),
        F.avg(F.col("obtained_marks").cast("double")).alias("mean_score"),
    )
    return stats.join(paper_full_marks(exam, question_set_question), "exam_id", "left")


def exam_rank(scores: DataFrame) -> DataFrame:
    """Rank of each sitting in its exam by score (ties share, next rank skips) and the exam's sitters.

    Ranks come from a histogram of (exam, score) counts: a sitting's rank is one
    plus the count of strictly higher scores. The histogram has at most one row
    per distinct score of an exam, so the window over it stays small even when
    one exam holds a large share of all sittings.
    """
    hist = scores.groupBy("exam_id", "obtained_marks").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("exam_id").orderBy(F.desc("obtained_marks")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("exam_id")
    ranks = hist.select(
        "exam_id", "obtained_marks",
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("score_rank"),
        F.sum("n").over(whole).cast("bigint").alias("sitters"),
    )
    return scores.join(ranks, ["exam_id", "obtained_marks"]).select(
        "student_id", "exam_id", "obtained_marks", "score_rank", "sitters")


def score_percentiles_approx(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile score per exam (rank error about sitters / accuracy)."""
    return scores.groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("sitters"),
        F.percentile_approx("obtained_marks", [0.5, 0.9], accuracy).alias("p"),
    ).select("exam_id", "sitters", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def distinct_students_approx(exam_answer: DataFrame, exam: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct students answering per calendar month of exam time.

    Students are first summarised per exam as mergeable HyperLogLog sketches,
    so only one small sketch per exam meets the exam table; sketches of a
    month's exams are then unioned and estimated.
    """
    sketches = exam_answer.groupBy("exam_id").agg(F.hll_sketch_agg("student_id", lg_config_k).alias("sk"))
    months = exam.where(F.col("exam_time").isNotNull()).select(
        "exam_id", F.trunc(F.col("exam_time").cast("date"), "month").alias("month"))
    return (sketches.join(months, "exam_id").groupBy("month")
            .agg(F.hll_union_agg("sk").alias("sk"))
            .select("month", F.hll_sketch_estimate("sk").cast("double").alias("approx_students")))


def student_progress(scores: DataFrame, exam: DataFrame, question_set_question: DataFrame) -> DataFrame:
    """Per student: exams sat, marks obtained, marks possible and overall percentage."""
    full = paper_full_marks(exam, question_set_question)
    per = scores.join(full, "exam_id", "left")
    agg = per.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("exams_sat"),
        F.sum("obtained_marks").cast(MONEY18).alias("obtained"),
        F.sum(F.coalesce(F.col("full_marks"), F.lit(0))).cast(MONEY18).alias("possible"),
    )
    return agg.withColumn(
        "percent", F.when(F.col("possible") != 0,
                          F.col("obtained").cast("double") * 100.0 / F.col("possible").cast("double")))


def teacher_activity(teacher: DataFrame, question: DataFrame, question_set: DataFrame, exam: DataFrame,
                     assignment: DataFrame) -> DataFrame:
    """Per teacher: questions authored, papers owned, exams scheduled and assignments set."""
    def counted(df: DataFrame, col: str, name: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("teacher_id"))
                .agg(F.count(F.lit(1)).alias(name)))

    out = teacher.select("teacher_id")
    for df, col, name in ((question, "teacher_id", "questions"), (question_set, "teacher_id", "papers"),
                          (exam, "scheduled_by", "exams"), (assignment, "teacher_id", "assignments")):
        out = out.join(counted(df, col, name), "teacher_id", "left")
    return out.select("teacher_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("questions", "papers", "exams", "assignments")])



# Expected-result SQL (DuckDB dialect) for the exact statistics above, used by the tests.
_SCORES = """
WITH a AS (SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer),
m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
won AS (
  SELECT a.student_id, a.exam_id, m.mark_of_question AS mark
  FROM a JOIN question q ON q.question_id = a.question_id JOIN exam e ON e.exam_id = a.exam_id
  JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
  WHERE a.given_answer = q.correct_answer),
tot AS (SELECT student_id, exam_id, SUM(mark) AS s FROM won GROUP BY ALL),
scores AS (
  SELECT p.student_id, p.exam_id, CAST(COALESCE(t.s, 0) AS DECIMAL(12,2)) AS obtained_marks
  FROM exam_participation p LEFT JOIN tot t ON t.student_id = p.student_id AND t.exam_id = p.exam_id),
fullm AS (SELECT e.exam_id, CAST(SUM(m.mark_of_question) AS DECIMAL(12,2)) AS full_marks
         FROM exam e JOIN m ON m.question_set_id = e.question_set_id GROUP BY e.exam_id)
"""

QUESTION_ITEM_STATS_SQL = """
WITH a AS (SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer)
SELECT a.question_id, COUNT(*) AS answers, COUNT(*) FILTER (WHERE a.given_answer IS NULL) AS blanks,
       COUNT(*) FILTER (WHERE a.given_answer = q.correct_answer) AS correct,
       CAST(COUNT(*) FILTER (WHERE a.given_answer = q.correct_answer) AS DOUBLE)
         / NULLIF(COUNT(*) - COUNT(*) FILTER (WHERE a.given_answer IS NULL), 0) AS correct_rate
FROM a LEFT JOIN question q ON q.question_id = a.question_id GROUP BY a.question_id
"""

EXAM_SCORE_STATS_SQL = _SCORES + """
SELECT s.exam_id, COUNT(*) AS sitters, MIN(obtained_marks) AS min_score, MAX(obtained_marks) AS max_score,
       AVG(CAST(obtained_marks AS DOUBLE)) AS mean_score, ANY_VALUE(f.full_marks) AS full_marks
FROM scores s LEFT JOIN fullm f ON f.exam_id = s.exam_id GROUP BY s.exam_id
"""

EXAM_RANK_SQL = _SCORES + """
SELECT student_id, exam_id, obtained_marks,
       CAST(RANK() OVER (PARTITION BY exam_id ORDER BY obtained_marks DESC) AS INTEGER) AS score_rank,
       COUNT(*) OVER (PARTITION BY exam_id) AS sitters
FROM scores
"""

STUDENT_PROGRESS_SQL = _SCORES + """
SELECT s.student_id, COUNT(*) AS exams_sat, CAST(SUM(obtained_marks) AS DECIMAL(18,2)) AS obtained,
       CAST(SUM(COALESCE(f.full_marks, 0)) AS DECIMAL(18,2)) AS possible,
       100.0 * CAST(SUM(obtained_marks) AS DOUBLE) / NULLIF(CAST(SUM(COALESCE(f.full_marks, 0)) AS DOUBLE), 0)
         AS percent
FROM scores s LEFT JOIN fullm f ON f.exam_id = s.exam_id GROUP BY s.student_id
"""

TEACHER_ACTIVITY_SQL = """
SELECT t.teacher_id,
  (SELECT COUNT(*) FROM question x WHERE x.teacher_id = t.teacher_id) AS questions,
  (SELECT COUNT(*) FROM question_set x WHERE x.teacher_id = t.teacher_id) AS papers,
  (SELECT COUNT(*) FROM exam x WHERE x.scheduled_by = t.teacher_id) AS exams,
  (SELECT COUNT(*) FROM assignment x WHERE x.teacher_id = t.teacher_id) AS assignments
FROM teacher t
"""
