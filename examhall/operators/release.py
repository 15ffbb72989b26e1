"""Exam results for researchers, without identities and without small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.operators.grading import exam_scores

# The smallest group of equal (exam, level, age band) that is released.
LEAST = 5


def _released_groups(groups: DataFrame, least: int) -> DataFrame:
    """What each group (exam_id, level_name, age_band, n) is released as: ``level`` and ``band``; withheld groups are left out.

    A small group first loses its age band, then its level. What is still too small for its exam is withheld.
    """
    small = groups.where(F.col("n") < least)
    by_level = small.groupBy(F.col("exam_id").alias("its_exam"), F.col("level_name").alias("its_level")).agg(F.sum("n").alias("in_level"))
    small = small.join(by_level, (F.col("exam_id") == F.col("its_exam")) & F.col("level_name").eqNullSafe(F.col("its_level")))
    rest = small.where(F.col("in_level") < least).groupBy("exam_id").agg(F.sum("n").alias("in_exam"))
    coarse = small.join(rest, "exam_id", "left").where((F.col("in_level") >= least) | (F.col("in_exam") >= least))
    level = F.when(F.col("in_level") < least, "*").otherwise(F.col("level_name"))
    whole = groups.where(F.col("n") >= least).select("exam_id", "level_name", "age_band", F.col("level_name").alias("level"), F.col("age_band").alias("band"))
    return whole.unionByName(coarse.select("exam_id", "level_name", "age_band", level.alias("level"), F.lit(-1).alias("band")))


def research_release(exam_participation: DataFrame, student: DataFrame, exam_answer: DataFrame, question: DataFrame, exam: DataFrame,
                     question_set_question: DataFrame, secret: str, least: int = LEAST) -> DataFrame:
    """Scores of sittings under pseudonyms; every (exam_id, level_name, age_band) released has at least ``least`` rows.

    A pseudonym is the SHA-256 of ``secret`` and the student id, so a student keeps it in every exam. Groups are
    judged on their counts alone, and one join carries the outcome back to the sittings. So a popular exam is
    never gathered. Sittings without a student row are left out.
    """
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    people = student.select("student_id", "level_name", band.alias("age_band"))
    sat = exam_scores(exam_participation, exam_answer, question, exam, question_set_question).join(people, "student_id")
    groups = exam_participation.select("student_id", "exam_id").join(people, "student_id").groupBy("exam_id", "level_name", "age_band").agg(F.count("*").alias("n"))
    out = _released_groups(groups, least).withColumnsRenamed({"exam_id": "its_exam", "level_name": "its_level", "age_band": "its_band"})
    same = (F.col("exam_id") == F.col("its_exam")) & F.col("level_name").eqNullSafe(F.col("its_level")) & F.col("age_band").eqNullSafe(F.col("its_band"))
    pseudonym = F.sha2(F.concat(F.lit(secret), F.col("student_id").cast("string")), 256)
    return sat.join(out, same).select(pseudonym.alias("pseudonym"), "exam_id", F.col("level").alias("level_name"), F.col("band").alias("age_band"), "obtained_marks")


# Expected-result SQL (DuckDB dialect) for the secret 'release-1:', one rule after the other.
RESEARCH_RELEASE_SQL = """
WITH m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
a AS (SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer),
t AS (SELECT a.student_id, a.exam_id, SUM(mark_of_question) AS won FROM a JOIN exam e USING (exam_id)
      JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
      JOIN question q ON q.question_id = a.question_id AND q.correct_answer = a.given_answer GROUP BY ALL),
r AS (SELECT p.student_id, p.exam_id, s.level_name, CAST(floor(s.age / 10) * 10 AS INT) AS band, COALESCE(won, 0) AS won
      FROM exam_participation p JOIN student s USING (student_id) LEFT JOIN t USING (student_id, exam_id)),
one AS (SELECT *, COUNT(*) OVER (PARTITION BY exam_id, level_name, band) < 5 AS few FROM r),
two AS (SELECT *, few AND COUNT(*) OVER (PARTITION BY exam_id, level_name, few) < 5 AS fewer FROM one),
three AS (SELECT *, fewer AND COUNT(*) OVER (PARTITION BY exam_id, fewer) < 5 AS gone FROM two)
SELECT sha256('release-1:' || student_id) AS pseudonym, exam_id, CASE WHEN fewer THEN '*' ELSE level_name END AS level_name,
       CASE WHEN few THEN -1 ELSE band END AS age_band, CAST(won AS DECIMAL(12,2)) AS obtained_marks
FROM three WHERE NOT gone
"""
