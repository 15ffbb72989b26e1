"""Merging repeated student accounts with everything that belongs to them."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_accounts(student: DataFrame) -> DataFrame:
    """Accounts that share their email with another (student_id, kept_id), the kept one included.

    Emails are equal when only the case of A to Z differs. The smallest student_id is kept. Null emails equal nothing.
    """
    email = F.translate("email", string.ascii_uppercase, string.ascii_lowercase)
    people = student.where("email is not null").select("student_id", email.alias("email"))
    shared = people.groupBy("email").agg(F.min("student_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return people.join(shared, "email").select("student_id", "kept_id")


def merge_records(accounts: DataFrame, exam_participation: DataFrame, exam_answer: DataFrame, assignment_submission: DataFrame) -> dict[str, DataFrame]:
    """The records of ``accounts`` with their ``kept_id`` and whether they are ``kept``, by table; repeated rows once.

    Of each exam a person keeps the sitting and the answers of one account: the first that sat it, or else the first
    with answers. Of each assignment the first account's submission is kept.
    """
    own = lambda table: table.join(accounts, "student_id").distinct()
    sat, answered, handed_in = own(exam_participation), own(exam_answer), own(assignment_submission)
    # Accounts that sat the exam sort before those that only have answers.
    claims = sat.select("kept_id", "exam_id", F.struct(F.lit(0).alias("rank"), "student_id").alias("claim")).unionByName(
        answered.select("kept_id", "exam_id", F.struct(F.lit(1).alias("rank"), "student_id").alias("claim")))
    winner = claims.groupBy("kept_id", "exam_id").agg(F.min("claim")["student_id"].alias("winner"))
    first = handed_in.groupBy("kept_id", "assignment_id").agg(F.min("student_id").alias("winner"))
    decide = lambda rows, winners, key: rows.join(winners, ["kept_id", key]).withColumn("kept", F.col("student_id") == F.col("winner")).drop("winner")
    return {"exam_participation": decide(sat, winner, "exam_id"), "exam_answer": decide(answered, winner, "exam_id"),
            "assignment_submission": decide(handed_in, first, "assignment_id")}


def merge_report(accounts: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """One row per account merged away, with how many of its records moved to the kept one and how many were dropped."""
    names = {"exam_participation": "sittings", "exam_answer": "answers", "assignment_submission": "coursework"}
    report = accounts.where("student_id <> kept_id")
    for table, name in names.items():
        counts = records[table].groupBy("student_id").agg(F.count_if("kept").alias(f"{name}_moved"), F.count_if(~F.col("kept")).alias(f"{name}_dropped"))
        report = report.join(counts, "student_id", "left")
    return report.na.fill(0)


def merged_table(table: DataFrame, accounts: DataFrame, records: DataFrame) -> DataFrame:
    """``table`` with the kept records of ``accounts`` under the kept ids and without the dropped ones; other rows as they were."""
    moved = records.where("kept").withColumn("student_id", F.col("kept_id"))
    return table.join(accounts, "student_id", "left_anti").select(*table.columns).unionByName(moved.select(*table.columns))


def merged_events(session_event: DataFrame, accounts: DataFrame) -> DataFrame:
    """Logins and logouts of students under the kept ids; those of teachers as they were."""
    ids = accounts.where("student_id <> kept_id").select(F.col("student_id").alias("user_id"), F.lit("student").alias("user_role"), "kept_id")
    return session_event.join(ids, ["user_id", "user_role"], "left").withColumn("user_id", F.coalesce("kept_id", "user_id")).select(*session_event.columns)


# Expected-result SQL (DuckDB dialect), account by account.
MERGE_ACCOUNTS_SQL = """
WITH p AS (SELECT student_id, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email FROM student),
g AS (SELECT student_id, MIN(student_id) OVER (PARTITION BY email) AS kept_id FROM p WHERE email IS NOT NULL),
s AS (SELECT DISTINCT kept_id, student_id, exam_id FROM exam_participation JOIN g USING (student_id)),
a AS (SELECT DISTINCT kept_id, student_id, exam_id, question_id, given_answer FROM exam_answer JOIN g USING (student_id)),
c AS (SELECT kept_id, student_id, assignment_id, MIN(student_id) OVER (PARTITION BY kept_id, assignment_id) AS w FROM assignment_submission JOIN g USING (student_id)),
w AS (SELECT kept_id, exam_id, COALESCE(MIN(student_id) FILTER (sat), MIN(student_id)) AS w
      FROM (SELECT kept_id, exam_id, student_id, true AS sat FROM s UNION ALL SELECT kept_id, exam_id, student_id, false FROM a) GROUP BY ALL),
x AS (SELECT student_id, COUNT(*) FILTER (student_id = w) AS m, COUNT(*) FILTER (student_id <> w) AS d FROM s JOIN w USING (kept_id, exam_id) GROUP BY ALL),
y AS (SELECT student_id, COUNT(*) FILTER (student_id = w) AS m, COUNT(*) FILTER (student_id <> w) AS d FROM a JOIN w USING (kept_id, exam_id) GROUP BY ALL),
z AS (SELECT student_id, COUNT(*) FILTER (student_id = w) AS m, COUNT(*) FILTER (student_id <> w) AS d FROM c GROUP BY ALL)
SELECT g.student_id, kept_id, COALESCE(x.m, 0) AS sittings_moved, COALESCE(x.d, 0) AS sittings_dropped, COALESCE(y.m, 0) AS answers_moved,
       COALESCE(y.d, 0) AS answers_dropped, COALESCE(z.m, 0) AS coursework_moved, COALESCE(z.d, 0) AS coursework_dropped
FROM g LEFT JOIN x USING (student_id) LEFT JOIN y USING (student_id) LEFT JOIN z USING (student_id) WHERE g.student_id <> kept_id
"""
