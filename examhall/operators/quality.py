"""Data-quality checks: value rules, key uniqueness and references.

Every check of one table is a single pass: rule flags are computed per row and
counted in one aggregation; key checks are one grouped count per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.sources.schemas import PRIMARY_KEYS

_LONG_TEXT, _SHORT_TEXT = 4000, 255


def _flag(value: Column, rule: Column) -> Column:
    """True when ``rule`` fails; a NULL value passes every rule."""
    return F.coalesce(value.isNotNull() & rule, F.lit(False))


def _not_01(c: str) -> Column:
    return _flag(F.col(c), ~F.col(c).isin(0, 1))


def _too_long(c: str, limit: int) -> Column:
    return _flag(F.col(c), F.octet_length(F.col(c)) > limit)


def rules() -> dict[str, dict[str, Column]]:
    """Value rules of the schema: table -> rule name -> failing condition (lengths in UTF-8 bytes).

    Built per call, because column expressions belong to the active session.
    """
    return {
        "teacher": {"is_admin_0_1": _not_01("is_admin"), "approval_status_0_1": _not_01("approval_status")},
        "student": {"age_range": _flag(F.col("age"), ~F.col("age").between(6, 119))},
        "question": {
            "is_deleted_0_1": _not_01("is_deleted"),
            "body_length": _too_long("question_body", _LONG_TEXT),
            "option_length": reduce(lambda a, b: a | b, [
                _too_long(c, _SHORT_TEXT)
                for c in ("option_1", "option_2", "option_3", "option_4", "correct_answer")]),
        },
        "question_set": {"total_marks_positive": _flag(F.col("total_marks"), F.col("total_marks") <= 0)},
        "question_set_question": {
            "mark_positive": _flag(F.col("mark_of_question"), F.col("mark_of_question") <= 0)},
        "exam": {"exam_type_value": _flag(F.col("exam_type"), ~F.col("exam_type").isin("Scheduled", "Practice"))},
        "exam_answer": {"answer_length": _too_long("given_answer", _LONG_TEXT)},
    }


def broken_rules(table: str) -> Column:
    """Array of the names of the rules a row of ``table`` breaks (empty when none)."""
    table_rules = rules().get(table, {})
    if not table_rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in table_rules.items()]))


def check_rows(table: str, df: DataFrame) -> DataFrame:
    """(table_name, rule, violations) for every rule of ``table``, zero counts included."""
    table_rules = rules()[table]
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in table_rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in table_rules)
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(table_rules)}, {stack}) AS (rule, violations)"))


def check_unique(table: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row of ``table``, with the number of rows holding each."""
    as_text = [F.col(c).cast("string") for c in key]
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("|".join(key)).alias("key_name"),
                    F.concat_ws("|", *as_text).alias("key_value"), "copies"))


def unique_keys(table: str) -> list[tuple[str, ...]]:
    """Keys checked for uniqueness: the primary key, and email for accounts."""
    keys = [PRIMARY_KEYS[table]]
    if table in ("teacher", "student"):
        keys.append(("email",))
    return keys


# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("question", "topic_name", "topic", "topic_name"),
    ("assignment", "topic_name", "topic", "topic_name"),
    ("question", "teacher_id", "teacher", "teacher_id"),
    ("question_set", "teacher_id", "teacher", "teacher_id"),
    ("exam", "scheduled_by", "teacher", "teacher_id"),
    ("assignment", "teacher_id", "teacher", "teacher_id"),
    ("teacher", "approved_by", "teacher", "teacher_id"),
    ("question_set_question", "question_set_id", "question_set", "question_set_id"),
    ("exam", "question_set_id", "question_set", "question_set_id"),
    ("question_set_question", "question_id", "question", "question_id"),
    ("exam_answer", "question_id", "question", "question_id"),
    ("exam_participation", "student_id", "student", "student_id"),
    ("exam_answer", "student_id", "student", "student_id"),
    ("exam_participation", "exam_id", "exam", "exam_id"),
    ("exam_answer", "exam_id", "exam", "exam_id"),
]


def check_reference(child_table: str, child: DataFrame, column: str, parent: DataFrame,
                    parent_column: str) -> DataFrame:
    """Rows and distinct values of ``child.column`` that are non-NULL and have no parent row.

    Child values are first reduced to (value, rows) so the anti-join moves one
    row per distinct value, however skewed the child column is.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_column).alias(column))
    orphans = values.join(parents, column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_values")).select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"), "orphan_rows",
        "orphan_values")


def check_all_references(tables) -> DataFrame:
    """``check_reference`` for every foreign key; ``tables`` maps names to DataFrames.

    Each key is its own pruned scan of one child column, so a child table with
    several keys is never read column-for-column twice, and each anti-join keys
    on the native type.
    """
    parts = [check_reference(ct, tables[ct], cc, tables[pt], pc) for ct, cc, pt, pc in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


# Expected-result SQL (DuckDB dialect) for the checks above, used by the tests.
CHECK_ROWS_SQL = """
SELECT * FROM (VALUES
 ('teacher', 'is_admin_0_1', (SELECT COUNT(*) FROM teacher WHERE is_admin NOT IN (0, 1))),
 ('teacher', 'approval_status_0_1', (SELECT COUNT(*) FROM teacher WHERE approval_status NOT IN (0, 1))),
 ('student', 'age_range', (SELECT COUNT(*) FROM student WHERE age NOT BETWEEN 6 AND 119)),
 ('question', 'is_deleted_0_1', (SELECT COUNT(*) FROM question WHERE is_deleted NOT IN (0, 1))),
 ('question', 'body_length', (SELECT COUNT(*) FROM question WHERE octet_length(encode(question_body)) > 4000)),
 ('question', 'option_length', (SELECT COUNT(*) FROM question WHERE
    COALESCE(octet_length(encode(option_1)) > 255, false) OR COALESCE(octet_length(encode(option_2)) > 255, false)
    OR COALESCE(octet_length(encode(option_3)) > 255, false) OR COALESCE(octet_length(encode(option_4)) > 255, false)
    OR COALESCE(octet_length(encode(correct_answer)) > 255, false))),
 ('question_set', 'total_marks_positive', (SELECT COUNT(*) FROM question_set WHERE total_marks <= 0)),
 ('question_set_question', 'mark_positive', (SELECT COUNT(*) FROM question_set_question WHERE mark_of_question <= 0)),
 ('exam', 'exam_type_value', (SELECT COUNT(*) FROM exam WHERE exam_type NOT IN ('Scheduled', 'Practice'))),
 ('exam_answer', 'answer_length', (SELECT COUNT(*) FROM exam_answer WHERE octet_length(encode(given_answer)) > 4000))
) AS t(table_name, rule, violations)
"""

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, COUNT(*) AS orphan_rows, "
    f"COUNT(DISTINCT {cc}) AS orphan_values FROM {ct} c WHERE {cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for ct, cc, pt, pc in FOREIGN_KEYS)


def _unique_sql(table: str, key: tuple[str, ...]) -> str:
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    return (f"SELECT '{table}' AS table_name, '{'|'.join(key)}' AS key_name, {value} AS key_value, "
            f"COUNT(*) AS copies FROM {table} GROUP BY {', '.join(key)} HAVING COUNT(*) > 1")


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    _unique_sql(t, key) for t in
    ["topic", "teacher", "student", "question", "question_set", "question_set_question", "exam",
     "exam_participation", "exam_answer", "exam_submission", "assignment", "session_event"]
    for key in unique_keys(t))


def answer_key_issues(question: DataFrame) -> DataFrame:
    """Questions whose key cannot be matched as the exam pages offer answers.

    One row per (question, issue): 'key_missing' (NULL key), 'key_not_an_option'
    (an MCQ key equal to none of its four options), 'tf_key_not_boolean' (a TF key
    other than exactly TRUE or FALSE) and 'options_missing' (an MCQ with fewer
    than four options or a TF with fewer than two). Answers are graded by exact
    equality, so such questions can never be answered right.
    """
    key, kind = F.col("correct_answer"), F.col("type_name")
    options = [F.col(f"option_{i}") for i in range(1, 5)]
    present = sum(o.isNotNull().cast("int") for o in options)
    issues = F.array_compact(F.array(
        F.when(key.isNull(), F.lit("key_missing")),
        F.when((kind == "MCQ") & key.isNotNull() & ~F.coalesce(
            reduce(lambda a, b: a | b, [F.coalesce(o == key, F.lit(False)) for o in options]), F.lit(False)),
            F.lit("key_not_an_option")),
        F.when((kind == "TF") & key.isNotNull() & ~key.isin("TRUE", "FALSE"), F.lit("tf_key_not_boolean")),
        F.when(((kind == "MCQ") & (present < 4)) | ((kind == "TF") & (present < 2)), F.lit("options_missing")),
    ))
    return question.select("question_id", "type_name", F.explode(issues).alias("issue"))


ANSWER_KEY_ISSUES_SQL = """
SELECT question_id, type_name, 'key_missing' AS issue FROM question WHERE correct_answer IS NULL
UNION ALL
SELECT question_id, type_name, 'key_not_an_option' FROM question
WHERE type_name = 'MCQ' AND correct_answer IS NOT NULL
  AND NOT COALESCE(option_1 = correct_answer OR option_2 = correct_answer OR option_3 = correct_answer
                   OR option_4 = correct_answer, false)
UNION ALL
SELECT question_id, type_name, 'tf_key_not_boolean' FROM question
WHERE type_name = 'TF' AND correct_answer IS NOT NULL AND correct_answer NOT IN ('TRUE', 'FALSE')
UNION ALL
SELECT question_id, type_name, 'options_missing' FROM question
WHERE (type_name = 'MCQ' AND (option_1 IS NULL OR option_2 IS NULL OR option_3 IS NULL OR option_4 IS NULL))
   OR (type_name = 'TF' AND ((option_1 IS NOT NULL)::INT + (option_2 IS NOT NULL)::INT
                            + (option_3 IS NOT NULL)::INT + (option_4 IS NOT NULL)::INT) < 2)
"""


def paper_quality(question_set: DataFrame, question_set_question: DataFrame, question: DataFrame) -> DataFrame:
    """Per paper header: distinct members and how many are unanswerable, soft-deleted or have no question row.

    A member is unanswerable when its question has an answer-key issue (see
    ``answer_key_issues``). ``sound_share`` is the share of members with none of
    these problems; NULL for a paper without members.
    """
    members = question_set_question.select("question_set_id", "question_id").distinct()
    issues = answer_key_issues(question).select("question_id").distinct().withColumn("has_issue", F.lit(True))
    q = question.select("question_id", F.col("is_deleted"), F.lit(True).alias("exists"))
    flagged = members.join(q, "question_id", "left").join(issues, "question_id", "left")
    missing = F.col("exists").isNull()
    deleted = F.coalesce(F.col("is_deleted") == 1, F.lit(False))
    issue = F.coalesce(F.col("has_issue"), F.lit(False))
    per_paper = flagged.groupBy("question_set_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(issue).alias("unanswerable"),
        F.count_if(deleted).alias("soft_deleted"),
        F.count_if(missing).alias("no_question_row"),
        F.count_if(~issue & ~deleted & ~missing).alias("sound"))
    return question_set.select("question_set_id").join(per_paper, "question_set_id", "left").select(
        "question_set_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("members", "unanswerable", "soft_deleted", "no_question_row")],
        (F.col("sound") / F.col("members")).cast("double").alias("sound_share"))


PAPER_QUALITY_SQL = """
WITH m AS (SELECT DISTINCT question_set_id, question_id FROM question_set_question),
iss AS (SELECT DISTINCT question_id FROM (""" + ANSWER_KEY_ISSUES_SQL + """)),
f AS (SELECT m.question_set_id, q.question_id IS NULL AS missing, COALESCE(q.is_deleted = 1, false) AS deleted,
             m.question_id IN (SELECT question_id FROM iss) AS issue
      FROM m LEFT JOIN question q ON q.question_id = m.question_id),
p AS (SELECT question_set_id, COUNT(*) AS members, COUNT(*) FILTER (WHERE issue) AS unanswerable,
             COUNT(*) FILTER (WHERE deleted) AS soft_deleted, COUNT(*) FILTER (WHERE missing) AS no_question_row,
             COUNT(*) FILTER (WHERE NOT issue AND NOT deleted AND NOT missing) AS sound
      FROM f GROUP BY question_set_id)
SELECT qs.question_set_id, COALESCE(members, 0) AS members, COALESCE(unanswerable, 0) AS unanswerable,
       COALESCE(soft_deleted, 0) AS soft_deleted, COALESCE(no_question_row, 0) AS no_question_row,
       CAST(sound AS DOUBLE) / members AS sound_share
FROM question_set qs LEFT JOIN p ON p.question_set_id = qs.question_set_id
"""
