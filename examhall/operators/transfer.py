"""Taking over rows of another database whose ids collide with ours: new ids, and references that follow them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.operators.cascade import FK_RULES
from examhall.operators.grading import spread
from examhall.operators.ids import assign_ids
from examhall.sources.schemas import PRIMARY_KEYS

# Tables with an id of their own, and tables whose key is made of references.
ENTITIES = ("teacher", "student", "question", "question_set", "exam")
LINKS = ("question_set_question", "exam_participation", "exam_answer")


def new_ids(imported: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """(old_id, new_id) of every imported row: the largest existing id plus the rank by old id."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return assign_ids(imported.where(F.col(key).isNotNull()).select(F.col(key).alias("old_id")).distinct(), ["old_id"], top)


def carry_over(name: str, imported: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of table ``name`` with new ids; ``old`` holds the key before, ``reason`` says why a row is rejected.

    ``ids`` maps parent tables to their (old_id, new_id). A reference without a parent row becomes null; in the
    row's own key it rejects the row. Rows are hashed once on the first column of their key, for the removal of repeats and
    for the join with that column's new ids.
    """
    key = PRIMARY_KEYS[name]
    rows = spread(imported, imported.count(), key[:1]).distinct().withColumn("old", F.struct(*key))
    links = [(key[0], name)] if name in ids else []
    links += [(column, parent) for child, column, parent, _, _ in FK_RULES if child == name and parent in ids]
    for column, parent in links:
        new = ids[parent].select(F.col("old_id").alias(column), F.col("new_id").alias("__new"))
        rows = rows.join(new, column, "left").withColumn(column, F.col("__new")).drop("__new")
    lost: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"no row for {c}")) for c in key]
    return rows.select(*imported.columns, "old", reduce(lambda a, b: F.coalesce(a, b), lost).alias("reason"))


# Expected-result SQL (DuckDB dialect) for a database that takes over a copy of itself. Scores do not change.
MERGE_SCHOOLS_SQL = """
WITH m AS (SELECT DISTINCT question_set_id, question_id, mark_of_question FROM question_set_question),
a AS (SELECT DISTINCT student_id, exam_id, question_id, given_answer FROM exam_answer),
t AS (SELECT a.student_id, a.exam_id, SUM(mark_of_question) AS won FROM a JOIN exam e USING (exam_id)
      JOIN m ON m.question_set_id = e.question_set_id AND m.question_id = a.question_id
      JOIN question_set h ON h.question_set_id = e.question_set_id
      JOIN question q ON q.question_id = a.question_id AND q.correct_answer = a.given_answer GROUP BY ALL),
s AS (SELECT student_id, (SELECT MAX(student_id) FROM student) + ROW_NUMBER() OVER (ORDER BY student_id) AS new_student_id FROM student),
e AS (SELECT exam_id, (SELECT MAX(exam_id) FROM exam) + ROW_NUMBER() OVER (ORDER BY exam_id) AS new_exam_id FROM exam),
p AS (SELECT DISTINCT student_id, exam_id FROM exam_participation)
SELECT student_id, exam_id, CASE WHEN ok THEN 'stored' ELSE 'rejected' END AS outcome, CASE WHEN ok THEN new_student_id END AS new_student_id,
       CASE WHEN ok THEN new_exam_id END AS new_exam_id, CASE WHEN ok THEN CAST(COALESCE(won, 0) AS DECIMAL(12,2)) END AS obtained_marks
FROM (SELECT *, new_student_id IS NOT NULL AND new_exam_id IS NOT NULL AS ok FROM p LEFT JOIN s USING (student_id) LEFT JOIN e USING (exam_id) LEFT JOIN t USING (student_id, exam_id))
"""
