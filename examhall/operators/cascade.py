"""Deletes under the foreign-key rules of the schema: cascade, set NULL, or restrict.

A delete request names rows of one table by key. Cascade rules extend the
request to child rows, step by step down the rule graph, carrying the request
id. A restrict rule anywhere in that closure blocks the whole request: a child
row that is not itself being deleted still points at a row being deleted.
Audit logs are exempt from restrict rules. For requests that are not blocked,
rows are removed with anti-joins on the deleted parent's key, and set-NULL
children lose the reference.
Every step is a join on a key, so nothing is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.sources.schemas import PRIMARY_KEYS

# (child table, child column, parent table, parent column, action when the parent row is deleted)
FK_RULES = [
    ("teacher", "approved_by", "teacher", "teacher_id", "restrict"),
    ("question", "teacher_id", "teacher", "teacher_id", "set_null"),
    ("question", "topic_name", "topic", "topic_name", "set_null"),
    ("question_set", "teacher_id", "teacher", "teacher_id", "set_null"),
    ("question_set_question", "question_set_id", "question_set", "question_set_id", "cascade"),
    ("question_set_question", "question_id", "question", "question_id", "cascade"),
    ("exam", "scheduled_by", "teacher", "teacher_id", "set_null"),
    ("exam", "question_set_id", "question_set", "question_set_id", "set_null"),
    ("exam_participation", "student_id", "student", "student_id", "restrict"),
    ("exam_participation", "exam_id", "exam", "exam_id", "restrict"),
    ("exam_answer", "student_id", "student", "student_id", "cascade"),
    ("exam_answer", "question_id", "question", "question_id", "cascade"),
    ("exam_answer", "exam_id", "exam", "exam_id", "cascade"),
    ("assignment", "topic_name", "topic", "topic_name", "restrict"),
    ("assignment", "teacher_id", "teacher", "teacher_id", "restrict"),
    ("assignment_submission", "student_id", "student", "student_id", "restrict"),
    ("assignment_submission", "assignment_id", "assignment", "assignment_id", "restrict"),
]


def _doomed_keys(doomed: dict[str, DataFrame], table: str, column: str) -> DataFrame:
    """(request_id, value) of ``column`` over rows of ``table`` being deleted."""
    return doomed[table].select("request_id", F.col(column).alias("__v")).where(F.col("__v").isNotNull())


def delete_with_rules(tables: dict[str, DataFrame], table: str, requests: DataFrame,
                      rules: list[tuple[str, str, str, str, str]] = FK_RULES):
    """Apply delete requests (request_id plus the key column of ``table``).

    Returns (report, new_tables): the report has request_id, status ('deleted'
    or 'blocked') and one ``<table>_removed`` count per table reached by a
    cascade (rows, exact repeats each; 0 when blocked); ``new_tables`` maps every
    changed table to its new content.
    """
    key = PRIMARY_KEYS[table][0]
    doomed = {table: tables[table].join(requests.select("request_id", key), key)}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for child, col, par, pcol, action in rules:
            if par != parent or action != "cascade" or child not in tables:
                continue
            hit = tables[child].join(_doomed_keys(doomed, parent, pcol).withColumnRenamed("__v", col), col)
            doomed[child] = doomed[child].unionByName(hit) if child in doomed else hit
            if child not in frontier:
                frontier.append(child)
    blockers = []
    for child, col, par, pcol, action in rules:
        if action != "restrict" or par not in doomed or child not in tables:
            continue
        refs = tables[child].where(F.col(col).isNotNull()).join(
            _doomed_keys(doomed, par, pcol).withColumnRenamed("__v", col), col)
        if child in doomed:  # rows deleted by the same request do not block it
            child_key = list(PRIMARY_KEYS[child])
            refs = refs.join(doomed[child].select("request_id", *child_key), ["request_id", *child_key],
                             "left_anti")
        blockers.append(refs.select("request_id"))
    blocked = (reduce(DataFrame.unionByName, blockers).distinct().withColumn("__blocked", F.lit(True))
               if blockers else requests.select("request_id").where(F.lit(False)).withColumn("__blocked", F.lit(True)))
    report = requests.select("request_id").distinct().join(blocked, "request_id", "left").select(
        "request_id", F.when(F.col("__blocked"), "blocked").otherwise("deleted").alias("status"))
    live = report.where(F.col("status") == "deleted").select("request_id")
    new_tables = {}
    for name, rows in doomed.items():
        removed = rows.join(live, "request_id", "left_semi").groupBy("request_id").agg(
            F.count(F.lit(1)).alias(f"{name}_removed"))
        report = report.join(removed, "request_id", "left").withColumn(
            f"{name}_removed", F.coalesce(F.col(f"{name}_removed"), F.lit(0)).cast("bigint"))
        # Children go by their parent's key, so a large child table meets only the few keys deleted.
        left = tables[name]
        if name == table:
            left = left.join(requests.join(live, "request_id", "left_semi").select(key).distinct(), key, "left_anti")
        for child, col, par, pcol, action in rules:
            if child == name and action == "cascade" and par in doomed:
                dead = _doomed_keys(doomed, par, pcol).join(live, "request_id", "left_semi").select(F.col("__v").alias(col)).distinct()
                left = left.join(dead, col, "left_anti")
        new_tables[name] = left.select(*tables[name].columns)
    for child, col, par, pcol, action in rules:
        if action != "set_null" or par not in doomed or child not in tables:
            continue
        gone_keys = (doomed[par].join(live, "request_id", "left_semi").select(F.col(pcol).alias(col))
                     .distinct().withColumn("__gone", F.lit(True)))
        base = new_tables.get(child, tables[child])
        new_tables[child] = base.join(gone_keys, col, "left").withColumn(
            col, F.when(F.col("__gone"), F.lit(None)).otherwise(F.col(col))).select(*base.columns)
    return report, new_tables
