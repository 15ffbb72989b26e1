"""SQL functions over the assessment tables, callable inside ``spark.sql`` queries.

Scalar functions: ``participation_flag(student_id, exam_id)`` (1 if that
sitting exists), ``clash_count(start, end)`` (exams whose start or end lies in
the closed window; an inverted window matches nothing) and ``join_list(array)`` (strings joined with ', ',
trailing commas and blanks stripped). Table functions:
``clashing_exams(start, minutes)`` (Scheduled exams clashing with a window)
and ``open_exams(now)`` (Scheduled exams open at ``now``, reading the duration
as hours, with the minutes reading beside it).

They are SQL-bodied functions, so Catalyst inlines them: an equality lookup
such as ``participation_flag`` is decorrelated into a join, and a table
function with constant arguments is a filtered scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from examhall.sources.tables import Tables

SCALAR_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION participation_flag(s BIGINT, e BIGINT) RETURNS INT
       RETURN SELECT CASE WHEN COUNT(1) > 0 THEN 1 ELSE 0 END FROM exam_participation p
              WHERE p.student_id = s AND p.exam_id = e""",
    """CREATE OR REPLACE TEMPORARY FUNCTION clash_count(ws TIMESTAMP_NTZ, we TIMESTAMP_NTZ) RETURNS BIGINT
       RETURN SELECT COUNT(1) FROM exam x
              WHERE x.exam_time BETWEEN ws AND we
                 OR timestampadd(MINUTE, x.exam_duration, x.exam_time) BETWEEN ws AND we""",
    """CREATE OR REPLACE TEMPORARY FUNCTION join_list(items ARRAY<STRING>) RETURNS STRING
       RETURN nullif(regexp_replace(array_join(items, ', '), '[, ]+$', ''), '')""",
]

TABLE_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION clashing_exams(ws TIMESTAMP_NTZ, minutes INT)
       RETURNS TABLE (exam_id BIGINT, scheduled_by BIGINT, teacher_name STRING, exam_time TIMESTAMP_NTZ,
                      exam_duration INT)
       RETURN SELECT x.exam_id, x.scheduled_by, concat(t.first_name, ' ', coalesce(t.last_name, '')),
                     x.exam_time, x.exam_duration
              FROM exam x JOIN teacher t ON t.teacher_id = x.scheduled_by
              WHERE x.exam_type = 'Scheduled' AND minutes >= 0
                AND (x.exam_time BETWEEN ws AND timestampadd(MINUTE, minutes, ws)
                     OR timestampadd(MINUTE, x.exam_duration, x.exam_time)
                        BETWEEN ws AND timestampadd(MINUTE, minutes, ws))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION open_exams(now TIMESTAMP_NTZ)
       RETURNS TABLE (exam_id BIGINT, exam_type STRING, scheduled_by BIGINT, question_set_id BIGINT,
                      exam_time TIMESTAMP_NTZ, exam_duration INT, by_minutes BOOLEAN)
       RETURN SELECT exam_id, exam_type, scheduled_by, question_set_id, exam_time, exam_duration,
                     exam_time <= now AND now <= timestampadd(MINUTE, exam_duration, exam_time)
              FROM exam
              WHERE exam_type = 'Scheduled' AND exam_time <= now
                AND now <= timestampadd(HOUR, exam_duration, exam_time)""",
]


def register_tables(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose tables under ``root`` as temporary views named after them."""
    t = Tables(spark, root)
    for name in names:
        t[name].createOrReplaceTempView(name)


def register_scalar_functions(spark: SparkSession, root: str) -> None:
    register_tables(spark, root, ["exam_participation", "exam"])
    for ddl in SCALAR_FUNCTIONS:
        spark.sql(ddl)


def register_table_functions(spark: SparkSession, root: str) -> None:
    register_tables(spark, root, ["exam", "teacher"])
    for ddl in TABLE_FUNCTIONS:
        spark.sql(ddl)
