"""Audit logs and login sessions.

Audit rows come from a change feed (op, before, after) so a job logs exactly
the rows it changed. Sessions pair each login with the next event of the same
user when that event is a logout.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.functions.times import seconds_between, ts_lit
from examhall.operators.ordering import with_next


def audit_rows(changes: DataFrame, key: str, now: str | datetime | Column | None = None) -> DataFrame:
    """One (teacher_id, key, action, action_time) row per change.

    ``changes`` has ``op`` (INSERT, UPDATE or DELETE), ``before`` and ``after``
    structs holding ``teacher_id`` and ``key``, and optionally ``action_time``.
    Inserts and updates log the new teacher; deletes log the old one.
    """
    is_delete = F.col("op") == "DELETE"
    if now is None:
        when = F.col("action_time")
    else:
        when = now if isinstance(now, Column) else ts_lit(now)
    return changes.select(
        F.when(is_delete, F.col("before.teacher_id")).otherwise(F.col("after.teacher_id")).alias("teacher_id"),
        F.when(is_delete, F.col(f"before.{key}")).otherwise(F.col(f"after.{key}")).alias(key),
        F.col("op").alias("action"),
        when.alias("action_time"),
    )


def change_feed(rows: DataFrame, op: str, key: str, side: str = "after") -> DataFrame:
    """Wrap plain rows (with teacher_id and ``key``) as a change feed of one operation."""
    image = F.struct(F.col("teacher_id").cast("bigint").alias("teacher_id"), F.col(key).cast("bigint").alias(key))
    none = F.lit(None).cast(f"struct<teacher_id:bigint,{key}:bigint>")
    before, after = (none, image) if side == "after" else (image, none)
    return rows.select(F.lit(op).alias("op"), before.alias("before"), after.alias("after"))


def login_sessions(session_event: DataFrame) -> DataFrame:
    """Pair each login with the user's next event when that event is a logout.

    Repeated deliveries of one event_id count once. Events are ordered per
    (user_role, user_id) by event_time, then event_id, so late arrivals fall
    into place. A very active user is cut into range slices, never gathered in one task.
    """
    events = session_event.dropDuplicates(["event_id"]).select(
        "event_id", "user_role", "user_id", "kind", "event_time")
    paired = with_next(events, ["user_role", "user_id"], ["event_time", "event_id"], ["kind", "event_time"])
    paired = paired.withColumnRenamed("next_event_time", "next_time")
    return paired.where(F.col("kind") == "login").select(
        F.col("event_id").alias("login_event_id"), "user_role", "user_id",
        F.col("event_time").alias("login_time"),
        F.when(F.col("next_kind") == "logout", F.col("next_time")).alias("logout_time"),
    )


def daily_login_activity(sessions: DataFrame) -> DataFrame:
    """Per login day and role: sessions, distinct users, closed sessions and their total seconds."""
    closed = F.col("logout_time").isNotNull()
    return sessions.groupBy(F.col("login_time").cast("date").alias("day"), "user_role").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(closed).alias("closed"),
        F.coalesce(F.sum(F.when(closed, seconds_between(F.col("login_time"), F.col("logout_time")))),
                   F.lit(0)).cast("bigint").alias("closed_seconds"),
    )


# Expected-result SQL (DuckDB dialect) for the session pairing, used by the tests.
LOGIN_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_role, user_id, kind, event_time FROM session_event),
n AS (SELECT *, LEAD(kind) OVER w AS next_kind, LEAD(event_time) OVER w AS next_time FROM e
      WINDOW w AS (PARTITION BY user_role, user_id ORDER BY event_time, event_id))
SELECT event_id AS login_event_id, user_role, user_id, event_time AS login_time,
       CASE WHEN next_kind = 'logout' THEN next_time END AS logout_time
FROM n WHERE kind = 'login'
"""

DAILY_LOGIN_ACTIVITY_SQL = "WITH s AS (" + LOGIN_SESSIONS_SQL + """)
SELECT CAST(login_time AS DATE) AS day, user_role, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS users,
       COUNT(logout_time) AS closed,
       COALESCE(SUM(date_diff('second', login_time, logout_time)), 0) AS closed_seconds
FROM s GROUP BY ALL
"""
