"""Store new papers: headers, members and INSERT audit rows, published in one commit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.times import ts_lit
from examhall.operators.history import audit_rows, change_feed
from examhall.plans.warehouse import Warehouse


def store_papers(wh: Warehouse, headers: DataFrame, members: DataFrame,
                 now: str | datetime | None = None, job: str = "papers") -> str:
    """Append headers to question_set, members to question_set_question and one INSERT log row per header."""
    when = ts_lit(now) if now is not None else F.current_timestamp().cast("timestamp_ntz")
    log = audit_rows(change_feed(headers, "INSERT", "question_set_id"), "question_set_id", when)
    segs = [wh.stage("question_set", headers, mode="append"),
            wh.stage("question_set_question", members, mode="append"),
            wh.stage("question_set_log", log, mode="append")]
    return wh.commit(segs, job=job)
