"""Accept posted answer forms as they arrive, with batch-equal results.

Arrival order is not submission order, so a form that arrives late can still
be the pair's earliest and must win. Keyed state holds one winner per (student,
exam): its submission id and time, never its answers. Each form passes once: an
accepted one is graded in its micro-batch, and if it beats an earlier winner, a
correction turns that one into a repeat. Earlier forms are not read again. The
state has no timeout, because a repeat may arrive long after the first form; it
grows by one short row per sitting. Pairs share ``BUCKETS`` state groups, so that
one call decides about many of them: a call costs some milliseconds, however
few forms it gets.

Outputs are written per batch with overwrite, so a retried batch replaces its
own files and is applied once. The latest row of a form is current.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from examhall.functions.forms import answer_items, first_per_question, parse_answers
from examhall.functions.times import EPOCH, ts_lit
from examhall.operators import submissions
from examhall.operators.grading import SITTING
from examhall.session import ship_by_value

DECISION = "submission_id bigint, student_id bigint, exam_id bigint, status string, payload string"
BUCKETS = 256
FORM = [*SITTING, "submission_id", "submitted_us"]
WINNERS = "students array<bigint>, exams array<bigint>, submissions array<bigint>, times array<bigint>"


def _decide(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Status of every arrived form, and a correction for each pair whose winner changes."""
    forms = pd.concat(list(batches), ignore_index=True)
    before = pd.DataFrame(dict(zip(FORM, state.get))) if state.exists else forms.loc[:-1, FORM]
    valid = forms.loc[forms["valid"] & ~forms["sat"], FORM]
    winners = pd.concat([before, valid]).sort_values(["submitted_us", "submission_id"]).drop_duplicates(SITTING)
    if len(winners):
        state.update(tuple(winners[c].tolist() for c in FORM))
    won = forms["submission_id"].isin(winners["submission_id"])
    forms["status"] = forms["valid"].map({True: "repeat", False: "invalid"}).mask(won, "accepted")
    forms["payload"] = forms["payload"].where(won, None)
    beaten = before[~before["submission_id"].isin(winners["submission_id"])].assign(status="repeat", payload=None)
    yield pd.concat([rows[["submission_id", *SITTING, "status", "payload"]] for rows in (forms, beaten) if len(rows)])


def decisions(submission_stream: DataFrame, exam_participation: DataFrame) -> DataFrame:
    """The stateful acceptance test over a stream of posted forms."""
    ship_by_value(__name__)
    sat = exam_participation.select(*SITTING).distinct().withColumn("sat", F.lit(True))
    # A form without a time counts as the earliest, as in a batch minimum, where NULL comes first.
    submitted = F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col("submitted_at"))
    # Forms are spread before they are parsed: a small file of long payloads would be one task.
    forms = submission_stream.repartition("submission_id").join(sat, SITTING, "left").select(
        F.pmod(F.xxhash64(*SITTING), F.lit(BUCKETS)).alias("bucket"), *SITTING, "submission_id", F.coalesce(submitted, F.lit(-(1 << 62))).alias("submitted_us"),
        parse_answers(F.col("payload")).isNotNull().alias("valid"), F.coalesce("sat", F.lit(False)).alias("sat"), "payload")
    return forms.groupBy("bucket").applyInPandasWithState(_decide, DECISION, WINNERS, "append", GroupStateTimeout.NoTimeout)


def stream_scores(submission_stream: DataFrame, exam_participation: DataFrame, question: DataFrame,
                  exam: DataFrame, question_set_question: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True):
    """Start the acceptance stream; outputs go to ``sink/{decisions,answers,results,participations}``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written first: the state function runs once per batch, and the steps below read its rows.
        batch.write.mode("overwrite").parquet(f"{sink}/decisions/batch={batch_id}")
        decided = spark.read.schema(DECISION).parquet(f"{sink}/decisions/batch={batch_id}").withColumn(
            "items", first_per_question(answer_items(parse_answers(F.col("payload")))))
        accepted = decided.where("status = 'accepted'")
        submissions.graded_items(accepted, question, exam, question_set_question).write.mode("overwrite").parquet(
            f"{sink}/answers/batch={batch_id}")
        graded = spark.read.parquet(f"{sink}/answers/batch={batch_id}")
        submissions.submission_results(decided, graded).write.mode("overwrite").parquet(f"{sink}/results/batch={batch_id}")
        results = spark.read.parquet(f"{sink}/results/batch={batch_id}")
        results.where("status = 'accepted'").select("submission_id", *SITTING, "obtained_marks").write.mode("overwrite").parquet(
            f"{sink}/participations/batch={batch_id}")

    writer = decisions(submission_stream, exam_participation).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current(sink: str, spark, table: str = "results") -> DataFrame:
    """Rows of ``table`` by the latest decision about each form: corrected forms have no answers or participation."""
    decided = spark.read.parquet(f"{sink}/results")
    latest = decided.groupBy("submission_id").agg(F.max("batch").alias("batch"))
    rows = decided if table == "results" else spark.read.parquet(f"{sink}/{table}")
    return rows.join(latest, ["submission_id", "batch"], "left_semi").drop("batch")
