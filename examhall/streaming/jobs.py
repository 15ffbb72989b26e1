"""Streaming jobs. Each reads a stream, keeps a checkpoint, and writes its outputs idempotently.

Sinks are Parquet folders: the file sink commits each micro-batch exactly
once, and ``foreachBatch`` sinks write to a folder named by the batch id with
overwrite, so a retried batch replaces its own output instead of repeating it.
After a stop, a restart with the same checkpoint resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.functions.grading import correct_flag, won_marks
from examhall.functions.times import plus_minutes
from examhall.operators.grading import exam_paper_marks


def run(query, timeout_s: int | None = None):
    """Wait for a started query (e.g. ``availableNow``) to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def grade_stream(answers: DataFrame, question: DataFrame, exam: DataFrame,
                 question_set_question: DataFrame) -> DataFrame:
    """Grade arriving answers with stream-static left joins; no state is kept.

    Every arriving row is graded, repeats included, exactly as the batch grading grades a row.
    """
    keys = question.select("question_id", "correct_answer")
    marks = exam_paper_marks(exam, question_set_question)
    g = (answers.join(keys, "question_id", "left").join(marks, ["exam_id", "question_id"], "left")
         .withColumn("is_correct", correct_flag(F.col("given_answer"), F.col("correct_answer"))))
    return g.select("student_id", "exam_id", "question_id", "given_answer", "is_correct",
                    won_marks(F.col("is_correct"), F.col("mark_of_question")).alias("obtained_marks"))


def stream_grading(spark: SparkSession, answers: DataFrame, question: DataFrame, exam: DataFrame,
                   question_set_question: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append graded rows to the Parquet folder ``sink``; returns the started query."""
    writer = (grade_stream(answers, question, exam, question_set_question).writeStream
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cutoff_stream(submissions: DataFrame, exam: DataFrame, grace_minutes: int = 0) -> DataFrame:
    """Each arriving submission with its exam's end and 'on_time', 'late' or 'unknown'.

    Late rows are labelled, never dropped: this is a stream-static join, not a watermark.
    """
    ends = exam.select("exam_id", plus_minutes(F.col("exam_time"), F.col("exam_duration")).alias("exam_end"))
    j = submissions.select("submission_id", "exam_id", "submitted_at").join(ends, "exam_id", "left")
    status = (F.when(F.col("exam_end").isNull(), "unknown")
              .when(F.col("submitted_at") > plus_minutes(F.col("exam_end"), F.lit(grace_minutes)), "late")
              .otherwise("on_time"))
    return j.select("submission_id", "exam_id", "submitted_at", "exam_end", status.alias("status"))


def stream_cutoff(spark: SparkSession, submissions: DataFrame, exam: DataFrame, sink: str, rejects: str,
                  checkpoint: str, grace_minutes: int = 0, available_now: bool = True):
    """Write every labelled submission to ``sink`` and late or unknown ones also to ``rejects``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        batch.where(F.col("status") != "on_time").write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        batch.unpersist()

    writer = (cutoff_stream(submissions, exam, grace_minutes).writeStream
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
