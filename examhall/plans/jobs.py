"""Jobs that store results: each writes new segments and publishes them in one commit.

Every job takes ``(spark, root)`` for its inputs and an optional
``Warehouse`` for its outputs (by default the one in the session's shared
checkpoint folder). It returns the stored result read back from the
warehouse, so the caller's plan starts from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.functions.grading import as_marks
from examhall.operators import grading, submissions
from examhall.plans.warehouse import Warehouse
from examhall.sources.tables import Tables


GRADED_COLS = ["student_id", "exam_id", "question_id", "given_answer", "is_correct", "obtained_marks",
               "submission_id"]


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.default(spark)


def store_exam_results(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Nightly refresh: graded answers and sitting totals as new snapshots, published together.

    Answers are graded once and written; sitting totals are summed from the
    written answers (wrong or off-paper answers carry 0.00), so the answer
    table is not graded twice.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, warehouse)
    graded = grading.grade_answers(t.exam_answer, t.question, t.exam, t.question_set_question)
    # graded_answer rows carry the posted form they came from; NULL for stored answers.
    graded = graded.withColumn("submission_id", F.lit(None).cast("bigint"))
    sat = t.exam_participation.select("student_id", "exam_id", "feedback")
    if wh.exists("graded_answer"):
        # Forms accepted since the raw tables were loaded exist only in the warehouse.
        accepted = wh.read("graded_answer").where(F.col("submission_id").isNotNull())
        graded = graded.unionByName(accepted)
    if wh.exists("scored_participation"):
        stored = wh.read("scored_participation").select("student_id", "exam_id", "feedback")
        sat = sat.unionByName(stored.join(sat, grading.SITTING, "left_anti"))
    answers = wh.stage("graded_answer", graded.sortWithinPartitions("exam_id", "student_id"))
    written = spark.read.parquet(answers.path)
    totals = written.groupBy(*grading.SITTING).agg(F.sum("obtained_marks").alias("total"))
    scored = (sat
              .join(totals, grading.SITTING, "left")
              .select("student_id", "exam_id", "feedback", as_marks(F.col("total")).alias("obtained_marks")))
    sittings = wh.stage("scored_participation", scored.sortWithinPartitions("exam_id", "student_id"))
    wh.commit([answers, sittings], job="store_exam_results")
    return wh.read("scored_participation").select("student_id", "exam_id", "feedback", "obtained_marks")


def submit_exams(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply posted answer forms: append graded answers and sittings, quarantine the rest.

    Forms are classified once and the classification is written; graded
    answers, sittings, the per-form report and the quarantine all derive from
    the written rows. The commit publishes them together.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, warehouse)
    sat = t.exam_participation.select("student_id", "exam_id")
    if wh.exists("scored_participation"):
        sat = sat.unionByName(wh.read("scored_participation").select("student_id", "exam_id"))
    classified = wh.stage("submission_classified", submissions.classify_submissions(t.exam_submission, sat))
    decided = spark.read.parquet(classified.path)
    graded = wh.stage("graded_answer", submissions.graded_items(
        decided.where(F.col("status") == "accepted"), t.question, t.exam, t.question_set_question)
        .select(*GRADED_COLS), mode="append")
    answers = spark.read.parquet(graded.path)
    results = wh.stage("submission_result", submissions.submission_results(decided, answers))
    written = spark.read.parquet(results.path)
    sittings = wh.stage("scored_participation", written.where(F.col("status") == "accepted").select(
        "student_id", "exam_id", F.lit(None).cast("string").alias("feedback"), "obtained_marks"), mode="append")
    quarantine = wh.stage("submission_quarantine", written.where(F.col("status") != "accepted").join(
        t.exam_submission.select("submission_id", "payload"), "submission_id"))
    wh.commit([classified, graded, results, sittings, quarantine], job="submit_exams")
    return written.select(*submissions.RESULT_COLS)


def explode_payloads(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Flatten posted answer forms into rows; invalid payloads go to a rejects table."""
    t = Tables(spark, root)
    wh = _warehouse(spark, warehouse)
    rejects = wh.stage("payload_rejects", submissions.invalid_payloads(t.exam_submission)
                       .select("submission_id", "payload"))
    wh.commit([rejects], job="explode_payloads")
    return submissions.explode_payloads(t.exam_submission)
