"""A whole exam round from posted forms: papers, then exams on them, then sittings, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.forms import coerce_form, parse_paper_selection
from examhall.operators import submissions
from examhall.operators.changes import conform_rows
from examhall.operators.grading import SITTING
from examhall.plans.jobs import GRADED_COLS
from examhall.plans.warehouse import Warehouse
from examhall.sources.schemas import SCHEMAS

TOTAL = "decimal(18,2)"


def posted_members(paper_forms: DataFrame, question: DataFrame) -> DataFrame:
    """Selected questions of posted papers (question_set_id, payload), each once, with their posted marks.

    ``reason`` says why a member cannot be stored: unreadable, a mark of 0 or less, or no such question.
    """
    picked = paper_forms.select("question_set_id", F.explode(parse_paper_selection(F.col("payload"))["members"]).alias("m"))
    members = picked.select("question_set_id", "m.question_id", "m.mark_of_question").distinct()
    known = question.select("question_id", F.lit(True).alias("known")).distinct()
    readable = F.col("question_id").isNotNull() & F.col("mark_of_question").isNotNull()
    return members.join(known, "question_id", "left").select(
        "question_set_id", "question_id", "mark_of_question",
        F.when(~readable, "unreadable").when(F.col("mark_of_question") <= 0, "mark not positive").when(F.col("known").isNull(), "no question")
        .alias("reason"))


def run_exam_round(wh: Warehouse, paper_forms: DataFrame, exam_forms: DataFrame, exam_submission: DataFrame, question: DataFrame) -> DataFrame:
    """Store posted papers, exams and sittings; one row per exam form with its outcome, sittings and marks.

    ``paper_forms`` has question_set_id and ``payload`` (see ``parse_paper_selection``); ``exam_forms`` has exam_id,
    level_name, and exam_time and question_set_id as posted text. Every step reads what the step before has
    written: exams are checked against the stored papers, and answers are accepted only for stored exams and
    graded with the stored marks. One commit at the end publishes everything, so a failure leaves nothing
    visible. An exam whose date or paper number cannot be read, or whose paper is not stored, is rejected.
    """
    spark = wh.spark
    headers = paper_forms.select("question_set_id", parse_paper_selection(F.col("payload"))["name"].alias("question_set_name")).distinct()
    papers = wh.stage("question_set", conform_rows("question_set", headers), mode="append")
    checked = wh.stage("posted_member", posted_members(paper_forms, question))
    members = spark.read.parquet(checked.path)
    stored_members = wh.stage("question_set_question", conform_rows("question_set_question", members.where("reason is null")), mode="append")
    member_rejects = wh.stage("question_set_question_rejects", members.where("reason is not null"), mode="append")
    paper = spark.read.parquet(stored_members.path)

    readable, unreadable = coerce_form(exam_forms, {"exam_time": "timestamp_ntz", "question_set_id": "bigint"})
    known = spark.read.parquet(papers.path).select("question_set_id", F.lit(True).alias("known")).distinct()
    placed = readable.join(known, "question_set_id", "left")
    missing = F.col("question_set_id").isNotNull() & F.col("known").isNull()
    exams = wh.stage("exam", conform_rows("exam", placed.where(~missing)), mode="append")
    reasons = (placed.where(missing).select("exam_id", F.lit("no paper").alias("reason"))
               .unionByName(unreadable.select("exam_id", F.concat(F.lit("unreadable "), F.array_join("bad_fields", ", ")).alias("reason"))))
    exam_rejects = wh.stage("exam_rejects", exam_forms.join(reasons, "exam_id"), mode="append")
    exam = spark.read.parquet(exams.path)

    empty = spark.createDataFrame([], SCHEMAS["exam_participation"])
    sat = wh.read("scored_participation") if wh.exists("scored_participation") else empty
    forms = exam_submission.join(exam.select("exam_id"), "exam_id", "left_semi")
    decided = wh.stage("submission_classified", submissions.classify_submissions(forms, sat))
    accepted = spark.read.parquet(decided.path).where("status = 'accepted'")
    graded = wh.stage("graded_answer", submissions.graded_items(accepted, question, exam, paper).select(*GRADED_COLS), mode="append")
    won = spark.read.parquet(graded.path).groupBy(*SITTING).agg(F.sum("obtained_marks").alias("won"))
    sittings = wh.stage("scored_participation", accepted.join(won, SITTING, "left").select(
        *SITTING, F.lit(None).cast("string").alias("feedback"), F.coalesce("won", F.lit(0)).cast("decimal(12,2)").alias("obtained_marks")), mode="append")

    full = paper.groupBy("question_set_id").agg(F.sum("mark_of_question").alias("full"))
    sums = spark.read.parquet(sittings.path).groupBy("exam_id").agg(F.count("*").alias("n"), F.sum("obtained_marks").alias("won"))
    created = exam.join(full, "question_set_id", "left").join(sums, "exam_id", "left").select(
        "exam_id", F.lit("created").alias("outcome"), "level_name", F.coalesce("full", F.lit(0)).cast(TOTAL).alias("full_marks"),
        F.coalesce("n", F.lit(0)).alias("sittings"), F.coalesce("won", F.lit(0)).cast(TOTAL).alias("marks_won"))
    refused = spark.read.parquet(exam_rejects.path).select("exam_id", F.lit("rejected").alias("outcome"))
    report = wh.stage("exam_round", created.unionByName(refused, allowMissingColumns=True))
    wh.commit([papers, checked, stored_members, member_rejects, exams, exam_rejects, decided, graded, sittings, report], job="run_exam_round")
    return spark.read.parquet(report.path)
