"""One-parameter (Rasch) item response model fitted by distributed Newton steps.

P(correct) = sigmoid(ability[student] - difficulty[question]). The fit
alternates a Newton step for every student's ability and for every question's
difficulty; each step is one join of the graded answers with the current
parameters and one grouped sum of the residuals and their weights. The answers
are hashed and sorted by student once and kept that way, so the steps move only
parameters and sums, never the answers. A small
Gaussian penalty keeps students and questions with all-right or all-wrong
answers finite. Parameters are written as Parquet to the session's shared
folder each round and read back, so neither the plan nor the planner's size
estimates grow with the iterations (a checkpoint would carry the estimates of
the plan it replaced, and those compound over the rounds).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.functions.grading import correct_flag
from examhall.operators.grading import TASK_ROWS, distinct_answers
from examhall.session import broadcast_if_small, work_root

# Difficulties up to this number are sent to every task; beyond it the answers are shuffled to them.
SENT_QUESTIONS = 4_000_000


def responses(exam_answer: DataFrame, question: DataFrame) -> DataFrame:
    """(student_id, question_id, y) for every distinct answer to an existing question; blanks are wrong."""
    keys = question.select("question_id", "correct_answer")
    return (distinct_answers(exam_answer).join(keys, "question_id")
            .select("student_id", "question_id",
                    correct_flag(F.col("given_answer"), F.col("correct_answer")).cast("double").alias("y")))


def _step(data: DataFrame, theta: DataFrame, beta: DataFrame, side: str, penalty: float) -> DataFrame:
    """One Newton step for abilities (side='student') or difficulties (side='question')."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("beta") - F.col("theta")))
    joined = data.join(theta, "student_id").join(beta, "question_id").select(
        "student_id", "question_id", (F.col("y") - p).alias("r"), (p * (F.lit(1.0) - p)).alias("w"))
    if side == "student":
        sums = joined.groupBy("student_id").agg(F.sum("r").alias("g"), F.sum("w").alias("h"))
        return theta.join(sums, "student_id").select(
            "student_id",
            (F.col("theta") + (F.col("g") - penalty * F.col("theta")) / (F.col("h") + penalty)).alias("theta"))
    sums = joined.groupBy("question_id").agg(F.sum("r").alias("g"), F.sum("w").alias("h"))
    return beta.join(sums, "question_id").select(
        "question_id",
        (F.col("beta") - (F.col("g") + penalty * F.col("beta")) / (F.col("h") + penalty)).alias("beta"))


def _materialize(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``folder`` and read it back: the lineage and the size estimates start afresh."""
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _by_student(data: DataFrame) -> DataFrame:
    """Responses kept in partitions of bounded length, hashed and sorted by student."""
    tasks = max(data.count() // TASK_ROWS, int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return data.repartition(tasks, "student_id").sortWithinPartitions("student_id").persist()


def fit_rasch(data: DataFrame, iterations: int = 25, penalty: float = 0.1,
              tolerance: float | None = 1e-3) -> tuple[DataFrame, DataFrame]:
    """Fit abilities and difficulties on (student_id, question_id, y); returns (theta, beta) tables."""
    theta, beta, kept, _ = _fit(data, iterations, penalty, tolerance)
    kept.unpersist()
    return theta, beta


def _fit(data: DataFrame, iterations: int, penalty: float,
         tolerance: float | None) -> tuple[DataFrame, DataFrame, DataFrame, bool | None]:
    """Fitted (theta, beta), the kept responses, and whether the fit met the tolerance (None if none is set).

    Difficulties are centred to mean 0 after every round. Stops after
    ``iterations`` rounds of both steps, or earlier once no
    difficulty moved by more than ``tolerance`` logits in a round (one small
    aggregation per round; ``None`` always runs every round).
    """
    folder = os.path.join(work_root(data.sparkSession), "rasch", uuid.uuid4().hex[:12])
    data = _by_student(_materialize(data, folder, "responses"))
    theta = data.select("student_id").distinct().withColumn("theta", F.lit(0.0))
    beta = _materialize(data.select("question_id").distinct().withColumn("beta", F.lit(0.0)), folder, "beta")
    sent = F.broadcast if beta.count() <= SENT_QUESTIONS else lambda table: table
    converged = None if tolerance is None else False
    for i in range(iterations):
        theta = _materialize(_step(data, theta, sent(beta), "student", penalty), folder, f"theta-{i}")
        new_beta = _materialize(_step(data, theta, sent(beta), "question", penalty), folder, f"beta-{i}")
        # Only ability minus difficulty is identified: centre the difficulties and shift the
        # abilities with them, which removes the slow common drift of both.
        shift = new_beta.agg(F.avg("beta")).first()[0] or 0.0
        new_beta = new_beta.withColumn("beta", F.col("beta") - F.lit(shift))
        theta = theta.withColumn("theta", F.col("theta") - F.lit(shift))
        if tolerance is not None:
            moved = (new_beta.join(beta.withColumnRenamed("beta", "old"), "question_id")
                     .agg(F.max(F.abs(F.col("beta") - F.col("old")))).first()[0])
            beta = new_beta
            if moved is None or moved < tolerance:
                converged = True
                break
        else:
            beta = new_beta
    return theta, beta, data, converged


def standard_errors(data: DataFrame, theta: DataFrame, beta: DataFrame, penalty: float) -> tuple[DataFrame, DataFrame]:
    """Approximate standard errors 1 / sqrt(information + penalty) for every ability and difficulty."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("beta") - F.col("theta")))
    w = data.join(theta, "student_id").join(beta, "question_id").select(
        "student_id", "question_id", (p * (F.lit(1.0) - p)).alias("w"))
    def se():
        return (F.lit(1.0) / F.sqrt(F.sum("w") + F.lit(penalty))).alias("std_error")

    return w.groupBy("student_id").agg(se()), w.groupBy("question_id").agg(se())


def item_difficulty_model(exam_answer: DataFrame, question: DataFrame, iterations: int = 25,
                          penalty: float = 0.1, tolerance: float | None = 1e-3) -> DataFrame:
    """Fitted difficulty of every answered question and ability of every answering student.

    Rows: kind ('question' or 'student'), id, estimate (logits), std_error, answers, correct, and ``converged``:
    false when the estimates still moved by more than ``tolerance`` after the last round.
    """
    theta, beta, data, converged = _fit(responses(exam_answer, question), iterations, penalty, tolerance)
    theta_se, beta_se = standard_errors(data, theta, broadcast_if_small(beta, SENT_QUESTIONS), penalty)
    theta, beta = theta.join(theta_se, "student_id"), beta.join(beta_se, "question_id")
    q_counts = data.groupBy("question_id").agg(F.count(F.lit(1)).alias("answers"), F.sum("y").alias("correct"))
    s_counts = data.groupBy("student_id").agg(F.count(F.lit(1)).alias("answers"), F.sum("y").alias("correct"))
    items = beta.join(q_counts, "question_id").select(
        F.lit("question").alias("kind"), F.col("question_id").alias("id"), F.col("beta").alias("estimate"),
        "std_error", "answers", F.col("correct").cast("bigint").alias("correct"))
    people = theta.join(s_counts, "student_id").select(
        F.lit("student").alias("kind"), F.col("student_id").alias("id"), F.col("theta").alias("estimate"),
        "std_error", "answers", F.col("correct").cast("bigint").alias("correct"))
    model = items.unionByName(people).withColumn("converged", F.lit(converged).cast("boolean"))
    model = _materialize(model, os.path.join(work_root(data.sparkSession), "rasch", uuid.uuid4().hex[:12]), "model")
    data.unpersist()
    return model
