"""Small hand-built tables for tests. All names, answers and texts are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from examhall.sources.schemas import SCHEMAS


def df(spark: SparkSession, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def seed_scenario(spark: SparkSession):
    """Exam 1 on paper 1 (questions 1-20, 10 marks each), with made-up answers: 190 and 170 marks."""
    questions = [(q, "MCQ", f"Question {q}?", "a", "b", "c", "d", "a", "Undergraduate", "1", 1, "Topic", 0)
                 for q in range(1, 25)]
    members = [(1, q, Decimal("10.00")) for q in range(1, 21)]
    exam = [(1, "Scheduled", 1, 1, datetime(2024, 3, 7, 9, 0), 20, "Undergraduate")]
    answers = []
    for q in range(1, 20):  # student 1: 19 right answers, question 20 left out
        answers.append((1, 1, q, "a"))
    for q in range(1, 21):  # student 2: leaves out 14 and 20 and gets 3 wrong
        if q in (14, 20):
            continue
        answers.append((2, 1, q, "b" if q == 3 else "a"))
    participation = [(1, 1, None), (2, 1, "well done")]
    return {
        "question": df(spark, "question", questions),
        "question_set_question": df(spark, "question_set_question", members),
        "exam": df(spark, "exam", exam),
        "exam_answer": df(spark, "exam_answer", answers),
        "exam_participation": df(spark, "exam_participation", participation),
    }
