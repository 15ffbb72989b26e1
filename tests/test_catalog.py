import pytest
from examhall.plans import reports
from tests.compare import diff
from tests.tables import df


def test_questions_per_topic_is_largest_first(spark, sf001):
    counts = [r.question_count for r in reports.questions_per_topic(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def topics(spark):
    # Made-up catalogue rows, including case and accent variants and LIKE metacharacters.
    return df(spark, "topic", [
        ("Economics Basics", "Economics", None), ("economics basics", "Economics", "dup by case"),
        ("Ökonomie BASICS", "Economics", None), ("Set_Theory", "Maths", None), ("Set Theory", "Maths", None),
        ("a.b (c)", "Odd", None), ("Basics\nnewline", "Odd", None)])


def names(df_):
    return sorted(r.topic_name for r in df_.collect())
