"""Paper (question set) creation: random draws and hand-picked selections.

Random draws are repeatable: each candidate question gets the md5 of
(seed, request, question id) as its sort key, so the picks depend only on the
seed and the data, never on partitioning, and different requests draw
independently. Only the n smallest keys per request are needed, so the window
filter ``rank <= n`` is planned as a group limit that first trims every
request's candidates inside each map task before anything is shuffled. Spark
plans no such limit for large n, so there the candidates are first cut by a
threshold on the key, and no task sorts a whole pool.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examhall.functions.text import split_items
from examhall.operators.ids import assign_ids
from examhall.operators.selection import leading_rows
from examhall.session import broadcast_if_small, work_root
from examhall.sources.schemas import MARKS

# Largest rank for which Spark trims groups inside map tasks (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT = 1000


def draw_key(seed: int, request: Sequence[str], question_id: str = "question_id") -> Column:
    """Repeatable pseudo-random sort key of a candidate question within a request."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in request] + [F.col(question_id).cast("string")]
    return F.md5(F.concat_ws("\u0001", *parts))


def draw(requests: DataFrame, pool: DataFrame, request: Sequence[str], seed: int,
         max_n: int | None = None) -> DataFrame:
    """Per request: ``pool_size`` and ``question_ids`` (ascending), the first n of the pool by draw key.

    ``requests`` has the request key columns and ``n``; ``pool`` has the request
    key columns and ``question_id`` (one row per distinct candidate). Requests
    with the same key draw from the same order, each up to its own n. The
    largest n bounds the ranks, so the planner can cut candidates early; it is
    read from the requests unless ``max_n`` gives it.
    """
    keys = list(request)
    if max_n is None:
        max_n = requests.agg(F.max("n")).first()[0] or 0
    sizes = pool.groupBy(*keys).agg(F.count(F.lit(1)).alias("pool_size"))
    # Rank inside the pool first: the literal bound lets each map task keep only
    # its max_n best candidates per request before the shuffle.
    keyed = pool.withColumn("_k", draw_key(seed, keys))
    if max_n > GROUP_LIMIT:
        keyed = leading_rows(keyed, keys, F.conv(F.substring("_k", 1, 4), 16, 10).cast("int"), F.lit(max_n))
    ranked = (keyed.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy("_k", "question_id")))
              .where(F.col("_r") <= F.lit(max_n)))
    picks = (ranked.join(requests.select(*keys, "n").distinct(), keys).where(F.col("_r") <= F.col("n"))
             .groupBy(*keys, "n").agg(F.array_sort(F.collect_list("question_id")).alias("question_ids")))
    return (requests.join(sizes, keys, "left").join(picks, [*keys, "n"], "left")
            .withColumn("pool_size", F.coalesce(F.col("pool_size"), F.lit(0)).cast("bigint"))
            .withColumn("question_ids", F.coalesce(F.col("question_ids"), F.array().cast("array<bigint>"))))


def _header_claims(df: DataFrame) -> DataFrame:
    return df.withColumn("member_count", F.least(F.col("n").cast("bigint"), F.col("pool_size")).cast("int")) \
        .withColumn("no_of_questions", F.col("n").cast("int")) \
        .withColumn("total_marks", (F.col("n") * F.col("mark")).cast(MARKS))


def random_set_by_topic(requests: DataFrame, question: DataFrame, seed: int = 0, max_n: int | None = None) -> DataFrame:
    """Draw up to n questions of one topic and level per request (topic_name, level_name, n, mark).

    The header claims n questions and n × mark even when the pool is smaller.
    """
    keys = ["topic_name", "level_name"]
    wanted = broadcast_if_small(requests.select(*keys).distinct())
    pool = question.select(*keys, "question_id").join(wanted, keys, "left_semi")
    return _header_claims(draw(requests, pool, keys, seed, max_n))


def random_set_by_topic_list(requests: DataFrame, question: DataFrame, seed: int = 0,
                             max_n: int | None = None) -> DataFrame:
    """Draw n questions in total from a comma-separated topic list at one level.

    ``requests`` has request_name, topics (the list text), level_name, n, mark.
    The list is split on commas, items trimmed and empty ones dropped.
    """
    topics = requests.select("request_name", "level_name",
                             F.explode(F.array_distinct(split_items(F.col("topics")))).alias("topic_name"))
    pool = (question.select("question_id", "topic_name", "level_name")
            .join(broadcast_if_small(topics), ["topic_name", "level_name"])
            .select("request_name", "question_id").distinct())
    return _header_claims(draw(requests, pool, ["request_name"], seed, max_n))


def random_set_by_subjects(requests: DataFrame, question: DataFrame, topic: DataFrame, seed: int = 0,
                           max_n: int | None = None) -> DataFrame:
    """Draw exactly n questions of a level from the topics of a subject, or nothing if too few exist.

    ``requests`` has subject_name, level_name, n, mark. ``status`` is 'created'
    with n ids, or 'insufficient' with NULL ids.
    """
    keys = ["subject_name", "level_name"]
    topics = broadcast_if_small(topic.select("topic_name", "subject_name").distinct())
    pool = (question.select("question_id", "topic_name", "level_name")
            .join(topics, "topic_name")
            .join(broadcast_if_small(requests.select(*keys).distinct()), keys, "left_semi")
            .select(*keys, "question_id").distinct())
    drawn = draw(requests, pool, keys, seed, max_n)
    created = F.col("pool_size") >= F.col("n")
    return drawn.withColumn("status", F.when(created, "created").otherwise("insufficient")) \
        .withColumn("question_ids", F.when(created, F.col("question_ids")))


def paper_rows(drawn: DataFrame, first_id: Column | int, order: Sequence[str], name: Column,
               accessibility: str = "1", teacher_id: Column | None = None,
               level: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Headers and members for drawn papers with ids after ``first_id``; members carry the request's mark."""
    with_ids = assign_ids(drawn, order, first_id, name="question_set_id")
    headers = with_ids.select(
        "question_set_id", name.alias("question_set_name"), F.lit(accessibility).alias("accessibility_level"),
        (teacher_id if teacher_id is not None else F.lit(None)).cast("bigint").alias("teacher_id"),
        F.col("no_of_questions").cast("int"), F.col("total_marks").cast(MARKS),
        (level if level is not None else F.lit(None)).cast("string").alias("level_name"))
    members = with_ids.select("question_set_id", F.explode("question_ids").alias("question_id"),
                              F.col("mark").cast(MARKS).alias("mark_of_question"))
    return headers, members


def create_question_sets(requests: DataFrame, question_set: DataFrame, mark: Decimal = Decimal("1.00")) -> DataFrame:
    """Hand-picked papers: one header per request with at least one member.

    ``requests`` has request_id, question_set_name and ``question_ids`` (in
    posted order, repeats allowed; the first of a repeated id counts). New ids
    follow every existing question_set_id in request_id order, so a rerun gives
    the same ids. Count and total stay NULL, as hand-made papers leave them.
    Requests are stored before they are ordered, which reads them twice: parsing
    posted forms takes longer than all else.
    """
    work_root(requests.sparkSession)
    reqs = (requests.withColumn("question_ids", F.array_distinct(F.filter("question_ids", lambda x: x.isNotNull())))
            .where(F.size("question_ids") > 0)).checkpoint(eager=True)
    top = question_set.agg(F.coalesce(F.max("question_set_id"), F.lit(0))).scalar()
    with_ids = assign_ids(reqs, ["request_id"], top, name="question_set_id")
    return with_ids.select(
        "request_id", "question_set_id", "question_set_name", "question_ids",
        F.size("question_ids").cast("int").alias("member_count"),
        F.lit(None).cast("int").alias("no_of_questions"), F.lit(None).cast(MARKS).alias("total_marks"),
        F.lit(mark).cast(MARKS).alias("mark_of_question"))
