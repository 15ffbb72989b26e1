"""Approximate nearest neighbours by largest inner product, with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examhall.llm.scratch import Scratch

# Rows under one first centroid, and queries that reach it, that meet in one task.
BLOCK = 4096


@dataclass
class Codebooks:
    """Centroids of the first and the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray


def valid(vector: Column) -> Column:
    """Whether a vector is present, not zero, and made of finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def k_means(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = assign(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (0.5 * (centres**2).sum(1) - points @ centres.T).argmin(1)


def fit_codebooks(vectors: DataFrame, count: int = 32, sample: int = 20_000) -> Codebooks:
    """``count`` centroids per half from the ``sample`` vectors with the smallest id hashes."""
    rows = vectors.select(F.xxhash64("id").alias("h"), "vector").orderBy("h").limit(sample).collect()
    points = np.array([r.vector for r in rows], np.float64)
    middle = points.shape[1] // 2
    return Codebooks(k_means(points[:, :middle], count), k_means(points[:, middle:], count))


def nearest_cells(query: np.ndarray, books: Codebooks, sizes: np.ndarray, enough: int) -> Iterator[int]:
    """Cells in order of summed distance to the query's halves, until they hold ``enough`` rows.

    For an inner product, a half's distance is minus its product with the centroid. Both lists are
    sorted, and a heap holds the next pair of each started row (the multi-sequence traversal).
    """
    middle = books.first.shape[1]
    far, also = -(books.first @ query[:middle]), -(books.second @ query[middle:])
    rows, columns = far.argsort(kind="stable"), also.argsort(kind="stable")
    heap, held = [(far[rows[0]] + also[columns[0]], 0, 0)], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(also) + int(columns[j])
        if sizes[cell]:
            held += int(sizes[cell])
            yield cell
        if j + 1 < len(columns):
            heapq.heappush(heap, (far[rows[i]] + also[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (far[rows[i + 1]] + also[columns[0]], i + 1, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(), np.float64).reshape(len(column), -1)


def _place(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, middle = _matrix(batch.column("vector")), books.first.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(assign(x[:, :middle], books.first), pa.int32()),
                 pa.array(assign(x[:, middle:], books.second), pa.int32())], ["id", "vector", "first", "second"])


def _probe(batches: Iterator[pa.RecordBatch], books: Codebooks, sizes: np.ndarray, enough: int) -> Iterator[pa.RecordBatch]:
    """For each query and first centroid, the second centroids whose pairs the traversal reached."""
    for batch in batches:
        rows, firsts, seconds = [], [], []
        for row, query in enumerate(_matrix(batch.column("vector")) if batch.num_rows else []):
            reached: dict[int, list[int]] = {}
            for cell in nearest_cells(query, books, sizes, enough):
                reached.setdefault(cell // len(books.second), []).append(cell % len(books.second))
            rows += [row] * len(reached)
            firsts += reached
            seconds += reached.values()
        at = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(at), batch.column("vector").take(at), pa.array(firsts, pa.int32()),
             pa.array(seconds, pa.list_(pa.int32()))], ["id", "vector", "first", "seconds"])


def _rerank(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` rows of one block for each of its queries, by exact products, in the pairs the query reached."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id", kind="stable")
        ids, x = rows["id"].to_numpy(), np.array(rows["vector"].tolist(), np.float64)
        second = rows["second"].to_numpy()
        for start in range(0, len(queries), 512):
            part = queries.iloc[start:start + 512]
            scores = np.einsum("qd,rd->qr", np.array(part["vector"].tolist(), np.float64), x)
            reached = np.zeros((len(part), 1 + max(second.max(), max(map(max, part["seconds"])))), bool)
            for own, found in zip(reached, part["seconds"]):
                own[found] = True
            scores[~reached[:, second]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            out.append(pd.DataFrame({"query": np.repeat(part["id"].to_numpy(), best.shape[1]), "id": ids[best].ravel(),
                                     "score": np.take_along_axis(scores, best, 1).ravel()}))
    found = pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})
    return found[found["score"] > -np.inf]


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 20, centroids: int = 128, share: float = 0.4,
                       least: int = 2000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects, itself left out:
    (query_id, rank, id, score), ranks from 1, ties to the smaller id.

    The halves of the vectors are quantised separately (codebooks fitted on a bounded sample), and every
    row is filed under its pair of centroids. A query visits pairs in order of summed distance until
    they hold ``share`` of the rows (``least`` at any rate), and the rows found are ranked by exact
    products in double precision.

    Rows with the same vector are all equally near, so the index keeps the ``k`` + 1 smallest ids of each
    distinct vector, and equal queries are searched once. Full lists are split into blocks of rows and
    of queries, so no list is gathered in one task. Null, zero or non-finite vectors take no part, nor do
    rows with a null id or a vector of another length than most; other columns are ignored. With fewer
    than ``k`` candidates all are returned.
    """
    spark, scratch = table.sparkSession, Scratch(table.sparkSession)
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                        F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = scratch.store(rows.where(valid(F.col("vector")) & F.col("id").isNotNull()).dropDuplicates(["id"]), "rows")
    result = "query_id long, rank int, id long, score double"
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_column)
    rows = rows.where(F.size("vector") == width.n)
    same = Window.partitionBy("vector").orderBy("id")
    books = spark.sparkContext.broadcast(fit_codebooks(rows, centroids))
    kept = rows.select("id", "vector").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    entries = scratch.store(kept.mapInArrow(lambda it: _place(it, books.value), "id long, vector array<double>, first int, second int"),
                            "entries")
    counts = entries.groupBy("first", "second").count().collect()  # one row per pair of centroids at most
    sizes = np.zeros(len(books.value.first) * len(books.value.second), np.int64)
    for row in counts:
        sizes[row["first"] * len(books.value.second) + row.second] = row["count"]
    enough = max(least, int(share * sizes.sum()))

    asked = rows.where("asked")
    # One search per distinct vector, under its smallest id.
    heads = asked.select("id", "vector").withColumn("place", F.row_number().over(same)).where("place = 1")
    # The walk over pairs costs far more than its few rows suggest, so they are spread over a fixed number of tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    walked = heads.select("id", "vector").repartition(tasks, "id").mapInArrow(
        lambda it: _probe(it, books.value, sizes, enough), "id long, vector array<double>, first int, seconds array<int>")
    probes = scratch.store(walked, "probes")
    busy = probes.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks"))
    split = entries.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("row_blocks")).join(busy, "first")
    split = F.broadcast(split)  # one row per first centroid at most
    part = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    left = probes.join(split, "first").select("id", "vector", "seconds", "first", part("query_blocks").alias("q"), every("row_blocks").alias("r"))
    right = entries.join(split, "first").select("id", "vector", "second", "first", part("row_blocks").alias("r"), every("query_blocks").alias("q"))
    found = left.groupBy("first", "q", "r").cogroup(right.groupBy("first", "q", "r")).applyInPandas(
        lambda key, a, b: _rerank(key, a, b, k + 1), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    lists = lists.join(heads.select(F.col("id").alias("query"), "vector"), "query").drop("query")
    others = asked.select(F.col("id").alias("query_id"), "vector").join(lists, "vector") \
        .select("query_id", F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k).alias("found"))
    return others.select("query_id", F.posexplode("found").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_column), F.col("hit.score").alias("score"))
