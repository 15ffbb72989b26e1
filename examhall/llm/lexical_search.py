"""Exact ranked search by words, pruned by sketches that hold each document's largest impacts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examhall.llm.scratch import Scratch
from examhall.llm.text import column_bytes, mix, slices, word_hashes

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
APART = bytes(k for k in range(128) if not chr(k).isalnum())
# A sketch has two rows, each with four to eight slots for every distinct term.
SKETCH_ROWS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
SPARE = 4
MOST = 255  # a slot's largest count; it stands for any count from there on
ITEMS = 256  # queries that are searched together
DOCUMENTS = 256  # documents that are compared with them at a time
FULL = 1_000_000  # no term's share of a score reaches this, however often it occurs


@dataclass
class TermCounts:
    """Distinct terms of a run of texts: ``copies`` of ``kinds[which]`` in each text ``row``; ``sizes`` count repeats."""

    kinds: np.ndarray
    rows: np.ndarray
    which: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TermCounts:
        hashes, ends = word_hashes(*column_bytes(column), apart=APART)
        kinds, which = np.unique(hashes, return_inverse=True)
        sizes = np.diff(ends)
        width = max(len(kinds), 1)
        pairs, copies = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + which, return_counts=True)
        return cls(kinds, pairs // width, pairs % width, copies, sizes)

    def matches(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place in the sorted ``terms`` and copies of each term that is among them."""
        place = np.minimum(np.searchsorted(terms, self.kinds), max(len(terms) - 1, 0))
        hit = (terms[place] == self.kinds)[self.which] if len(terms) else np.zeros(len(self.which), bool)
        return self.rows[hit], place[self.which[hit]], self.copies[hit]


def slots(terms: np.ndarray, row: int, width: np.ndarray | int) -> np.ndarray:
    """Slot of each term in a sketch row of ``width`` slots, a power of two."""
    return (mix(terms ^ SKETCH_ROWS[row]) & (np.asarray(width, np.uint64) - np.uint64(1))).astype(np.int64)


def _index(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Length and sketch of each document; then, for the task as a whole, in how many documents each query term occurs.

    All terms of a document share its length, so the largest impact in a slot is that of the largest count.
    """
    held = np.zeros(len(terms), np.int64)
    for batch in slices(batches, "text"):
        found = TermCounts.of(batch.column("text"))
        held += np.bincount(found.matches(terms)[1], minlength=len(terms))
        kinds = np.bincount(found.rows, minlength=batch.num_rows)
        widths = 1 << np.ceil(np.log2(SPARE * np.maximum(kinds, 1))).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(len(SKETCH_ROWS) * widths)))
        sketches, own = np.zeros(offsets[-1], np.uint8), widths[found.rows]
        for row in range(len(SKETCH_ROWS)):
            at = offsets[found.rows] + row * own + slots(found.kinds[found.which], row, own)
            np.maximum.at(sketches, at, np.minimum(found.copies, MOST).astype(np.uint8))
        flat = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(sketches)])
        empty = pa.nulls(batch.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.sizes, pa.int64()), flat, empty, empty],
                                         ["id", "n", "sketch", "term", "documents"])
    at = np.flatnonzero(held)
    empty = pa.nulls(len(at), pa.int64())
    yield pa.RecordBatch.from_arrays([empty, empty, pa.nulls(len(at), pa.binary()), pa.array(at), pa.array(held[at])],
                                     ["id", "n", "sketch", "term", "documents"])


@dataclass
class Queries:
    """Weights of some items' terms, the corpus totals, and the score from which a document matters to each item."""

    terms: np.ndarray
    weights: np.ndarray
    documents: int
    length: int
    bars: np.ndarray

    def damping(self, sizes: np.ndarray) -> np.ndarray:
        return 100 - 25 + 25 * sizes * self.documents // self.length

    def scores(self, rows: np.ndarray, places: np.ndarray, copies: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score of each text for each item, in whole numbers."""
        share = 1_000_000_000 * copies // (1000 * copies + 12 * self.damping(sizes)[rows])
        return self._summed(rows, places, share, len(sizes))

    def _summed(self, rows: np.ndarray, places: np.ndarray, share: np.ndarray, size: int) -> np.ndarray:
        # Doubles hold these sums exactly unless an item has hundreds of thousands of terms.
        kind = np.float64 if self.weights.sum(0).max(initial=0) * FULL < 1 << 53 else np.int64
        shares = np.zeros((size, len(self.terms)), kind)
        shares[rows, places] = share
        return (shares @ self.weights.astype(kind)).astype(np.int64)

    def bounds(self, sketches: pa.Array, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Upper bounds of the scores, looked up for many documents with sketches of one width at a time: (rows, bounds)."""
        offsets = np.frombuffer(sketches.buffers()[1], np.int32)[sketches.offset:sketches.offset + len(sketches) + 1].astype(np.int64)
        flat = np.frombuffer(sketches.buffers()[2], np.uint8)
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            width = length // len(SKETCH_ROWS)
            places = [slots(self.terms, row, width) + row * width for row in range(len(SKETCH_ROWS))]
            same = np.flatnonzero(lengths == length)
            for start in range(0, len(same), DOCUMENTS):
                own = same[start:start + DOCUMENTS]
                table = np.stack([flat[a:a + length] for a in offsets[own].tolist()])
                copies = table[:, places[0]]
                for place in places[1:]:
                    copies = np.minimum(copies, table[:, place])
                rows, terms = np.nonzero(copies)
                most = copies[rows, terms].astype(np.int64)
                share = 1_000_000_000 * most // (1000 * most + 12 * self.damping(sizes[own])[rows])
                yield own, self._summed(rows, terms, np.where(most == MOST, FULL, share), len(own))


class Best:
    """The ``k`` highest scores of each item so far, equal ones by id."""

    def __init__(self, bars: np.ndarray, k: int):
        self.bars, self.k, self.size = bars.copy(), k, 0
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self.bars)
        self.held.append((items, scores[rows, items], ids[rows]))
        self.size += len(rows)
        if self.size > 500_000:
            self.held = [self.result()]
            self.size = len(self.held[0][0])

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.held:
            return (np.zeros(0, np.int64),) * 3
        items, scores, ids = map(np.concatenate, zip(*self.held))
        order = np.lexsort((ids, -scores, items))
        items, scores, ids = items[order], scores[order], ids[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        last = rank == self.k - 1
        self.bars[items[last]] = np.maximum(self.bars[items[last]], scores[last])
        return tuple(x[rank < self.k] for x in (items, scores, ids))

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in self.result()], ["item", "score", "id"])


def _highest_bounds(batches: Iterator[pa.RecordBatch], queries: Queries, k: int) -> Iterator[pa.RecordBatch]:
    best = Best(queries.bars, k)
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("id").to_numpy()
            for own, bounds in queries.bounds(batch.column("sketch"), batch.column("n").to_numpy()):
                best.add(ids[own], bounds)
    yield best.batch()


def _within_reach(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Ids of documents whose bound reaches the bar of any item."""
    for batch in batches:
        if batch.num_rows:
            found = [own[(bounds >= queries.bars).any(1)] for own, bounds in
                     queries.bounds(batch.column("sketch"), batch.column("n").to_numpy())]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(np.concatenate(found)))], ["id"])


def _rescore(batches: Iterator[pa.RecordBatch], queries: Queries, k: int) -> Iterator[pa.RecordBatch]:
    best = Best(queries.bars, k)
    for batch in slices(batches, "text"):
        for start in range(0, batch.num_rows, DOCUMENTS):
            part = batch.slice(start, DOCUMENTS)
            found = TermCounts.of(part.column("text"))
            best.add(part.column("id").to_numpy(), queries.scores(*found.matches(queries.terms), found.sizes))
    yield best.batch()


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", item_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each item's text: (item, rank, id, score), ranks from 1, ties to the smaller id.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z. With N documents that have terms
    and L terms in them all, a term in df documents weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document
    of n terms that holds it tf times gains w (10^9 tf div (1000 tf + 12 m)), m = 75 + 25 n N div L, for each time
    that the item names it. Documents without a common term are not returned.

    1. One pass over the texts stores a sketch per document: every term falls into a slot of each row, and a
       slot keeps the largest impact. It also counts the query terms' documents.
    2. An item's terms, looked up in a sketch, give an upper bound of the score. The documents with the
       highest bounds are scored exactly, and the ``k``-th best of them sets each item's bar.
    3. Every other document whose bound reaches a bar is scored exactly too. All others cannot enter a list.

    The items are a stated query set: the driver holds them, and they are searched ``ITEMS`` at a time. Repeated
    items count once; items that share an id but not a text are ranked each for itself. Null and empty texts
    have no terms. Documents that share an id are ranked each; those with a null id count in N, L and df only. No
    documents or no items give no rows.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    asked = items.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    asked = asked.where("text is not null").orderBy("item", "text").toArrow()
    counts = TermCounts.of(asked.column("text").combine_chunks()) if asked.num_rows else None
    all_terms = counts.kinds if counts else np.zeros(0, np.uint64)
    index = scratch.store(texts.mapInArrow(lambda it: _index(it, all_terms), "id long, n long, sketch binary, term long, documents long"),
                          "index")
    documents, length = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(all_terms), np.int64)
    for row in index.where("term is not null").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        held[row.term] = row.n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    sketches = index.where("n > 0 and id is not null").select("id", "n", "sketch")

    schema, results = "item long, score long, id long", []
    for start in range(0, asked.num_rows if documents else 0, ITEMS):
        own = (counts.rows >= start) & (counts.rows < start + ITEMS)
        kinds, place = np.unique(counts.which[own], return_inverse=True)
        table = np.zeros((len(kinds), min(ITEMS, asked.num_rows - start)), np.int64)
        table[place, counts.rows[own] - start] = weights[counts.which[own]] * counts.copies[own]
        queries = Queries(all_terms[kinds], table, documents, length, np.ones(table.shape[1], np.int64))
        first = spark.sparkContext.broadcast(queries)
        likely = _top(sketches.mapInArrow(lambda it, q=first: _highest_bounds(it, q.value, k), schema), k)
        likely = scratch.store(likely.select("id").distinct(), f"likely-{start}")
        scored = texts.join(likely, "id", "left_semi").mapInArrow(lambda it, q=first: _rescore(it, q.value, k), schema)
        bars = queries.bars.copy()
        for row in _top(scored, k).where(F.col("rank") == k).collect():
            bars[row["item"]] = row.score
        second = spark.sparkContext.broadcast(Queries(queries.terms, table, documents, length, bars))
        reached = scratch.store(sketches.mapInArrow(lambda it, q=second: _within_reach(it, q.value), "id long").distinct(),
                                f"reached-{start}")
        scored = texts.join(reached, "id", "left_semi").mapInArrow(lambda it, q=second: _rescore(it, q.value, k), schema)
        results.append(scored.withColumn("item", F.col("item") + start))
    kind = items.schema[item_column].dataType.simpleString()
    if not results:
        return spark.createDataFrame([], f"{item_column} {kind}, rank int, {id_column} long, score long")
    found = results[0]
    for part in results[1:]:
        found = found.unionByName(part)
    names = spark.createDataFrame(list(enumerate(asked.column("item").to_pylist())), f"item long, name {kind}")
    return _top(found, k).join(F.broadcast(names), "item").select(
        F.col("name").alias(item_column), "rank", F.col("id").alias(id_column), "score")
