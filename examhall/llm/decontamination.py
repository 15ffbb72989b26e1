"""Find benchmark items inside documents, also with small edits, by pigeonhole pieces and bit-parallel distance."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.llm.text import filter_rows, slices

GAP = re.compile(r"[\W_]+")
# Characters of benchmark text that one pass over the documents looks for; larger benchmarks take several passes.
PASS_CHARACTERS = 1_000_000


def plain(text: str | None) -> str:
    """Letters and digits without case; everything between them is one blank."""
    return GAP.sub(" ", (text or "").casefold()).strip()


def cut(length: int, errors: int) -> list[tuple[int, int]]:
    """``errors`` + 1 consecutive pieces; with so few errors, at least one piece is free of them."""
    ends = [length * k // (errors + 1) for k in range(errors + 2)]
    return list(zip(ends[:-1], ends[1:]))


def best_distance(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' bit-parallel method: one column of the distance table is two integers with a bit per
    character of the pattern, so a character of the text costs a fixed number of integer operations.
    """
    places: dict[str, int] = {}
    for k, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = (score, 0)
    for end, letter in enumerate(text, start=1):
        same = places.get(letter, 0)
        across = same | down
        diagonal = (((same & up) + up) ^ up) | same
        rise = down | ~(diagonal | up) & full
        fall = up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(across | rise) & full, rise & across
        best = min(best, (score, end))
    return best


class ItemFinder:
    """Finds all items of one pass in a text; items under ``least`` characters only unchanged and as whole words."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least: int):
        self.items, self.least = [], least
        self.pieces = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, text in items:
            errors = int(error_rate * len(text)) if len(text) >= least else 0
            for start, end in cut(len(text), errors):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item, text, errors))
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, distance, start, end) of each item's best match in a text in plain form."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        spaced = f" {text} "
        for last, (length, places) in self.pieces.iter(text):
            for k, offset in places:
                _, item, errors = self.items[k]
                start = last + 1 - length - offset
                if (k, start) in tried or k in best and best[k][0] == 0:
                    continue
                tried.add((k, start))
                if len(item) < self.least:
                    if spaced.startswith(f" {item} ", start):
                        best[k] = (0, start, start + len(item))
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[k] = (0, start, start + len(item))
                    continue
                first = max(start - errors, 0)
                distance, end = best_distance(item, text[first:start + len(item) + errors])
                if distance <= errors and (k not in best or distance < best[k][0]):
                    back, size = best_distance(item[::-1], text[first:first + end][::-1])
                    best[k] = (distance, first + end - size, first + end)
        for k, (distance, start, end) in best.items():
            yield self.items[k][0], distance, start, end


def original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Where characters ``start`` to ``end`` of ``plain(text)`` lie in ``text``."""
    folded = [part.casefold() for part in text]
    owner = np.repeat(np.arange(len(text)), [len(part) for part in folded])
    joined, places, at = "".join(folded), [], 0
    for gap in GAP.finditer(joined):
        places += [*range(at, gap.start()), *([gap.start()] if gap.start() else [])]
        at = gap.end()
    places += range(at, len(joined))
    return int(owner[places[start]]), int(owner[places[end - 1]]) + 1


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], error_rate: float,
            least: int) -> Iterator[pa.RecordBatch]:
    finder = ItemFinder(items, error_rate, least)
    for batch in slices(batches, "text"):
        rows = []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            for item, distance, start, end in finder.find(plain(text)):
                rows.append((doc, item, distance, *original_span(text, start, end)))
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5)],
                                         ["doc_id", "item_id", "distance", "start", "end"])


def _passes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    items, size = [], 0
    for row in benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(text_column).alias("text")).toLocalIterator():
        text = plain(row.text)
        if row.id is None or not text:
            continue
        items.append((row.id, text))
        size += len(text)
        if size >= PASS_CHARACTERS:
            yield items
            items, size = [], 0
    if items:
        yield items


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, least: int = 40,
                         id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """Benchmark items that documents contain: (doc_id, item_id, distance, start, end), best match per pair.

    Case, punctuation and spacing do not count. An item may differ from the passage by ``error_rate``
    of its length in inserted, deleted or changed characters. It is cut into one piece more than that
    budget, so one piece must occur unchanged; all pieces are searched in one scan of each text, and
    the passage around a hit is confirmed by edit distance. ``start`` and ``end`` are the passage's
    characters in the document. An item of fewer than ``least`` characters must occur unchanged and as
    whole words, since a small edit makes another text of it.

    The documents are read once per million characters of benchmark text and never shuffled. Items with
    a null id or without a letter or digit are not searched.
    Null and empty documents contain nothing; other columns are ignored; repeated rows match each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "doc_id long, item_id long, distance long, start long, end long"
    found = None
    for items in _passes(benchmark, item_column, item_text_column):
        shared = spark.sparkContext.broadcast(items)
        part = texts.where("text is not null").mapInArrow(
            lambda it, shared=shared: _search(it, shared.value, error_rate, least), schema)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, least: int = 40,
                      text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Rows whose text contains no benchmark item, unchanged; the same test as ``find_benchmark_items``."""
    for items in _passes(benchmark, item_column, item_text_column):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def make_filter(shared=shared):
            finder = ItemFinder(shared.value, error_rate, least)
            return lambda column: [next(finder.find(plain(text)), None) is None for text in column.to_pylist()]

        docs = filter_rows(docs, text_column, make_filter)
    return docs
