"""Pack tokenised documents into sequences of fixed capacity by hierarchical best fit."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.llm.scratch import Scratch
from examhall.llm.text import column_bytes, slices
from examhall.llm.tokens import shared_encoder

SEPARATOR = 0
PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("ids", pa.binary())])
BIN_DDL = "fill int, pieces array<struct<doc_id:bigint,piece:int,ids:binary>>"
# Tokens that one task packs together: thousands of sequences, enough for a near-perfect fit.
TOKENS_PER_TASK = 1 << 23
BINS_AT_ONCE = 1000


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each item, largest first, goes to the fullest open bin that still takes it."""
    open_bins: dict[int, list[list[int]]] = {}
    rooms: list[int] = []  # the distinct free spaces of open bins, sorted; at most ``capacity`` of them
    closed = []

    def put(room: int, members: list[int]) -> None:
        if room == 0:
            closed.append(members)
            return
        if room not in open_bins:
            bisect.insort(rooms, room)
            open_bins[room] = []
        open_bins[room].append(members)

    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect.bisect_left(rooms, size)
        if at == len(rooms):
            put(capacity - size, [item])
            continue
        room = rooms[at]
        members = open_bins[room].pop()
        if not open_bins[room]:
            del open_bins[room], rooms[at]
        members.append(item)
        put(room - size, members)
    return closed + [members for own in open_bins.values() for members in own]


def _merge(waiting: list[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack waiting bins together. Pieces are moved as columns; no object is made per piece."""
    if not waiting:
        return
    bins = pa.Table.from_batches(waiting).combine_chunks()
    fill = bins.column("fill").to_numpy()
    packed = best_fit(fill, capacity)
    for start in range(0, len(packed), BINS_AT_ONCE):
        part = packed[start:start + BINS_AT_ONCE]
        members = np.concatenate(part)
        first = np.concatenate(([0], np.cumsum([len(own) for own in part])))
        pieces = bins.column("pieces").take(pa.array(members)).combine_chunks()
        ends = np.concatenate(([0], np.cumsum(pieces.value_lengths().to_numpy())))
        yield pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(fill[members], first[:-1]), pa.int32()),
                                          pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pieces.flatten())], ["fill", "pieces"])


def _packed(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Full bins as they are; the others packed together whenever enough of them wait."""
    waiting, tokens = [], 0
    for batch in batches:
        full = np.equal(batch.column("fill").to_numpy(), capacity)
        if full.any():
            yield batch.filter(pa.array(full))
        waiting.append(batch.filter(pa.array(~full)))
        tokens += int(batch.column("fill").to_numpy()[~full].sum())
        if tokens >= TOKENS_PER_TASK:
            yield from _merge(waiting, capacity)
            waiting, tokens = [], 0
    yield from _merge(waiting, capacity)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Cut documents into pieces, each a bin of its own."""
    encoder = shared_encoder(tokenizer)
    for batch in slices(batches, "text"):
        ids, ends = encoder.encode(*column_bytes(batch.column("text")))
        ids = np.insert(ids, ends[1:], SEPARATOR).astype("<u4")
        ends = ends + np.arange(len(ends))
        counts = -(-np.diff(ends) // capacity)
        row = np.repeat(np.arange(len(counts)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        bounds = np.append(ends[row] + piece * capacity, len(ids))
        held = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
        pieces = pa.StructArray.from_arrays([batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), held], fields=list(PIECE))
        yield pa.RecordBatch.from_arrays([pa.array(np.diff(bounds), pa.int32()),
                                          pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1), pa.int32()), pieces)], ["fill", "pieces"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, slack: int = 8,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of ``capacity`` tokens: (id, piece, start, length, ids, sequence_id, offset).

    ``tokenizer`` is the content of a tokenizer file. A document is its token ids and one separator
    (id 0), so a null or empty text is one separator. Documents longer than a sequence are cut into
    full pieces and a rest. ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers;
    ``offset`` is its place in its sequence, without gaps.

    Each input partition packs its own pieces by best fit and lets go of bins with at most ``slack``
    free tokens. Bins with more room become the items of the next round, in fewer partitions, until
    one task holds the rest or a round saves next to nothing (bins over half full with nothing small
    left to add). A bin carries its pieces with it, so no round needs a join, and a task holds a
    bounded number of bins at a time.

    Repeated rows are packed once each; null ids stay null; other columns are ignored; no rows give
    no rows.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    bins = scratch.store(texts.mapInArrow(lambda it: _packed(_encode(it, tokenizer, capacity), capacity), BIN_DDL), "round-0")
    done = [bins.where(F.col("fill") >= capacity - slack)]
    rest, before, turn = bins.where(F.col("fill") < capacity - slack), None, 0
    while True:
        count, tokens = rest.agg(F.count("*"), F.sum("fill")).first()
        least = -(-(tokens or 0) // capacity)
        last = before is not None and (before[1] == 1 or count > 0.99 * before[0])
        if last or count <= max(least, 1):
            done.append(rest)
            break
        turn += 1
        # As few tasks as these bins fill: each round mixes the leftovers of several earlier tasks.
        tasks = max(1, -(-tokens // TOKENS_PER_TASK))
        before = (count, tasks)
        bins = scratch.store(rest.repartition(tasks).mapInArrow(lambda it: _packed(it, capacity), BIN_DDL),
                             f"round-{turn}")
        done.append(bins.where(F.col("fill") >= capacity - slack))
        rest = bins.where(F.col("fill") < capacity - slack)
    packed = done[0]
    for part in done[1:]:
        packed = packed.unionByName(part)
    # The smallest (document, piece) of a bin cannot name it when rows repeat, so sequences are numbered as stored rows.
    pieces = packed.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces") \
        .select("sequence_id", F.expr("transform(pieces, p -> cast(length(p.ids) / 4 as int))").alias("sizes"),
                F.posexplode("pieces").alias("at", "p"))
    length = F.expr("sizes[at]").cast("long")
    return pieces.select(
        F.col("p.doc_id").alias(id_column), F.col("p.piece").alias("piece"),
        (F.col("p.piece").cast("long") * capacity).alias("start"), length.alias("length"), F.col("p.ids").alias("ids"),
        "sequence_id",
        F.expr("aggregate(slice(sizes, 1, at), 0L, (a, x) -> a + x)").alias("offset"))
