"""Whole-column text helpers for Arrow batches: bounded slices, word hashes, shingles and n-gram codes.

Everything here works on the bytes of many texts at once with numpy, so no Python object is made per
word. Texts are never cut: a slice holds whole texts, and one very long text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Text and rows that are worked on at a time; temporary arrays take some ten times the text.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1000
BLOCK_BYTES = 1 << 19
SPACES = b" \t\n\x0b\x0c\r"
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15
_tables: dict[object, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any bits of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = column_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), start + SLICE_ROWS, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    # Workers serve many tasks; what this one's batches took goes back to the system.
    pa.default_memory_pool().release_unused()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of each row in them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def apart_table(apart: bytes = SPACES) -> np.ndarray:
    """For each byte value, whether it stands between words."""
    if ("apart", apart) not in _tables:
        made = np.zeros(256, bool)
        made[list(apart)] = True
        _tables["apart", apart] = made
    return _tables["apart", apart]


def _values(apart: bytes) -> np.ndarray:
    """A random odd number per byte value; A-Z count as a-z, and bytes between words as nothing."""
    if ("values", apart) not in _tables:
        made = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        made[65:91] = made[97:123]
        made[apart_table(apart)] = 0
        _tables["values", apart] = made
    return _tables["values", apart]


def _powers(name: str, size: int) -> np.ndarray:
    """Powers of the hash's base or their inverses: kept for a common block, made anew for a longer word."""
    if size <= BLOCK_BYTES and name in _tables:
        return _tables[name]
    made = np.full(max(size, BLOCK_BYTES), _BASE if name == "powers" else pow(_BASE, -1, 1 << 64), np.uint64)
    made[0] = 1
    made = np.multiply.accumulate(made)
    if size <= BLOCK_BYTES:
        _tables[name] = made
    return made


def word_hashes(data: np.ndarray, bounds: np.ndarray, with_starts: bool = False,
                apart: bytes = SPACES) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all words in order, and the bounds of each text in them; on request also where words start.

    Words are runs of bytes other than those in ``apart``, by default blank, tab, line feed, vertical tab,
    form feed and carriage return; A-Z count as a-z. A text's end also ends its last word.
    """
    space = apart_table(apart)[data]
    begins = np.concatenate(([True], space[:-1]))
    inner = bounds[1:-1]
    begins[inner[inner < len(data)]] = True
    starts = np.flatnonzero(begins[:len(data)] & ~space)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        stop = max(int(np.searchsorted(starts, first + BLOCK_BYTES)) - 1, done + 1)
        if stop == len(starts) - 1 and len(data) - first <= BLOCK_BYTES:
            stop = len(starts)
        last = starts[stop] if stop < len(starts) else len(data)
        own = starts[done:stop] - first
        terms = _values(apart)[data[first:last]] * _powers("powers", last - first)[:last - first]
        hashes[done:stop] = np.add.reduceat(terms, own) * _powers("inverses", last - first)[own]
        done = stop
    found = mix(hashes), np.searchsorted(starts, bounds)
    return (*found, starts) if with_starts else found


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by sorting: on arrays of this kind faster than a hash table."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; fewer words are one shingle, no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:len(words) - width + 1 + k] + np.uint64(k + 1))
    return distinct(runs)


def gram_codes(data: np.ndarray, bounds: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A ``bits``-wide hash of the ``n`` bytes from each position on; 2**bits where they would pass the text's end."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)).astype(np.uint32) | np.uint32(1)
    codes = data * factors[0]
    for k in range(1, n):
        codes[:-k] += data[k:] * factors[k]
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - bits)
    for k in range(1, n):
        past = bounds[1:] - k
        codes[past[past >= 0]] = 1 << bits
    return codes


def text_means(values: np.ndarray, bounds: np.ndarray, valid: np.ndarray | None = None) -> np.ndarray:
    """Mean of ``values`` in each text, over valid places; 0 for a text without any."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    count = np.diff(bounds) if valid is None else np.diff(np.concatenate(([0], np.cumsum(valid)))[bounds])
    return np.diff(total[bounds]) / np.maximum(count, 1)


class WordMemory:
    """Remembers a number per distinct word, so that a slow function sees each word once per process."""

    def __init__(self, compute, limit: int = 4_000_000):
        self.compute, self.limit = compute, limit
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of every word, the bounds of each text in them, and where the words start."""
        hashes, ends, starts = word_hashes(data, bounds, with_starts=True)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.__init__(self.compute, self.limit)
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[place] != keys
        new |= place == len(self.keys)
        if new.any():
            at = first[new]
            stops = np.minimum(np.append(starts[1:], len(data))[at], bounds[np.searchsorted(bounds, starts[at], "right")])
            raw = data.tobytes()
            made = [self.compute(raw[a:b].decode()) for a, b in zip(starts[at].tolist(), stops.tolist())]
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.values = np.insert(self.values, place[new], made)
            place = np.searchsorted(self.keys, keys)
        return self.values[place][which], ends, starts


def filter_rows(docs: DataFrame, column: str, make_filter: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """Rows of ``docs`` whose text passes, with all their columns and without a join.

    ``make_filter`` runs once per task and returns a function from a text column to a boolean per row.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make_filter()
        for batch in slices(batches, column):
            yield batch.filter(pa.array(passes(batch.column(column)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
