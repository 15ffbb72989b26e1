"""Texts as blocks of numbered words, so that tables about words are joined once per block and not once per occurrence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from examhall.llm.text import SPACES, apart_table, word_hashes

# Text per block: long enough for words to repeat, short enough for a task to hold.
BLOCK_TEXT = 1 << 25
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def block_number(count: int) -> int:
    """A number for this task's block ``count`` that no other task of the stage uses, and a repeated task uses again."""
    return (TaskContext.get().partitionId() << 32) + count


def _cut(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The bytes from each start to its stop, with A-Z as a-z."""
    lengths = stops - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    held = _LOWER[data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(held)])


class WordBlock:
    """The distinct words of a run of texts, and the texts as numbers into them."""

    def __init__(self, apart: bytes = SPACES):
        self.apart, self.size = apart, 0
        self.keys: list[np.ndarray] = []
        self.words: list[pa.Array] = []
        self.items: list[np.ndarray] = []

    def add(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the texts between ``bounds``; returns the bounds of each text in its words, and where words start."""
        hashes, ends, starts = word_hashes(data, bounds, with_starts=True, apart=self.apart)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        closes = np.append(apart_table(self.apart)[data], True)
        closes[bounds] = True
        closing = np.flatnonzero(closes)
        begun = starts[first]
        self.words.append(_cut(data, begun, closing[np.searchsorted(closing, begun + 1)]))
        self.keys.append(keys)
        self.items.append(which.astype(np.int32))
        self.size += len(data)
        return ends, starts

    def close(self) -> tuple[pa.Array, list[np.ndarray]]:
        """All distinct words, and for each ``add`` the word numbers in order."""
        keys = np.concatenate(self.keys)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        parts = np.split(which.astype(np.int32), np.cumsum([len(k) for k in self.keys])[:-1])
        return pa.concat_arrays(self.words).take(pa.array(first)), [part[own] for part, own in zip(parts, self.items)]
