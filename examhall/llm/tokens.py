"""Token ids of whole texts, with a memory for chunks that return."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from examhall.llm.text import word_hashes

KNOWN_CHUNKS = 1_000_000
_MARK = ""  # private use: stands between chunks that are encoded in one call
# A run of Latin letters, then a run of signs: two words at most to a tokenizer that passes the probe.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]*")
_SIGNS = re.compile(r"[!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+")
_PROBE = "The idle fox, été! x%%% | don't A1 42. Über-all ab<| (so) ... Fox, ÉTÉ! THE fOX,"


class Encoder:
    """Encodes texts exactly as the tokenizer file does.

    A tokenizer that drops white space and case gives a text the ids of its chunks between spaces, so
    each chunk is encoded once per process and then found by its 64-bit hash. A probe text tells
    whether a tokenizer is of this kind; any other one encodes each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The same vocabulary without the general normalising and splitting, which plain chunks do not need.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()
        self.mark = self._whole(_MARK)
        probe = np.frombuffer(_PROBE.encode(), np.uint8)
        ids, _ = self._in_chunks(probe, np.array([0, len(probe)]))
        self.by_chunk = np.array_equal(ids, self._whole(_PROBE))
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _whole(self, text: str, plain: bool = False) -> np.ndarray:
        tokenizer = self.plain if plain else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_new(self, chunks: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many chunks, one after the other, and their lengths; one call when the marks can be told apart."""
        text = f" {_MARK} ".join([*chunks, ""])
        ids = self._whole(_SIGNS.sub(r" \g<0> ", text.lower()) if plain else text, plain)
        size = len(self.mark)
        at = np.ones(max(len(ids) - size + 1, 0), bool)
        for k in range(size):
            at &= ids[k:len(ids) - size + 1 + k] == self.mark[k]
        ends = np.flatnonzero(at)
        if len(ends) != len(chunks):
            each = [self._whole(chunk) for chunk in chunks]
            return np.concatenate(each), np.array([len(own) for own in each])
        keep = np.ones(len(ids), bool)
        for k in range(size):
            keep[ends + k] = False
        return ids[keep], np.diff(ends, prepend=-size) - size

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        plain = np.array([_PLAIN.fullmatch(chunk) is not None for chunk in chunks])
        for kind in (True, False):
            if (plain == kind).any():
                own = [chunk for chunk, is_plain in zip(chunks, plain.tolist()) if is_plain == kind]
                self._remember(keys[plain == kind], *self._encode_new(own, kind))

    def _remember(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts = np.insert(self.starts, place, starts)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.pool = np.concatenate((self.pool, ids))

    def _in_chunks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, ends, starts = word_hashes(data, bounds, with_starts=True)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_CHUNKS:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            stops = np.append(starts[1:], len(data))
            inner = np.searchsorted(bounds, starts, "right")
            stops = np.minimum(stops, bounds[inner])
            self._learn(keys[new], [raw[a:b].decode() for a, b in
                                    zip(starts[first[new]].tolist(), stops[first[new]].tolist())])
            place = np.searchsorted(self.keys, keys)
        place = place[which]
        lengths = self.lengths[place]
        after = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.pool[np.repeat(self.starts[place] - after[:-1], lengths) + np.arange(after[-1])]
        return ids, after[ends]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data`` (UTF-8, text k between ``bounds[k]`` and ``bounds[k + 1]``) and their bounds."""
        if self.by_chunk:
            return self._in_chunks(data, bounds)
        raw = data.tobytes()
        each = [self._whole(raw[a:b].decode()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return np.concatenate(each), np.cumsum([0, *map(len, each)])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder per process: the tasks of a worker share its vocabulary and what it remembers."""
    return Encoder(tokenizer_json)
