"""Toxicity scores from a learned lexicon that also catches misspelled terms and weighs their context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.llm.samples import labelled_sample
from examhall.llm.text import WordMemory, column_bytes, distinct, filter_rows, slices, word_hashes

WORDS = re.compile(r"[^\W\d_]+")
STEMS = range(4, 10)
END = "."  # ends a word that is too short for a stem, so that it stands for itself alone
WINDOW = 5
QUOTED = 0.2
# Words that mention a term instead of using it, and signs that open or close a quotation.
MENTION = re.compile(r"\b(?:said|says|quote[ds]?|quoting|word|words|term|insult|insults|called|slur|means|"
                     r"dit|mot|citation|insulte|wort|zitat|sagte|palabra|dijo|cita|insulto)\b", re.IGNORECASE)
QUOTES = re.compile(r"[\"“”„«»‘]")


@dataclass
class ToxicLexicon:
    """Term stems with the chance that a text is toxic when a word starts with the stem, exactly or with one error."""

    stems: list[str]
    exact: list[float]
    near: list[float] = field(default_factory=list)


class LexiconAutomaton:
    """The Levenshtein automaton of a word, intersected with a trie of stems.

    A state is the set of trie nodes that the letters read so far can stand for with at most one error.
    States and their transitions are made when first met and kept, so reading a word costs one lookup
    per letter, and stops as soon as no stem is left within reach.
    """

    def __init__(self, stems: list[str], shortest_near: int = 5):
        self.next: list[dict[str, int]] = [{}]
        self.stem: list[int] = [-1]
        self.depth: list[int] = [0]
        for k, stem in enumerate(stems):
            node = 0
            for letter in stem:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.stem.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = self.next[node][letter]
            self.stem[node] = k
        self.shortest_near = shortest_near
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state with these nodes and their errors, with stems' missing letters skipped."""
        for node in [n for n, errors in nodes.items() if errors == 0]:
            for child in self.next[node].values():
                nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(errors, self.stem[node]) for node, errors in key if self.stem[node] >= 0
                    and (errors == 0 or self.depth[node] >= self.shortest_near)]
            self.found.append(min(ends, default=None))
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, errors in self.states[state]:
            ways = [(child, errors + (own != letter)) for own, child in self.next[node].items()]
            for to, cost in [*ways, (node, errors + 1)]:
                if cost <= 1 and cost < reached.get(to, 2):
                    reached[to] = cost
        self.moves[state][letter] = self._state(reached) if reached else -1
        return self.moves[state][letter]

    def match(self, word: str) -> tuple[int, int] | None:
        """(errors, stem number) of the best stem that the word starts with, or None."""
        state, best = self.start, None
        for letter in word + END:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                break
            if self.found[state] and (best is None or self.found[state] < best):
                best = self.found[state]
                if best[0] == 0:
                    break
        return best


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stems of each text's distinct words, counted by label within the task.

    ``family`` is shared by most edited copies of one text, and only one text of a family counts.
    """
    for batch in slices(batches, "text"):
        words, ends = word_hashes(*column_bytes(batch.column("text")))
        families = [int(distinct(words[a:b])[:3].sum().view(np.int64)) for a, b in zip(ends[:-1], ends[1:])]
        stems = [sorted({w[:n] for w in set(WORDS.findall(text.lower())) for n in STEMS if len(w) >= n}
                        | {w + END for w in set(WORDS.findall(text.lower())) if len(w) < STEMS.start})
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(families, pa.int64()),
                                          pa.array(stems, pa.list_(pa.string()))], ["label", "family", "stems"])


def choose_stems(toxic: dict[str, int]) -> list[str]:
    """Of nested stems with much the same count keep the longest, and of its own extensions none."""
    longer = Counter()
    for stem, count in toxic.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], count)
    kept: set[str] = set()
    for stem in sorted(toxic, key=len):
        if longer[stem] < 0.95 * toxic[stem] and not any(stem[:n] in kept for n in STEMS if n < len(stem)):
            kept.add(stem)
    return sorted(kept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, least: int = 5,
                 share: float = 0.01) -> ToxicLexicon:
    """Learn the lexicon from ``docs`` (id, text) with ``labels`` (id, label 0 or 1), ``per_label`` of each at most.

    A stem is a term when ``least`` texts and a ``share`` of the toxic texts hold it and 19 of 20 texts
    that hold it are toxic. How far words with one error point to toxic texts is then measured on the
    same sample. Words of under four letters are terms as a whole. Only stems of five letters or more are found
    with an error, since one letter makes another word of a shorter one. Rows with a null id, text or label are not
    used; no toxic rows give an empty lexicon.
    """
    sample = labelled_sample(docs.where("text is not null"), labels, per_label)
    sample = sample.select(F.col("label").cast("int").alias("label"), "text")
    counted = sample.mapInArrow(_stems, "label int, family long, stems array<string>") \
        .groupBy("family", "label").agg(F.max("stems").alias("stems"))
    texts = {r.label: r["count"] for r in counted.groupBy("label").count().collect()}
    bar = max(least, share * texts.get(1, 0))
    balance = texts.get(1, 0) / max(texts.get(0, 0), 1)
    found = (counted.select("label", F.explode("stems").alias("stem")).groupBy("stem")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .where((F.col("toxic") >= bar) & (F.col("clean") * balance <= 0.05 * F.col("toxic"))).collect())
    toxic = {r.stem: r.toxic for r in found}
    clean = {r.stem: r.clean * balance for r in found}
    stems = choose_stems(toxic)
    lexicon = ToxicLexicon(stems, [(toxic[s] + 0.5) / (toxic[s] + clean[s] + 1) for s in stems], [0.0] * len(stems))
    if stems:
        pairs = sample.mapInArrow(lambda it: _near_hits(it, stems), "label int, stem int") \
            .groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()
        seen = {r.stem: (r.toxic, r.clean * balance) for r in pairs}
        for k in range(len(stems)):
            a, b = seen.get(k, (0, 0))
            lexicon.near[k] = (a + 1.5) / (a + b + 2)
    return lexicon


def _near_hits(batches: Iterator[pa.RecordBatch], stems: list[str]) -> Iterator[pa.RecordBatch]:
    """Stems met with one error in texts that hold no exact term, and in clean texts."""
    automaton = LexiconAutomaton(stems)
    for batch in slices(batches, "text"):
        labels, hits = [], []
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            found = {automaton.match(word) for word in set(WORDS.findall(text.lower()))} - {None}
            if label == 0 or all(errors for errors, _ in found):
                own = {stem for errors, stem in found if errors}
                labels += [label] * len(own)
                hits += own
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(hits, pa.int32())], ["label", "stem"])


class ToxicityScorer:
    """Scores text columns; remembers what the automaton said about each word."""

    def __init__(self, lexicon: ToxicLexicon):
        automaton = LexiconAutomaton(lexicon.stems)
        self.chances = np.array([0.0, *lexicon.exact, *[p if p >= 0.7 else 0.0 for p in lexicon.near]])

        def term(chunk: str) -> int:
            best = min(filter(None, map(automaton.match, WORDS.findall(chunk.lower()))), default=None)
            code = 1 + best[1] + len(lexicon.stems) * best[0] if best else 0
            return code if self.chances[code] else 0

        self.memory = WordMemory(term)

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Chance of abuse and number of terms of each text."""
        data, bounds = column_bytes(column)
        terms, ends, starts = self.memory.look_up(data, bounds)
        spared, hits = np.zeros(len(column)), np.zeros(len(column), np.int64)
        at = np.flatnonzero(terms)
        rows = np.searchsorted(ends, at, "right") - 1
        for word, row in zip(at.tolist(), rows.tolist()):
            first, last = max(word - WINDOW, ends[row]), word + WINDOW + 1
            stop = starts[last] if last < ends[row + 1] else bounds[row + 1]
            before = data[starts[first]:starts[word]].tobytes().decode()
            after = data[starts[word]:stop].tobytes().decode()
            chance = self.chances[terms[word]] * context_weight(before, after)
            spared[row] += np.log1p(-min(chance, 0.999))
            hits[row] += 1
        return np.abs(np.expm1(spared)), hits


def _score(batches: Iterator[pa.RecordBatch], lexicon: ToxicLexicon) -> Iterator[pa.RecordBatch]:
    scorer = ToxicityScorer(lexicon)
    for batch in slices(batches, "text"):
        scores, hits = scorer.score(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(hits)], ["id", "score", "terms"])


def context_weight(before: str, after: str) -> float:
    """1 for a term in plain use, less when it is quoted or mentioned: signs on both sides, or a mention and a sign."""
    word, _, rest = after.partition(" ")
    opened = bool(QUOTES.search(before) or QUOTES.match(word))
    closed = bool(QUOTES.search(word[1:]) or QUOTES.search(rest))
    mentioned = bool(MENTION.search(before) or MENTION.search(rest))
    return QUOTED if opened and closed or mentioned and (opened or closed) else 1.0


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Toxicity of every whole text: (id, score, terms), one row per input row.

    Each hit counts with its term's chance, lowered when the words around it quote or mention the term;
    the score is the chance that at least one hit is abuse. Null and empty texts and texts without a hit
    score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(lambda it: _score(it, shared.value), f"id {kind}, score double, terms long") \
        .withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, lexicon: ToxicLexicon, limit: float = 0.5, text_column: str = "text") -> DataFrame:
    """Rows whose text scores below ``limit``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def make_filter():
        scorer = ToxicityScorer(shared.value)
        return lambda column: scorer.score(column)[0] < limit

    return filter_rows(docs, text_column, make_filter)
