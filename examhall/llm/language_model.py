"""Probability of texts by partial matching: a trie of byte contexts with escapes and symbol exclusion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.llm.blocks import BLOCK_TEXT, WordBlock, block_number
from examhall.llm.scratch import Scratch
from examhall.llm.text import column_bytes, distinct, slices

# Longest context in bytes. A context, the byte after it and the context's length share one 64-bit code.
ORDER = 6
_BLANK, _END = 32, 255  # 255 occurs in no UTF-8 text
ROWS = 100_000
# Nodes of a trie, and distinct words, that a task holds at a time.
PART_NODES, SET_WORDS = 1_000_000, 250_000
# Taken off every count: what a context, or a text so far, leaves to symbols or words that it has not met.
BYTE_DISCOUNT = 0.5
WORD_DISCOUNT = 0.95


def word_places(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of every byte of every word with up to ``ORDER`` bytes before it, and the bounds of each word in them.

    A word is read from the blank before it to the blank after it; the empty word is a text's end.
    """
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets - offsets[0]
    symbols = np.insert(data, ends[1:], np.where(np.diff(ends) > 0, _BLANK, _END).astype(np.uint8)).astype(np.uint64)
    bounds = ends + np.arange(len(ends))
    before = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    codes = symbols.copy()
    for k in range(1, ORDER + 1):
        earlier = np.concatenate((np.zeros(min(k, len(symbols)), np.uint64), symbols[:-k]))
        earlier[before < k] = 0
        earlier[before == k - 1] = _BLANK
        codes |= earlier << np.uint64(8 * k)
    return codes | (np.minimum(before + 1, ORDER).astype(np.uint64) << np.uint64(56)), bounds


def shortened(codes: np.ndarray, order: int) -> np.ndarray:
    """The same bytes after only ``order`` bytes of context."""
    return (codes & np.uint64((1 << 8 * (order + 1)) - 1)) | np.uint64(order << 56)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[first], np.add.reduceat(counts[order], first)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of training words with their counts, added up within the task."""
    held, size = [], 0

    def close() -> Iterator[pa.RecordBatch]:
        codes, counts = _summed(*map(np.concatenate, zip(*held)))
        for at in range(0, len(codes), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(codes[at:at + ROWS].view(np.int64)), pa.array(counts[at:at + ROWS])],
                                             ["code", "copies"])

    for batch in batches:
        if not batch.num_rows:
            continue
        codes, bounds = word_places(batch.column("word"))
        copies = np.repeat(batch.column("copies").to_numpy(), np.diff(bounds))
        top = codes >> np.uint64(56)
        for k in range(ORDER + 1):
            own = top >= k
            held.append(_summed(shortened(codes[own], k), copies[own]) if own.any() else (codes[:0], copies[:0]))
            size += len(held[-1][0])
        if size > 4_000_000:
            yield from close()
            held, size = [], 0
    if held:
        yield from close()


class ContextTrie:
    """Counts of the symbols seen after each context of up to ``ORDER`` bytes.

    The symbols after a context were all seen after its shorter form too. So when a context lacks a
    symbol and the next shorter one is asked, all of the former's symbols are excluded there, and what
    they weigh there (``excluded``) is known beforehand.
    """

    def __init__(self, codes: np.ndarray, copies: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.copies = codes[order], copies[order].astype(np.float64)
        of = self.codes >> np.uint64(8)
        starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))[:len(codes)]
        self.contexts = of[starts]
        if len(codes):
            self.total = np.add.reduceat(self.copies, starts)
            self.kinds = np.diff(np.append(starts, len(codes))).astype(np.float64)
            weight = np.zeros(len(codes))
            orders = self.codes >> np.uint64(56)
            for k in range(1, ORDER + 1):
                own = np.flatnonzero(orders == k)
                weight[own] = self.copies[np.searchsorted(self.codes, shortened(self.codes[own], k - 1))]
            self.excluded = np.add.reduceat(weight, starts)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each code's last byte after the bytes before it."""
        found, gone, kinds = np.zeros(len(codes)), np.zeros(len(codes)), np.zeros(len(codes))
        left = np.arange(len(codes))
        for k in range(ORDER, -1, -1) if len(self.codes) else []:
            asked = left[codes[left] >> np.uint64(56) >= k]
            own = shortened(codes[asked], k)
            context, known = self._find(self.contexts, own >> np.uint64(8))
            asked, own, context = asked[known], own[known], context[known]
            new = self.kinds[context] - kinds[asked]
            mass = self.total[context] - gone[asked]
            node, seen = self._find(self.codes, own)
            found[asked[seen]] += np.log10((self.copies[node[seen]] - BYTE_DISCOUNT) / mass[seen])
            # Where every symbol is excluded, the escape is certain.
            escape = ~seen & (new > 0)
            found[asked[escape]] += np.log10(BYTE_DISCOUNT * new[escape] / mass[escape])
            gone[asked], kinds[asked] = self.excluded[context], self.kinds[context]
            done = np.zeros(len(codes), bool)
            done[asked[seen]] = True
            left = left[~done[left]]
        found[left] -= np.log10(256 - kinds[left])
        return found


def count_nodes(words: DataFrame) -> DataFrame:
    """Every trie node of the training words (word, copies): (code, copies)."""
    return words.where("copies > 0").mapInArrow(_nodes, "code long, copies long").groupBy("code").agg(F.sum("copies").alias("copies"))


def read_trie(counted: DataFrame) -> ContextTrie:
    """The trie of counted nodes, held by the caller."""
    table = counted.toArrow()
    return ContextTrie(table.column("code").to_numpy().view(np.uint64), table.column("copies").to_numpy())


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, and each block's distinct words with their copies in training texts."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                        ("items", pa.binary()), ("item", pa.int32()), ("word", pa.binary()), ("copies", pa.int64())])

    def row(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                           for f in schema], schema=schema)

    def close(number: int) -> Iterator[pa.RecordBatch]:
        words, parts = block.close()
        copies, texts = np.zeros(len(words) + 1, np.int64), 0
        for (ids, sizes, learn), items in zip(held, parts):
            yield row(1, block=[number], ids=[ids], sizes=[sizes], items=[items.astype("<i4").tobytes()])
            copies[:-1] += np.bincount(items[np.repeat(learn, sizes)], minlength=len(words))
            texts += int(learn.sum())
        copies[-1] = texts
        words = pa.concat_arrays([words, pa.array([b""], pa.large_binary())])  # the end of a text counts as a word
        for at in range(0, len(words), ROWS):
            size = len(words[at:at + ROWS])
            yield row(size, block=np.full(size, number), item=np.arange(at, at + size), word=words[at:at + ROWS].cast(pa.binary()),
                      copies=copies[at:at + size])

    made, block, held = 0, WordBlock(), []
    for batch in slices(batches, "text"):
        ends, _ = block.add(*column_bytes(batch.column("text")))
        held.append((batch.column("id"), np.diff(ends), np.array(batch.column("learn").to_pylist(), bool)))
        if block.size >= BLOCK_TEXT:
            yield from close(block_number(made))
            made, block, held = made + 1, WordBlock(), []
    if held:
        yield from close(block_number(made))


def _weigh(batches: Iterator[pa.RecordBatch], trie: ContextTrie) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            codes, bounds = word_places(batch.column("word"))
            kinds, which = np.unique(codes, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("copies"), pa.array(np.add.reduceat(trie.log10(kinds)[which], bounds[:-1]))],
                ["word", "copies", "log"])


def _set_places(words: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of a set of words, each one's part of the trie, and the words as numbers into the codes."""
    codes, bounds = word_places(pa.concat_arrays(words.column("word").cast(pa.large_binary()).chunks))
    kinds, which = np.unique(codes, return_inverse=True)
    return kinds, (kinds >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int64) % parts, which, bounds


def _ask(words: pa.Table, parts: int) -> pa.Table:
    kinds, part, _, _ = _set_places(words, parts)
    asked = distinct(part)
    return pa.table([pa.array(np.full(len(asked), words.column("set")[0].as_py())), pa.array(asked),
                     pa.array([kinds[part == p].tobytes() for p in asked], pa.binary())], ["set", "part", "codes"])


def _answer(asked: pa.Table, nodes: pa.Table, low: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Log10 probabilities of the codes that the sets ask of one part of the trie."""
    trie = ContextTrie(np.concatenate((low[0], nodes.column("code").to_numpy().view(np.uint64))),
                       np.concatenate((low[1], nodes.column("copies").to_numpy())))
    logs = [trie.log10(np.frombuffer(codes.as_py(), np.uint64)).tobytes() for codes in asked.column("codes")]
    return pa.table([asked.column("set"), asked.column("part"), pa.array(logs, pa.binary())], ["set", "part", "logs"])


def _add_up(words: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    kinds, part, which, bounds = _set_places(words, parts)
    logs = np.empty(len(kinds))
    for p, own in zip(answers.column("part").to_pylist(), answers.column("logs")):
        logs[part == p] = np.frombuffer(own.as_py(), np.float64)
    return pa.table([words.column("word"), words.column("copies"), pa.array(np.add.reduceat(logs[which], bounds[:-1]))], ["word", "copies", "log"])


def weigh_by_parts(words: DataFrame, counted: DataFrame, part_nodes: int) -> DataFrame:
    """Log10 probability of each word (word, copies, log) by a trie that is never held whole.

    A context and all its shorter forms of two bytes or more end in the same two bytes, so these choose a node's part.
    The levels above, of one byte of context at most, have 65,792 nodes at most and belong to every part. Words are
    taken in sets: each set asks every part once for its distinct codes.
    """
    parts = 2 * (counted.count() // (2 * part_nodes)) + 1  # odd, so that both bytes count
    sets = words.count() // SET_WORDS + 1
    order = F.shiftrightunsigned("code", 56)
    table = counted.where(order < 2).toArrow()
    low = words.sparkSession.sparkContext.broadcast((table.column("code").to_numpy().view(np.uint64), table.column("copies").to_numpy()))
    nodes = counted.where(order >= 2).withColumn("part", F.shiftrightunsigned("code", 8).bitwiseAND(F.lit(0xFFFF)) % parts)
    named = words.select(F.pmod(F.xxhash64("word"), F.lit(sets)).alias("set"), "word", "copies")
    asked = named.groupBy("set").applyInArrow(lambda own: _ask(own, parts), "set long, part long, codes binary")
    answers = asked.groupBy("part").cogroup(nodes.groupBy("part")).applyInArrow(
        lambda own, trie: _answer(own, trie, low.value), "set long, part long, logs binary")
    return named.groupBy("set").cogroup(answers.groupBy("set")).applyInArrow(
        lambda own, logs: _add_up(own, logs, parts), "word binary, copies long, log double")


def _adapted(items: np.ndarray, text: np.ndarray, sizes: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, where a word counts by its copies so far in the text and by the trie.

    ``logs`` has the trie's value of each word, the last one of a text's end.
    """
    first = np.cumsum(sizes) - sizes
    keys = text * len(logs) + items
    order = np.argsort(keys, kind="stable")
    runs = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))[:len(keys)]
    copies = np.empty(len(keys), np.int64)
    copies[order] = np.arange(len(keys)) - np.repeat(runs, np.diff(np.append(runs, len(keys))))
    new = np.concatenate(([0], np.cumsum(copies == 0)))
    kinds = new[:-1] - np.repeat(new[first], sizes)
    before = np.maximum(np.arange(len(keys)) - np.repeat(first, sizes), 1)
    escape = WORD_DISCOUNT * kinds / before
    own = logs[items]
    values = own + np.log10(np.where(kinds > 0, escape, 1))
    seen = copies > 0
    values[seen] = np.log10((copies[seen] - WORD_DISCOUNT) / before[seen] + escape[seen] * 10 ** own[seen])
    last = WORD_DISCOUNT * (new[first + sizes] - new[first]) / np.maximum(sizes, 1)
    return np.bincount(text, values, len(sizes)) + logs[-1] + np.log10(np.where(sizes > 0, last, 1))


def _total(texts: pa.Table, words: pa.Table, tokens: int, kinds: int) -> pa.Table:
    """Sums over the words of each text of one block; the last word number is the end of a text."""
    place = words.column("item").to_numpy()
    copies, logs = np.zeros(len(place)), np.zeros(len(place))
    copies[place], logs[place] = words.column("copies").to_numpy(), words.column("log").to_numpy()
    values = [np.ones(len(place)), copies > 0, np.log10((copies + 0.5) / (tokens + 0.5 * (kinds + 1)))]
    out = []
    for ids, sizes, items in zip(*(texts.column(c) for c in ("ids", "sizes", "items"))):
        items, sizes = np.frombuffer(items.as_py(), "<i4"), sizes.values.to_numpy()
        text = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(text, value[items], len(sizes)) + value[-1] for value in values]
        out.append(pa.table([ids.values, sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2],
                             _adapted(items, text, sizes, logs)],
                            ["id", "n_tokens", "n_known", "base_score", "score"]))
    return pa.concat_tables(out)


def text_probabilities(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
                       nodes: int = 4_000_000) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows that ``learn`` selects:
    (id, n_tokens, n_known, train_tokens, base_score, score).

    A text (A-Z lower-cased) is its words between white space and one end, which counts as a token.
    ``base_score`` takes each token by its frequency in the training texts, with 0.5 added. ``score`` predicts
    the text byte by byte. The longest context of up to ``ORDER`` bytes since the last blank that was met in
    training is asked first; if it never met the byte, an escape (the likelier, the more kinds of symbols the
    context met) leads to the next shorter one, where the symbols ruled out so far are excluded. The model also
    adapts to the text: a word counts by its copies so far in it, and what their discount leaves goes to the trie.

    Each distinct word is counted and scored once. Texts are stored in blocks as word numbers, and each block
    joins only its own distinct words. The trie is counted over all training texts. Up to ``nodes`` nodes are sent
    to the workers whole; a larger trie stays distributed, and the words are joined with its parts. Both ways give
    the same probabilities.

    Null and empty texts are only an end. Repeated rows are scored, and learned, each. Ids may be null.
    Other columns are ignored; no rows give no rows; without training rows all bytes are equally likely.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    numbered = scratch.store(texts.mapInArrow(_number, "block long, ids array<long>, sizes array<int>, items binary, "
                                                       "item int, word binary, copies long"), "numbered", "zstd")
    own = numbered.where("word is not null")
    words = scratch.store(own.groupBy("word").agg(F.sum("copies").alias("copies")), "words")
    tokens, kinds = words.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count(F.when(F.col("copies") > 0, 1))).first()
    counted = scratch.store(count_nodes(words), "nodes")
    if counted.count() <= nodes:
        trie = spark.sparkContext.broadcast(read_trie(counted))
        scratch.drop("nodes")
        weighed = words.mapInArrow(lambda it: _weigh(it, trie.value), "word binary, copies long, log double")
    else:
        weighed = weigh_by_parts(words, counted, min(nodes, PART_NODES))
    known = own.select(F.col("block").alias("of"), "item", "word").join(weighed, "word").drop("word")
    parts = numbered.where("items is not null").select("block", "ids", "sizes", "items")
    return (parts.groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(lambda left, right: _total(left, right, tokens, kinds),
                          "id long, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
