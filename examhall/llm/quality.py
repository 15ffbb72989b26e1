"""Text quality from supervised subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.llm.samples import labelled_sample
from examhall.llm.text import column_bytes, filter_rows, gram_codes, slices, text_means, word_hashes

BITS = 11
KINDS = ("word", "word pair", "3 bytes", "4 bytes")
SIZE = len(KINDS) << BITS
# Score from which a text counts as good.
GOOD = 0.7


@dataclass
class QualityModel:
    """``vectors``: one learned vector per hashed feature; ``output``, ``bias``: the softmax layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the hashed codes of a text column and the bounds of each text in them.

    Code 2**BITS stands for no feature. A word that follows itself is one and the same word pair
    whatever the word, so that repetition can be learned from any text.
    """
    words, ends = word_hashes(data, bounds)
    yield (words >> np.uint64(64 - BITS)).astype(np.int64), ends
    pairs = ((words[:-1] * np.uint64(3) + words[1:] * np.uint64(5)) >> np.uint64(64 - BITS)).astype(np.int64)
    pairs[words[:-1] == words[1:]] = 0
    pairs = np.append(pairs, 1 << BITS)[:len(words)]
    pairs[ends[1:][np.diff(ends) > 0] - 1] = 1 << BITS
    yield pairs, ends
    for n in (3, 4):
        yield gram_codes(data, bounds, n, BITS), bounds


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the shares of its features, kind by kind."""
    for batch in slices(batches, "text"):
        data, bounds = column_bytes(batch.column("text"))
        bags = np.zeros((batch.num_rows, len(KINDS), (1 << BITS) + 1), np.float32)
        for k, (codes, ends) in enumerate(features(data, bounds)):
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            np.add.at(bags, (row, k, codes), 1)
        bags = bags[:, :, :-1]
        bags /= np.maximum(bags.sum(2, keepdims=True), 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([b.astype(np.float16).tobytes() for b in bags], pa.binary())],
            ["label", "bag"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2500, width: int = 16, passes: int = 30,
                rate: float = 20.0) -> QualityModel:
    """Learn from a sample of ``docs`` (id, text) with ``labels`` (id, label 0 or 1), ``per_label`` of each at most.

    A text is the mean of its feature vectors, kind by kind; a softmax layer turns it into the chance of
    label 1. Both are learned together by stochastic gradient descent in numpy. Each label weighs as
    much as it does among the labelled rows sampled. Rows with a null id, text or label are not used.
    """
    sample = labelled_sample(docs.where("text is not null"), labels, per_label)
    rows = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(_bags, "label int, bag binary")
    rows = sorted(rows.collect(), key=lambda r: (r.label, r.bag))
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (SIZE, width)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    if not rows:
        return QualityModel(vectors, output * 0, bias)
    x = np.frombuffer(b"".join(r.bag for r in rows), np.float16).reshape(len(rows), SIZE)
    y = np.eye(2, dtype=np.float32)[[r.label for r in rows]]
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        order = rng.permutation(len(rows))
        for start in range(0, len(order), 32):
            own = order[start:start + 32]
            bag = x[own].astype(np.float32)
            hidden = bag @ vectors
            wrong = (softmax(hidden @ output + bias) - y[own]) / len(own)
            back = wrong @ output.T
            output -= 0.05 * step * hidden.T @ wrong
            bias -= 0.05 * step * wrong.sum(0)
            vectors -= step * (bag.T @ back)
    return QualityModel(vectors, output, bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


class QualityScorer:
    """Scores text columns. The output layer is linear, so one number per feature stands for its vector."""

    def __init__(self, model: QualityModel):
        each = model.vectors @ (model.output[:, 1] - model.output[:, 0])
        self.each = np.pad(each.reshape(len(KINDS), -1), ((0, 0), (0, 1)))
        self.bias = float(model.bias[1] - model.bias[0])

    def score(self, column: pa.Array) -> np.ndarray:
        data, bounds = column_bytes(column)
        margin = np.full(len(column), self.bias)
        for own, (codes, ends) in zip(self.each, features(data, bounds)):
            margin += text_means(own[codes], ends, codes < 1 << BITS)
        return 1 / (1 + np.exp(-margin))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    scorer = QualityScorer(model)
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scorer.score(batch.column("text")))],
                                         ["id", "score"])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Chance that each whole text is of good quality: (id, score), one row per input row.

    Null and empty texts have no features and get the model's base rate. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(lambda it: _score(it, shared.value), f"id {kind}, score double") \
        .withColumnRenamed("id", id_column)


def drop_poor(docs: DataFrame, model: QualityModel, limit: float = GOOD, text_column: str = "text") -> DataFrame:
    """Rows whose text scores ``limit`` or more, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_filter():
        scorer = QualityScorer(shared.value)
        return lambda column: scorer.score(column) >= limit

    return filter_rows(docs, text_column, make_filter)
