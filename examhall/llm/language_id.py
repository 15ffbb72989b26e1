"""Language identification with string kernels, Nyström landmarks and one-versus-rest kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.llm.samples import labelled_sample
from examhall.llm.text import column_bytes, gram_codes, slices

UNKNOWN = "und"
BITS = 12
LENGTHS = (2, 3)
SIZE = len(LENGTHS) << BITS


@dataclass
class LanguageModel:
    """``landmarks``: normalised presence vectors, one per column; ``weights``: landmarks x languages."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _letters() -> np.ndarray:
    """Bytes as the kernel sees them: A-Z lower-cased, other ASCII signs and digits as blanks."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[:65] = table[91:97] = table[123:128] = 32
    return table


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which hashed byte n-grams occur in each text (blended over the lengths), scaled to length one."""
    data = _letters()[data]
    found = np.zeros((len(bounds) - 1, len(LENGTHS), (1 << BITS) + 1), np.float32)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for k, n in enumerate(LENGTHS):
        found[row, k, gram_codes(data, bounds, n, BITS)] = 1
    found = found[:, :, :-1].reshape(len(bounds) - 1, SIZE)
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = np.packbits(presence(*column_bytes(batch.column("text"))) > 0, axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                         ["label", "bits"])


def fit_languages(docs: DataFrame, labels: DataFrame, per_language: int = 600, landmarks: int = 256,
                  ridge: float = 1e-2) -> LanguageModel:
    """Fit on a sample of ``docs`` (id, text) with ``labels`` (id, label), at most ``per_language`` of each label.

    The kernel of two texts is the number of n-grams present in both, normalised. ``landmarks`` of the
    sampled texts stand for the kernel's space (Nyström), and one ridge regression per language
    separates it from the rest there. Rows with a null id, text or label are not used.
    """
    sample = labelled_sample(docs.where("text is not null"), labels, per_language)
    rows = sample.select("label", "text").mapInArrow(_features, "label string, bits binary").collect()
    rows.sort(key=lambda r: (r.label, r.bits))
    languages = sorted({r.label for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((SIZE, 0), np.float32), np.zeros((0, 0), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    x = x.astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    y = np.array([[1.0 if r.label == one else -1.0 for one in languages] for r in rows])
    picked = np.random.default_rng(0).permutation(len(rows))[:landmarks]
    kernel = (x @ x[picked].T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[picked])
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ root
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(rows) / 100 * np.eye(mapped.shape[1]), mapped.T @ y)
    return LanguageModel(languages, x[picked].T.copy(), (root @ solved).astype(np.float32))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN])
    for batch in slices(batches, "text"):
        known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
        best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
        if model.languages:
            margins = presence(*column_bytes(batch.column("text"))) @ model.landmarks @ model.weights
            best = np.where(known, margins.argmax(1), best)
            score = np.where(known, np.clip((margins.max(1) + 1.0) / 2, 0, 1), 0)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()),
                                          pa.array(score, pa.float64())], ["id", "language", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Language of every whole text: (id, language, score), one row per input row.

    A batch of texts is compared with all landmarks in one matrix product. Texts that are null or have
    no letter get ``und`` and score 0, as do all texts when the model was fitted on nothing. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(lambda it: _predict(it, shared.value), f"id {kind}, language string, score double") \
        .withColumnRenamed("id", id_column)
