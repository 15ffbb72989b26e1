"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examhall.llm.decontamination import drop_contaminated
from examhall.llm.near_duplicates import near_duplicates
from examhall.llm.packing import pack_documents
from examhall.llm.quality import drop_poor, fit_quality
from examhall.llm.queries import read, texts, tokenizer_file
from examhall.llm.scratch import Scratch
from examhall.llm.toxicity import drop_toxic, fit_toxicity


def _labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    return read(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col(column).alias("label"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without abuse, by a lexicon learned from the labelled ones."""
    return drop_toxic(docs, fit_toxicity(texts(docs), _labels(spark, sf_dir, "toxic")))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read as text rather than as debris, by a classifier learned from the labelled ones."""
    return drop_poor(docs, fit_quality(texts(docs), _labels(spark, sf_dir, "quality")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # Stored first: its real size then decides whether the ids travel to the documents or the other way round.
    return docs.join(Scratch(spark).store(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Items of under five words may be everyday phrases and delete nothing."""
    items = read(spark, sf_dir, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= 5)
    return drop_contaminated(docs, items)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", toxicity), ("quality", quality), ("near_duplicates", near_copies),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is stored before the next reads it."""
    scratch = Scratch(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
    return docs
