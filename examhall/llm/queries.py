"""Jobs over one folder of text tables: documents, labels, pages, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from examhall.llm.decontamination import find_benchmark_items
from examhall.llm.language_id import fit_languages, identify_languages
from examhall.llm.language_model import text_probabilities
from examhall.llm.lexical_search import search
from examhall.llm.licences import find_licences, known_licences
from examhall.llm.near_duplicates import near_duplicates
from examhall.llm.nearest import nearest_neighbours
from examhall.llm.packing import pack_documents
from examhall.llm.quality import GOOD, fit_quality, score_quality
from examhall.llm.toxicity import fit_toxicity, score_toxicity
from examhall.llm.url_filter import fit_urls, judge_urls, labelled_urls

# House rules on whole hosts and sections of them: (verdict, host, path start).
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold(parts: int):
    """Part of a document by the checksum of its id, for keeping rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def training_labels(rows: DataFrame, column: str, parts: int, held_out: int) -> DataFrame:
    """(id, label) of the rows outside the held-out part."""
    return rows.where(fold(parts) != held_out).select(F.col("doc_id").alias("id"), F.col(column).alias("label"))


def pack(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece with a checksum of its ids."""
    packed = pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of word pairs overlap by 80 percent or more."""
    return near_duplicates(read(spark, root, "documents"), width=2)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents stays out of training."""
    docs = read(spark, root, "documents")
    found = identify_languages(docs, fit_languages(texts(docs), training_labels(docs, "lang", 4, 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a quarter of the labelled documents stays out of training."""
    docs = read(spark, root, "documents")
    known = training_labels(read(spark, root, "labels"), "quality", 4, 2)
    return score_quality(docs, fit_quality(texts(docs), known)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labelled documents stays out of training."""
    docs = read(spark, root, "documents")
    known = training_labels(read(spark, root, "labels"), "toxic", 5, 0)
    return score_toxicity(docs, fit_toxicity(texts(docs), known)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by largest inner product."""
    found = nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edit distance."""
    return find_benchmark_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read(spark, root, "pages"), URL_RULES, fit_urls(labelled_urls()))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return find_licences(read(spark, root, "documents"), known_licences(spark))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by word frequencies and by a byte model; a fifth stays out of training."""
    held_out = fold(5) == 1
    docs = read(spark, root, "documents")
    found = text_probabilities(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
