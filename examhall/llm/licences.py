"""Recognise licence texts and notices by the digest of their canonical form, with DataFrame functions only."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LICENCE_FILES = Path(__file__).with_name("licence_texts")
# Spellings that count as the same word in a licence, applied to lower-case text.
EQUIVALENT = [("licence", "license"), ("sub-license", "sublicense"), ("sub license", "sublicense"),
              ("non-commercial", "noncommercial"), ("copyright owner", "copyright holder"),
              ("merchantibility", "merchantability"), ("organisation", "organization"), ("http:", "https:")]
# Lines that name who holds the rights; they differ in every copy of the same licence.
COPYRIGHT_LINE = r"(?m)^[^\S\n]*(?:copyright\b.*(?:\(c\)|©|\d{4})|\(c\)|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one spelling per word, no punctuation; line ends stay."""
    text = F.lower(F.regexp_replace(text, r"\r\n?", "\n"))
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    for other, word in EQUIVALENT:
        text = F.replace(text, F.lit(other), F.lit(word))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(text: Column) -> Column:
    """SHA-256 of canonical text as one line."""
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def known_licences(spark: SparkSession, folder: Path = LICENCE_FILES) -> DataFrame:
    """(licence, text) of the texts that come with the library: one file per licence, one line per short notice."""
    rows = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(folder.glob("*.txt"))
            if file.stem != "notices"]
    for line in (folder / "notices.txt").read_text(encoding="utf-8").splitlines():
        name, _, notice = line.partition("\t")
        rows.append((name, notice))
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences of documents: (id, licence, whole), distinct.

    ``whole`` is true when the entire document is the licence's text and false when one of its lines
    is. Texts are equal when their canonical forms are, so a lookup is one hash join with the digests of
    ``licences`` (licence, text). The known texts are few; the join side is measured at run time before
    it is broadcast. Texts without a letter or digit, and null texts, match nothing. Rows with a null id
    are reported with it; other columns are ignored.
    """
    empty = F.sha2(F.lit(""), 256)
    known = (licences.select("licence", digest(canonical(F.col("text"))).alias("digest"))
             .where(F.col("digest") != empty).distinct())
    forms = docs.select(F.col(id_column).alias("id"), canonical(F.col(text_column)).alias("form"))
    lines = F.transform(F.array_distinct(F.split("form", "\n")),
                        lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(digest(F.col("form")).alias("digest"), F.lit(True).alias("whole")))
    units = forms.select("id", F.explode(F.concat(whole, lines)).alias("unit")).select("id", "unit.*")
    return (units.join(known, "digest").groupBy("id", "licence").agg(F.max("whole").alias("whole"))
            .withColumnRenamed("id", id_column))
