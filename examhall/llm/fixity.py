"""Compare replicas of web archives by hash trees over records and ordered offset ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.llm.scratch import Scratch

RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(uri: Column, date: Column, content: Column) -> Column:
    """A WARC 1.1 resource record as bytes: header lines, an empty line, the content, two line ends."""
    content = F.coalesce(content.cast("binary"), F.lit(b""))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
                         F.concat(F.lit("WARC-Target-URI: "), F.coalesce(uri, F.lit(""))),
                         F.concat(F.lit("WARC-Date: "), date), F.lit("Content-Type: text/html"),
                         F.concat(F.lit("Content-Length: "), F.length(content).cast("string")), F.lit(""), F.lit(""))
    return F.concat(header.cast("binary"), content, F.lit(b"\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: (archive, offset, hash) of ``records`` (archive, offset, record)."""
    return records.select("archive", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))


def _parents(level: DataFrame, place: Column) -> DataFrame:
    """Hash of the ordered children under each place; a place covers a bounded part of an archive."""
    children = F.array_sort(F.collect_list(F.struct("place", "hash")))
    return (level.withColumn("parent", place).groupBy("archive", "parent").agg(children.alias("children"))
            .select("archive", F.col("parent").alias("place"),
                    F.sha2(F.to_json("children"), 256).alias("hash")))


def hash_tree(leaves: DataFrame, height: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """Levels of the tree (archive, place, hash), from ranges of ``RANGE_BYTES`` up to one root per archive.

    A place is an offset divided by the bytes that its level covers, so equal places of two replicas
    stand for equal offsets, and an archive of any size is spread over many groups.
    """
    lowest = _parents(leaves.withColumnRenamed("offset", "place"), F.floor(F.col("place") / RANGE_BYTES))
    levels = [scratch.store(lowest, f"{name}-0")]
    for k in range(height):
        levels.append(scratch.store(_parents(levels[-1], F.floor(F.col("place") / FANOUT)), f"{name}-{k + 1}"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or that one side lacks."""
    both = left.withColumnRenamed("hash", "ours").join(right.withColumnRenamed("hash", "theirs"), keys, "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit_replicas(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two replicas: (archive, offset, fault).

    Each input has (archive, offset, record). Records are hashed once and grouped by offset ranges into
    a tree per archive. Roots are compared first; from there only the children of differing places are,
    down to single records. ``fault`` is ``changed``, ``missing`` (only in ``ours``) or ``extra`` (only
    in ``theirs``).

    A null record counts as empty. Rows with a null archive or offset have no place in an archive and
    are not compared. Exact repeats of a row are one record; different records at one offset are
    compared as a set, and the offset is reported once. Other columns are ignored.
    """
    scratch = Scratch(ours.sparkSession)
    leaves = []
    for name, side in (("ours", ours), ("theirs", theirs)):
        own = record_hashes(side.where("archive is not null and offset is not null")).distinct()
        leaves.append(scratch.store(own, f"{name}-leaves"))
    last = max(leaf.agg(F.max("offset")).first()[0] or 0 for leaf in leaves) // RANGE_BYTES
    height = 0
    while last:
        last, height = last // FANOUT, height + 1
    trees = [hash_tree(own, height, scratch, name) for name, own in zip(("ours", "theirs"), leaves)]
    open_places = _differing(trees[0][height], trees[1][height], ["archive", "place"]).select("archive", "place")
    for k in range(height - 1, -1, -1):
        below = [_under(tree[k], F.floor(F.col("place") / FANOUT), open_places) for tree in trees]
        open_places = _differing(*below, ["archive", "place"]).select("archive", "place")
    open_places = scratch.store(open_places, "open")
    records = [_under(own.groupBy("archive", "offset").agg(F.sort_array(F.collect_set("hash")).alias("hash")),
                      F.floor(F.col("offset") / RANGE_BYTES), open_places) for own in leaves]
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return _differing(*records, ["archive", "offset"]).select("archive", "offset", fault.alias("fault"))


def _under(level: DataFrame, place: Column, open_places: DataFrame) -> DataFrame:
    """Rows of ``level`` whose parent is still in question."""
    return (level.withColumn("parent", place)
            .join(open_places.withColumnRenamed("place", "parent"), ["archive", "parent"], "left_semi").drop("parent"))
