"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate edges."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examhall.llm.components import connected_components
from examhall.llm.scratch import Scratch
from examhall.llm.text import column_bytes, mix, shingles, slices, word_hashes

# 36 bands of 5 bins: two sets with a similarity of 0.8 share no band once in about 1.6 million pairs.
BANDS = 36
ROWS = 5
BINS = BANDS * ROWS
# Sketches hold eight bits of each bin: one plane of all bins per bit, in WORDS numbers of 64 bins.
PLANES = 8
WORDS = -(-BINS // 64)
SKETCH = [f"s{k}" for k in range(PLANES * WORDS)]
SKETCH_ERRORS = 5
_tables: dict[str, np.ndarray] = {}


def _detours() -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a filled bin to copy."""
    if "detours" not in _tables:
        _tables["detours"] = np.random.default_rng(20).integers(0, BINS, (BINS, 1024), dtype=np.int64)
    return _tables["detours"]


def signature(shingle_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of one sorted, non-empty set of shingle hashes, and its sketch: the lowest bits of every bin.

    One pass over one permutation: the hash range is cut into ``BINS`` bins and each bin keeps its
    smallest hash. An empty bin copies the first filled bin in its own random order, which keeps the
    chance that two sets agree in a bin equal to their similarity, also for sets of a few shingles.
    """
    bins = ((shingle_hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    values = np.zeros(BINS, np.uint64)
    filled = np.zeros(BINS, bool)
    values[bins[first]] = shingle_hashes[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        detours = _detours()[empty]
        found = filled[detours]
        source = detours[np.arange(len(empty)), found.argmax(1)]
        values[empty] = values[np.where(found.any(1), source, bins[first[0]])]
    rows = values.reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + rows[:, k])
    bits = np.zeros((PLANES, 64 * WORDS), np.uint8)
    bits[:, :BINS] = values >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    return keys, np.packbits(bits).view(np.int64)


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    words, ends = word_hashes(*column_bytes(batch.column("text")))
    for start, stop in zip(ends[:-1], ends[1:]):
        yield shingles(words[start:stop], width)


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sizes, prints, keys, sketches = [], [], [], []
        for found in _shingle_sets(batch, width):
            sizes.append(len(found))
            place = np.arange(1, len(found) + 1, dtype=np.uint64)
            prints.append([found.sum(dtype=np.uint64), mix(found * place).sum(dtype=np.uint64)])
            bands, sketch = signature(found) if len(found) else (np.zeros(BANDS, np.uint64), np.zeros(len(SKETCH), np.int64))
            keys.append(bands)
            sketches.append(sketch)
        prints = np.array(prints, np.uint64).view(np.int64)
        flat = pa.array(np.concatenate(keys).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
             pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat),
             *map(pa.array, np.array(sketches).T.copy())],
            ["id", "n", "p", "q", "bands", *SKETCH])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = list(_shingle_sets(batch, width))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = pa.array(np.concatenate(found).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, flat)], ["id", "set"])


def _compared(pairs: DataFrame, texts: DataFrame, width: int, scratch: Scratch, name: str) -> DataFrame:
    """The pairs with the sizes of their full shingle sets, and what only ``a`` has: (a, b, total, n, common, extra)."""
    pairs = scratch.store(pairs, f"{name}-pairs")
    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    # Stored first: its real size then decides whether the ids travel to the texts or the texts are shuffled.
    wanted = scratch.store(wanted, f"{name}-ids")
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(lambda it: _sets(it, width), "id long, set array<long>")
    sets = scratch.store(sets, f"{name}-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
            .select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size("x").alias("n"),
                    F.array_except("x", "y").alias("extra"))
            .select("a", "b", "total", "n", (F.col("n") - F.size("extra")).alias("common"), "extra"))
    found = scratch.store(both, f"{name}-compared")
    for part in ("pairs", "ids", "sets"):
        scratch.drop(f"{name}-{part}")
    return found


def _links(compared: DataFrame, percent: int) -> DataFrame:
    return (compared.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
            .select("a", "b").distinct())


def _alike(percent: int) -> Column:
    """Whether the sets of a candidate pair can be similar enough, by their sizes and sketches.

    Bins of ``percent`` similar sets differ as often as the sets do. The allowance above that mean is
    ``SKETCH_ERRORS`` standard errors, and wider for small sets, whose bins repeat one another.
    """
    low, high = F.least("n", "a_n"), F.greatest("n", "a_n")
    differ = F.lit(0)
    for word in range(WORDS):
        planes = [F.col(s).bitwiseXOR(F.col(f"a_{s}")) for s in SKETCH[word::WORDS]]
        differ = differ + F.bit_count(reduce(Column.bitwiseOR, planes))
    share = (100 - percent) / 100
    spread = F.sqrt(F.lit(share * (1 - share)) * (1 / BINS + 1 / low))
    return (100 * low >= percent * high) & (differ <= BINS * (share + SKETCH_ERRORS * spread))


def _edits(rest: DataFrame, percent: int) -> DataFrame:
    """Shingles that members outside and others share and their hub lacks, one row for each that can still matter.

    The shingles of a member count from the rarest on. ``left`` is how many there are from each one to the
    last, so a pair that meets first in this one shares no more than the smaller ``left``.
    """
    single = rest.withColumn("shingle", F.explode("extra")).drop("extra")
    shared = (single.groupBy("hub", "shingle")
              .agg(F.count("*").alias("copies"), F.max(F.col("component") != F.col("centre")).alias("wanted"))
              .where("wanted and copies > 1").drop("wanted"))
    order = Window.partitionBy("hub", "id").orderBy(F.desc("copies"), F.desc("shingle"))
    return (single.join(shared, ["hub", "shingle"]).withColumn("left", F.row_number().over(order)).drop("copies")
            .where(100 * (F.col("common") + F.col("left")) >= percent * F.col("n")))


def _meeting(rest: DataFrame, percent: int, *on: str) -> DataFrame:
    """Pairs (a, b) of a member outside and a member of another group with the same hub, alike in ``on``, that can have
    enough in common: what each shares with the hub, and the edits ``left``."""
    outside = rest.where("component <> centre").select("hub", *on, *(F.col(c).alias(f"a_{c}") for c in ["id", "n", "component", "common", "left"]))
    enough = ((100 + percent) * (F.least("common", "a_common") + F.least("left", "a_left")) >= percent * (F.col("n") + F.col("a_n")))
    return (outside.join(rest, ["hub", *on])
            .where((F.col("component") != F.col("a_component"))
                   # Two members outside meet once, not once from each side.
                   & ((F.col("component") == F.col("centre")) | (F.col("a_id") < F.col("id"))) & enough)
            .select(F.least("a_id", "id").alias("a"), F.greatest("a_id", "id").alias("b")).distinct())


def _left_over(spokes: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Candidate pairs (a, b) of members outside their hub's group with members of other groups around the same hub."""
    named = groups.withColumnRenamed("node", "id")
    centre = groups.select(F.col("node").alias("hub"), F.col("component").alias("centre"))
    rest = (spokes.join(named, "id", "left").join(centre, "hub", "left")
            .withColumn("component", F.coalesce("component", "id")).withColumn("centre", F.coalesce("centre", "hub")))
    rest = rest.join(rest.where("component <> centre").select("hub").distinct(), "hub", "left_semi")
    rest = scratch.store(rest, "rest")
    # Without a shared edit, both must have enough in common with the hub already.
    near = rest.drop("extra").withColumn("left", F.lit(0)).where(100 * F.col("common") >= percent * F.col("n"))
    pairs = _meeting(near, percent).unionByName(_meeting(_edits(rest, percent), percent, "shingle")).distinct()
    first = sketches.select(F.col("id").alias("a"), *(F.col(c).alias(f"a_{c}") for c in ["n", *SKETCH]))
    return pairs.join(first, "a").join(sketches.withColumnRenamed("id", "b"), "b").where(_alike(percent)).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more: (id, n_shingles, component_id, kept).

    1. Each text becomes the set of its distinct runs of ``width`` words (A-Z lower-cased; fewer words
       are one run) and a MinHash signature cut into bands. Equal sets are one class, represented by
       its smallest id, so thousands of copies cost one representative.
    2. Representatives that share a band key form a bucket. Each bucket is joined as a star to its
       hub: the member whose buckets are largest, which among edited copies is the text they were
       edited from. Star edges are confirmed on the full sets.
    3. A bucket may still hold members outside its hub's group. Two texts have at most those shingles
       in common that each has in common with the hub, and the edits that they share: shingles which
       the hub lacks. The first number is known from the star and is enough for some pairs. All others
       must share an edit, so they are found by a join on edits, rarest first, where the number of
       edits left still suffices. Candidates are compared by sketch, which fewer than one pair in a
       million with enough in common fails, and then on their full sets.

    One row per input row. Null, empty and blank texts have no shingles and stay alone. Rows that
    share an id count as one document, linked through any of its texts. Rows with a null id stay
    alone with a null component and are kept. Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = scratch.store(texts.mapInArrow(lambda it: _sign(it, width),
                                            "id long, n long, p long, q long, bands array<long>, "
                                            + ", ".join(f"{s} long" for s in SKETCH)), "signed")
    real = signed.where("n > 0 and id is not null")
    classes = scratch.store(real.groupBy("n", "p", "q").agg(F.min("id").alias("head"), F.count("*").alias("copies")),
                            "classes")
    heads = real.join(classes.select("n", "p", "q", F.col("head").alias("id")), ["id", "n", "p", "q"], "left_semi")

    placed = heads.select("id", "n", F.explode("bands").alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.store(placed.join(sizes, "key"), "members")
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    ranked = members.join(reach, "id").select("key", F.struct("reach", (-F.col("id")).alias("minus")).alias("rank"))
    hubs = scratch.store(ranked.groupBy("key").agg(F.max("rank").alias("rank"))
                         .select("key", (-F.col("rank.minus")).alias("hub")), "hubs")

    star = members.join(hubs, "key").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    star = _compared(star.distinct(), texts, width, scratch, "star")
    links = _links(star, percent)
    groups = scratch.store(connected_components(links, scratch, "first"), "groups")

    spokes = star.select(F.col("a").alias("id"), F.col("b").alias("hub"), "n", "common", "extra")
    pairs = _left_over(spokes, groups, heads.select("id", "n", *SKETCH), percent, scratch)
    links = links.unionByName(_links(_compared(pairs, texts, width, scratch, "more"), percent))
    groups = scratch.store(connected_components(links, scratch, "last"), "components")

    # Only classes with copies or links need a lookup; every other document is its own group.
    known = (classes.join(groups.withColumnRenamed("node", "head"), "head", "left")
             .where("copies > 1 or component is not null")
             .select("n", "p", "q", F.coalesce("component", "head").alias("component")))
    return (signed.select("id", "n", "p", "q").join(scratch.store(known, "known"), ["n", "p", "q"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))
