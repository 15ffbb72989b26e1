"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examhall.llm.scratch import Scratch


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node on the left, the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    ``edges`` has two id columns. The rounds alternate two steps: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both are a grouped minimum and a
    join back, so a node with very many neighbours is never gathered in one place, and each round
    writes its edges to the shared folder. The number of rounds grows with the logarithm of the
    longest path. Rows with a null end and self-links are ignored; no edges give an empty result.
    """
    a, b = edges.columns[:2]
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    now = scratch.store(now, f"{name}-0")
    before, turn = None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = scratch.store(large.where("u > v").distinct(), f"{name}-{turn}-large")
        low = _lowest(large)
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).where("u > v").distinct())
        after = scratch.store(small, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn}-large")
        scratch.drop(f"{name}-{turn - 1}")
        now = after
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
