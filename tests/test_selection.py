from pyspark.sql import functions as F

from examhall.operators.selection import leading_rows


def test_holds_the_first_rows_of_every_group(spark):
    """Group 0 has 4,000 rows, group 1 has 50, and group 2 has 500 rows in one bucket."""
    rows = spark.range(4550).select("id", F.when(F.col("id") < 4000, 0).when(F.col("id") < 4050, 1).otherwise(2).alias("g"))
    bucket = F.when(F.col("g") == 2, F.lit(7)).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000)).cast("int"))
    everything = {}
    for r in rows.withColumn("b", bucket).collect():
        everything.setdefault(r.g, []).append((r.b, r.id))
    kept = {}
    for r in leading_rows(rows, ["g"], bucket, F.lit(100)).withColumn("b", bucket).collect():
        kept.setdefault(r.g, []).append((r.b, r.id))
    for group, members in everything.items():
        assert sorted(kept[group])[:100] == sorted(members)[:100]
    assert len(kept[0]) < 130 and len(kept[1]) == 50 and len(kept[2]) == 500
