from datetime import datetime, timedelta

from pyspark.sql import functions as F

from examhall.operators import components, ids
from examhall.plans import reports
from examhall.sources.tables import Tables


def test_positions_do_not_depend_on_partitioning(spark, sf001):
    subs = Tables(spark, sf001).exam_submission.select("submission_id", "submitted_at")
    want = sorted((r.submitted_at, r.submission_id) for r in subs.collect())
    for parts in (1, 3, 17):
        got = ids.assign_ids(subs.repartition(parts), ["submitted_at", "submission_id"], 1000).collect()
        numbered = sorted((r.new_id, r.submitted_at, r.submission_id) for r in got)
        assert [n for n, _, _ in numbered] == list(range(1001, 1001 + len(want)))
        assert [(a, b) for _, a, b in numbered] == want


def brute_force(spans):
    """Union-find over every pair of closed spans."""
    parent = {e: e for e, _, _ in spans}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, s1, e1) in enumerate(spans):
        for b, s2, e2 in spans[i + 1:]:
            if s1 <= e2 and s2 <= e1:
                parent[find(a)] = find(b)
    groups = {}
    for e, _, _ in spans:
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_components_match_brute_force_across_many_partitions(spark):
    base = datetime(2024, 1, 1, 8, 0)
    spans = []
    # Made-up spans: chains, back-to-back pairs, enclosed spans, zero-length and isolated ones.
    for i in range(400):
        start = base + timedelta(minutes=(i * 37) % 2000 + (i % 5) * 3)
        spans.append((i + 1, start, start + timedelta(minutes=(i * 13) % 90)))
    spans.append((1000, base, base + timedelta(minutes=5000)))
    spans.append((1001, base + timedelta(days=9), base + timedelta(days=9)))
    spans.append((1002, base + timedelta(days=9), base + timedelta(days=9, minutes=1)))
    df = spark.createDataFrame(spans, "exam_id bigint, span_start timestamp_ntz, span_end timestamp_ntz")
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = {r.exam_id: (r.component_id, r.component_size)
               for r in components.span_components(df.repartition(7)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert got == brute_force(spans)


def test_clash_components_on_tables(spark, sf001, odd):
    for root in (sf001, odd):
        exam = Tables(spark, root).exam
        nodes = exam.where((F.col("exam_type") == "Scheduled") & F.col("exam_time").isNotNull()
                           & (F.col("exam_duration") >= 0)).select(
            "exam_id", "exam_time", F.timestamp_add("MINUTE", F.col("exam_duration"), F.col("exam_time")).alias("e"))
        spans = [(r.exam_id, r.exam_time, r.e) for r in nodes.collect()]
        got = {r.exam_id: (r.component_id, r.component_size) for r in reports.clash_components(spark, root).collect()}
        assert got == brute_force(spans)


def test_next_in_order_with_one_hot_group(spark):
    from examhall.operators.ordering import with_next

    # Made-up events: group 1 holds most rows, so it spans many range slices.
    rows = [(1, t, f"k{t % 3}") for t in range(3000)] + [(g, t, "x") for g in range(2, 40) for t in range(5)]
    df = spark.createDataFrame(rows, "g bigint, t bigint, kind string")
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.g, r.t): (r.next_kind, r.next_t) for r in with_next(df, ["g"], ["t"], ["kind", "t"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    want = {}
    for g in {r[0] for r in rows}:
        mine = sorted((t, k) for gg, t, k in rows if gg == g)
        for i, (t, _) in enumerate(mine):
            want[(g, t)] = (mine[i + 1][1], mine[i + 1][0]) if i + 1 < len(mine) else (None, None)
    assert got == want
