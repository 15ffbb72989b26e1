import numpy as np
from pyspark.sql import functions as F

from examhall.llm.nearest import nearest_neighbours


def brute_force(ids, x, asked, k):
    out = {}
    for q in np.flatnonzero(asked):
        scores = np.einsum("d,rd->r", x[q], x)
        order = [r for r in np.lexsort((ids, -scores)) if r != q][:k]
        out[int(ids[q])] = [(int(ids[r]), scores[r]) for r in order]
    return out


def test_recall_and_ties(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32).astype(float)
    x[500:1400] = x[500]  # one very common vector
    ids = rng.permutation(3000) + 1
    rows = [(int(i), [float(v) for v in r], "x") for i, r in zip(ids, x)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] + [1.0] * 15, "x"), (5060, [1.0, None], "x"),
           (5080, [float("inf")] * 16, "x"), (5100, [9.0, 9.0], "x"), (None, [9.0] * 16, "x"), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20, centroids=8, least=500)
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = brute_force(ids, x, ids % 20 == 0, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    common = [q for q in want if x[np.flatnonzero(ids == q)[0], 0] == x[500, 0]]
    assert common and all([i for i, _ in got[q]] == [i for i, _ in want[q]] for q in common)


def test_few_candidates_and_empty_table(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [1.0, 5.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0, centroids=2).collect()
    assert [tuple(r) for r in sorted(rows)] == [(20, 1, 1, 2.0), (20, 2, 2, 1.0)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
