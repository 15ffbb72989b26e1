from examhall.llm.fixity import audit_replicas

SCHEMA = "archive long, offset long, record binary, hash string, place int"


def test_only_damaged_records_are_reported(spark):
    """Invented archives; the second replica is damaged on purpose."""
    ours = [(a, 700 * k, f"record {a} {k}".encode(), "h", 1) for a in range(3) for k in range(4000 if a else 3)]
    theirs = {(a, o): r for a, o, r, _, _ in ours}
    theirs[1, 0], theirs[1, 700 * 3999], theirs[2, 1400] = b"bad", None, b"record 2 2 "
    del theirs[1, 700 * 50]
    theirs[0, 9_999_999_999] = b"more"
    want = {(1, 0, "changed"), (1, 700 * 3999, "changed"), (2, 1400, "changed"), (1, 700 * 50, "missing"),
            (0, 9_999_999_999, "extra")}
    odd = [(None, 1, b"x", "h", 1), (1, None, b"x", "h", 1)]
    left = spark.createDataFrame(ours + ours[:5] + odd, SCHEMA)
    right = spark.createDataFrame([(a, o, r, "h", 1) for (a, o), r in theirs.items()], SCHEMA)
    assert {tuple(r) for r in audit_replicas(left, right).collect()} == want
    assert audit_replicas(left, left).count() == 0
    assert audit_replicas(left.limit(0), right.limit(0)).count() == 0
