import random
import re

from examhall.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, source string, id long, n long"


def brute_force(rows, width, percent):
    """Shingle sets, all pairs and a plain union of groups."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        sets[doc] = runs
    group = {doc: doc for doc in sets}
    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in docs}


def made_up_rows():
    """Invented texts: families edited from a base that is not the smallest id, copies, and tiny texts."""
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 12, 60, 200]))]
        family = [base]
        for _ in range(rng.choice([1, 4, 15])):
            copy = list(family[0])
            for _ in range(rng.randrange(1, 1 + max(2, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            family.append(copy)
        texts += [" ".join(t) for t in family] * rng.choice([1, 2])
    texts += [None, "", " \n\t", "one", "ONE", "one\n", "Éa éa", "éa éa", "x " * 3000, "x " * 2999 + "y"]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(80)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "s", 1, 2) for d, t in rows], SCHEMA).repartition(5)
    for width in (2, 5):
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, width=width).collect()}
        assert got == brute_force(rows, width, 80)


def test_shared_edits_link_texts_in_large_buckets(spark):
    """Invented texts: one base with edits from a common pool; only pairs that share many edits are alike."""
    rng = random.Random(8)
    base, pool = [f"b{k}" for k in range(400)], [f"e{k}" for k in range(400)]
    texts = []
    for _ in range(150):
        edits = rng.sample(pool, 155)
        texts += [" ".join(base + edits[:50] + own) for own in (edits[50:100], edits[100:150])]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    want = brute_force(rows, 1, 80)
    assert len({group for _, group, _ in want.values()}) == 150
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, width=1).collect()} == want


def test_empty_table_null_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", "s", 1, 1), (7, "a b c d e f", "s", 1, 1), (7, "g h i j k l", "s", 1, 1),
            (9, "g h i j k l", "s", 1, 1), (7, "a b c d e f", "s", 1, 1)]
    got = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect() if r.doc_id)
    assert got == [(7, 2, 7, True)] * 3 + [(9, 2, 7, False)]
