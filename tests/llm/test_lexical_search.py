import math
import random
import re
from collections import Counter

import pytest

from examhall.llm import lexical_search
from examhall.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, id long, score string"


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(doc, Counter(terms_of(text))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    total, length = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, own), n in zip(counts, sizes):
            score = 0
            for t in terms_of(text):
                if own[t]:
                    m = 100 - 25 + 25 * n * total // length
                    score += math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k,block", [(20, 256), (3, 4)])
def test_equal_to_brute_force(spark, monkeypatch, k, block):
    """Invented texts: passages of items in some documents, repeated rows, ties, very long and odd texts."""
    monkeypatch.setattr(lexical_search, "ITEMS", block)
    rng = random.Random(3)
    words = [f"w{round(rng.paretovariate(0.8))}" for _ in range(3000)] + ["Été", "ÉTÉ", "日本", "a_b", "x-1", "İ"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(rng.randrange(1, 40))) for k in range(10)] + [(20, ""), (21, "nowhere"), (22, "w1 w1 w1 w2")]
    docs = [text(rng.randrange(1, 200)) for _ in range(400)] + [text(20) + " " + rng.choice(items)[1] for _ in range(60)]
    docs += [None, "", "?!", "w1 " * 40_000, text(30_000), "q" * 600_000] + docs[:5]
    docs = list(enumerate(docs)) + [(7, docs[9]), (None, docs[3])]
    table = spark.createDataFrame([(d, t, 1, "s") for d, t in docs], DOCS).repartition(5)
    asked = spark.createDataFrame([*items, items[0], (30, None)], "item_id long, text string")
    assert sorted(map(tuple, search(table, asked, k).collect())) == brute_force(docs, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "s")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == [] and search(docs, items.limit(0)).collect() == []
    assert len(search(docs, items).collect()) == 1
