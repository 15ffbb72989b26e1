import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from examhall.llm.language_model import ORDER, text_probabilities

SCHEMA = "doc_id long, text string, learn boolean, word string"


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def slow_model(texts):
    """Partial matching symbol by symbol, with a set of excluded symbols, over nested dictionaries."""
    seen = defaultdict(Counter)

    def steps(text, ends=True):
        for word in [*words_of(text), *([None] if ends else [])]:
            symbols = [32, *(word.encode() + b" " if word is not None else b"\xff")]
            for i in range(1, len(symbols)):
                yield [tuple(symbols[i - k:i]) for k in range(min(i, ORDER), -1, -1)], symbols[i]

    for text in texts:
        for contexts, symbol in steps(text):
            for context in contexts:
                seen[context][symbol] += 1

    def chance(contexts, symbol):
        result, excluded = 0.0, set()
        for context in contexts:
            counts = {s: n for s, n in seen.get(context, {}).items() if s not in excluded}
            mass = sum(counts.values())
            if symbol in counts:
                return result + math.log10((counts[symbol] - 0.5) / mass)
            if counts:
                result += math.log10(0.5 * len(counts) / mass)
                excluded |= set(counts)
        return result - math.log10(256 - len(excluded))

    def score(text):
        """Each word by the text so far and by its bytes."""
        total, so_far = 0.0, Counter()
        for word in [*words_of(text), None]:
            own = sum(chance(*step) for step in steps(word, ends=word is None))
            if so_far:
                n, left = sum(so_far.values()), 0.95 * len(so_far) / sum(so_far.values())
                own = math.log10((so_far[word] - 0.95) / n + left * 10**own) if so_far[word] else own + math.log10(left)
            total += own
            so_far[word] += 1
        return total

    return score


def made_up_texts():
    """Invented texts, some of them odd."""
    rng = random.Random(5)
    words = ["the", "The", "there", "other", "éther", "x" * 40, "日本語", "a", "1,2", "then"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "re", "!"]) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    return texts + [None, "", " \n\t", "n" * 600_000, "unseen kinds of words, ÿ\x00"] + texts[:3]


@pytest.mark.parametrize("learned", [True, False])
def test_equal_to_a_slow_model(spark, learned):
    rows = [(k, text, learned and k % 5 != 1, "w") for k, text in enumerate(made_up_texts())]
    training = [text for _, text, learn, _ in rows if learn]
    model = slow_model(training)
    counts = Counter(token for text in training for token in [*words_of(text), None])
    total = sum(counts.values())
    got = {r.doc_id: r for r in text_probabilities(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("learn")).collect()}
    assert len(got) == len(rows)
    for doc, text, _, _ in rows:
        tokens = [*words_of(text), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        row = got[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(model(text))


def test_small_trie_still_gives_probabilities(spark):
    docs = spark.createDataFrame([(k, t, True, "w") for k, t in enumerate(made_up_texts())], SCHEMA)
    rows = text_probabilities(docs, F.col("learn"), nodes=50).collect()
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_a_trie_in_parts_gives_the_same(spark):
    docs = spark.createDataFrame([(k, t, k % 5 != 1, "w") for k, t in enumerate(made_up_texts())], SCHEMA)
    whole, parts = ({r.doc_id: r.score for r in text_probabilities(docs, F.col("learn"), nodes=n).collect()} for n in (1_000_000, 50))
    assert parts == pytest.approx(whole)


def test_empty_table(spark):
    assert text_probabilities(spark.createDataFrame([], SCHEMA), F.col("learn")).collect() == []


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    """Invented texts that keep to a dozen words each, as texts on one subject do, and some words that training never saw."""
    rng = random.Random(9)
    parts = ["ka", "lo", "mi", "ter", "san", "vu"]
    word = lambda: "".join(rng.choice(parts) for _ in range(4))
    words = [word() for _ in range(300)]

    def text(_):
        own = [*rng.sample(words, 10), word(), word()]
        return " ".join(rng.choice(own) for _ in range(150))

    docs = spark.createDataFrame([(k, text(k), k % 5 != 1, "w") for k in range(200)], SCHEMA)
    rows = text_probabilities(docs, F.col("learn")).where("doc_id % 5 = 1").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
