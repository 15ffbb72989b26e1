"""Held-out accuracy on invented texts, and defined scores for odd rows."""

import random

import numpy as np
import pytest

from examhall.llm.language_id import fit_languages, identify_languages
from examhall.llm.quality import GOOD, SIZE, QualityModel, drop_poor, fit_quality, score_quality
from examhall.llm.toxicity import LexiconAutomaton, drop_toxic, fit_toxicity, score_toxicity

ODD = [(9001, None), (9002, ""), (9003, "12 345 !!"), (None, "a word"), (9001, None)]


def words(rng, letters, count):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(count))


def tables(spark, rows):
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)] + ODD, "id long, text string")
    labels = spark.createDataFrame([(k, label) for k, (_, label) in enumerate(rows) if k % 2], f"id long, label {kind(rows)}")
    return docs.selectExpr("*", "'x' score", "1 label"), labels


def kind(rows):
    return "string" if isinstance(rows[0][1], str) else "int"


def test_languages(spark):
    rng = random.Random(1)
    rows = [(words(rng, letters, 30), name) for _ in range(60) for name, letters in (("aa", "aeioulmn"), ("bb", "ktprsaei"), ("cc", "öüßchen"))]
    docs, labels = tables(spark, rows)
    found = {r.id: r for r in identify_languages(docs, fit_languages(docs.select("id", "text"), labels), id_column="id").collect()}
    assert sum(found[k].language == name for k, (_, name) in enumerate(rows) if not k % 2) >= 88
    assert all(found[k].language == "und" and found[k].score == 0 for k in (9001, 9002, 9003))


def test_quality(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(80):
        text = words(rng, "aeiouklmnrst", 60)
        rows += [(text, 1), (" ".join(w for w in text.split()[:6] for _ in range(10)), 0)]
    rng.shuffle(rows)
    docs, labels = tables(spark, rows)
    model = fit_quality(docs.select("id", "text"), labels)
    scores = {r.id: r.score for r in score_quality(docs, model, id_column="id").collect()}
    assert all((scores[k] >= 0.5) == bool(label) for k, (_, label) in enumerate(rows) if not k % 2)
    assert all(0 <= s <= 1 for s in scores.values())
    assert drop_poor(docs, model).columns == docs.columns


def test_toxicity_with_errors_and_quotations(spark):
    rng = random.Random(3)
    rows = [(f"{words(rng, 'aeioumnt', 20)} {rng.choice(['grobblex', 'Snarfkins']) if toxic else ''} {words(rng, 'aeioumnt', 20)}", toxic)
            for toxic in [0, 1] * 60]
    docs, labels = tables(spark, rows)
    lexicon = fit_toxicity(docs.select("id", "text"), labels)
    extra = [(1, "you grobblex"), (2, "you grobdlex now"), (3, 'he said "grobblex" once, an odd insult'), (4, "amen")]
    new = spark.createDataFrame(extra + ODD, "id long, text string")
    scores = {r.id: r.score for r in score_toxicity(new, lexicon, id_column="id").collect()}
    assert scores[1] >= 0.5 and scores[2] >= 0.5 and scores[3] < 0.5 and scores[4] == scores[9001] == scores[9002] == 0
    assert sorted(r.id or 0 for r in drop_toxic(new, lexicon).collect()) == [0, 3, 4, 9001, 9001, 9002, 9003]


@pytest.mark.parametrize("word,want", [("scumbag", (0, 0)), ("clown", (0, 1)), ("clwn", (1, 1)), ("cloown", (1, 1)), ("klown", (1, 1)),
                                       ("scvm", None), ("cow", None), ("", None)])
def test_automaton(word, want):
    assert LexiconAutomaton(["scum", "clown"]).match(word) == want


def test_only_texts_that_count_as_good_are_kept(spark):
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    for score, kept in ((GOOD - 0.05, 0), (GOOD + 0.05, 1)):
        bias = np.array([0, np.log(score / (1 - score))])
        assert drop_poor(docs, QualityModel(np.zeros((SIZE, 1)), np.zeros((1, 2)), bias)).count() == kept


def test_short_terms_are_learned_and_match_only_themselves(spark):
    """Invented texts: 'zog' marks abuse, while words that begin or end like it do not."""
    rows = [(k, f"you are a zog number{k} indeed") for k in range(40)] + [(k, f"you are a zogger and azog number{k} indeed") for k in range(40, 120)]
    docs = spark.createDataFrame(rows, "id long, text string")
    labels = spark.createDataFrame([(k, int(k < 40)) for k, _ in rows], "id long, label int")
    lexicon = fit_toxicity(docs, labels)
    asked = spark.createDataFrame([(1, "what a zog"), (2, "what a zogger"), (3, "zo g"), (4, "ZOG!"), (5, None)], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in score_toxicity(asked, lexicon).collect()} == {1: True, 2: False, 3: False, 4: True, 5: False}
