"""The corpus pipeline on a small folder of invented documents."""

import random

import numpy as np

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    """Labelled texts teach the first two stages; then one copy, one leak, one abusive and one broken text must go."""
    rng = random.Random(7)
    words = ["river", "stone", "garden", "winter", "letter", "music", "window", "harbour", "silver", "morning", "paper", "forest"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n)).capitalize() + "."
    debris = lambda n: " ".join(rng.choice(["%%%", "||", "0x0", "click", ">>>"]) for _ in range(n))
    docs = [(k, prose(60), 0, 1) for k in range(300)] + [(k, prose(30) + " you blorgface " + prose(30), 1, 1) for k in range(300, 400)]
    docs += [(k, debris(60), 0, 0) for k in range(400, 600)]
    item = prose(25)
    planted = {1000: docs[5][1], 1001: prose(40) + " " + item, 1002: prose(40) + " such a blorgface", 1003: debris(50), 1004: prose(50), 1005: "The " + prose(50)}
    rows = [(k, text, "en", "s", len(text)) for k, text, *_ in docs] + [(k, text, "en", "s", len(text)) for k, text in planted.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, good, toxic) for k, _, toxic, good in docs], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "The")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in packed}
    assert left == set(range(300)) | {1004, 1005}
    fill = {}
    for r in packed:
        assert r.length == len(np.frombuffer(r.ids, "<u4"))
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 2048 and len(fill) <= 1.05 * sum(fill.values()) / 2048 + 1


def test_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
