import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from examhall.llm.packing import best_fit, pack_documents

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def made_up_texts():
    """Invented texts with odd ones: empty, marks, case, other scripts and one far longer than a sequence."""
    rng = random.Random(1)
    words = ["the", "The", "thonre,", "été!", "don't", "x%%%", "ΣΑΣ", "日本語", "A1b2", "!!", "a b", "😀", "İx", "ét"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    return texts + [None, "", "  \n", "word " * 5000, "nospace" * 900] + texts[:5]


@pytest.mark.parametrize("name", FILES)
def test_pieces_restore_every_document(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        content = file.read()
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs.repartition(4), content, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    found, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= 256 and r.start == 256 * r.piece
        found.setdefault(r.doc_id, {})[r.piece] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate(texts):
        own = found[doc]
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for piece in sorted(own) for i in own[piece]] == want
        assert all(len(own[piece]) == 256 for piece in range(len(own) - 1))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / 256 + 1


def test_best_fit_keeps_every_item_within_capacity():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 101, 2000)
    bins = best_fit(sizes, 100)
    assert sorted(k for members in bins for k in members) == list(range(2000))
    assert max(sizes[members].sum() for members in bins) <= 100
    assert len(bins) <= 1.01 * sizes.sum() / 100 + 1


def test_items_over_half_a_sequence_end_without_progress(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), encoding="utf-8") as file:
        content = file.read()
    docs = spark.createDataFrame([(k, "a " * 69) for k in range(50)], "doc_id long, text string")
    assert pack_documents(docs, content, capacity=100).select("sequence_id").distinct().count() == 50
    assert pack_documents(docs.limit(0), content).collect() == []
