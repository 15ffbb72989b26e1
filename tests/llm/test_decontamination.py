import random

from examhall.llm.decontamination import best_distance, drop_contaminated, find_benchmark_items, plain


def table_distance(pattern, text):
    """The whole distance table, row by row."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, start=1):
        new = [i]
        for j, b in enumerate(text, start=1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min((d, j) for j, d in enumerate(row))


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choice("abc ") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randrange(0, 120)))
        assert best_distance(pattern, text) == table_distance(pattern, text)


def test_edited_items_are_found_and_others_are_not(spark):
    """Invented items, planted with case, spacing and character edits within and beyond the budget."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, say(rng.randrange(20, 50)).capitalize() + ".") for k in range(20)]
    docs, want = [], {}
    for k, (item, text) in enumerate(items):
        budget = int(0.05 * len(plain(text)))
        errors = [0, 1, budget, 4 * budget][k % 4]
        letters = list(text.upper().replace(" ", " \n ") if k % 3 == 0 else text)
        spots = rng.sample([i for i, c in enumerate(letters) if c.isalpha()], errors)
        for i in spots:
            letters[i] = "X"
        passage = "".join(letters)
        before = say(30) + " ß «"
        docs.append((k, f"{before}{passage}» {say(20)}", "x"))
        if errors <= budget:
            want[k, item] = (errors, passage.rstrip("."))
    docs += [(100, None, "x"), (101, "", "x"), (102, say(5000), "x"), (103, items[3][1][:60], "x"), (0, docs[0][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (50, None), (51, "the"), (None, say(30))], "item_id long, text string")
    rows = find_benchmark_items(table, bench).collect()
    texts = {d: t for d, t, _ in docs}
    got = {(r.doc_id, r.item_id): (r.distance, texts[r.doc_id][r.start:r.end]) for r in rows}
    assert got == want
    assert len(rows) == len(want) + 1
    assert find_benchmark_items(table, bench.limit(0)).count() == 0


def test_short_items_are_found_unchanged_and_as_whole_words(spark):
    """Invented short questions."""
    docs = spark.createDataFrame([(1, "Quiz: what is 7 x 8?"), (2, "What is 7 x 80?"), (3, "what was 7 x 8"), (4, "Somewhat is 7 x 8"),
                                  (5, "What is 7 x 80, and WHAT IS 7 X 8"), (6, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "?!")], "item_id long, text string")
    found = sorted(tuple(r) for r in find_benchmark_items(docs, bench).collect())
    assert found == [(1, 1, 0, 6, 19), (5, 1, 0, 20, 33)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [2, 3, 4, 6]
