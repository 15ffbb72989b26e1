from examhall.llm.licences import LICENCE_FILES, find_licences, known_licences


def test_whole_texts_and_lines(spark):
    mit = (LICENCE_FILES / "MIT.txt").read_text()
    body = mit.split("\n\n", 1)[1]
    docs = [(1, mit), (2, "Copyright 2020 Someone Invented\r\n(c) Another\r\n" + body.upper().replace("\n", "\r\n")),
            (3, body.replace("sublicense", "sub-license").replace(",", " ;").replace(" ", "\n ")),
            (4, body + "\nAnd one more sentence."), (5, body[:-40]), (6, "Story.\n  released under the MIT licence\nEnd."),
            (7, None), (8, ""), (9, "...\n\n"), (1, mit), (None, mit),
            (10, "I read that it was released under the MIT License.")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' licence", "1 digest")
    got = sorted((r.doc_id or 0, r.licence, r.whole) for r in find_licences(table, known_licences(spark)).collect())
    assert got == [(0, "MIT", True), (1, "MIT", True), (2, "MIT", True), (3, "MIT", True), (6, "MIT", False)]


def test_long_licences_are_known_as_whole_texts(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    docs = [(k, " ".join((LICENCE_FILES / f"{name}.txt").read_text().upper().split(" "))) for k, name in enumerate(names)]
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string"), known_licences(spark))
    assert sorted((r.doc_id, r.licence) for r in found.where("whole").collect()) == list(enumerate(names))


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = find_licences(docs, known_licences(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
