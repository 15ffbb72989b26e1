from urllib.parse import urlsplit

from examhall.llm.url_filter import fit_urls, judge_urls, labelled_urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def test_hosts_paths_and_rules(spark):
    urls = ["http://a.EXAMPLE.net/en/1?x=/de/", "http://example.net/EN/", "https://x.example.com/de/9#f", "//x.org/fr/",
            "http://myexample.com/de/1", "http://m.org/fr/", "http://m.net", "http://m.net?q=/", None, "", "://", "a://b://c"]
    want = [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/", "net/", "block"),
            ("x.example.com", "/de/9", "example.com/de/", "block"), ("", "", None, None),
            ("myexample.com", "/de/1", None, None), ("m.org", "/fr/", "org/fr/", "allow"), ("m.net", "", None, None),
            ("m.net", "", None, None), ("", "", None, None), ("", "", None, None), ("", "", None, None), ("b:", "//c", None, None)]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = sorted(judge_urls(pages, RULES, fit_urls(labelled_urls())).collect())
    assert [r.page_id for r in rows] == list(range(len(urls)))
    for row, (host, path, rule, verdict) in zip(rows, want):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.score >= 0.5 else "allow"))
    assert judge_urls(pages.limit(0), RULES, fit_urls(labelled_urls())).count() == 0


def test_model_on_hosts_outside_the_labelled_table(spark):
    """Invented URLs: words from the table in new hosts, and hosts of unknown syllables."""
    bad = ["http://casino-king.example.org/en/5", "https://www.pills-store.example.com/fr/1", "http://adult-fun.example.com/en/7"]
    good = ["http://tharon.example.com/en/5", "https://blog.ererth.example.org/de/88", "http://city-library.example.com/es/1"]
    seen = {host for _, host, _ in labelled_urls()}
    assert not seen & {urlsplit(u).hostname for u in bad + good}
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    rows = sorted(judge_urls(pages, [], fit_urls(labelled_urls())).collect())
    assert [r.verdict for r in rows] == ["block"] * 3 + ["allow"] * 3
