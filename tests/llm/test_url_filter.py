"""URL parts and rules by hand-worked cases, and what the trees learn from them."""

from spokewise.llm import url_filter

CASES = [  # url, host, path, rule
    ("https://WWW.Example.org/es/1?x=/fr/", "www.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/17#a", "example.org", "/en/17", "example.org/en/1"),
    ("http://example.org/EN/17", "example.org", "/EN/17", "org/"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?q=/es/", "example.org", "", None),
    ("ftp://a.com/fr/x://b.org/", "a.com", "/fr/x://b.org/", "com/fr/"),
    ("example.com/de/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(k, c[0], "x", "y") for k, c in enumerate(CASES)], "page_id long, url string, host string, label string")
    rows = sorted(url_filter.Filter(df).judge(df).collect(), key=lambda r: r.page_id)
    assert [(r.url, r.host, r.path, r.rule) for r in rows] == CASES
    assert all(r.verdict == url_filter.RULES[r.rule] for r in rows if r.rule) and {r.label for r in rows} == {"y"}


def test_trees_learn_from_the_rules(spark):
    urls = [f"http://a{k}.{top}/{folder}/{k}" for k in range(60) for top in ("com", "net") for folder in ("fr", "de")]
    df = spark.createDataFrame([(k, u) for k, u in enumerate(urls * 2)], "page_id long, url string")
    rows = url_filter.Filter(df).judge(df).collect()
    assert len(rows) == len(urls) * 2
    assert all(r.verdict == ("allow" if "/fr/" in r.url else "block") for r in rows)


def test_tables_without_both_verdicts(spark):
    df = spark.createDataFrame([(1, "http://a.net/x"), (2, "http://a.com/de/")], "page_id long, url string")
    assert {r.verdict for r in url_filter.Filter(df).judge(df).collect()} == {"block"}
    assert {r.verdict for r in url_filter.Filter(df.limit(1)).judge(df.limit(1)).collect()} == {"allow"}
    assert url_filter.Filter(df.limit(0)).judge(df.limit(0)).count() == 0
