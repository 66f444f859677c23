from pyspark.sql import functions as F

from ledgerloom.llm import url_filter

SCHEMA = "page_id long, url string, html string"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URLS = [
    "https://a.example.net/en/1", "https://a.example.net/de/1", "http://EXAMPLE.com/de/x?q=1", "http://badexample.com/de/x", "https://x.org/fr/",
    "https://x.org/fr", "https://net", "https://net?x=/", "no scheme", None, "", "https://www.spam.com/p/?utm_source=f&b=2#top", "http://m.spam.com/p?b=2", "https://spam.com/p?b=3", "a://b/c://d",
]


def expected(url, listed):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("#")[0].split("?")[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "block" if listed else "allow"


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(URLS)], SCHEMA)
    listing = spark.createDataFrame([("https://spam.com/p?b=2",), (None,), ("https://a.example.net/en/1",)], "url string")
    got = url_filter.judge_urls(pages.withColumn("host", F.lit(1)).withColumn("entry", F.lit(2)), listing, RULES).collect()
    assert len(got) == len(URLS)
    for r in got:
        assert r.listed == (r.page_id in (0, 11, 12))
        assert tuple(r)[1:5] == expected(URLS[r.page_id], r.listed), URLS[r.page_id]


def test_filter_lets_every_listed_url_through_and_few_others(spark):
    urls = spark.range(20_000).select(F.concat(F.lit("h/"), "id").alias("u"))
    marked = url_filter.listed(urls, urls.where("cast(substr(u, 3) as int) % 4 = 0"), "u", "u")
    assert marked.where("listed").count() == 5000
    assert marked.where("listed and cast(substr(u, 3) as int) % 4 <> 0").count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    page = spark.createDataFrame([(1, "http://a.b/c", None)], SCHEMA)
    assert url_filter.judge_urls(empty, page, RULES).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(page, empty, RULES).collect()] == ["allow"]
