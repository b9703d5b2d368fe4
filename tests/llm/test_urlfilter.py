"""URL verdicts, against a direct search of the entries."""

import re

from weft.llm.urlfilter import bloom_filter, judge_urls

ENTRIES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URLS = [
    None, "", "no scheme/x", "http://", "http://a.net", "http://a.NET/", "https://b.example.net/en/1?x=/de/", "http://example.net/EN/",
    "http://xexample.com/de/1", "http://m.Example.com/de/1#a", "http://a.org/fr/", "http://a.org?/fr/", "x://y://a.net/", "http://net/", "http://a.net./",
    "http://" + "a." * 3000 + "org/fr/" + "z" * 9000,
]


def judged(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in ENTRIES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_matches_direct_search(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    entries = spark.createDataFrame(ENTRIES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, entries).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS)}


def test_rows_stay_whole(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (1, "http://a.com/"), (None, "http://a.net/")], "page_id long, url string")
    entries = spark.createDataFrame(ENTRIES, "host string, path string, verdict string")
    assert sorted(r.verdict for r in judge_urls(pages, entries).collect()) == ["allow", "block", "block", "block"]
    assert judge_urls(pages, entries.limit(0)).where("verdict = 'allow'").count() == 4
    assert judge_urls(pages.limit(0), entries).count() == 0


def test_filter_is_bounded(spark):
    blocks = bloom_filter(spark.range(100_000).selectExpr("cast(id as string) k"), "k")
    assert blocks.count() <= 1 << 14
