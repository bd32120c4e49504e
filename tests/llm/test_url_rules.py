"""URL verdicts against a plain loop over all rules, on made-up addresses."""

import re

from orderlens.llm.url_rules import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com", "block"), ("a.com/x", "allow"), ("b.net/", "allow"), ("b.net/", "block"), (None, "block"), ("/x", "block"), ("c.de/é", "block")]

# Addresses made up for the test.
URLS = [
    None, "", "no scheme.org/", "http://", "http:///path", "http://org/", "https://ORG", "https://org?/", "http://example.org/es/1",
    "http://WWW.Example.org/en/12?q=/", "http://example.org/en/2", "http://myexample.org/es/1", "ftp://a.com/x#y", "ftp://a.com/X", "http://z.a.com?u=http://example.org/es/",
    "http://user@b.net:80/", "http://b.net/", "http://.b.net/", "http://b.net./", "http://c.de/é/ü", "http://c.de/e", "a\n://x.org/\n", "x://y://org/", "http://" + "a." * 300 + "org/" + "p" * 5000,
    "http://" + "a." * 50_000 + "example.org/es/",
]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, verdict in RULES:
        if rule is not None:
            h = rule.split("/")[0]
            if h and (host == h or host.endswith("." + h)) and path.startswith(rule[len(h) :]):
                fits.append((len(rule), len(h), rule, verdict))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(i, u, "clash", "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string, html string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_repeated_and_null_ids(spark):
    """Each page is judged by its own address, whatever its id."""
    rows = [(page, url) for url in URLS for page in (None, 1)] + [(1, URLS[8])]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((page, *plain(url))) for page, url in rows)
