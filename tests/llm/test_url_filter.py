"""Verdicts on addresses against a plain scan of all rules."""

from __future__ import annotations

import itertools
import re

from civicrank.llm.url_filter import rule_table, url_verdicts

#: Made-up rules, some of which overlap.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.org", "/f", "block"), ("b.a.org", "", "block"), ("a.org", "/fr", "allow"), ("a.org", "/fr", "block"))


def plain_verdict(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), action, h.lower() + p) for h, p, action in RULES
            if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_longest_fitting_rule_decides(spark):
    hosts = ["net", "www.example.net", "EXAMPLE.com", "badexample.com", "b.a.org", "x.b.a.org", "a.org", "org", "", "net.", "a..net"]
    paths = ["", "/", "/en/", "/en", "/de/x/y", "/fr", "/fr/1", "/f?fr/", "//en/", "/fr/a/b/c/d#/", "?x=/en/"]
    urls = [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [None, "", "example.net/en/", "x://a://net/", "http://net/\nnew", "http://net/", "http://net/" + "a/" * 3000]
    pages = spark.createDataFrame([(i, url, "-", "-") for i, url in enumerate(urls)], "page_id long, url string, host string, _row string")
    found = {row.page_id: tuple(row)[1:] for row in url_verdicts(pages, rule_table(spark, RULES)).collect()}
    assert found == {i: plain_verdict(url) for i, url in enumerate(urls)}


def test_empty_tables_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "http://net/"), (1, "http://net/"), (None, "http://net/")], "page_id long, url string")
    assert url_verdicts(pages.limit(0), rule_table(spark)).count() == 0
    assert [row.verdict for row in url_verdicts(pages, rule_table(spark)).collect()] == ["block"] * 3
    assert [row.verdict for row in url_verdicts(pages, rule_table(spark).limit(0), default="block").collect()] == ["block"] * 3
