"""Url rules against a plain search of the list, and cascades against sets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mallpulse.llm import url_rules

URLS = [None, "", "example.com/en/", "http://", "http:///en/", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en/", "http://example.com/EN/",
        "http://example.com", "http://example.com?/en/", "https://a.b.example.com/en/1", "https://notexample.com/en/", "http://x.net/es/1",
        "http://x.net/fr", "http://x.net/fr/", "http://net/es/", "ftp://x.org/a://b/en/", "http://x.com:80/en/", "http://É.com/é\n/x", "http://.com/",
        "http://x.com/" + "long/" * 50_000, "http://x.net/es/1", "http://" + "a." * 50_000 + "www.example.com/en/"]


def plain(url, rules):
    rest = re.match(r"[^/?#]*", (url or "").partition("://")[2])
    path = re.match(r"[^?#]*", rest.string[rest.end():])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[0])
    fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fit) if fit else (0, None, "allow")
    return host, path, rule, verdict


@pytest.mark.parametrize("rules", [url_rules.RULES, [], [("com", "/", "block"), ("x.com", "/lo", "allow"), ("example.com", "/en/x", "block")]])
def test_matches_plain_search(spark, rules):
    pages = spark.createDataFrame([(i, u, "clash", None) for i, u in enumerate(URLS)] + [(None, URLS[5], None, None)],
                                  "page_id bigint, url string, host string, rule string")
    got = sorted((tuple(r) for r in url_rules.judged_urls(pages, rules).collect()), key=str)
    assert got == sorted(((i, *plain(u, rules)) for i, u in [*enumerate(URLS), (None, URLS[5])]), key=str)


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 97 = 3")
    cascade = url_rules.FilterCascade(listed, universe)
    assert len(cascade.levels) > 2
    assert universe.where(cascade.has(F.col("key")) != (F.col("key") % 97 == 3)).count() == 0


def test_empty_table(spark):
    assert url_rules.judged_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0
