"""Url entries against testing every entry.  All urls are made up."""

from __future__ import annotations

import itertools
import re

import pytest

from raritas.llm import url_rules
from raritas.llm.url_rules import Entry, judge_urls

ENTRIES = [Entry("net", "/", "block"), Entry("a.net", "/en/", "allow"), Entry("a.net", "/en/x", "block"), Entry("b.a.net", "/", "block"),
           Entry("org", "", "block"), Entry("", "/ads", "block"), Entry("b.org", "/ok", "allow"), Entry("b.org", "/ok", "block"),
           Entry("com", "/" + "deep/" * 1500, "block")]
HOSTS = ["net", "a.net", "A.NET", "b.a.net", "ba.net", "a.net:80", "a.net.", "b.org", "x.b.org", "com", "", "net.com", "a..net"]
PATHS = ["", "/", "/en", "/en/", "/en/x", "/en/xy/z", "/EN/", "/ads", "/adsl/x", "/ok", "/no//", "?/en/", "#/en/", "/en/?q=://c.net/", "/" + "deep/" * 1501]


def by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [e for e in ENTRIES if (not e.host or host == e.host or host.endswith("." + e.host)) and path.startswith(e.path)]
    best = max(fit, key=lambda e: (len(e.host + e.path), len(e.host), e.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


@pytest.mark.parametrize("at_once", [200_000, 2])
def test_longest_entry_decides(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_rules, "ENTRIES", at_once)
    urls = [f"https://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)] + [None, "", "no scheme.net/", "://net/", "É://É.net/é"]
    urls += urls[:5]
    pages = spark.createDataFrame([(i or None, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = judge_urls(pages, ENTRIES)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted((r.page_id or 0, *r[1:]) for r in found.collect()) == [(i, *by_hand(u)) for i, u in enumerate(urls)]


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages.where("false"), ENTRIES).isEmpty()
    assert [r.verdict for r in judge_urls(pages, [], default="block").collect()] == ["block"]
