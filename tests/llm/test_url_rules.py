"""URL rules against plain string comparison."""

from __future__ import annotations

import random

from ledgerline.llm.url_rules import RULES, judge_urls


def plain(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_rules_fit_hosts_subdomains_and_paths(spark):
    random.seed(1)
    hosts = ["net", "a.net", "example.net", "x.Example.NET", "xexample.net", "example.com", "w.example.com", "org", "É.org", "net.org", "a.net.", "u@b.net:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/x.net/", "/de/1", "/fr/", "/FR/", "/x.net/fr/", "?a=/en/", "#/de/", "/de/?q#f", "/" + "long/" * 400]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme/net/", "://net/", "a://b://c.net/", "http://a.net/\nen/", "//x.net/"]
    random.shuffle(urls)
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u) for i, u, _ in rows}


def test_more_patterns_than_a_word_holds(spark):
    rules = [("block", f"site{i}.test/part{i}/") for i in range(60)]
    rows = [(i, f"https://www.site{i}.test/part{i % 50}/x") for i in range(60)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(50))


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
