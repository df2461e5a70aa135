"""The path tree finds bad branches that no rule names; rules match a plain Python version.  All addresses are made up."""

import random
from collections import Counter

from lakemart.llm import url_filter

PAGES = "page_id long, url string, label string, rejected string, verdict string"


def test_bad_branches_without_a_rule_are_blocked(spark):
    rng, rows = random.Random(2), []
    kinds = {"news": 0.02, "blog": 0.05, "casino": 0.97, "pills": 0.95, "shop": 0.5}
    for kind, bad in kinds.items():
        for i in range(400):
            label = None if i % 4 else "block" if rng.random() < bad else "allow"
            rows.append((len(rows), f"https://site.net/v/{kind}/{rng.randrange(10**6)}/page", label, "x", "x"))
    rows += [(len(rows) + i, f"https://other.net/v/casino/{i}", None, "x", "x") for i in range(50)]
    found = url_filter.judge_pages(spark.createDataFrame(rows, PAGES), label="label")
    assert found.columns == ["page_id", "url", "label", "rejected", "host", "path", "rule", "verdict"]
    verdicts = Counter((r["host"], r["path"].split("/")[2], r["verdict"]) for r in found.collect())
    assert verdicts == Counter({("site.net", k, "block" if k in ("casino", "pills") else "allow"): 400 for k in kinds} | {("other.net", "casino", "allow"): 50})


def test_siblings_that_don_t_differ_share_a_branch(spark):
    rows = [("h", f"/{name}/{i}", 1, int(i < bad), 1) for name, bad in {"a": 5, "b": 7, "c": 95, "d": 98}.items() for i in range(100)]
    addresses = spark.createDataFrame(rows, "host string, path string, pages long, blocked long, labelled long")
    branches = url_filter.address_branches(addresses, depth=1).select("path", "branch").collect()
    assert {(r["path"][1], r["branch"]) for r in branches} == {("a", "/a|b"), ("b", "/a|b"), ("c", "/c|d"), ("d", "/c|d")}


def test_rules_match_a_plain_version(spark):
    rng = random.Random(4)
    hosts = ["example.org", "a.example.org", "badexample.org", "EXAMPLE.ORG", "x.com", "com", "net", "org.net"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/19/x", "/en/2", "/fr/a", "/de/a?x=/fr/", "/de#f", "?q"]
    urls = [f"http{rng.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths] + [None, "", "no address", "mailto:x", "://", "a://b://org/"]

    def plain(url):
        if url is None or "://" not in url:
            return "", "", None
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [d + p for d, p, _ in url_filter.RULES if (host == d or host.endswith("." + d)) and path.startswith(p)]
        return host, path, max(fits, key=len, default=None)

    found = url_filter.page_verdicts(spark.createDataFrame([(i, u, None, None, None) for i, u in enumerate(urls)], PAGES))
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in found.collect()} == {i: plain(u) for i, u in enumerate(urls)}
    assert url_filter.page_verdicts(spark.createDataFrame([], PAGES)).isEmpty()
