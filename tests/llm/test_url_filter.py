from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from reelstat.llm import url_filter

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Made-up addresses.
CASES = [
    ("http://Example.NET/en/1?x=/de/", "example.net", "/en/1", "example.net/en/", "allow"),
    ("https://a.example.net/de#f", "a.example.net", "/de", "net/", "block"),
    ("x://net", "net", "", None, None),
    ("x://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://wexample.com/de/", "wexample.com", "/de/", None, None),
    ("x://ÄB.org/fr/a://b", "Äb.org", "/fr/a://b", "org/fr/", "allow"),
    ("x://h?q/p", "h", "", None, None),
    ("no scheme/fr/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, score string")
    got = {r.page_id: r for r in url_filter.judge_urls(df, RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict)
    assert got[9].verdict == got[8].verdict == "allow"
    assert url_filter.judge_urls(df.limit(0), RULES).count() == 0


def slow_scores(urls, labels):
    """Witten-Bell smoothed models of both kinds, straight from the definition."""
    grams = lambda s: [("\x02" * 3 + s)[i : i + 4] for i in range(len(s))]
    total = {}
    for kind in ("allow", "block"):
        after = defaultdict(Counter)
        for u in urls:
            if labels[u] == kind:
                for g in grams(u):
                    for n in range(4):
                        after[g[3 - n : 3]][g[3]] += 1

        def odds(g, after=after):
            p = 1 / 256
            for n in range(4):
                seen = after.get(g[3 - n : 3])
                if seen:
                    p = (seen[g[3]] + len(seen) * p) / (sum(seen.values()) + len(seen))
            return p

        total[kind] = {u: [math.log(odds(g)) for g in grams(u)] for u in urls}
    return {u: sum(a - b for a, b in zip(total["allow"][u], total["block"][u], strict=True)) / len(u) for u in urls}


def test_scores_match_brute_force(spark):
    urls = [f"http://w{i % 7}.example.net/{'en' if i % 2 else 'xx'}/{i}?k={i % 3}#p" for i in range(60)] + ["http://other.example/abc", "x://näh.example/ü", "no scheme/xx/"]
    df = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string")
    rows = url_filter.judge_urls(df, RULES).collect()
    counted = {r[0]: r[1] for r in spark.createDataFrame([(u,) for u in urls], "u string").selectExpr("u", "pmod(xxhash64(u), 5) > 0").collect()}
    labels = {u: ("allow" if "net/en/" in u else "block" if "net/" in u else None) if counted[u] else None for u in urls}
    want = slow_scores(urls, labels)
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert r.score == pytest.approx(want[(urls * 2)[r.page_id]], abs=1e-9)


def test_query_strings_decide_where_hosts_and_paths_agree(spark):
    # Made-up addresses: the rejected ones differ from the accepted ones in their query, too.
    known = [f"http://a{i}.example.net/en/p?page={i}" for i in range(60)] + [f"http://a{i}.example.net/xx/p?casino=win{i}" for i in range(60)]
    asked = ["http://b.example/p?page=7", "http://b.example/p?casino=win7", "b.example/p?casino=win7", "HTTP://B.example/p?page=7"]
    df = spark.createDataFrame(list(enumerate(asked + known)), "page_id long, url string")
    score = {r.page_id: r.score for r in url_filter.judge_urls(df, RULES).collect()}
    assert score[0] > score[1]
    assert score[2] < 0
    assert score[3] == score[0]
