"""Address rules and aliases on made-up pages."""

from __future__ import annotations

import random
from collections import Counter
from urllib.parse import urldefrag, urljoin

from landfall.llm.url_rules import judge_pages, page_links

RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("bad.org", "/x/ok", "allow"), ("net", "/", "block"), ("net", "/", "allow")]
PAGES = [
    (1, "http://A.BAD.org/x/1?q#f", "a.bad.org", "/x/1", "bad.org/x", "block"),
    (2, "https://bad.org/x/ok/2", "bad.org", "/x/ok/2", "bad.org/x/ok", "allow"),
    (3, "http://notbad.org/x", "notbad.org", "/x", "org/", "allow"),
    (4, "http://bad.org", "bad.org", "", None, "allow"),
    (5, "http://c.com/1", "c.com", "/1", None, "block"),  # redirects to 1
    (6, "http://c.com/2", "c.com", "/2", None, "block"),  # through 5
    (7, "http://c.com/3", "c.com", "/3", None, "allow"),
    (8, None, "", "", None, "allow"),
    (9, "no scheme/x", "", "", None, "allow"),
    (10, "http://x.net/", "x.net", "/", "net/", "allow"),
    (11, "http://c.com/1", "c.com", "/1", None, "block"),
    (12, "", "", "", None, "allow"),
    (13, "x://É.org?a=/b://", "É.org", "", None, "allow"),
]
LINKS = [("http://c.com/1", "http://A.BAD.org/x/1?q#f"), ("http://c.com/2", "http://gone/"), ("http://gone/", "http://c.com/1"), ("http://c.com/3", None), ("https://bad.org/x/ok/2", "http://c.com/1")]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "n") for i, u, *_ in PAGES], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    links = spark.createDataFrame(LINKS, "a string, b string")
    got = sorted(map(tuple, judge_pages(pages, rules, links).collect()))
    assert got == [(i, h, p, r, v) for i, _, h, p, r, v in PAGES]
    assert judge_pages(pages.limit(0), rules, links.limit(0)).count() == 0


def test_links_in_pages(spark):
    rows = [
        ("http://a/b?c", '<LINK href="/p" rel="canonical"><link rel=stylesheet href=http://z/>'),
        ("http://a/c", "<meta http-equiv='refresh' content='0; url=http://d/e'>"),
        ("http://a/d", None), (None, '<link rel="canonical" href="http://q/">'), ("no address", "<link rel=canonical href=relative>"),
        ("http://a/f", f"<link data-x='{'y' * 5000}' rel=canonical href=//z/p?a=1&amp;b=2#top>"),
        ("http://a/g", """<meta http-equiv="refresh" content="0; URL='mailto:x@y'"><link rel=canonical href='#top'>"""),
    ]
    got = {tuple(r) for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {("http://a/b?c", "http://a/p"), ("http://a/c", "http://d/e"), ("http://a/f", "http://z/p?a=1&b=2")}


def test_links_are_resolved_as_in_a_browser(spark):
    rng = random.Random(1)
    bases = ["http://a.org", "https://a.org/", "http://a.org/b/c.html?q=/x/", "http://a.org/b/c/d/#f"]
    links = ["x.html", "/x", "//b.org/y", "?p=1", "./x", "../x/", "../../../x?a=b", "x/./y/../z", "..", "http://c.org/d", "x#y", "x?u=/a/../b"]
    rows = [(base, link) for base in bases for link in links]
    rng.shuffle(rows)
    html = lambda link: rng.choice(['<link rel="canonical" href="{}">', "<meta http-equiv=refresh content=\"0;url='{}'\">"]).format(link)
    got = page_links(spark.createDataFrame([(b, html(link)) for b, link in rows], "url string, html string")).collect()
    assert Counter(map(tuple, got)) == Counter((b, urldefrag(urljoin(b, link)).url) for b, link in rows)


def test_blocks_reach_aliases_as_in_a_search(spark):
    rng = random.Random(9)
    urls = [f"http://h{i % 40}.org/{i}" for i in range(160)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(110)]
    rules = [(f"h{i}.org", "/", rng.choice(["allow", "block"])) for i in range(0, 40, 5)]
    own = {u: next((v for h, _, v in rules if f"//{h}/" in u), None) for u in urls}
    near = {u: {b for a, b in links if a == u} | {a for a, b in links if b == u} for u in urls}

    def reached(start):
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    want = {u: own[u] or ("block" if any(own[x] == "block" for x in reached(u)) else "allow") for u in urls}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    tables = [spark.createDataFrame(rules, "host string, path string, verdict string"), spark.createDataFrame(links, "a string, b string")]
    got = {urls[r.page_id]: r.verdict for r in judge_pages(pages, *tables).collect()}
    assert got == want and set(want.values()) == {"allow", "block"}


def test_links_are_worked_out_once(spark):
    """Each address is resolved once in the plan, also below filters; repeats made it too long to compile."""
    pages = spark.createDataFrame([("https://a.org/x/", "<link rel=canonical href=../b>")], "url string, html string")
    links = page_links(pages).dropna()
    assert [tuple(r) for r in links.collect()] == [("https://a.org/x/", "https://a.org/b")]
    assert len(links._jdf.queryExecution().optimizedPlan().toString()) < 10_000
