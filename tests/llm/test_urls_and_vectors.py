"""Url verdicts and exact top-k search against plain Python."""

from math import floor, inf, isfinite, nan

import numpy as np
from pyspark.sql import functions as F

from docmill.llm import metric_search, url_filter
from docmill.llm.url_filter import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "spam.com", "/")]
PAGE = "page_id bigint, url string, html string, rule string"


def test_aliases_take_over_verdicts(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://WWW.Spam.com/a?b", None, "r"),  # blocked by its own rule
        (2, "http://one.net/", link.format("http://www.spam.com/a?b"), "r"),
        (3, "http://two.net/p#top", '<META http-equiv=refresh content="0; url=http://one.net/">', "r"),
        (4, "http://three.net/", link.format("http://two.net/p") + link.format("http://good.org/"), "r"),
        (5, "http://bad.org/xy", None, "r"),
        (6, "http://five.net/", link.format("https://bad.org/x1?a=1&amp;b=2"), "r"),  # not crawled itself
        (7, None, "<p>", "r"),
        (8, "no address", None, "r"),
        (9, "http://notspam.com", "", "r"),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(spark.createDataFrame(pages, PAGE), RULES).collect()}
    assert found == {
        1: ("www.spam.com", "/a", "spam.com/", "block"),
        2: ("one.net", "/", None, "allow"),  # tied to spam.com and, over two steps, to an allowed page
        3: ("two.net", "/p", None, "allow"),
        4: ("three.net", "/", None, "allow"),
        5: ("bad.org", "/xy", "bad.org/x", "block"),
        6: ("five.net", "/", None, "block"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("notspam.com", "", None, "allow"),
    }
    redirects = spark.createDataFrame([("http://notspam.com", "http://spam.com/")], "source string, target string")
    again = url_filter.judge(spark.createDataFrame(pages, PAGE), RULES, redirects).where("page_id = 9").first()
    assert again.verdict == "block"
    assert url_filter.judge(spark.createDataFrame([], PAGE), RULES).count() == 0


def test_relative_targets_start_from_their_page(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://bad.org.net/a/b?q", link.format("//spam.com/1"), "r"),
        (2, "http://two.net/en/1", link.format("/de/1"), "r"),
        (3, "http://two.net/de/1", link.format("http://spam.com/2"), "r"),
        (4, "http://two.net/de/x/4", '<meta http-equiv="refresh" content="0; url=../1">', "r"),
        (5, "http://five.net/5", '<base href="http://spam.com/x/">' + link.format("y"), "r"),
        (6, "http://six.net", link.format("mailto:a@spam.com"), "r"),
    ]
    redirects = spark.createDataFrame([("http://six.net/7", "8"), ("http://six.net/8", "http://spam.com/")], "source string, target string")
    pages.append((7, "http://six.net/7", None, "r"))
    found = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(pages, PAGE), RULES, redirects).collect()}
    assert found == {n: "allow" if n == 6 else "block" for n in range(1, 8)}


def test_urls_resolve_like_in_a_browser(spark):
    base = "http://h.net/a/b/c?q=/x#f"
    want = {"g": "a/b/g", "./g/": "a/b/g/", "../g?y/../z": "a/g?y/../z", "../../../g": "g", "..": "a/", ".": "a/b/", "/g/./h": "g/h", "?y": "a/b/c?y", "g;x=1/../y": "a/b/y"}
    rows = spark.createDataFrame([(u,) for u in want], "u string").select("u", url_filter.resolved(F.col("u"), F.lit(base)).alias("found"))
    assert {r.u: r.found for r in rows.collect()} == {u: f"http://h.net/{w}" for u, w in want.items()}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(40)] + [("hub", f"s{n}") for n in range(50)] + [("z", "z")]
    found = {r.node: r.component for r in url_filter.components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert found == {f"c{n:03}": "c000" for n in range(41)} | {"hub": "hub"} | {f"s{n}": "hub" for n in range(50)}


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "GROUP_ROWS", 100)
    monkeypatch.setattr(metric_search, "TREE_ROWS", 150)
    rng = np.random.default_rng(2)
    rows = [(n, [float(x) for x in rng.normal(n % 3, 0.3, 6)]) for n in range(500)]
    rows += [(n, rows[7][1]) for n in range(500, 700)]  # ties beyond a page
    rows += [(700, None), (701, [1.0, None]), (702, [nan]), (703, [inf]), (704, []), (None, [1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, score int")
    fine = {i: [floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and isfinite(x) for x in v)}
    want = {}
    for q in [i for i in fine if i % 100 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(fine[q], v)), i) for i, v in fine.items() if i != q)
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    found = metric_search.top_k(table, table.where("vec_id % 100 = 0")).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == want
    assert metric_search.top_k(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0


def test_a_host_and_its_root_are_one_page_and_comments_hold_no_links(spark):
    # Invented pages.
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame(
        [(1, "http://a.net/x", link.format("http://spam.com")), (2, "http://b.net/", f"<!-- {link.format('http://spam.com/')} -->"), (3, "http://spam.com/", None)],
        "page_id bigint, url string, html string",
    )
    rules = [url_filter.Rule("block", "spam.com", "/")]
    assert {r.page_id: r.verdict for r in url_filter.judge(pages, rules).collect()} == {1: "block", 2: "allow", 3: "block"}
