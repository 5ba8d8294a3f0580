"""Block or allow pages by url rules, and their aliases with them.

A rule names a host, all of whose subdomains it covers, and the beginning of a path.  A
page no rule fits is judged by the pages it is equivalent to: pages tied by redirects and
canonical links, over any number of steps, form a component.  If a component has an
allowed page its other pages are allowed; otherwise, if it has a blocked one, they are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmill.llm.exact_dedup import ascii_lower
from docmill.llm.storage import stored


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule (host and path together) that fits ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = host & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_address(url: Column) -> Column:
    """What names a page: host, path and query; not the scheme or the fragment.

    A host alone names the same page as the host and ``/``.
    """
    rest = F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^#]*)", 1)
    return F.concat(host_of(url), F.when(rest.startswith("/"), "").otherwise("/"), rest)


def link_targets(html: Column) -> Column:
    """Urls, as written, that a page names as its canonical address or sends its readers on to.

    Tags inside comments don't count.
    """
    tags = F.regexp_extract_all(F.regexp_replace(html, r"<!--[\s\S]*?(?:-->|$)", ""), F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    canonical = F.filter(tags, lambda t: t.rlike(r"""(?i)^<link\b[^>]*\brel\s*=\s*["']?canonical\b"""))
    refresh = F.filter(tags, lambda t: t.rlike(r"""(?i)^<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b"""))
    urls = F.concat(
        F.transform(canonical, lambda t: F.regexp_extract(t, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)),
        F.transform(refresh, lambda t: F.regexp_extract(t, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)),
    )
    return F.filter(F.transform(urls, unescaped), lambda u: u != "")


def unescaped(url: Column) -> Column:
    return F.replace(url, F.lit("&amp;"), F.lit("&"))


def without_dots(path: Column) -> Column:
    """``path`` (from its first slash) with the steps ``.`` and ``..`` taken."""
    steps = F.split(F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/")

    def walk(way: Column, step: Column) -> Column:
        up = F.slice(way, F.lit(1), F.greatest(F.size(way) - 1, F.lit(0)))
        return F.when(step == "..", up).when(step == ".", way).otherwise(F.concat(way, F.array(step)))

    return F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/"))


def resolved(url: Column, base: Column) -> Column:
    """``url`` as an absolute one, seen from ``base``; NULL if it names no host, like ``mailto:``."""
    root, folder = F.regexp_extract(base, r"^[\s\S]*?://[^/?#]*", 0), F.regexp_extract(path_of(base), r"^[\s\S]*/", 0)
    path, rest = F.regexp_extract(url, r"^[^?#]*", 0), F.regexp_extract(url, r"^[^?#]*([\s\S]*)", 1)
    return (
        F.when(url.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), url)
        .when(url.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(url.startswith("//"), F.concat(F.substring_index(base, "://", 1), F.lit(":"), url))
        .when(url.startswith("/"), F.concat(root, without_dots(path), rest))
        .when(url.startswith("?"), F.concat(root, path_of(base), url))
        .when(url.startswith("#") | (url == ""), F.concat(base, url))
        .otherwise(F.concat(root, without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path)), rest))
    )


def base_of(html: Column, url: Column) -> Column:
    """What a page's relative urls start from: its ``base`` tag or else its own url."""
    named = F.regexp_extract(html, r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    return F.coalesce(resolved(unescaped(named), url), url)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``edges`` (a, b).

    Large and small stars in turn: every node hands its larger neighbours to the smallest
    one it knows, then its smaller ones, until only stars around the smallest nodes are
    left.  The number of rounds grows with the logarithm of the component's size, and no
    task ever holds more than one neighbour pair of a node at a time.
    """
    links = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        smallest = down.groupBy("a").agg(F.min("b").alias("least"))
        moved = down.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        links = stored(moved.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict for every page; returns ``id_col``, ``host``, ``path``, ``rule``, ``verdict``.

    ``redirects`` has columns ``source`` and ``target``, urls that a crawler was sent on
    from and to; canonical links and refresh tags are read from the pages themselves.  Relative
    targets are resolved against the url they are found at.  Urls linked to but absent from ``pages`` still tie pages together, and rules apply to them.
    A page's own rule always wins.  NULL urls and those without ``://`` have an empty host and path,
    fit no rule, have no alias and are allowed.  Rows are kept as they are, repeated or
    without an id; other columns are not returned.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = rows.withColumn("found", fitting_rule(rules))
    links = pages.where(url.contains("://")).select(url.alias("source"), F.col(html_col).alias("html"), F.explode(link_targets(F.col(html_col))).alias("target"))
    ties = links.select("source", resolved(F.col("target"), base_of(F.col("html"), F.col("source"))).alias("target"))
    if redirects is not None:
        sent_on = redirects.where(F.col("source").contains("://"))
        ties = ties.union(sent_on.select("source", resolved(F.col("target"), F.col("source")).alias("target")))
    joined = components(ties.where("target IS NOT NULL").select(page_address(F.col("source")).alias("a"), page_address(F.col("target")).alias("b")))

    # Rules are applied to the addresses themselves, so a component needs no page rows.
    split = joined.select("node", "component", F.regexp_extract("node", r"^[^/?#]*", 0).alias("host"), F.regexp_extract("node", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    verdicts = split.select("component", fitting_rule(rules)["verdict"].alias("verdict")).where("verdict IS NOT NULL")
    # "allow" sorts before "block" and takes precedence.
    by_component = verdicts.groupBy("component").agg(F.min("verdict").alias("passed_on"))
    aliases = joined.join(by_component, "component").select(F.col("node").alias("address"), "passed_on")
    judged = ruled.withColumn("address", F.when(F.col("host") != "", page_address(F.col("url")))).join(aliases, "address", "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "passed_on", F.lit("allow")).alias("verdict"))
