"""Allow or block pages by rules on host and path, and carry blocks over to aliases.

Two addresses are aliases if redirects or canonical links connect them, directly or through
others. A page that a rule fits gets that rule's verdict. Any other page is blocked if one of
its aliases is, so that a blocked page can't come back under another address; an allow rule of
the page's own always holds.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import written
from landfall.llm.components import connected_components

TAG = r"(?i)<{}\b[^>]*+>"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _resolved(link: Column, base: Column) -> Column:
    """The whole address that ``link`` means on the page at ``base``; null for mail and the like."""
    scheme = F.regexp_extract(base, r"^[^/?#]*:", 0)
    site = F.regexp_extract(base, r"^[^/?#]*//[^/?#]*", 0)
    page = F.regexp_extract(base, r"^[^?#]*", 0)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path_of(base), r"^.*/", 0), F.lit("")), F.lit("/")))
    whole = (
        F.when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), F.when(F.instr(link, "://") > 0, link))
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(page, link))
        .otherwise(F.concat(folder, link))
    )
    return F.when(link.rlike("^[^#]"), F.regexp_replace(whole, "#.*$", ""))


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    site = F.regexp_extract(url, r"^[^/?#]*//[^/?#]*", 0)
    steps = F.split(path_of(url), "/", -1)
    last = F.element_at(steps, -1).isin(".", "..")

    def step(done: Column, name: Column) -> Column:
        back = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(name == ".", done).when(name == "..", back).otherwise(F.concat(done, F.array(name)))

    taken = F.aggregate(steps, F.array().cast("array<string>"), step)
    path = F.concat(F.array_join(taken, "/"), F.when(last, "/").otherwise(""))
    rest = F.regexp_extract(url, r"\?.*$", 0)
    return F.when(path_of(url).rlike(r"/\.\.?(/|$)"), F.concat(site, path, rest)).otherwise(url)


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``alias`` for each canonical link and each immediate redirect in ``html``.

    Addresses are read as a browser does: relative to the page's own, without a fragment. Pages
    without a whole address have no links.
    """
    tags = F.concat(
        F.regexp_extract_all("html", F.lit(TAG.format("link")), F.lit(0)),
        F.regexp_extract_all("html", F.lit(TAG.format("meta")), F.lit(0)),
    )
    tag = F.col("tag")
    href = F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]++)""", 1)
    refresh = F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]++)""", 1)
    to = (
        F.when(tag.rlike(r"""(?i)\brel\s*=\s*["']?\s*canonical\b"""), href)
        .when(tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?\s*refresh\b"""), refresh)
        .otherwise("")
    )
    found = pages.filter("instr(url, '://') > 0").select("url", F.explode(tags).alias("tag"))
    found = found.select("url", F.replace(to, F.lit("&amp;"), F.lit("&")).alias("to"))
    # Exploding keeps these long expressions apart: filters would repeat them inside each other.
    whole = found.select("url", F.explode(F.array(_resolved(F.col("to"), F.col("url")))).alias("alias")).dropna()
    return whole.select("url", F.explode(F.array(_without_dots(F.col("alias")))).alias("alias"))


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the longest rule that fits, if any."""
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(labels, lambda _, n: F.array_join(F.slice(labels, n + 1, F.size(labels)), "."))
    named = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    # Of equal rules that contradict each other, the one that allows counts.
    rank = F.struct(
        F.length("rule"), (F.col("rule_verdict") == "allow").alias("allows"), "rule"
    )
    fits = (
        urls.filter("host != ''").select("url", "path", F.explode(F.array_distinct(suffixes)).alias("rule_host"))
        .join(named, "rule_host")
        .filter(F.col("path").startswith(F.col("rule_path")))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("url").agg(F.max_by(F.struct("rule", "rule_verdict"), rank).alias("best"))
    )
    return urls.join(fits, "url", "left").select("url", "host", "path", "best.rule", F.col("best.rule_verdict").alias("own"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and
    all hosts below it where the page's path starts with the rule's; the longest one counts.
    ``links`` has two addresses a row; they need not belong to a page. ``rule`` is null where
    none fits. An address that is null or has no ``://`` has an empty host and path, fits no
    rule and is allowed, unless an alias is blocked.
    """
    a, b = links.columns[:2]
    ends = written(links.select(F.col(a).alias("url"), F.col(b).alias("alias")).dropna().distinct(), "links")
    urls = pages.select("url").union(ends.select("url")).union(ends.select("alias")).dropna().distinct()
    judged = written(
        _with_rule(urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules),
        "judged",
    )
    groups = connected_components(ends.select(F.xxhash64("url").alias("a"), F.xxhash64("alias").alias("b")))
    blocked = judged.filter("own = 'block'").select(F.xxhash64("url").alias("node"))
    reached = (
        groups.join(groups.join(blocked, "node").select("component").distinct(), "component", "left_semi")
        .select("node", F.lit(True).alias("reached"))
    )
    verdict = F.coalesce("own", F.when(F.col("reached"), "block"), F.lit("allow"))
    known = judged.withColumn("node", F.xxhash64("url")).join(reached, "node", "left").select(
        "url", "rule", verdict.alias("verdict")
    )
    return pages.select("page_id", "url").join(known, "url", "left").select(
        "page_id",
        F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )
