"""Block lists for URLs that also reach a page's other addresses.

A rule names a host, with all its subdomains, and the beginning of a path.  Blocking
one address of a page is worth little while others lead to it, so redirects and
canonical links join addresses into groups (connected components), and a group takes
on the decisions made for its members.  An allow rule on any member outranks block
rules on the others; a URL's own rule outranks its group.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starline.llm.components import connected_components
from starline.sources.tables import read_source

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
BROADCAST_RULES = 200_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*?\burl\s*=\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """A URL as a node of the link graph: without its fragment."""
    return F.regexp_extract(url, r"(?s)^[^#]*", 0)


def link_target(page: str, target: str) -> str | None:
    """The URL that a link on a page leads to; None if it isn't valid."""
    try:
        return urljoin(page, unescape(target))
    except ValueError:
        return None


@F.pandas_udf(StringType())
def _link_targets(page: pd.Series, target: pd.Series) -> pd.Series:
    return pd.Series(map(link_target, page, target), dtype=object)


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``(left, right)`` from each page's address to its canonical and its refresh address.

    Targets may hold character references and may be relative to the page.
    """
    targets = F.array(F.regexp_extract("html", _LINK, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.filter(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(targets).alias("to"))
    return (found.filter("to != ''").select(address(F.col("url")).alias("left"), address(_link_targets("url", "to")).alias("right"))
            .filter("right IS NOT NULL"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows ``(url, rule, decision)`` with the longest rule that fits, for URLs that any fits; ``urls`` has distinct ``url``."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    rules = F.broadcast(rules) if rules.count() <= BROADCAST_RULES else rules
    fitting = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
               .select("url", "path", F.explode(suffixes).alias("rule_host"))
               .join(rules, "rule_host").filter(F.col("path").startswith(F.col("rule_path"))))
    # Of equally long rules the one for the longer host wins, then allow.
    best = F.max(F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
                          (F.col("decision") == "allow").alias("allow"), F.concat("rule_host", "rule_path").alias("rule"), "decision"))
    return fitting.groupBy("url").agg(best.alias("b")).select("url", "b.rule", "b.decision")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """One row ``(page_id, host, path, rule, verdict, component)`` per page.

    ``rules`` has ``(decision, rule_host, rule_path)``, ``links`` the edges
    ``(left, right)`` between addresses.  ``verdict`` is the decision of the longest
    rule that fits; without one, that of the page's group: allow if any address in it is
    allowed, else block if any is blocked, else allow.  A null URL or one without
    ``://`` has an empty host and path, fits no rule and is allowed.  Other columns are
    ignored; repeated rows give repeated results.
    """
    groups = connected_components(links, "left", "right")
    known = pages.select("url").unionByName(groups.select(F.col("node").alias("url"))).filter("url IS NOT NULL").distinct()
    own = match_rules(known, rules)
    by_group = (own.withColumn("node", address(F.col("url"))).join(groups, "node").groupBy("component")
                .agg(F.min("decision").alias("group_decision")))  # 'allow' sorts before 'block'
    inherited = groups.join(by_group, "component")
    return (pages.select("page_id", "url", address(F.col("url")).alias("node"))
            .join(own, "url", "left").join(inherited, "node", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                    F.coalesce("decision", "group_decision", F.lit("allow")).alias("verdict"), "component"))


def judge_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, with aliases from the pages' own canonical and refresh links."""
    pages = read_source(spark, data_dir, "pages")
    return judge_urls(pages, spark.createDataFrame(RULES, "decision string, rule_host string, rule_path string"), page_links(pages))
