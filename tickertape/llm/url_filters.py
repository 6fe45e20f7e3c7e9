"""Allow and block rules for urls, extended to the aliases that redirects and canonical links declare.

Rules decide by host and path. A url that no rule fits takes the decision of its aliases: urls that
redirect or canonical links connect form one component, found with DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.components import connected_components
from tickertape.llm.storage import stored
from tickertape.sources.tables import read_table

# (verdict, host, path): a rule fits the host and its subdomains where the path starts so.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_ATTRIBUTE = r"""\s*=\s*["']?\s*"""
_CANONICAL = rf"""(?i)<link\b(?=[^<>]*\brel{_ATTRIBUTE}canonical\b)[^<>]*\bhref{_ATTRIBUTE}([^"'\s<>]+)"""
_REFRESH = (rf"""(?i)<meta\b(?=[^<>]*\bhttp-equiv{_ATTRIBUTE}refresh\b)[^<>]*\bcontent{_ATTRIBUTE}"""
            r"""[\d.]*\s*[;,]\s*url\s*=\s*["']?([^"'\s<>]+)""")


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """A struct of the longest fitting rule (host and path joined) and its verdict, or null.

    Of equally long rules, the one with the longer host wins, and then the one that allows.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r[0]))
    tests = [((host == name) | host.endswith("." + name)) & path.startswith(start)
             for _, name, start in ordered]
    made = [F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
            for verdict, name, start in ordered]
    return F.coalesce(*[F.when(test, rule) for test, rule in zip(tests, made, strict=True)],
                      F.lit(None).cast("struct<rule: string, verdict: string>"))


def page_aliases(pages: DataFrame) -> DataFrame:
    """source and target urls of the canonical links and instant redirects in `pages` (url, html)."""
    found = pages.select("url", F.explode(F.array(
        F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))).alias("link"))
    host = F.concat(F.regexp_extract("url", r"^(?s:.*?)://", 0), F.regexp_extract("url", _URL, 1))
    folder = F.regexp_replace(F.regexp_extract("url", _URL, 2), "[^/]*$", "")
    target = (F.when(F.col("link").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("link"))
              .when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link"))
              .when(F.col("link").startswith("/"), F.concat(host, "link"))
              .otherwise(F.concat(host, F.when(folder == "", "/").otherwise(folder), "link")))
    return found.where("link != ''").select(F.col("url").alias("source"), target.alias("target"))


def filter_urls(pages: DataFrame, aliases: DataFrame,
                rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """The rule and the verdict for every row of `pages` (page_id, url; others are ignored).

    `aliases` (source, target) holds redirects and canonical links between urls. Urls with the same
    host and path count as one, and so do an empty path and `/`. A url that no rule fits is blocked if a rule blocks one of its aliases
    and none allows one; otherwise it is allowed. Returns page_id, host, path, rule (null if none
    fits) and verdict. A null url, or one without `://`, has an empty host and path. Repeated rows
    and page_ids stay.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    # A url without a path names the same page as one that ends in a slash.
    page = lambda path: F.when(path == "", "/").otherwise(path).alias("page")
    address = lambda url: F.struct(url_host(F.col(url)).alias("host"), page(url_path(F.col(url))))
    known = reduce(lambda a, b: a & b, [F.col(url).contains("://") for url in ("source", "target")])
    nodes = connected_components(aliases.where(known).select(address("source"), address("target")))
    nodes = nodes.withColumn("verdict", fitting_rule(F.col("node.host"), F.col("node.page"), rules)["verdict"])
    blocked = (nodes.groupBy("component")
               .agg(F.max(F.col("verdict") == "block").alias("block"), F.max(F.col("verdict") == "allow").alias("allow"))
               .where("block and not coalesce(allow, false)").select("component"))
    blocked = stored(nodes.join(blocked, "component").where("verdict is null")
                     .select("node.host", "node.page", F.lit("block").alias("by_alias")), "blocked-aliases")
    return (judged.withColumn("page", page(F.col("path"))).join(blocked, ["host", "page"], "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", "by_alias", F.lit("allow")).alias("verdict")))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page's url, with the aliases that the pages themselves declare."""
    pages = read_table(spark, base_dir, "pages")
    return filter_urls(pages, page_aliases(pages))
