"""Judge page addresses by given rules and, elsewhere, by what their path templates have in common.

The pages that a rule judges serve as labels.  Each host's paths form a tree of
segments.  Segments that vary, such as numbers or names that few addresses of all hosts
have, become a wildcard; siblings with a like share of blocked pages are taken together; and a
template is blocked if most of its labelled pages are.  A template with few labels
leans on the same template at other hosts, and that one on the branches above it.
Everything is built-in expressions, joins and grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.llm.tables import saved, small

ALLOW, BLOCK = "allow", "block"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for all pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _matching(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _templates(urls: DataFrame, support: int) -> DataFrame:
    """The template of every path that has segments: all of them, with a wildcard for those that vary."""
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    # An address counts once, however many pages have it: a name that leads to one text is no section.
    names = (urls.select("host", "path").distinct().select(F.explode(F.array_distinct(parts)).alias("part"))
             .where(~F.col("part").rlike("[0-9]")).groupBy("part").agg(F.count("*").alias("n"))
             .where(F.col("n") >= support).select("part", F.col("part").alias("name")))
    return (urls.select("path").distinct().select("path", F.posexplode(parts).alias("level", "part"))
            .join(small(saved(names, "names")), "part", "left")
            .groupBy("path").agg(F.sort_array(F.collect_list(F.struct("level", F.coalesce("name", F.lit("*")).alias("name")))).alias("names"))
            .select("path", F.concat(F.lit("/"), F.array_join("names.name", "/")).alias("template")))


def _shares_everywhere(leaves: DataFrame, weight: float) -> DataFrame:
    """For every template, as ``prior``, the share of blocked pages over all hosts, smoothed from the root down."""
    names = F.split("template", "/")
    branches = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, F.lit(1), i), "/"))
    above = (leaves.groupBy("template").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
             .select("template", "n", "b", F.posexplode(branches).alias("level", "branch")))
    counts = saved(above.groupBy("branch").agg(F.sum("n").alias("n"), F.sum("b").alias("b")), "branches")
    lean = lambda prior, x: F.when(x["level"] == 0, x["b"] / F.greatest(x["n"], F.lit(1))).otherwise((x["b"] + weight * prior) / (x["n"] + weight))
    return (above.select("template", "level", "branch").join(small(counts), "branch")
            .groupBy("template").agg(F.sort_array(F.collect_list(F.struct("level", "n", "b"))).alias("way"))
            .select("template", F.aggregate("way", F.lit(0.0), lean).alias("prior")))


def judge_urls(pages: DataFrame, rules: list[UrlRule], support: int = 10, weight: float = 5.0,
               threshold: float = 0.5) -> DataFrame:
    """Allow or block every page by the longest rule that fits its address, else by its path template.

    All segments of a path tell templates apart.  A segment stays in the template if it has no
    digit and at least ``support`` different addresses, over all hosts, have it; else it is a
    wildcard.  ``weight`` is the number of labelled pages that evidence from elsewhere counts as.  A page is blocked if the smoothed share of
    blocked pages exceeds ``threshold``; without any label all are allowed.

    Returns ``page_id, host, path, rule, verdict, template, blocked_share``, one row per
    input row.  A null address has an empty host and path, which no rule fits.
    Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("found", _matching(rules, F.col("host"), F.col("path"))))
    # Read several times, so it is written rather than computed again.
    urls = saved(urls, "urls")
    urls = saved(urls.join(_templates(urls, support), "path", "left").withColumn("template", F.coalesce("template", F.lit(""))), "urls")

    blocked = F.count_if(F.col("found.verdict") == BLOCK)
    leaves = urls.groupBy("host", "template").agg(F.count("found.verdict").alias("n"), blocked.alias("b"))
    smooth = lambda b, n, prior: (b + weight * prior) / (n + weight)
    # Siblings alike in their share of blocked pages are one branch.
    scored = (leaves.join(_shares_everywhere(leaves, weight), "template")
              .withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
              .withColumn("alike", F.round(smooth(F.col("b"), F.col("n"), F.col("prior")) * 5)))
    branches = scored.groupBy("host", "parent", "alike").agg(F.sum("n").alias("bn"), F.sum("b").alias("bb"))
    judged = (scored.join(branches, ["host", "parent", "alike"])
              .select("host", "template", smooth(F.col("bb"), F.col("bn"), F.col("prior")).alias("blocked_share")))
    return urls.join(judged, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked_share") > threshold, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "template", "blocked_share")
