"""URL filters that extend a list of rules to the pages that no rule covers.

Each host's paths form a tree of templates. Numbers and branches that no rule judges become wildcards,
and branches that the rules judge alike are merged. A template is rejected when the
pages under it that rules cover are blocked almost without exception; smoothing keeps a template with
few or no such pages allowed.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

#: Wildcards for values with and without pages that rules judge. No path segment has a slash.
JUDGED, UNJUDGED = "/judged", "/unjudged"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Judges all pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name (host and path together) and verdict of the longest rule that fits, or null. ``rules`` is
    a list that people keep: it becomes part of the query."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def template_verdicts(paths: DataFrame, sure: float = 0.8, apart: float = 0.25) -> DataFrame:
    """``host, segments, block`` for ``paths`` with ``host, segments``, the pages seen there (``n``),
    how many of them rules judge (``judged``) and how many they block (``blocked``). Paths that are left out
    give no reason to block.

    Level by level, the values below a parent are merged into a wildcard if their share of blocked pages is
    like the parent's: at most ``apart`` from it, and not different by a two-proportion test at 95 %. Values
    without judged pages have a wildcard of their own, so that what rules say of other values never decides on
    them. Only parents with both judged and other pages are looked into, however deep they lie."""
    rows, ended, level = reliable_checkpoint(paths.withColumn("template", F.col("segments"))), [], 0
    while not rows.isEmpty():
        keyed = rows.withColumns({"parent": F.slice("template", 1, level), "value": F.get("template", F.lit(level))})
        parents = keyed.groupBy("host", "parent").agg(
            F.sum("n").alias("pages"), F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked")) \
            .where("all_judged > 0 and all_judged < pages")
        keyed = reliable_checkpoint(keyed.join(parents, ["host", "parent"]))
        ended.append(keyed.where("value is null").select("host", "segments", "template", "judged", "blocked"))
        branches = keyed.where("value is not null").groupBy("host", "parent", "value", "all_judged", "all_blocked").agg(
            F.sum("judged").alias("here"), F.sum("blocked").alias("blocked_here"))
        share, pooled = F.try_divide("blocked_here", "here"), F.col("all_blocked") / F.col("all_judged")
        noise = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "here") + 1 / F.col("all_judged")))
        alike = F.abs(share - pooled) <= F.least(1.96 * noise, F.lit(apart))
        names = branches.select("host", "parent", "value", F.when(F.col("here") == 0, UNJUDGED).when(alike, JUDGED)
                                .otherwise(F.col("value")).alias("name"))
        rest = F.expr(f"slice(template, {level + 2}, greatest(size(template) - {level + 1}, 0))")
        rows = reliable_checkpoint(
            keyed.join(names, ["host", "parent", "value"]).withColumn("template", F.concat("parent", F.array("name"), rest))
            .select("host", "segments", "template", "n", "judged", "blocked"))
        level += 1
    if not ended:
        return paths.select("host", "segments", F.lit(False).alias("block"))
    tree = reduce(DataFrame.union, ended)
    judged = tree.groupBy("host", "template").agg(
        ((F.sum("blocked") + 1) / (F.sum("judged") + 2) >= sure).alias("block"))
    return tree.join(judged, ["host", "template"]).select("host", "segments", "block")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """For every row ``id_col, host, path, rule, verdict``: the longest rule that fits (or null) and
    ``allow`` or ``block``, which is the rule's verdict or else that of the page's template.

    A null URL or one without ``://`` has an empty host and path. Repeated rows stay, other columns
    are ignored, and an empty table gives an empty result."""
    host, path = split_url(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    # Numbers vary on every site.
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    judged = parsed.select("*", name.alias("rule"), verdict.alias("ruled"), segments.alias("segments"))
    paths = judged.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("n"), F.count("ruled").alias("judged"),
        F.count_if(F.col("ruled") == "block").alias("blocked"))
    found = reliable_checkpoint(template_verdicts(paths))
    return judged.join(found, ["host", "segments"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("block"), "block").otherwise("allow")).alias("verdict"))
