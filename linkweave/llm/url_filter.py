"""Allow or block web addresses by rules, and extend blocks to other addresses of the same page.

A page often has several addresses: old ones redirect to the current one, and
copies name their original in a canonical link. Both are links between
addresses, and addresses that such links connect, directly or in a chain, form
a group. An address that no rule covers is blocked if a rule blocks any address
of its group, unless a rule allows one of them: an explicit allow goes first.
An address that a rule covers always keeps that rule's verdict.

Groups are connected components that Spark joins find in a few rounds; a group
can be of any size. Only addresses with links take part.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.components import SavedSteps, connected_components

ALLOW, BLOCK = "allow", "block"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"""(?is)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\bcontent\s*=\s*["']?[^"'>;]*;\s*url\s*=\s*([^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict for the paths of a host and its subdomains that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of the rules that fit, as a struct of ``name`` and ``verdict``; null without one."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, name).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: canonical links and immediate redirects that stand in the ``html`` of pages with a ``url``.

    Targets without a host are completed from the page's own address.
    """
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    html = F.col("html")
    found = pages.select("url", site.alias("site"), folder.alias("folder"), F.explode(
        F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1))
    ).alias("target")).where("target <> '' AND site <> ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return found.select(
        "url",
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.substring_index("site", "//", 1), target))
        .when(target.startswith("/"), F.concat("site", target))
        .otherwise(F.concat(F.when(F.col("folder").endswith("/"), F.col("folder")).otherwise(F.concat("site", F.lit("/"))), target))
        .alias("target"),
    )


def _address_key(url: Column) -> Column:
    """A digest of the address without its scheme and fragment; null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url_host(url) != "", F.md5(F.concat(url_host(url), rest)))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``links`` is a table ``(url, target)`` of redirects and canonical links.
    ``rules`` is a short policy list that becomes part of the plan. ``rule`` names
    the longest rule that fits, null if there is none. Null addresses and those
    without ``://`` have an empty host and path and are allowed. Columns that
    ``pages`` has under the four names are replaced; repeated rows stay.
    """
    steps = SavedSteps(pages.sparkSession, "url-filter")
    # Each end of a link with the verdict of its own rule.
    ends = links.where("url IS NOT NULL AND target IS NOT NULL").select(
        *[
            F.struct(_address_key(c).alias("id"), matching_rule(url_host(c), url_path(c), rules)["verdict"].alias("verdict")).alias(name)
            for name, c in (("one", F.col("url")), ("two", F.col("target")))
        ]
    )
    ends = steps.save(ends.where("one.id IS NOT NULL AND two.id IS NOT NULL"), "links")
    members = connected_components(ends.select(F.col("one.id").alias("one"), F.col("two.id").alias("two")), steps, "groups")
    members = steps.save(
        members.unionByName(members.select(F.col("component").alias("id"), "component").distinct()), "members"
    )
    ruled = ends.select(F.explode(F.array("one", "two")).alias("end")).select("end.*").where("verdict IS NOT NULL").distinct()
    blocked = (
        ruled.join(members, "id")
        .groupBy("component")
        .agg(F.bool_and(F.col("verdict") == BLOCK).alias("blocked"))
        .where("blocked")
    )
    aliases = members.join(blocked, "component").select(F.col("id").alias("_address"), "blocked")

    named = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    named = named.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "_address": _address_key(F.col(url_col))})
    by_group = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    return (
        named.join(aliases, "_address", "left")
        .withColumns({"verdict": F.coalesce("rule.verdict", by_group), "rule": F.col("rule.name")})
        .drop("_address", "blocked")
    )
