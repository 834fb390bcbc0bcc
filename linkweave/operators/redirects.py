"""Merge redirect pages into the pages that they lead to.

Redirects can form chains and circles of any length. All are followed together:
each round replaces a redirect's target by that target's own target, so a chain of
``k`` redirects takes about ``log2(k)`` joins. A round that moves as many redirects
as the one before has only those left that run in a circle: a chain that needs more
rounds would have redirects that end in this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph, distinct_links, drop_self_links


def page_redirects(pages: DataFrame) -> DataFrame:
    """``(src, target)`` of pages whose records all are redirects, from ``(src, redirect)``.

    Of several targets the smallest counts.
    """
    found = pages.groupBy("src").agg(F.bool_and(F.col("redirect").isNotNull()).alias("all"), F.min("redirect").alias("target"))
    return found.where("all").select("src", "target")


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """``(src, end)``: where the redirects ``(src, target)`` end; those that run in a circle have no row.

    Every ``src`` stands once.
    """
    now = redirects.select("src", F.col("target").alias("end")).checkpoint()
    before = None
    while True:
        further = now.select(F.col("src").alias("end"), F.col("end").alias("further"))
        moved = now.join(further, "end", "left").select(
            "src", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("moved")
        ).checkpoint()
        count = moved.where("moved").count()
        if count in (0, before):
            return moved.where("NOT moved").select("src", "end")
        now, before = moved.select("src", "end"), count


def merge_redirects(graph: Graph, redirects: DataFrame) -> tuple[Graph, DataFrame]:
    """The graph without the redirect pages that end at another page, and ``(src, end)`` of these.

    Links to a merged page become links to the page where it ends. Redirects to
    missing pages and in circles stay as ordinary pages.
    """
    merged = follow_redirects(redirects).join(graph.vertices.select(F.col("id").alias("end")), "end", "left_semi")
    merged = merged.select("src", "end").checkpoint()
    gone = merged.select(F.col("src").alias("id"))
    links = graph.edges.join(merged.select("src"), "src", "left_anti")
    moved = links.join(merged.select(F.col("src").alias("dst"), "end"), "dst", "left")
    moved = moved.select("src", F.coalesce("end", "dst").alias("dst"))
    return Graph(graph.vertices.join(gone, "id", "left_anti"), distinct_links(drop_self_links(moved))), merged
