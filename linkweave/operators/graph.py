"""The clean directed page graph and the operators that build and profile it.

A graph is two DataFrames: ``vertices(id)``, one row per page, and
``edges(src, dst)``, each directed link once, with ``dst`` a vertex other than
``src``.  Every builder below turns some raw form (dump pages, an edge list,
adjacency lists) into that shape with joins and aggregations only.

Skew: a few popular pages are the target of a large share of all links.
Cleaning deduplicates links first (a map-side partial aggregate on
``(src, dst)``, which spreads hot targets over all sources) and only then
semi-joins on ``dst``; adaptive execution splits the hot ``dst`` partitions of
that join.  Degree counts are partial aggregates, so a hot target costs one
row per map task, not one per link.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """A clean page graph: ``vertices(id)`` and ``edges(src, dst)``.

    A saved graph also numbers its pages: ``vertices`` has ``vid`` then, and ``edges`` the target's as ``dst_vid``.
    """

    vertices: DataFrame
    edges: DataFrame
    #: The edges, repeats included, and links to missing pages, for those who join ``vertices`` to both ends anyway.
    links: DataFrame | None = None

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Graph:
        """Cache both tables; losing an executor only recomputes its share."""
        return Graph(self.vertices.persist(level), self.edges.persist(level))

    def unpersist(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()

    def rows(self) -> DataFrame:
        """One row per edge ``(id, dst)`` and ``(id, NULL)`` per vertex without outlinks."""
        return self.vertices.join(self.edges, self.vertices["id"] == self.edges["src"], "left").select(
            "id", "dst"
        )

    def edge_list(self) -> DataFrame:
        """The graph as an edge list ``(src, dst)``: one declaration row per vertex, one row per edge."""
        return self.vertices.select(F.col("id").alias("src"), F.lit(None).cast("string").alias("dst")).unionByName(
            self.edges.select("src", "dst")
        )

    def adjacency(self) -> DataFrame:
        """``(id, outlinks)``: every vertex with its targets ascending, ``[]`` if none."""
        lists = self.edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("outlinks"))
        return self.vertices.join(lists, self.vertices["id"] == lists["src"], "left").select(
            "id", F.coalesce("outlinks", F.array().cast("array<string>")).alias("outlinks")
        )

    def page_count(self) -> DataFrame:
        """One row ``n``: the number of vertices."""
        return self.vertices.agg(F.count(F.lit(1)).alias("n"))

    def out_degrees(self) -> DataFrame:
        """``(src, out_degree)`` for vertices with at least one edge."""
        return self.edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))

    def in_degrees(self) -> DataFrame:
        """``(dst, in_degree)`` for vertices with at least one inlink."""
        return self.edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))

    def degrees(self) -> DataFrame:
        """``(id, out_degree, in_degree)`` for every vertex, zeros included."""
        out = self.out_degrees()
        inn = self.in_degrees()
        return (
            self.vertices.join(out, self.vertices["id"] == out["src"], "left")
            .join(inn, F.col("id") == inn["dst"], "left")
            .select(
                "id",
                F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
            )
        )


def drop_self_links(links: DataFrame) -> DataFrame:
    """Link rows ``(src, dst)`` with a non-NULL ``dst`` other than ``src``, repeats kept."""
    return links.where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))


def drop_red_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Link rows whose ``dst`` is a vertex, repeats kept (a left semi-join)."""
    return links.join(vertices, links["dst"] == vertices["id"], "left_semi")


def distinct_links(links: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs among rows with a non-NULL ``dst``."""
    return links.where(F.col("dst").isNotNull()).select("src", "dst").distinct()


def clean_edges(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges from raw link rows: distinct, not to self, target is a vertex.

    Deduplicating before the semi-join shrinks the rows that reach the skewed
    ``dst`` join to one per (source, target).
    """
    return drop_red_links(distinct_links(drop_self_links(links)), vertices)


def _clean_graph(vertices: DataFrame, links: DataFrame) -> Graph:
    return Graph(vertices, clean_edges(links, vertices), drop_self_links(links).select("src", "dst"))


def graph_from_pages(pages: DataFrame) -> Graph:
    """Graph of the narrow page form ``(src, targets)`` (records sharing a key merge)."""
    vertices = pages.select(F.col("src").alias("id")).distinct()
    links = pages.select("src", F.explode("targets").alias("dst"))
    return _clean_graph(vertices, links)


def graph_from_edge_list(edge_list: DataFrame) -> Graph:
    """Graph of an edge list ``(src, dst)``; a row with NULL ``dst`` only declares ``src``."""
    vertices = edge_list.select(F.col("src").alias("id")).distinct()
    return _clean_graph(vertices, edge_list.select("src", "dst"))


def graph_from_adjacency(adjacency: DataFrame) -> Graph:
    """Graph of adjacency lists ``(id, outlinks)``; repeated ids merge, NULL lists are empty."""
    vertices = adjacency.select("id").distinct()
    links = adjacency.select(F.col("id").alias("src"), F.explode("outlinks").alias("dst"))
    return _clean_graph(vertices, links)


def edges_to_adjacency(edge_list: DataFrame) -> DataFrame:
    """Group an uncleaned edge list into ``(id, outlinks)``, one row per distinct ``src``.

    NULL and empty-string targets are left out; everything else is kept,
    repeats, red and self links included, sorted ascending.
    """
    keep = F.col("dst").isNotNull() & (F.col("dst") != "")
    return edge_list.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list(F.when(keep, F.col("dst")))).alias("outlinks")
    )


def reciprocal_pairs(graph: Graph) -> DataFrame:
    """``(a, b)`` with ``a < b`` for every pair of vertices linking both ways."""
    e = graph.edges
    back = e.select(F.col("dst").alias("b_src"), F.col("src").alias("b_dst"))
    return (
        e.where(F.col("src") < F.col("dst"))
        .join(back, (F.col("src") == F.col("b_src")) & (F.col("dst") == F.col("b_dst")), "left_semi")
        .select(F.col("src").alias("a"), F.col("dst").alias("b"))
    )


def degree_histogram(graph: Graph) -> DataFrame:
    """``(direction, degree, pages)``: how many vertices have each in- and out-degree."""
    deg = graph.degrees()
    return (
        deg.select(
            F.explode(
                F.array(
                    F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
                    F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                )
            ).alias("d")
        )
        .groupBy("d.direction", "d.degree")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def dangling_pages(graph: Graph) -> DataFrame:
    """Vertices without outgoing edges."""
    out = graph.out_degrees()
    return graph.vertices.join(out, graph.vertices["id"] == out["src"], "left_anti")


def orphan_pages(graph: Graph) -> DataFrame:
    """Vertices that no edge points to (anti-join against pre-aggregated targets)."""
    inn = graph.in_degrees()
    return graph.vertices.join(inn, graph.vertices["id"] == inn["dst"], "left_anti")


def isolated_pages(graph: Graph) -> DataFrame:
    """Vertices with neither incoming nor outgoing edges."""
    deg = graph.degrees()
    return deg.where((F.col("in_degree") == 0) & (F.col("out_degree") == 0)).select("id")
