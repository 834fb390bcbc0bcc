"""How a page graph hangs together: pages that reach each other, and what leads into and out of the largest such group.

Everything is built from one step: labels travel along edges, and every page keeps
the smallest one that reaches it. Only pages whose label has just changed send it
on, and each round is saved, so long paths cost rounds but no growing plans.

Labels are page numbers, and the best connected pages have the smallest ones. The
label of one page in the largest group so reaches that whole group at once, instead of
many labels that replace each other one after another.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph
from linkweave.workdir import new_run_dir, saved_table


def spread_labels(labels: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """``(id, label)``: the smallest label of all pages from which a page can be reached, its own included.

    ``labels`` has a row for every page, with NULL for those that have none to start with.
    """
    now = saved_table(labels.select("id", "label", F.col("label").isNotNull().alias("moved")), f"{folder}/0")
    for step in count(1):
        if now.where("moved").isEmpty():
            return now.select("id", "label")
        senders = now.where("moved").select(F.col("id").alias("src"), "label")
        sent = edges.join(senders, "src").select(F.col("dst").alias("id"), "label")
        rows = now.select("id", "label", F.col("label").alias("old")).unionByName(sent, allowMissingColumns=True)
        least = rows.groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        now = saved_table(least.select("id", "label", (~F.col("label").eqNullSafe(F.col("old"))).alias("moved")), f"{folder}/{step}")


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def number_pages(graph: Graph, folder: str) -> Graph:
    """``vertices(id, name)`` and ``edges(src, dst)`` with numbers for pages, the best connected ones first."""
    edges = saved_table(graph.edges.select("src", "dst"), f"{folder}/named-edges")
    degrees = Graph(graph.vertices.select("id"), edges).degrees().select("id", F.least("in_degree", "out_degree").alias("degree"))
    names = degrees.orderBy(F.desc("degree"), "id").select(F.monotonically_increasing_id().alias("id"), F.col("id").alias("name"))
    names = saved_table(names, f"{folder}/pages")
    for end in ("src", "dst"):
        edges = edges.withColumnRenamed(end, "name").join(names, "name").drop("name").withColumnRenamed("id", end)
    return Graph(names, saved_table(edges.select("src", "dst"), f"{folder}/edges"))


def _drop_loose_ends(edges: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Edges without those of pages that lack edges in or out, and their number; goes on while most edges go."""
    left = None
    for step in count():
        both = edges.select(F.col("src").alias("id")).distinct().join(edges.select(F.col("dst").alias("id")).distinct(), "id")
        for end in ("src", "dst"):
            edges = edges.join(both.select(F.col("id").alias(end)), end, "left_semi")
        edges = saved_table(edges.select("src", "dst"), f"{folder}/{step}")
        before, left = left, edges.count()
        if left == 0 or (before is not None and 2 * left > before):
            return edges, left


def _components(edges: DataFrame, folder: str) -> DataFrame | None:
    """``(id, label)`` of the pages on ``edges`` that aren't alone; None if all are.

    Each round drops pages without edges in or out, which are alone. Every other
    page takes the smallest number that reaches it; of these groups, those pages that
    also reach that page are a component. The rest goes into the next round.
    """
    found = None
    for step in count():
        edges, left = _drop_loose_ends(edges, f"{folder}/{step}/edges")
        if left == 0:
            return found
        pages = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        first = spread_labels(pages.withColumn("label", F.col("id")), edges, f"{folder}/{step}/first")
        one, two = (first.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst"))
        inside = edges.join(one, "src").join(two, "dst").where("src_label = dst_label")
        inside = saved_table(_turned(inside), f"{folder}/{step}/inside")
        start = first.select("id", F.when(F.col("id") == F.col("label"), F.col("id")).alias("label"))
        back = spread_labels(start, inside, f"{folder}/{step}/back").where("label IS NOT NULL")
        found = back if found is None else found.unionByName(back)
        for end in ("src", "dst"):
            edges = edges.join(back.select(F.col("id").alias(end)), end, "left_anti")


def _members(numbered: Graph, folder: str) -> DataFrame:
    """``(id, name, component)`` of every numbered page; a component has the smallest name of its pages."""
    found = _components(numbered.edges, folder)
    if found is None:
        return numbered.vertices.select("id", "name", F.col("name").alias("component"))
    labelled = numbered.vertices.join(found, "id", "left").select("id", "name", F.coalesce("label", "id").alias("label"))
    return labelled.join(labelled.groupBy("label").agg(F.min("name").alias("component")), "label").drop("label")


def strong_components(graph: Graph) -> DataFrame:
    """``(id, component)``: pages that reach each other share a component, named by its smallest id."""
    folder = new_run_dir(graph.vertices.sparkSession, "components")
    return _members(number_pages(graph, folder), folder).select(F.col("name").alias("id"), "component")


def bow_tie(graph: Graph) -> DataFrame:
    """``(id, component, size, region)`` of every page.

    The core is the largest component, of equal ones that with the smallest id.
    ``region`` is ``core``, ``in`` for pages that lead there, ``out`` for pages
    that can be reached from there, or ``other``.
    """
    folder = new_run_dir(graph.vertices.sparkSession, "bow-tie")
    numbered = number_pages(graph, folder)
    members = saved_table(_members(numbered, folder), f"{folder}/members")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    core = sizes.orderBy(F.desc("size"), "component").first()
    in_core = F.col("component") == (core["component"] if core else "")
    start = members.select("id", F.when(in_core, 0).alias("label"))
    after = spread_labels(start, numbered.edges, f"{folder}/after").select("id", F.col("label").alias("after"))
    before = spread_labels(start, _turned(numbered.edges), f"{folder}/before").select("id", F.col("label").alias("before"))
    region = F.when(in_core, "core").when(F.col("before").isNotNull(), "in").when(F.col("after").isNotNull(), "out").otherwise("other")
    found = members.join(sizes, "component").join(before, "id").join(after, "id")
    return found.select(F.col("name").alias("id"), "component", "size", region.alias("region"))
