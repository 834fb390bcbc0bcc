"""Link profiles of a dump: red, self and repeated links, merged titles.

All of them start from the narrow page form ``(src, targets)`` and first
collapse link occurrences to counts per ``(src, dst)`` with a partial
aggregate, so a popular target reaches the skewed join on ``dst`` once per
linking page rather than once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph


def occurrence_counts(pages: DataFrame) -> DataFrame:
    """``(src, dst, occurrences)``: link occurrences per source key and target key."""
    return (
        pages.select("src", F.explode("targets").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _marked(pages: DataFrame, vertices: DataFrame) -> DataFrame:
    """Occurrence counts with ``red`` (target is no vertex) and ``self`` flags."""
    counts = occurrence_counts(pages)
    known = vertices.select(F.col("id").alias("_v"))
    return counts.join(known, counts["dst"] == known["_v"], "left").select(
        "src",
        "dst",
        "occurrences",
        F.col("_v").isNull().alias("red"),
        (F.col("src") == F.col("dst")).alias("self"),
    )


def page_link_summary(pages: DataFrame, graph: Graph) -> DataFrame:
    """Per vertex: occurrences, red and self links, clean out- and in-degree."""
    marked = _marked(pages, graph.vertices)
    per_src = marked.groupBy("src").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.when(F.col("red"), F.col("occurrences")).otherwise(0)).alias("red_links"),
        F.sum(F.when(F.col("self"), F.col("occurrences")).otherwise(0)).alias("self_links"),
    )
    deg = graph.degrees()
    return deg.join(per_src, deg["id"] == per_src["src"], "left").select(
        "id",
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("red_links", F.lit(0)).cast("long").alias("red_links"),
        F.coalesce("self_links", F.lit(0)).cast("long").alias("self_links"),
        "out_degree",
        "in_degree",
    )


def wanted_pages(pages: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(target, linking_pages, occurrences)`` for every red link target key."""
    counts = occurrence_counts(pages)
    return (
        counts.join(vertices, counts["dst"] == vertices["id"], "left_anti")
        .groupBy(F.col("dst").alias("target"))
        .agg(F.count(F.lit(1)).alias("linking_pages"), F.sum("occurrences").cast("long").alias("occurrences"))
    )


def self_linking_pages(pages: DataFrame) -> DataFrame:
    """``(id, self_links)`` for pages with a link occurrence to their own key."""
    return (
        pages.select("src", F.explode("targets").alias("dst"))
        .where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("self_links"))
    )


def merged_titles(pages: DataFrame) -> DataFrame:
    """``(id, records, spellings)`` for keys carried by two or more records."""
    return (
        pages.groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("raw_title").alias("spellings"))
        .where(F.col("records") > 1)
    )


def one_row_join(*tables: DataFrame) -> DataFrame:
    """Side by side columns of several one-row aggregates."""
    keyed = [t.withColumn("_one", F.lit(1)) for t in tables]
    out = keyed[0]
    for t in keyed[1:]:
        out = out.join(t, "_one")
    return out.drop("_one")


def dump_summary(records: DataFrame, pages: DataFrame, graph: Graph) -> DataFrame:
    """One row profiling a dump: records, pages, occurrences, red/self links, edges, degrees."""
    marked = _marked(pages, graph.vertices)
    links = marked.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("link_occurrences"),
        F.coalesce(F.sum(F.when(F.col("red"), F.col("occurrences"))), F.lit(0)).cast("long").alias("red_links"),
        F.coalesce(F.sum(F.when(F.col("self"), F.col("occurrences"))), F.lit(0)).cast("long").alias("self_links"),
    )
    deg = graph.degrees().agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("edges"),
        F.count_if(F.col("out_degree") == 0).alias("no_outlinks"),
        F.count_if(F.col("in_degree") == 0).alias("no_inlinks"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("long").alias("max_in_degree"),
    )
    n_records = records.agg(F.count(F.lit(1)).alias("records"))
    return one_row_join(n_records, deg, links).select(
        "records", "pages", "link_occurrences", "red_links", "self_links", "edges", "no_outlinks",
        "no_inlinks", "max_in_degree",
    )
