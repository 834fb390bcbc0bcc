"""Ordering, positions and the rank report.

Positions over a whole table are computed without funnelling rows through one
task: the table is range-partitioned and sorted in parallel, each row gets its
index inside its partition, and a per-partition count (one row per partition,
so small by construction) gives the offsets.  The sorted, indexed table is
checkpointed to the shared folder first, so the counts and the final rows see
the same partitioning even if an executor is lost in between.

Top-k cuts (where the limit is the feature) use Spark's take-ordered plan,
which keeps at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph

REPORT_MULTIPLE = 5.0

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_order() -> list[Column]:
    """Highest rank first, ties by id ascending (binary string order)."""
    return [F.desc("rank"), F.asc("id")]


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based dense ``name`` column following ``order`` over the whole table."""
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    indexed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _INDEX_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = indexed.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so one task and a broadcast are safe.
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    return (
        indexed.join(F.broadcast(offsets), pid == offsets["_pid"])
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_mid", "_pid", "_offset")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_threshold(ranks: DataFrame, n: int, multiple: float = REPORT_MULTIPLE) -> DataFrame:
    """Pages with ``rank >= multiple / n`` (inclusive, full N); empty for N = 0."""
    if n <= 0:
        return ranks.where(F.lit(False))
    return ranks.where(F.col("rank") >= F.lit(multiple / n))


def order_by_rank(ranks: DataFrame) -> DataFrame:
    """``(id, rank, position)`` for all pages, highest rank first."""
    return with_positions(ranks.select("id", "rank"), rank_order())


def rank_report(ranks: DataFrame, n: int, multiple: float = REPORT_MULTIPLE) -> DataFrame:
    """The published ranking: pages at or above ``multiple / n``, with positions."""
    return order_by_rank(rank_threshold(ranks.select("id", "rank"), n, multiple))


def category_ranking(pages: DataFrame, ranks: DataFrame, prefix: str = "Category:") -> DataFrame:
    """``(category, id, rank, members, position)``: the pages of every category, best first.

    ``pages`` is the narrow page form ``(src, targets)``. Positions come from
    one order over all categories, so a very large category is spread over
    many tasks.
    """
    named = F.filter("targets", lambda t: t.startswith(prefix))
    members = pages.select(F.explode(named).alias("category"), F.col("src").alias("id")).distinct()
    placed = with_positions(members.join(ranks, "id"), [F.asc("category"), *rank_order()], "place")
    sizes = placed.groupBy("category").agg(F.count("*").alias("members"), F.min("place").alias("first"))
    return placed.join(sizes, "category").select(
        "category", "id", "rank", "members", (F.col("place") - F.col("first") + 1).alias("position")
    )


def update_impact(old: Graph, new: Graph, ranks_before: DataFrame, ranks_after: DataFrame) -> DataFrame:
    """``(id, rank_before, rank_after, links_gained, links_lost)`` for every page of the new graph."""
    changes = (
        old.edges.select("src", "dst", F.lit(-1).alias("change"))
        .unionByName(new.edges.select("src", "dst", F.lit(1).alias("change")))
        .groupBy("src", "dst").agg(F.sum("change").alias("change"))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost"))
    )
    return (
        ranks_after.select("id", F.col("rank").alias("rank_after"))
        .join(ranks_before.select("id", F.col("rank").alias("rank_before")), "id", "left")
        .join(changes, "id", "left")
        .select(
            "id", "rank_before", "rank_after",
            F.coalesce("gained", F.lit(0)).alias("links_gained"), F.coalesce("lost", F.lit(0)).alias("links_lost"),
        )
    )
