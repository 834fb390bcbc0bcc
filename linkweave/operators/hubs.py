"""Score pages as hubs, which link to good authorities, and as authorities, which good hubs link to.

Both scores are vectors of length 1 that take turns: a page's authority is the sum
of the hub scores of the pages that link to it, and its hub score the sum of the
authorities that it links to. Pages are numbered once and the edges cached in both
directions, so a turn moves scores only: one join and one partial aggregation, in
which each page's last score comes along. Only lengths and changes reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph
from linkweave.operators.ranking import EDGES_PER_PART, EPSILON, MAX_STEPS
from linkweave.workdir import new_run_dir, saved_table


@dataclass(frozen=True)
class _Way:
    """The edges in one direction, cached by where a score comes from; only scores move to them."""

    edges: DataFrame  # (via, part, to)
    split: DataFrame  # (id, parts) of the few pages whose edges are in several parts

    def sums(self, scores: DataFrame) -> DataFrame:
        """``(id, score)`` for every edge."""
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        sent = scores.join(F.broadcast(self.split), "id", "left").select(F.col("id").alias("via"), "score", parts)
        return self.edges.join(sent, ["via", "part"]).select(F.col("to").alias("id"), "score")


def _way(edges: DataFrame, via: str, to: str, partitions: int, edges_per_part: int) -> _Way:
    edges = edges.select(F.col(via).alias("via"), F.col(to).alias("to"))
    counts = edges.groupBy(F.col("via").alias("id")).agg(F.ceil(F.count("*") / edges_per_part).cast("int").alias("parts"))
    split = counts.where("parts > 1").persist()
    part = F.pmod(F.xxhash64("to"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    placed = edges.join(F.broadcast(split.withColumnRenamed("id", "via")), "via", "left").select("via", part, "to")
    placed = placed.repartition(partitions, "via", "part").sortWithinPartitions("via", "part")
    return _Way(placed.persist(StorageLevel.MEMORY_AND_DISK), split)


def _turn(way: _Way, scores: DataFrame, before: DataFrame | None, path: str) -> tuple[DataFrame, float]:
    """``(id, score)``, the sums of what comes along the edges as a vector of length 1, and its largest change."""
    rows = way.sums(scores).withColumn("before", F.lit(0.0))
    if before is not None:
        rows = rows.unionByName(before.select("id", F.lit(0.0).alias("score"), F.col("score").alias("before")))
    saved = saved_table(rows.groupBy("id").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), path)
    length = saved.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0]
    new = saved.select("id", (F.col("score") / F.lit(length or 1.0)).alias("score"), "before")
    change = new.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
    return new.select("id", "score"), change or 0.0


def hubs_and_authorities(
    graph: Graph, epsilon: float = EPSILON, max_steps: int = MAX_STEPS, edges_per_part: int = EDGES_PER_PART
) -> DataFrame:
    """``(id, authority, hub)`` of every page, from the first step at which no score moves by more than ``epsilon``.

    Pages without links in have authority 0, pages without links out hub 0. The
    edges of a page with more than ``edges_per_part`` are spread over several tasks.
    """
    spark = graph.vertices.sparkSession
    folder = new_run_dir(spark, "hubs")
    ids = saved_table(graph.vertices.select("id", F.monotonically_increasing_id().alias("number")), f"{folder}/ids")
    edges = graph.edges.select("src", "dst")
    for end in ("src", "dst"):
        numbers = ids.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number"))
        edges = edges.join(numbers, end).drop(end).withColumnRenamed(f"{end}_number", end)
    edges = saved_table(edges, f"{folder}/edges")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    to_target = _way(edges, "src", "dst", partitions, edges_per_part)
    to_source = _way(edges, "dst", "src", partitions, edges_per_part)
    authority, hub = None, ids.select(F.col("number").alias("id"), F.lit(1.0).alias("score"))
    for step in range(1, max_steps + 1):
        last = hub if step > 1 else None
        authority, moved = _turn(to_target, hub, authority, f"{folder}/authority-{step}")
        hub, hub_moved = _turn(to_source, authority, last, f"{folder}/hub-{step}")
        if step > 1 and max(moved, hub_moved) <= epsilon:
            break
    for way in (to_target, to_source):
        way.edges.unpersist()
        way.split.unpersist()
    scores = ids
    for name, found in (("authority", authority), ("hub", hub)):
        scores = scores.join(found.select(F.col("id").alias("number"), F.col("score").alias(name)), "number", "left")
    return scores.select("id", F.coalesce("authority", F.lit(0.0)).alias("authority"), F.coalesce("hub", F.lit(0.0)).alias("hub"))
