"""Bring a ranking up to date after a graph has changed, by moving changed rank only.

One pass over all edges tells by how much each page's old rank misses the update
rule of the new graph: its residual. A page whose links and linking pages are as
before has none, as old ranks are first scaled to the new number of pages.

From then on each step adds the larger residuals to their pages' ranks and sends
them, damped, along these pages' edges; smaller ones wait until more has
gathered. Only such rows travel, so a step costs what is still changing, not the
number of pages. A residual of size ``e`` can change all ranks together by at
most ``e / (1 - damping)``, which bounds the error when the steps end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph
from linkweave.operators.ranking import DAMPING, EDGES_PER_PART, index_graph, next_state
from linkweave.workdir import join_path, new_run_dir

RESIDUALS = "id BIGINT, residual DOUBLE"


@dataclass
class RankRefresh:
    """Outcome of a refresh."""

    ranks: DataFrame  # (id, rank)
    error: float  # all ranks together differ from the exact ones by at most this
    moved: list[int] = field(default_factory=list)  # pages that sent rank on, for each step


def refresh_ranks(
    graph: Graph,
    previous: DataFrame | None = None,
    *,
    max_error: float = 1e-6,
    damping: float = DAMPING,
    run_dir: str | None = None,
    edges_per_part: int = EDGES_PER_PART,
) -> RankRefresh:
    """Ranks of ``graph``, starting from the ``previous`` ranks ``(id, rank)`` of all pages of an older graph.

    The absolute errors of all pages add up to at most ``max_error``. Pages that
    the older graph lacks start with the rank of a page without incoming links,
    as all pages do without ``previous``; pages that are gone don't count.
    """
    spark = graph.vertices.sparkSession
    run_dir = run_dir or new_run_dir(spark, "refresh")
    indexed = index_graph(graph, run_dir, edges_per_part, saved=False)
    n = indexed.ids.count()
    if n == 0:
        indexed.wedges.unpersist()
        return RankRefresh(graph.vertices.select("id", F.lit(0.0).alias("rank")), 0.0)
    base = (1 - damping) / n

    start = indexed.ids.select("id", "vid", F.lit(base).alias("rank"))
    if previous is not None:
        scale = previous.count() / n
        old = previous.select("id", (F.col("rank") * scale).alias("old"))
        start = indexed.ids.join(old, "id", "left").select("id", "vid", F.coalesce("old", F.lit(base)).alias("rank"))
    start.write.mode("overwrite").parquet(join_path(run_dir, "start"))
    start = spark.read.parquet(join_path(run_dir, "start")).select(F.col("vid").alias("id"), "rank")

    # Pages below it hold half of the allowed residual at most, so the others always have enough to send.
    least = max_error * (1 - damping) / (2 * n)
    large = F.abs("residual") > least

    def save(residuals: DataFrame, step: int) -> tuple[DataFrame, float, int]:
        seen = Observation(f"residuals_{step}")
        path = join_path(run_dir, f"residuals/step={step}")
        total = F.coalesce(F.sum(F.abs("residual")), F.lit(0.0)).alias("total")
        rows = residuals.where("residual != 0").observe(seen, total, F.count_if(large).alias("large"))
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(RESIDUALS).parquet(path), seen.get["total"], seen.get["large"]

    degrees = indexed.out_degrees.withColumnRenamed("src", "id")
    state = start.join(degrees, "id", "left").fillna(0, ["out_degree"])
    first = next_state(state, indexed, F.lit(base), damping)
    residuals, total, count = save(first.select("id", (F.col("rank") - F.col("prev")).alias("residual")), 0)
    added, moved = start, []
    while total > max_error * (1 - damping):
        moved.append(count)
        sent = residuals.where(large).select("id", F.col("residual").alias("rank"))
        added = added.unionByName(sent)
        shares = indexed.shares(sent.join(degrees, "id")).select("id", (F.col("share") * damping).alias("residual"))
        rows = residuals.where(~large).unionByName(shares)
        residuals, total, count = save(rows.groupBy("id").agg(F.sum("residual").alias("residual")), len(moved))
    # What is left belongs to its pages too; only its way along their links is missing.
    added = added.unionByName(residuals.withColumnRenamed("residual", "rank"))
    ranks = added.groupBy("id").agg(F.sum("rank").alias("rank")).withColumnRenamed("id", "vid")
    indexed.wedges.unpersist()
    return RankRefresh(indexed.ids.join(ranks, "vid").select("id", "rank"), total * damping / (1 - damping), moved)
