"""Saved ranking iterations: pick the committed state, rebuild its graph, audit steps.

A saved run is a table of rank states ``(step, id, rank, outlinks)`` and a
commit log ``(step, finished_at)``.  Only logged steps are complete; rows of a
later step are the leftover of an interrupted write and are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph, graph_from_adjacency
from linkweave.operators.ranking import EPSILON


@dataclass(frozen=True)
class CommittedState:
    """The last committed step ``k`` of a saved run, its rows and its graph."""

    step: int | None
    rows: DataFrame  # (id, rank, outlinks), repeated rows once
    graph: Graph
    n: int


def last_committed_step(commit_log: DataFrame) -> int | None:
    """Highest logged step, or None when nothing was committed."""
    return commit_log.agg(F.max("step")).first()[0]


def state_at(state: DataFrame, step: int | None) -> DataFrame:
    """Distinct ``(id, rank, outlinks)`` rows of one step (none for ``None``)."""
    if step is None:
        return state.where(F.lit(False)).select("id", "rank", "outlinks")
    return state.where(F.col("step") == step).select("id", "rank", "outlinks").distinct()


def committed_state(state: DataFrame, commit_log: DataFrame) -> CommittedState:
    step = last_committed_step(commit_log)
    rows = state_at(state, step)
    graph = graph_from_adjacency(rows.select("id", "outlinks"))
    n = rows.select("id").distinct().count()
    return CommittedState(step, rows, graph, n)


def converged_counts(state: DataFrame, commit_log: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """``(step, n_converged)`` per committed step, each step's graph from its own rows.

    For ``k >= 1``, counts pages of step ``k`` whose rank is within epsilon of
    ``p``: the rank at ``k - 1`` when the page has an edge in step ``k - 1``'s
    graph, else 0.  Step 0 counts 0.
    """
    committed = commit_log.select(F.col("step").cast("int").alias("step")).distinct()
    rows = state.join(committed, "step", "left_semi").select("step", "id", "rank", "outlinks").distinct()
    ids = rows.select("step", F.col("id").alias("_t")).distinct()
    links = rows.select("step", "id", F.explode("outlinks").alias("_t")).where(F.col("_t") != F.col("id"))
    has_edge = links.join(ids, ["step", "_t"], "left_semi").select("step", "id").distinct().withColumn(
        "_has_edge", F.lit(True)
    )
    prev = (
        rows.select((F.col("step") + 1).alias("step"), "id", F.col("rank").alias("_prev"))
        .join(has_edge.withColumn("step", F.col("step") + 1), ["step", "id"], "left")
        .select("step", "id", F.when(F.col("_has_edge"), F.col("_prev")).alias("_p"))
    )
    current = rows.select("step", "id", "rank").join(prev, ["step", "id"], "left")
    close = F.abs(F.col("rank") - F.coalesce("_p", F.lit(0.0))) <= epsilon
    counts = current.where(F.col("step") >= 1).groupBy("step").agg(F.count_if(close).alias("n_converged"))
    return committed.join(counts, "step", "left").select(
        "step", F.coalesce("n_converged", F.lit(0)).cast("long").alias("n_converged")
    )


def rank_movers(state: DataFrame, commit_log: DataFrame, k: int = 50) -> DataFrame:
    """``(id, prev_rank, rank, change, position)``: the ``k`` largest moves between the last two committed steps."""
    last = last_committed_step(commit_log)
    if last is None or last < 1:
        empty = state.where(F.lit(False))
        return empty.select(
            "id",
            F.col("rank").alias("prev_rank"),
            "rank",
            F.col("rank").alias("change"),
            F.lit(0).cast("long").alias("position"),
        )
    now = state_at(state, last).select("id", "rank")
    before = state_at(state, last - 1).select("id", F.col("rank").alias("prev_rank"))
    moves = now.join(before, "id").withColumn("change", F.col("rank") - F.col("prev_rank"))
    order = [F.desc(F.abs(F.col("change"))), F.asc("id")]
    head = moves.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    return head.select(
        "id", "prev_rank", "rank", "change", F.row_number().over(Window.orderBy(*order)).cast("long").alias("position")
    )
