"""Damped iterative link ranking over a clean page graph.

The update is ``r_k(v) = (1 - d)/N + d * sum(r_{k-1}(u) / outdeg(u))`` over
edges ``u -> v``, starting from ``r_0 = 1/N``.  Pages without outlinks pass
nothing on, so total rank drops below 1 and is never renormalised.

Execution plan of one step:

* pages are numbered once, so every step works on 64-bit keys;
* the loop-invariant edges are numbered once, partitioned by ``src`` and
  cached, so no step reshuffles them
  (the edges of large sources in several parts, so that no task has them all);
* the current ranks join the edges on ``src`` and part; the shares are summed
  per page with a map-side partial aggregate, so a popular target costs one row
  per task, and each page's own row joins its sum.

Each step's state is written as Parquet under the run folder and read back,
which cuts the lineage (the plan stays the same size in every step) and lets a
run restart from its last committed step after losing executors or the
application.  A step is logged only after its state is completely written.
The stop decision needs only a handful of scalars per step, collected with
``DataFrame.observe`` while the state is written, so no extra pass is made.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.graph import Graph
from linkweave.workdir import new_run_dir, write_small_file

log = logging.getLogger(__name__)

DAMPING = 0.85
EPSILON = 1e-8
MAX_STEPS = 200

STOP_RULES = ("plateau", "tolerance", "fixed", "relative")


@dataclass
class StepStats:
    """Scalars of one committed step."""

    step: int
    converged: int
    total_rank: float
    dangling_rank: float
    max_change: float
    max_relative_change: float


@dataclass
class RankRun:
    """Outcome of an iterative ranking run."""

    ranks: DataFrame  # (id, rank)
    steps: int
    capped: bool
    stop: str
    n: int
    run_dir: str
    trace: list[StepStats] = field(default_factory=list)


def weighted_edges(graph: Graph) -> DataFrame:
    """``(src, dst, out_degree)``: every edge with its source's out-degree."""
    out = graph.out_degrees()
    return graph.edges.join(out, "src")


def init_ranks(vertices: DataFrame, n: int) -> DataFrame:
    """``(id, rank)`` with every page at ``1/N``."""
    return vertices.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def rank_contributions(ranks: DataFrame, wedges: DataFrame) -> DataFrame:
    """``(src, dst, share)``: each page's rank split evenly over its edges."""
    return wedges.join(ranks.select(F.col("id").alias("src"), "rank"), "src").select(
        "src", "dst", (F.col("rank") / F.col("out_degree")).alias("share")
    )


def inflow(ranks: DataFrame, wedges: DataFrame) -> DataFrame:
    """``(dst, inflow)``: sum of incoming shares per page (partial aggregate by ``dst``)."""
    return rank_contributions(ranks, wedges).groupBy("dst").agg(F.sum("share").alias("inflow"))


def rank_step(ranks: DataFrame, wedges: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """One damped update: ``(id, rank)`` for every page of ``ranks``."""
    base = (1 - damping) / n
    flow = inflow(ranks, wedges)
    return ranks.join(flow, ranks["id"] == flow["dst"], "left").select(
        "id", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
    )


def _state(out_degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, rank, out_degree)``: ranks with each page's out-degree (0 if dangling)."""
    return ranks.join(out_degrees, ranks["id"] == out_degrees["src"], "left").select(
        "id", "rank", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")
    )


# Edges of one source that stay together; a source with more is split over several parts.
EDGES_PER_PART = 50_000
# Edges that one task adds up. A target costs a row for each task that links to it, so few large tasks move less.
EDGES_PER_TASK = 8_000_000


@dataclass(frozen=True)
class IndexedGraph:
    """The graph with every page numbered by a unique 64-bit id.

    Titles are mapped to numbers once per run; every step then joins,
    shuffles and sums on 8-byte keys instead of strings, and the titles come
    back by one join at the end.

    A source's edges are split into ``ceil(out_degree / edges_per_part)`` parts.
    Edges are cached hash-partitioned and sorted by source and part, so a step
    only moves the rank rows to them, one for each part, and no task carries
    all edges of a very large source.
    """

    ids: DataFrame  # (id, vid)
    wedges: DataFrame  # (src, part, dst) on vids
    out_degrees: DataFrame  # (src, out_degree) on vids
    edges_per_part: int
    tasks: int  # that the edges are partitioned for

    def shares(self, ranks: DataFrame) -> DataFrame:
        """``(id, share)`` for every edge of the pages in ``ranks(id, rank, out_degree)``; only the ranks move."""
        parts = F.sequence(F.lit(0), _parts_of("out_degree", self.edges_per_part) - 1)
        share = (F.col("rank") / F.col("out_degree")).alias("share")
        own = ranks.where("out_degree > 0").select(F.col("id").alias("src"), share, F.explode(parts).alias("part"))
        # Partitioned like the edges, as Spark would otherwise move both to its own number of partitions.
        own = own.repartition(self.tasks, "src", "part")
        return self.wedges.join(own, ["src", "part"]).select(F.col("dst").alias("id"), "share")


def _parts_of(out_degree, edges_per_part: int):
    return F.ceil(F.col(out_degree) / edges_per_part).cast("int")


def edge_tasks(spark: SparkSession, edges: int) -> int:
    """How many tasks add up the shares of so many edges: one for each core, or several for very large graphs."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(edges / (cores * EDGES_PER_TASK)))


def index_graph(graph: Graph, folder: str, edges_per_part: int, saved: bool) -> IndexedGraph:
    """Number the pages and cache the edges; ``saved`` takes the tables that an earlier run left in ``folder``."""
    spark = graph.vertices.sparkSession
    names = {name: f"{folder}/{name}" for name in ("vertex_ids", "numbered_edges", "out_degrees")}
    if not saved:
        # Written once so that the numbering stays fixed for the whole run.
        has_numbers = "vid" in graph.vertices.columns
        vid = F.col("vid") if has_numbers else F.monotonically_increasing_id().alias("vid")
        graph.vertices.select("id", vid).write.mode("overwrite").parquet(names["vertex_ids"])
        ids = spark.read.parquet(names["vertex_ids"])
        # Looked up in hash tables of pages, as sorting all links by title costs more than the rest of the join.
        src = ids.select(F.col("id").alias("src_id"), F.col("vid").alias("src")).hint("shuffle_hash")
        dst = ids.select(F.col("id").alias("dst_id"), F.col("vid").alias("dst")).hint("shuffle_hash")
        # Numbering drops links to missing pages. Targets come first, so that the rest moves with one title only.
        edges = graph.edges if graph.links is None else graph.links
        if "dst_vid" in edges.columns:
            edges = edges.select(F.col("src").alias("src_id"), F.col("dst_vid").alias("dst"))
        else:
            edges = edges.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))
            edges = edges.join(dst, "dst_id").select("src_id", "dst")
        edges = edges.join(src, "src_id").select("src", "dst")
        if graph.links is not None:
            # Repeats go once pages are numbers, which are cheaper to move and compare than titles.
            edges = edges.distinct()
        edges.write.mode("overwrite").parquet(names["numbered_edges"])
        edges = spark.read.parquet(names["numbered_edges"])
        out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
        out.write.mode("overwrite").parquet(names["out_degrees"])
    ids, edges, out = (spark.read.parquet(path) for path in names.values())
    # Few sources have several parts, so these go to the edges and not the edges to them.
    split = F.broadcast(out.where(F.col("out_degree") > edges_per_part))
    part = F.pmod(F.xxhash64("dst"), _parts_of("out_degree", edges_per_part)).cast("int")
    parted = edges.join(split, "src", "left").select("src", F.coalesce(part, F.lit(0)).alias("part"), "dst")
    # Partitioned and sorted like a step's join needs it, so the edges neither move nor sort again.
    tasks = edge_tasks(spark, edges.count())
    cached = parted.repartition(tasks, "src", "part").sortWithinPartitions("src", "part")
    return IndexedGraph(ids, cached.persist(StorageLevel.MEMORY_AND_DISK), out, edges_per_part, tasks)


def next_state(state: DataFrame, graph: IndexedGraph, base: Column, damping: float) -> DataFrame:
    """``(id, rank, out_degree, prev)`` after one update of ``state``; ``base`` is what a page gets without links.

    The edges are already hash-partitioned by source and part, so only the
    rank rows move to join them. Shares are summed per page before and after
    they move; each page then finds its sum in a hash table, so nothing is sorted.
    """
    flow = graph.shares(state).groupBy(F.col("id").alias("dst")).agg(F.sum("share").alias("inflow"))
    pages = flow.hint("shuffle_hash").join(state, F.col("dst") == F.col("id"), "right")
    return pages.select(
        "id",
        (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
        "out_degree",
        F.col("rank").alias("prev"),
    )


def converged_expr(epsilon: float = EPSILON):
    """Pages whose rank moved by at most epsilon, comparing dangling pages with 0.

    Only pages with outlinks pass their previous rank on, so a page without
    outlinks compares its new rank with 0 and practically never counts.
    """
    prev = F.when(F.col("out_degree") > 0, F.col("prev")).otherwise(F.lit(0.0))
    return F.count_if(F.abs(F.col("rank") - prev) <= epsilon)


def _metrics(epsilon: float):
    change = F.abs(F.col("rank") - F.col("prev"))
    return [
        converged_expr(epsilon).alias("converged"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
        F.coalesce(F.max(change), F.lit(0.0)).alias("max_change"),
        F.coalesce(F.max(F.try_divide(change, F.col("rank"))), F.lit(0.0)).alias("max_relative_change"),
    ]


STATE_SCHEMA = "id BIGINT, rank DOUBLE, out_degree BIGINT"


class RankStore:
    """Committed rank states of one run: a Parquet folder per step plus a commit log.

    The log holds one small JSON file per committed step, written through the
    Hadoop file system of the run folder once the step's state is complete.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")

    def state_path(self, step: int) -> str:
        return f"{self.run_dir}/ranks/step={step}"

    def log_dir(self) -> str:
        return f"{self.run_dir}/log"

    def write_state(self, step: int, state: DataFrame) -> None:
        state.select("id", "rank", "out_degree").write.mode("overwrite").parquet(self.state_path(step))

    def commit(self, step: int, stats: StepStats) -> None:
        """Log a step; call only once its state folder is completely written."""
        entry = {
            "step": step,
            "converged": stats.converged,
            "total_rank": stats.total_rank,
            "dangling_rank": stats.dangling_rank,
            "max_change": stats.max_change,
            "max_relative_change": stats.max_relative_change,
            "finished_at": datetime.now(timezone.utc).isoformat(),
        }
        write_small_file(self.spark, f"{self.log_dir()}/step-{step:08d}.json", json.dumps(entry) + "\n")

    def read(self, step: int) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.state_path(step))

    def committed(self) -> DataFrame:
        """``(step, converged, total_rank, dangling_rank, max_change, max_relative_change, finished_at)``."""
        return self.spark.read.schema(
            "step INT, converged BIGINT, total_rank DOUBLE, dangling_rank DOUBLE, max_change DOUBLE, "
            "max_relative_change DOUBLE, finished_at TIMESTAMP"
        ).json(self.log_dir())

    def states(self) -> DataFrame:
        """``(step, id, rank, out_degree)`` of every written step."""
        return self.spark.read.parquet(f"{self.run_dir}/ranks")


def iterate_ranks(
    graph: Graph,
    *,
    stop: str = "plateau",
    damping: float = DAMPING,
    epsilon: float = EPSILON,
    max_steps: int = MAX_STEPS,
    steps: int | None = None,
    relative_tolerance: float = 1e-3,
    run_dir: str | None = None,
    start: DataFrame | None = None,
    start_step: int = 0,
    start_converged: int = 0,
    n: int | None = None,
    edges_per_part: int = EDGES_PER_PART,
    resume: bool = False,
    topic: Sequence[str] | None = None,
) -> RankRun:
    """Iterate the damped update until the stop rule fires.

    Stop rules:

    * ``plateau``: stop at the first step ``k >= 1`` whose converged count
      equals the previous one (the count before the first step is
      ``start_converged``, 0 for a fresh run);
    * ``tolerance``: stop when every page changed by at most ``epsilon``;
    * ``fixed``: run exactly ``steps`` updates;
    * ``relative``: stop when every page changed by at most
      ``relative_tolerance`` of its rank, a cheaper approximation, or where
      ``tolerance`` stops if that comes first, as it does for many pages with
      small ranks.

    Any rule also stops after ``max_steps`` updates; ``capped`` tells whether
    that cap ended the run.  ``start`` resumes from given ranks ``(id, rank)``
    at ``start_step`` instead of ``1/N``.  A source's
    edges are split into parts of about ``edges_per_part``.

    ``resume`` continues a run that broke off: the ranking goes on from the last
    step that the log of ``run_dir`` holds, with the page numbers, edges and
    ranks saved there, and ends as an undisturbed run would.

    With a ``topic``, a short list of pages, the walk starts there instead of
    anywhere: these pages share the starting rank and what each step hands out
    besides links. Pages that it can't reach get 0. Titles that aren't pages are
    left out, and without any page left the result is empty.
    """
    if stop not in STOP_RULES:
        raise ValueError(f"unknown stop rule {stop!r}; expected one of {STOP_RULES}")
    spark = graph.vertices.sparkSession
    run_dir = run_dir or new_run_dir(spark, "ranking")
    store = RankStore(spark, run_dir)

    vertices = graph.vertices.select("id")
    limit = steps if stop == "fixed" else max_steps
    if stop == "fixed" and steps is None:
        raise ValueError("the fixed stop rule needs steps")
    indexed = index_graph(graph, store.run_dir, edges_per_part, saved=resume)
    if n is None:
        n = indexed.ids.count()
    if n == 0:
        indexed.wedges.unpersist()
        return RankRun(vertices.select("id", F.lit(0.0).alias("rank")), start_step, False, stop, 0, run_dir)

    base = F.lit((1 - damping) / n)
    if topic is not None:
        found = [row["vid"] for row in indexed.ids.where(F.col("id").isin(list(topic))).collect()]
        if not found:
            indexed.wedges.unpersist()
            return RankRun(init_ranks(vertices, n).where(F.lit(False)), start_step, False, stop, n, run_dir)
        base = F.when(F.col("id").isin(found), (1 - damping) / len(found)).otherwise(0.0)
        if start is None:
            on_topic = F.col("id").isin(list(topic))
            start = indexed.ids.select("id", F.when(on_topic, 1.0 / len(found)).otherwise(0.0).alias("rank"))

    def met(stats, previous: int) -> bool:
        """Whether the stop rule holds at a step, given the converged count before it."""
        return (
            (stop == "plateau" and stats.converged == previous)
            or (stop in ("tolerance", "relative") and stats.max_change <= epsilon)
            or (stop == "relative" and stats.max_relative_change <= relative_tolerance)
        )

    trace: list[StepStats] = []
    done = False
    if resume:
        logged = store.committed().orderBy("step").collect()
        start_step, step, previous = logged[0]["step"], logged[-1]["step"], logged[-1]["converged"]
        # A run that had already stopped has nothing left to do.
        done = len(logged) > 1 and met(logged[-1], logged[-2]["converged"])
    else:
        if start is None:
            ranks0 = init_ranks(indexed.ids.select(F.col("vid").alias("id")), n)
        else:
            ranks0 = start.join(indexed.ids, "id").select(F.col("vid").alias("id"), "rank")
        store.write_state(start_step, _state(indexed.out_degrees, ranks0))
        total = store.read(start_step).agg(F.sum("rank")).first()[0] or 0.0
        store.commit(start_step, StepStats(start_step, start_converged, total, 0.0, 0.0, 0.0))
        step, previous = start_step, start_converged
    state = store.read(step)
    capped = not done and stop != "fixed" and step - start_step >= limit
    done = done or step - start_step >= limit
    while not done:
        step += 1
        obs = Observation(f"rank_step_{step}")
        nxt = next_state(state, indexed, base, damping).observe(obs, *_metrics(epsilon))
        store.write_state(step, nxt)
        m = obs.get
        stats = StepStats(
            step,
            int(m["converged"]),
            float(m["total_rank"]),
            float(m["dangling_rank"]),
            float(m["max_change"]),
            float(m["max_relative_change"]),
        )
        store.commit(step, stats)
        trace.append(stats)
        state = store.read(step)

        done = met(stats, previous)
        previous = stats.converged
        if not done and step - start_step >= limit:
            capped = stop != "fixed"
            done = True
    indexed.wedges.unpersist()
    if capped:
        log.warning("ranking stopped at the cap of %d steps without meeting the %s rule", limit, stop)
    log.info("ranking stopped after step %d (rule %s, capped=%s)", step, stop, capped)
    titled = state.join(indexed.ids, state["id"] == indexed.ids["vid"]).select(indexed.ids["id"], "rank")
    return RankRun(titled, step, capped, stop, n, run_dir, trace)


def resume_run(spark: SparkSession, run_dir: str, **options) -> RankRun:
    """Finish a run that broke off from the files in its folder alone; ``options`` as the run was started with.

    A step that was only partly saved isn't in the log, so it is computed anew.
    """
    pages = spark.read.parquet(f"{run_dir.rstrip('/')}/vertex_ids").select("id")
    no_edges = spark.createDataFrame([], "src STRING, dst STRING")  # the saved ones count
    return iterate_ranks(Graph(pages, no_edges), run_dir=run_dir, resume=True, **options)
