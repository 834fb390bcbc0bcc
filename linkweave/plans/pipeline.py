"""End-to-end ranking programs: raw input to published adjacency, count and ranking.

``rank_dump_files`` is the whole program, from a folder of XML files to the
published results, and ``rank_dump`` the same over a table of dump lines;
``rank_edge_list`` and ``rank_adjacency_table`` start from the later stages.
Each one

1. builds the clean graph and writes it once to the run folder (a dump is parsed
   by one job that saves its titles and links; nothing else reads the XML);
2. publishes the adjacency file and the count file ``N=<n>``;
3. ranks with a checkpoint and a commit-log entry per step;
4. publishes the report (rank at least 5/N) in rank order.

Results go under an output prefix as ``adjacency.out``,
``page-count.out`` and ``ranking.out`` folders, plus a one-row
``run_summary`` table with the step count and whether the cap was hit.  The
adjacency and ranking folders are written in order by several tasks: their
part files, read in file-name order, give the lines in order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.graph import (
    Graph,
    distinct_links,
    graph_from_adjacency,
    graph_from_edge_list,
    graph_from_pages,
)
from linkweave.operators.pages import page_targets, record_targets
from linkweave.operators.ranking import DAMPING, EPSILON, MAX_STEPS, RankRun, iterate_ranks
from linkweave.operators.report import REPORT_MULTIPLE, rank_report, with_positions
from linkweave.sources.dump import DEFAULT_CHUNK_LINES, scan_records
from linkweave.sources.files import PLACE, drop_file_heads, open_dump, placed_pieces
from linkweave.sources.textio import (
    read_adjacency,
    read_count_file,
    read_ranking,
    result_paths,
    write_adjacency,
    write_count_file,
    write_ranking,
)
from linkweave.workdir import join_path, new_run_dir, saved_table

log = logging.getLogger(__name__)


@dataclass
class Published:
    """What a ranking program produced."""

    graph: Graph
    n: int
    run: RankRun
    report: DataFrame  # (id, rank, position)
    out: str
    paths: dict[str, str]


def materialize_graph(graph: Graph, folder: str) -> Graph:
    """Write the graph once and read it back, cutting its lineage to the raw input.

    Looking up the targets of links tells which are pages. That join also brings
    the pages' numbers, so a ranking need not move all titles again for them.
    """
    numbered = graph.vertices.select("id", F.monotonically_increasing_id().alias("vid"))
    vertices = saved_table(numbered, join_path(folder, "vertices"))
    edges = graph.edges.select("src", "dst")
    if graph.links is not None:
        targets = vertices.select(F.col("id").alias("dst"), F.col("vid").alias("dst_vid")).hint("shuffle_hash")
        edges = distinct_links(graph.links).join(targets, "dst").select("src", "dst", "dst_vid")
    return Graph(vertices, saved_table(edges, join_path(folder, "edges")))


def dump_pages(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """The narrow page form of a dump (records keyed by file and ordinal)."""
    return page_targets(scan_records(lines, chunk_lines))


def rank_and_publish(
    graph: Graph,
    out: str | None = None,
    *,
    stop: str = "plateau",
    damping: float = DAMPING,
    epsilon: float = EPSILON,
    max_steps: int = MAX_STEPS,
    steps: int | None = None,
    multiple: float = REPORT_MULTIPLE,
    publish_adjacency: bool = True,
) -> Published:
    """Materialise the graph, publish adjacency and count, rank, publish the report."""
    spark = graph.vertices.sparkSession
    out = out or new_run_dir(spark, "results")
    graph = materialize_graph(graph, join_path(out, "_graph"))
    paths = result_paths(out)
    n = graph.vertices.count()
    if publish_adjacency:
        # Range-partitioned by id: parts in file-name order hold ascending ids,
        # and no task has to hold the whole graph.
        write_adjacency(graph.adjacency(), paths["adjacency"], order=True)
    write_count_file(spark.createDataFrame([(n,)], "n BIGINT"), paths["count"])

    run = iterate_ranks(
        graph,
        stop=stop,
        damping=damping,
        epsilon=epsilon,
        max_steps=max_steps,
        steps=steps,
        run_dir=join_path(out, "_ranking"),
        n=n,
    )
    report = rank_report(run.ranks, n, multiple)
    write_ranking(report, paths["ranking"])
    spark.createDataFrame(
        [(run.steps, run.capped, run.stop, n)], "steps INT, capped BOOLEAN, stop STRING, n BIGINT"
    ).coalesce(1).write.mode("overwrite").parquet(join_path(out, "run_summary"))
    log.info("published %s: N=%d, %d steps, capped=%s", out, n, run.steps, run.capped)
    return Published(graph, n, run, report, out, paths)


def rank_dump(
    lines: DataFrame, out: str | None = None, *, chunk_lines: int = DEFAULT_CHUNK_LINES, **options
) -> Published:
    """The whole program over dump lines ``(file, line_no, line)``."""
    out = out or new_run_dir(lines.sparkSession, "results")
    pages = saved_table(dump_pages(lines, chunk_lines).select("src", "targets"), join_path(out, "_pages"))
    return rank_and_publish(graph_from_pages(pages), out, **options)


def rank_dump_files(spark: SparkSession, path: str, out: str, **options) -> Published:
    """The whole program from a folder of XML dump files (or one file) to results under the prefix ``out``."""
    pieces = record_targets(placed_pieces(open_dump(spark.read, path)), PLACE).select(*PLACE, "src", "targets")
    pages = drop_file_heads(saved_table(pieces, join_path(out, "_pages"))).where("src IS NOT NULL")
    return rank_and_publish(graph_from_pages(pages), out, **options)


def published_pages(spark: SparkSession, out: str) -> DataFrame:
    """``(id, outlinks, n, rank, position)`` as the three published files under ``out`` say.

    One row for each line of the adjacency file; ``rank`` and ``position``, the line
    number, are NULL for pages that the ranking file doesn't list.
    """
    paths = result_paths(out)
    pages = read_adjacency(spark, paths["adjacency"])
    ranking = with_positions(read_ranking(spark, paths["ranking"]), [F.col("part"), F.col("split"), F.col("place")])
    n = read_count_file(spark, paths["count"])
    return pages.join(ranking, "id", "left").select("id", "outlinks", F.lit(n).cast("long").alias("n"), "rank", "position")


def rank_edge_list(edge_list: DataFrame, out: str | None = None, **options) -> Published:
    """The program from an edge list ``(src, dst)`` instead of a dump."""
    return rank_and_publish(graph_from_edge_list(edge_list), out, **options)


def rank_adjacency_table(adjacency: DataFrame, out: str | None = None, **options) -> Published:
    """The later stages from adjacency lists ``(id, outlinks)``; no adjacency file is republished."""
    options.setdefault("publish_adjacency", False)
    return rank_and_publish(graph_from_adjacency(adjacency), out, **options)


def ranks_with_steps(run: RankRun) -> DataFrame:
    """``(id, rank, steps)``: final ranks with the stop step on every row."""
    return run.ranks.select("id", "rank", F.lit(run.steps).cast("int").alias("steps"))


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """``(file, line_no, line)`` of the three published files under ``out``.

    Each result is one part file read back in order; line numbers come from
    the read order within that file.
    """
    frames = []
    for name, path in result_paths(out).items():
        df = spark.read.text(path, lineSep="\n").select(
            F.lit(name).alias("file"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("_order")
        )
        frames.append(with_positions(df, [F.col("_order")], "line_no").drop("_order"))
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df.select("file", "line_no", "line")
