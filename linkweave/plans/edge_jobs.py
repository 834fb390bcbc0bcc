"""Jobs over an edge list (``wiki_edges``): cleaning, degrees, ranking, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import graph as graph_ops
from linkweave.operators.hubs import hubs_and_authorities
from linkweave.operators.ranking import RankStore, iterate_ranks
from linkweave.operators.report import rank_order, top_k
from linkweave.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from linkweave.operators.structure import bow_tie
from linkweave.operators.validate import validate_edge_list
from linkweave.plans.pipeline import ranks_with_steps, rank_edge_list
from linkweave.sources.tables import EDGES, read_table
from linkweave.sources.textio import ADJACENCY_FILE, read_edge_list, write_adjacency, write_edge_list
from linkweave.workdir import join_path, new_run_dir


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EDGES).select("src", "dst")


def _graph(spark: SparkSession, data_dir: str) -> graph_ops.Graph:
    return graph_ops.graph_from_edge_list(edge_rows(spark, data_dir))


def clean_edge_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).rows()


def drop_self_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.drop_self_links(edge_rows(spark, data_dir))


def drop_red_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = edge_rows(spark, data_dir)
    pages = edges.select(F.col("src").alias("id")).distinct()
    return graph_ops.drop_red_links(edges.where(F.col("dst").isNotNull()), pages)


def distinct_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.distinct_links(edge_rows(spark, data_dir))


def in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).degrees().select("id", "in_degree")


def out_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).degrees().select("id", "out_degree")


def degree_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.degree_histogram(_graph(spark, data_dir))


def top_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    deg = _graph(spark, data_dir).degrees().select("id", "in_degree")
    return top_k(deg, 100, [F.desc("in_degree"), F.asc("id")])


def top_out_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    deg = _graph(spark, data_dir).degrees().select("id", "out_degree")
    return top_k(deg, 100, [F.desc("out_degree"), F.asc("id")])


def reciprocal_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.reciprocal_pairs(_graph(spark, data_dir))


def dangling_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.dangling_pages(_graph(spark, data_dir))


def orphan_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.orphan_pages(_graph(spark, data_dir))


def isolated_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.isolated_pages(_graph(spark, data_dir))


def edge_list_io_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge list as text lines and read it back by position."""
    path = join_path(new_run_dir(spark, "edge_list_io"), "edges")
    write_edge_list(edge_rows(spark, data_dir), path)
    return read_edge_list(spark, path)


def validate_edge_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty pairs and undeclared pages, written to a quarantine table."""
    path = join_path(new_run_dir(spark, "quarantine"), "edge_list")
    validate_edge_list(edge_rows(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def edges_to_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the uncleaned edge list into adjacency lists and write them as text lines."""
    adjacency = graph_ops.edges_to_adjacency(edge_rows(spark, data_dir))
    path = join_path(new_run_dir(spark, "edges_to_adjacency"), ADJACENCY_FILE)
    write_adjacency(adjacency, path)
    return adjacency


def edge_list_rank_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_edge_list(edge_rows(spark, data_dir)).report.select("id", "rank", "position")


def link_rank_plateau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks_with_steps(iterate_ranks(_graph(spark, data_dir), stop="plateau"))


def link_rank_tolerance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = iterate_ranks(_graph(spark, data_dir), stop="tolerance")
    return ranks_with_steps(run).withColumn("capped", F.lit(run.capped))


def link_rank_fixed_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterate_ranks(_graph(spark, data_dir), stop="fixed", steps=8).ranks


def approx_link_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks stopped once every page moves by at most 0.1% of its rank per step."""
    return iterate_ranks(_graph(spark, data_dir), stop="relative", relative_tolerance=1e-3).ranks


def ranking_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step converged count, total rank and rank held by pages without outlinks."""
    graph = _graph(spark, data_dir)
    run = iterate_ranks(graph, stop="plateau")
    if run.n == 0:  # no step was made or saved
        return spark.createDataFrame([], "step INT, converged BIGINT, total_rank DOUBLE, dangling_rank DOUBLE")
    store = RankStore(spark, run.run_dir)
    sums = store.states().groupBy("step").agg(
        F.sum("rank").alias("total_rank"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
    )
    return store.committed().select("step", "converged").join(sums, "step").select(
        F.col("step").cast("int"), F.col("converged").cast("long"), "total_rank", "dangling_rank"
    )


def top_ranked_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = iterate_ranks(_graph(spark, data_dir), stop="plateau").ranks
    return top_k(ranks, 20, rank_order())


def approx_distinct_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct(edge_rows(spark, data_dir), "dst")


def approx_in_degree_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    deg = _graph(spark, data_dir).degrees()
    return approx_quantiles(deg, "in_degree")


def heavy_hitter_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(edge_rows(spark, data_dir))


def bow_tie_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core of pages that reach each other, and what leads into it, out of it or past it."""
    return bow_tie(_graph(spark, data_dir))


def hubs_and_authorities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's score as an overview of good pages, and as a page that good overviews link to."""
    return hubs_and_authorities(_graph(spark, data_dir))
