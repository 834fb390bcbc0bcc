"""Jobs over a wiki dump stored as lines (``wiki_dump_lines``).

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
publish files write them under a fresh folder in the shared checkpoint root.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.markup import page_key, redirect_title
from linkweave.operators import pages as page_ops
from linkweave.operators import profile
from linkweave.operators.graph import Graph, graph_from_pages
from linkweave.operators.neighbours import related_pages
from linkweave.operators.rank_refresh import refresh_ranks
from linkweave.operators.ranking import iterate_ranks
from linkweave.operators.report import category_ranking, update_impact
from linkweave.operators.redirects import merge_redirects, page_redirects
from linkweave.operators.validate import check_records, quarantined
from linkweave.plans.pipeline import Published, materialize_graph, rank_dump
from linkweave.sources.dump import frame_dump, scan_records
from linkweave.sources.tables import DUMP_LINES, DUMP_UPDATES, read_table
from linkweave.sources.textio import read_edge_list, write_edge_list
from linkweave.workdir import join_path, new_run_dir, saved_table


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DUMP_LINES)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_records(dump_lines(spark, data_dir))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow page form, cached: the dump is parsed once per job."""
    return page_ops.page_targets(_records(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Graph]:
    pages = _pages(spark, data_dir)
    return pages, graph_from_pages(pages)


def scan_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete page records, one row each: (file, ordinal, start_line, xml)."""
    return _records(spark, data_dir)


def extract_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.extract_titles(_records(spark, data_dir))


def extract_bodies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.extract_bodies(_records(spark, data_dir))


def extract_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.extract_links(_records(spark, data_dir))


def normalize_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.normalize_keys(_records(spark, data_dir))


def link_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean graph as (id, dst) rows, (id, NULL) for pages without outlinks."""
    return _graph(spark, data_dir)[1].rows()


def distinct_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir)[1].vertices


def build_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir)[1].adjacency()


def count_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir)[1].page_count()


def dump_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One framing pass: the narrow form of all records gives the record count and the pages."""
    narrow = page_ops.record_targets(_records(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    pages = narrow.where(F.col("src").isNotNull())
    return profile.dump_summary(narrow, pages, graph_from_pages(pages))


def page_link_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, graph = _graph(spark, data_dir)
    return profile.page_link_summary(pages, graph)


def wanted_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, graph = _graph(spark, data_dir)
    return profile.wanted_pages(pages, graph.vertices)


def self_linking_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.self_linking_pages(_pages(spark, data_dir))


def merged_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.merged_titles(_pages(spark, data_dir))


def parse_dump_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean edge list as text lines and return the lines read back."""
    graph = _graph(spark, data_dir)[1]
    path = join_path(new_run_dir(spark, "parse_dump_graph"), "edges")
    write_edge_list(graph.edge_list(), path)
    return read_edge_list(spark, path)


def quarantine_dump_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclosed, untitled and bodiless pieces, from a quarantine table; the graph of the sound pages is saved beside it."""
    folder = new_run_dir(spark, "quarantine")
    framing = frame_dump(dump_lines(spark, data_dir))
    check_records(framing.records).write.mode("overwrite").parquet(join_path(folder, "checked"))
    checked = spark.read.parquet(join_path(folder, "checked"))
    materialize_graph(graph_from_pages(checked.where("src IS NOT NULL")), join_path(folder, "graph"))
    path = join_path(folder, "dump_records")
    quarantined(checked, framing.unclosed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _report(result: Published) -> DataFrame:
    return result.report.select("id", "rank", "position")


def rank_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole program, plateau stop: the published report rows."""
    return _report(rank_dump(dump_lines(spark, data_dir)))


def rank_dump_tolerance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole program with the converging stop rule."""
    return _report(rank_dump(dump_lines(spark, data_dir), stop="tolerance"))


def link_text_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages that each link text leads to, as needed to recognise page names in other texts."""
    return page_ops.link_text_index(_records(spark, data_dir))


def current_page_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revision of every page in the dump and its later exports, from a saved table."""
    both = [
        scan_records(read_table(spark, data_dir, name)).withColumn("export", F.lit(k))
        for k, name in enumerate((DUMP_LINES, DUMP_UPDATES))
    ]
    pages = page_ops.newest_pages(both[0].unionByName(both[1]), ("export", "file", "ordinal"))
    return saved_table(pages, join_path(new_run_dir(spark, "current_pages"), "pages"))


def related_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten pages for every page that others most often link to together with it."""
    return related_pages(_graph(spark, data_dir)[1])


def category_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of every category, by their rank in the whole graph."""
    pages = _pages(spark, data_dir)
    return category_ranking(pages, iterate_ranks(graph_from_pages(pages), stop="tolerance").ranks)


def redirect_merged_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the pages, with redirect pages merged into the pages that they lead to."""
    records = _records(spark, data_dir).withColumn("redirect", page_key(redirect_title(F.col("xml"))))
    pages = page_ops.page_targets(records, ("redirect",)).persist(StorageLevel.MEMORY_AND_DISK)
    graph, merged = merge_redirects(graph_from_pages(pages), page_redirects(pages))
    ranks = iterate_ranks(graph, stop="tolerance").ranks
    redirects = merged.groupBy(F.col("end").alias("id")).agg(F.count("*").alias("redirects"))
    return ranks.join(redirects, "id", "left").select("id", "rank", F.coalesce("redirects", F.lit(0)).alias("redirects"))


def incremental_dump_refresh(base_pages: DataFrame, new_pages: DataFrame) -> Graph:
    """Fold newer exports, as narrow pages with their ``file``, into an existing narrow page table.

    A page in ``new_pages`` takes the links of the newest file that holds it
    (the one with the greatest name); other pages keep theirs. The graph is then
    cleaned against the new set of pages, so links to pages that are new become edges.
    """
    newest = new_pages.groupBy("src").agg(F.max("file").alias("file"))
    latest = new_pages.join(newest, ["src", "file"], "left_semi").select("src", "targets")
    kept = base_pages.join(newest, "src", "left_anti").select("src", "targets")
    return graph_from_pages(kept.unionByName(latest))


def _updated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, DUMP_UPDATES)
    return page_ops.page_targets(scan_records(lines)).persist(StorageLevel.MEMORY_AND_DISK)


def incremental_dump_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page graph of the dump, brought up to date with the later exports."""
    return incremental_dump_refresh(_pages(spark, data_dir), _updated_pages(spark, data_dir)).rows()


def refreshed_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the dump's pages, brought up to date with the later exports without ranking all pages again."""
    folder = new_run_dir(spark, "refreshed_ranking")
    pages = _pages(spark, data_dir)
    before = iterate_ranks(graph_from_pages(pages), stop="tolerance").ranks
    new = materialize_graph(incremental_dump_refresh(pages, _updated_pages(spark, data_dir)), folder)
    return refresh_ranks(new, before).ranks


def update_impact_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the later exports change each page's rank and incoming links."""
    folder = new_run_dir(spark, "update_impact")
    pages = _pages(spark, data_dir)
    old = materialize_graph(graph_from_pages(pages), join_path(folder, "old"))
    new = materialize_graph(incremental_dump_refresh(pages, _updated_pages(spark, data_dir)), join_path(folder, "new"))
    before, after = (iterate_ranks(graph, stop="tolerance").ranks for graph in (old, new))
    return update_impact(old, new, before, after)
