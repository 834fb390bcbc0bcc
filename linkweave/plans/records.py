"""Ranking of page records that arrive already framed, one XML record per row.

Some sources deliver one page record per row instead of dump lines, for
instance a table ``(page_id, xml)``.  These jobs skip framing and run the same
extraction, graph, ranking and report stages over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkweave.operators.graph import graph_from_pages
from linkweave.operators.pages import page_targets
from linkweave.operators.ranking import RankRun, iterate_ranks
from linkweave.operators.report import rank_report
from linkweave.plans.pipeline import ranks_with_steps


def rank_page_records(records: DataFrame, key: str = "page_id", **options) -> RankRun:
    """Rank the graph of framed records ``(key, xml)``; options as in ``iterate_ranks``."""
    graph = graph_from_pages(page_targets(records, (key,)))
    return iterate_ranks(graph, **options)


def page_records_ranking(records: DataFrame, key: str = "page_id") -> DataFrame:
    """``(id, rank, steps)`` under the plateau stop rule."""
    return ranks_with_steps(rank_page_records(records, key, stop="plateau"))


def page_records_report(records: DataFrame, key: str = "page_id", steps: int = 8) -> DataFrame:
    """``(id, rank, position)``: pages at or above 5/N after exactly ``steps`` updates."""
    run = rank_page_records(records, key, stop="fixed", steps=steps)
    return rank_report(run.ranks, run.n)
