"""Jobs over saved ranking iterations (``wiki_rank_state`` and ``wiki_rank_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import checkpoints as ck
from linkweave.operators.ranking import EPSILON, iterate_ranks, rank_contributions, rank_step, weighted_edges
from linkweave.operators.report import order_by_rank, rank_report, rank_threshold
from linkweave.operators.validate import validate_rank_state
from linkweave.plans.pipeline import read_published, ranks_with_steps
from linkweave.sources.tables import RANK_LOG, RANK_STATE, read_table
from linkweave.sources.textio import (
    read_rank_states,
    result_paths,
    write_adjacency,
    write_count_file,
    write_ranking,
    write_rank_states,
)
from linkweave.workdir import join_path, new_run_dir


def saved_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, RANK_STATE), read_table(spark, data_dir, RANK_LOG)


def _committed(spark: SparkSession, data_dir: str) -> ck.CommittedState:
    return ck.committed_state(*saved_run(spark, data_dir))


def rank_state_io_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every step to its own folder of text lines and read all of them back."""
    state, _ = saved_run(spark, data_dir)
    path = join_path(new_run_dir(spark, "rank_state_io"), "states")
    write_rank_states(state.select("step", "id", "rank", "outlinks"), path)
    return read_rank_states(spark, path)


def validate_rank_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_rank_state(*saved_run(spark, data_dir))


def rank_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _committed(spark, data_dir)
    return rank_threshold(c.rows.select("id", "rank"), c.n)


def order_by_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _committed(spark, data_dir)
    return order_by_rank(c.rows.select("id", "rank"))


def rank_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the last committed step, also written as the ranking file."""
    c = _committed(spark, data_dir)
    report = rank_report(c.rows, c.n)
    write_ranking(report, result_paths(new_run_dir(spark, "rank_report"))["ranking"])
    return report


def rank_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _committed(spark, data_dir)
    return rank_contributions(c.rows.select("id", "rank"), weighted_edges(c.graph))


def rank_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _committed(spark, data_dir)
    return rank_step(c.rows.select("id", "rank"), weighted_edges(c.graph), c.n)


def count_converged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.converged_counts(*saved_run(spark, data_dir))


def rank_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.rank_movers(*saved_run(spark, data_dir))


def resume_ranking(state: DataFrame, commit_log: DataFrame, run_dir: str | None = None, epsilon: float = EPSILON):
    """Continue an interrupted run from its last committed step until the plateau stop."""
    c = ck.committed_state(state, commit_log)
    counts = ck.converged_counts(state, commit_log, epsilon)
    start_count = 0
    if c.step is not None and c.step > 0:
        row = counts.where(F.col("step") == c.step).first()
        start_count = int(row["n_converged"]) if row else 0
    return iterate_ranks(
        c.graph,
        stop="plateau",
        epsilon=epsilon,
        start=c.rows.select("id", "rank"),
        start_step=c.step or 0,
        start_converged=start_count,
        run_dir=run_dir,
        n=c.n,
    )


def resume_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks_with_steps(resume_ranking(*saved_run(spark, data_dir)))


def export_results(state: DataFrame, commit_log: DataFrame, out: str) -> DataFrame:
    """Publish adjacency, count and ranking of the last committed step under ``out``."""
    spark = state.sparkSession
    c = ck.committed_state(state, commit_log)
    paths = result_paths(out)
    write_adjacency(c.graph.adjacency(), paths["adjacency"], single_file=True, order=True)
    write_count_file(spark.createDataFrame([(c.n,)], "n BIGINT"), paths["count"])
    # One part file each, as downstream readers of these three files expect.
    write_ranking(rank_report(c.rows, c.n), paths["ranking"], single_file=True)
    return read_published(spark, out)


def export_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_results(*saved_run(spark, data_dir), new_run_dir(spark, "export") + "/")
