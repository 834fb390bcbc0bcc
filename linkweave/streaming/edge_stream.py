"""An edge list arriving as a stream: running link counts and refreshed ranks.

Micro-batches write their results to ``<sink>/.../batch_id=<id>``,
overwritten when a batch is replayed after a restart, so the stream
checkpoint plus the sink never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkweave.operators.graph import graph_from_edge_list
from linkweave.operators.rank_refresh import refresh_ranks
from linkweave.workdir import join_path

EDGES_SCHEMA = "src STRING, dst STRING"


def _edges_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(EDGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_in_degree_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Per batch: link rows per (dst, src), a partial aggregate of the running counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.where(F.col("dst").isNotNull()).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("rows"))
        pairs.write.mode("overwrite").parquet(join_path(sink_dir, f"batch_id={batch_id}"))

    return _start(_edges_stream(spark, source_dir, files_per_batch), handle, checkpoint_dir, available_now)


def in_degree_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(dst, link_rows, sources)`` over every batch so far."""
    return (
        spark.read.parquet(sink_dir)
        .groupBy("dst")
        .agg(F.sum("rows").cast("long").alias("link_rows"), F.count_distinct("src").alias("sources"))
    )


def start_rank_refresh_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
    files_per_batch: int = 1, available_now: bool = True, max_error: float = 1e-3,
) -> StreamingQuery:
    """Append each batch to the edge store, then bring the ranks of the grown graph up to date.

    A refresh starts from the previous batch's ranks and moves only the rank
    that the new links change, until the errors of all pages add up to at most
    ``max_error``. Ranks of the final refresh cover every link of the stream.
    """
    edges_dir = join_path(sink_dir, "edges")
    ranks_dir = join_path(sink_dir, "ranks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("src", "dst").write.mode("overwrite").parquet(join_path(edges_dir, f"batch_id={batch_id}"))
        graph = graph_from_edge_list(spark.read.parquet(edges_dir).select("src", "dst"))
        previous = spark.read.parquet(join_path(ranks_dir, f"batch_id={batch_id - 1}")) if batch_id else None
        run = refresh_ranks(
            graph, previous, max_error=max_error, run_dir=join_path(sink_dir, f"_runs/batch_id={batch_id}")
        )
        run.ranks.write.mode("overwrite").parquet(join_path(ranks_dir, f"batch_id={batch_id}"))

    return _start(_edges_stream(spark, source_dir, files_per_batch), handle, checkpoint_dir, available_now)


def rank_refresh_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(id, rank)`` of the latest refresh."""
    ranks = spark.read.parquet(join_path(sink_dir, "ranks"))
    last = ranks.agg(F.max("batch_id")).first()[0]
    return ranks.where(F.col("batch_id") == last).select("id", "rank")
