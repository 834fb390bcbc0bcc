"""Dump files arriving as a stream: link occurrences and the page count.

Dump files arrive complete in a folder. A micro-batch reads its files in parallel
parts, as the batch reader does, and keeps titles and links only. Its output goes
to ``<sink>/batch_id=<id>``, overwritten if the batch is replayed, so a restart
from the stream checkpoint neither loses nor repeats rows. Results over the whole
stream are read from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkweave.operators.pages import record_targets
from linkweave.sources.files import PLACE, drop_file_heads, open_dump, placed_pieces, with_ordinals
from linkweave.workdir import join_path


def _start(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
    result: Callable[[DataFrame], DataFrame], files_per_batch: int, available_now: bool,
) -> StreamingQuery:
    """Write ``result`` of each batch's complete records ``(file, split, place, src, targets)``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pieces = placed_pieces(batch).withColumn("complete", F.col("xml").isNotNull())
        narrow = record_targets(pieces, [*PLACE, "complete"]).drop("raw_title").persist(StorageLevel.MEMORY_AND_DISK)
        records = drop_file_heads(narrow).where("complete")
        result(records).write.mode("overwrite").parquet(join_path(sink_dir, f"batch_id={batch_id}"))
        narrow.unpersist()

    stream = open_dump(spark.readStream.option("maxFilesPerTrigger", files_per_batch), source_dir)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def link_occurrences(records: DataFrame) -> DataFrame:
    """``(file, ordinal, n, src, dst)``: normalised link occurrences of titled records."""
    pages = with_ordinals(records).where("src IS NOT NULL")
    return pages.select("file", "ordinal", "src", F.posexplode("targets").alias("pos", "dst")).select(
        "file", "ordinal", (F.col("pos") + 1).cast("long").alias("n"), "src", "dst"
    )


def start_link_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    return _start(spark, source_dir, sink_dir, checkpoint_dir, link_occurrences, files_per_batch, available_now)


def stream_links_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(file, ordinal, n, src, dst)`` so far; ``file`` is the path of the dump file."""
    return spark.read.parquet(sink_dir).select("file", "ordinal", "n", "src", "dst")


def start_page_count_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    def keys(records: DataFrame) -> DataFrame:
        return records.where("src IS NOT NULL").select(F.col("src").alias("id")).distinct()

    return _start(spark, source_dir, sink_dir, checkpoint_dir, keys, files_per_batch, available_now)


def stream_page_count_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row ``n``: distinct title keys over every batch so far."""
    return spark.read.parquet(sink_dir).agg(F.count_distinct("id").alias("n"))
