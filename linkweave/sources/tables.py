"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_LINES = "wiki_dump_lines"
DUMP_UPDATES = "wiki_dump_updates"
EDGES = "wiki_edges"
ADJACENCY = "wiki_adjacency"
RANK_STATE = "wiki_rank_state"
RANK_LOG = "wiki_rank_log"
DOCUMENTS = "documents"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
