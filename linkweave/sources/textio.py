"""The project's tab-separated text formats, written and read with Spark.

Lines carry no header, quoting or escaping; schemas are positional.  A value
holding a tab or newline would corrupt a line, so every writer fails the job
instead of writing it.

* edge list: ``src TAB dst TAB`` per link, the bare ``src`` for a page
  declaration;
* adjacency: ``id TAB target TAB ...``, the bare ``id`` when it has none;
* rank state: ``id TAB rank TAB target ...``, one folder per step;
* count file: the single line ``N=<n>``;
* ranking: ``id TAB rank`` in rank order.

Doubles are written with Spark's cast to string, the shortest decimal that
reads back to the same double, plain from 0.001 up to 10^7 and as mantissa
``E`` exponent otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.workdir import join_path

_SEPARATORS = ("\t", "\n")

# Names of the published result files under an output prefix.
ADJACENCY_FILE = "adjacency.out"
COUNT_FILE = "page-count.out"
RANKING_FILE = "ranking.out"


def _bad_text(c: Column) -> Column:
    return c.contains("\t") | c.contains("\n")


def guard_plain(value: Column, *checked: Column, arrays: tuple[Column, ...] = ()) -> Column:
    """Return ``value``, failing the task if any checked value holds a tab or newline."""
    bad = F.lit(False)
    for c in checked:
        bad = bad | F.coalesce(_bad_text(c), F.lit(False))
    for a in arrays:
        bad = bad | F.coalesce(F.exists(a, _bad_text), F.lit(False))
    return F.when(bad, F.raise_error(F.lit("a value holds a tab or newline and cannot be written as a text line"))).otherwise(value)


def number_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back to the same value."""
    return x.cast("string")


def edge_list_lines(edge_list: DataFrame) -> DataFrame:
    """``value`` lines of an edge list ``(src, dst)``."""
    line = F.when(F.col("dst").isNull(), F.col("src")).otherwise(F.concat("src", F.lit("\t"), "dst", F.lit("\t")))
    return edge_list.select(guard_plain(line, F.col("src"), F.col("dst")).alias("value"))


def write_edge_list(edge_list: DataFrame, path: str) -> None:
    edge_list_lines(edge_list).write.mode("overwrite").text(path, lineSep="\n")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst)``; ``dst`` is NULL when the second field is missing or empty."""
    p = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.get(p, 0).alias("src"), F.nullif(F.get(p, 1), F.lit("")).alias("dst")
    )


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``value`` lines of adjacency lists ``(id, outlinks)``."""
    outlinks = F.coalesce("outlinks", F.array().cast("array<string>"))
    line = F.concat_ws("\t", F.col("id"), outlinks)
    return adjacency.select(guard_plain(line, F.col("id"), arrays=(outlinks,)).alias("value"))


def write_adjacency(adjacency: DataFrame, path: str, single_file: bool = False, order: bool = False) -> None:
    lines = adjacency_lines(adjacency.orderBy("id") if order else adjacency)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path, lineSep="\n")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(id, outlinks)``; an empty field gives an ``''`` element."""
    p = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.get(p, 0).alias("id"), F.slice(p, 2, F.size(p) - 1).alias("outlinks")
    )


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``(step, value)`` lines of rank states ``(step, id, rank, outlinks)``."""
    outlinks = F.coalesce("outlinks", F.array().cast("array<string>"))
    line = F.concat_ws("\t", F.col("id"), number_text(F.col("rank")), outlinks)
    return state.select("step", guard_plain(line, F.col("id"), arrays=(outlinks,)).alias("value"))


def write_rank_states(state: DataFrame, path: str) -> None:
    """One folder ``step=<k>`` of text lines per step."""
    rank_state_lines(state).write.mode("overwrite").partitionBy("step").text(path, lineSep="\n")


def read_rank_states(spark: SparkSession, path: str) -> DataFrame:
    """``(step, id, rank, outlinks)`` from the per-step folders."""
    p = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.col("step").cast("int").alias("step"),
        F.get(p, 0).alias("id"),
        F.get(p, 1).cast("double").alias("rank"),
        F.slice(p, 3, F.greatest(F.size(p) - 2, F.lit(0))).alias("outlinks"),
    )


def write_count_file(page_count: DataFrame, path: str) -> None:
    """The single line ``N=<n>`` from a one-row ``n`` table."""
    page_count.select(F.concat(F.lit("N="), F.col("n").cast("string")).alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path, lineSep="\n")


def read_count_file(spark: SparkSession, path: str) -> int:
    """The number in the single line ``N=<n>``."""
    return int(spark.read.text(path, lineSep="\n").first()["value"].removeprefix("N="))


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``(position, value)`` lines ``id TAB rank`` of a ranking ``(id, rank, position)``."""
    line = F.concat_ws("\t", F.col("id"), number_text(F.col("rank")))
    return ranking.select("position", guard_plain(line, F.col("id")).alias("value"))


def write_ranking(ranking: DataFrame, path: str, single_file: bool = False) -> None:
    """Ranking lines in position order.

    The lines are range-partitioned by position, so several tasks write them
    and the order holds across part files in file-name order.  ``single_file``
    funnels them into one part file instead, for consumers that need exactly
    one file; that part is written by one task.
    """
    lines = ranking_lines(ranking).orderBy("position")
    if single_file:
        lines = lines.coalesce(1)
    lines.select("value").write.mode("overwrite").text(path, lineSep="\n")


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """``(id, rank, part, split, place)``; the last three give the order of the lines."""
    p = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.get(p, 0).alias("id"),
        F.get(p, 1).cast("double").alias("rank"),
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )


def result_paths(prefix: str) -> dict[str, str]:
    """Folders of the three published results under an output prefix (with or without '/')."""
    return {
        "adjacency": join_path(prefix, ADJACENCY_FILE),
        "count": join_path(prefix, COUNT_FILE),
        "ranking": join_path(prefix, RANKING_FILE),
    }
