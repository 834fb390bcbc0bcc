"""Read page records straight from the XML files of a dump, large files in parallel.

Spark's text reader takes the record's start tag as its line separator. Every
row is then what stands between two start tags, whatever part of a file a task
reads, so framing needs neither a shuffle nor a whole file in one task. A row
that holds the end tag is a complete record up to there; another one is a record
that was never closed. Only the first row of each file follows no start tag. It
is recognised by its place and dropped.

Compressed files work too; Spark splits those of a splittable format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from linkweave.sources.dump import PAGE_TAGS, RecordTags

#: A piece's file, the first byte of the part that a task reads, and its order there.
PLACE = ("file", "split", "place")


def open_dump(reader: DataFrameReader | DataStreamReader, path: str, tags: RecordTags = PAGE_TAGS) -> DataFrame:
    """``(value, file, split)``: the pieces between start tags, from a batch or stream reader."""
    return reader.text(path, lineSep=tags.start).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")
    )


def piece_xml(value: Column, tags: RecordTags = PAGE_TAGS) -> Column:
    """The record that starts before ``value``, up to its end tag; NULL if there is none."""
    record = F.concat(F.lit(tags.start), F.substring_index(value, tags.end, 1), F.lit(tags.end))
    return F.when(value.contains(tags.end), record)


def placed_pieces(opened: DataFrame, tags: RecordTags = PAGE_TAGS) -> DataFrame:
    """``(file, split, place, xml)`` of every piece, those without a record included.

    Call it right on what :func:`open_dump` returns, while the rows still stand as they were read.
    """
    return opened.select(
        "file", "split", F.monotonically_increasing_id().alias("place"), piece_xml(F.col("value"), tags).alias("xml")
    )


def drop_file_heads(pieces: DataFrame) -> DataFrame:
    """Pieces without the first one of each file, which no start tag precedes.

    ``pieces`` may have other columns in place of ``xml``, but must have all rows.
    """
    heads = pieces.where("split = 0").groupBy("file").agg(F.min("place").alias("place"))
    return pieces.join(heads, ["file", "place"], "left_anti")


def scan_record_files(spark: SparkSession, path: str, tags: RecordTags = PAGE_TAGS) -> DataFrame:
    """``(file, split, place, xml)``: the complete records of all files of a folder, or of one file.

    The three columns give the order of the records. The files are read twice, the
    second time for the first piece of each; to avoid this, save what you need of
    :func:`placed_pieces` and call :func:`drop_file_heads` on that.
    """
    return drop_file_heads(placed_pieces(open_dump(spark.read, path, tags), tags)).where("xml IS NOT NULL").select(*PLACE, "xml")


def with_ordinals(records: DataFrame) -> DataFrame:
    """Add each record's 1-based ``ordinal`` in its file.

    A task numbers the records of one part of a file, after adding up those of the parts before it.
    """
    parts = records.groupBy("file", "split").agg(F.count("*").alias("_here"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("file", "split", F.coalesce(F.sum("_here").over(before), F.lit(0)).alias("_before"))
    in_part = Window.partitionBy("file", "split").orderBy("place")
    numbered = records.withColumn("_nth", F.row_number().over(in_part)).join(offsets, ["file", "split"])
    return numbered.withColumn("ordinal", F.col("_before") + F.col("_nth")).drop("_nth", "_before")
