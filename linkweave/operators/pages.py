"""Per-record extraction: titles, bodies, link occurrences and page keys.

All of it is column arithmetic over the table of records, so it runs where the
records are, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions.markup import (
    first_between,
    first_body,
    first_title,
    link_labels,
    link_targets,
    page_key,
    redirect_title,
)

RECORD_ID = ("file", "ordinal")


def extract_titles(records: DataFrame, ids: Sequence[str] = RECORD_ID) -> DataFrame:
    """``(ids..., title)``: the first raw title of every record, NULL if none."""
    return records.select(*ids, first_title(F.col("xml")).alias("title"))


def extract_bodies(records: DataFrame, ids: Sequence[str] = RECORD_ID) -> DataFrame:
    """``(ids..., body)``: the first raw wikitext body of every record, NULL if none."""
    return records.select(*ids, first_body(F.col("xml")).alias("body"))


def extract_links(records: DataFrame, ids: Sequence[str] = RECORD_ID) -> DataFrame:
    """``(ids..., n, target)``: every link occurrence of every body, 1-based ``n``."""
    return records.select(*ids, F.posexplode(link_targets(first_body(F.col("xml")))).alias("pos", "target")).select(
        *ids, (F.col("pos") + 1).cast("long").alias("n"), "target"
    )


def normalize_keys(records: DataFrame, ids: Sequence[str] = RECORD_ID) -> DataFrame:
    """``(ids..., n, raw, norm)``: page keys of titles (``n`` = 0) and link targets."""
    title = first_title(F.col("xml"))
    links = F.coalesce(link_targets(first_body(F.col("xml"))), F.array().cast("array<string>"))
    raw = records.select(*ids, F.posexplode(F.concat(F.array(title), links)).alias("n", "raw"))
    return raw.where("raw IS NOT NULL").select(
        *ids, F.col("n").cast("long").alias("n"), "raw", page_key(F.col("raw")).alias("norm")
    )


def record_targets(records: DataFrame, ids: Sequence[str] = RECORD_ID) -> DataFrame:
    """The narrow form of every record ``(ids..., raw_title, src, targets)``.

    ``raw_title`` and ``src`` (the title key) are NULL for records without a
    title; ``targets`` holds the keys of the record's link occurrences in text
    order, repeats included.  This is the only part of the pipeline that reads
    the XML text; persist it and build everything else from it.
    """
    title = first_title(F.col("xml"))
    return records.select(
        *ids,
        title.alias("raw_title"),
        page_key(title).alias("src"),
        F.transform(link_targets(first_body(F.col("xml"))), page_key).alias("targets"),
    )


def page_targets(records: DataFrame, ids: Sequence[str] = RECORD_ID) -> DataFrame:
    """The narrow page form: ``record_targets`` of the records with a title.

    Records without a title are dropped with their links.
    """
    return record_targets(records, ids).where(F.col("src").isNotNull())


def link_text_index(records: DataFrame) -> DataFrame:
    """``(label, id, links, share)``: the pages that each link text leads to, with its number and share of such links.

    Links in records without a title and links to missing pages don't count;
    repeated links and links of a page to itself do.
    """
    body = first_body(F.col("xml"))
    pairs = F.arrays_zip(link_labels(body).alias("label"), link_targets(body).alias("id"))
    narrow = records.select(page_key(first_title(F.col("xml"))).alias("src"), pairs.alias("links")).where("src IS NOT NULL")
    narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    pages = narrow.select(F.col("src").alias("id")).distinct()
    links = narrow.select(F.explode("links").alias("l")).select(page_key(F.col("l.label")).alias("label"), page_key(F.col("l.id")).alias("id"))
    counted = links.groupBy("label", "id").agg(F.count("*").alias("links")).join(pages, "id", "left_semi")
    totals = counted.groupBy("label").agg(F.sum("links").alias("total"))
    return counted.join(totals, "label").select("label", "id", "links", (F.col("links") / F.col("total")).alias("share"))


def newest_pages(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """``(id, ns, revised, redirect, body)`` of the newest record of every page.

    Newest is the record with the greatest timestamp, and of equal ones that with
    the greatest values in the columns ``order``. All values come from that record;
    what it lacks is NULL.
    """
    xml = F.col("xml")
    fields = F.struct(
        first_between(xml, "<ns>", "</ns>").alias("ns"),
        first_between(xml, "<timestamp>", "</timestamp>").alias("revised"),
        page_key(redirect_title(xml)).alias("redirect"),
        first_body(xml).alias("body"),
    )
    rows = records.select(page_key(first_title(xml)).alias("id"), *order, fields.alias("page")).where("id IS NOT NULL")
    age = F.struct(F.col("page.revised").isNotNull(), "page.revised", *order)
    return rows.groupBy("id").agg(F.max_by("page", age).alias("page")).select("id", "page.*")
