"""Input checks that run before graph building or ranking.

Each check reports one row per affected key; the job that runs it writes the
report to a quarantine table next to its other outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions.markup import first_body, first_title
from linkweave.operators.pages import record_targets


def validate_edge_list(edge_list: DataFrame) -> DataFrame:
    """``(src, dst, problem, rows)`` for faulty link pairs and undeclared pages.

    A pair's problem is the first that applies: ``empty_target``,
    ``padded_target``, ``self_link``, ``red_link`` (target is no ``src``),
    ``repeated`` (more than one row).  A page without a declaration row gets
    one ``undeclared`` row counting its link rows.
    """
    pairs = (
        edge_list.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    )
    sources = edge_list.select(F.col("src").alias("_s")).distinct()
    checked = pairs.join(sources, pairs["dst"] == sources["_s"], "left")
    problem = (
        F.when(F.col("dst") == "", "empty_target")
        .when(F.col("dst").rlike(r"(?U)^\s|\s\z"), "padded_target")
        .when(F.col("dst") == F.col("src"), "self_link")
        .when(F.col("_s").isNull(), "red_link")
        .when(F.col("rows") > 1, "repeated")
    )
    faulty = checked.select("src", "dst", problem.alias("problem"), F.col("rows").cast("long")).where(
        F.col("problem").isNotNull()
    )
    undeclared = (
        edge_list.groupBy("src")
        .agg(F.count_if(F.col("dst").isNull()).alias("_decl"), F.count_if(F.col("dst").isNotNull()).alias("rows"))
        .where(F.col("_decl") == 0)
        .select("src", F.lit(None).cast("string").alias("dst"), F.lit("undeclared").alias("problem"), "rows")
    )
    return faulty.unionByName(undeclared)


def validate_adjacency(adjacency: DataFrame) -> DataFrame:
    """Per affected id: repeats, conflicts, NULL lists and bad targets of its distinct rows."""
    per_id_rows = adjacency.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = adjacency.select("id", "outlinks").distinct()
    lists = F.coalesce("outlinks", F.array().cast("array<string>"))
    row_stats = distinct_rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(F.col("outlinks").isNull()).alias("null_lists"),
        F.sum(F.size(F.filter(lists, lambda t: t == ""))).alias("empty_targets"),
        F.sum(F.size(F.filter(lists, lambda t: t == F.col("id")))).alias("self_targets"),
        F.sum(F.size(lists) - F.size(F.array_distinct(lists))).alias("repeated_targets"),
    )
    ids = adjacency.select(F.col("id").alias("_known")).distinct()
    elements = distinct_rows.select("id", F.explode("outlinks").alias("t")).where(F.col("t") != "")
    unknown = (
        elements.join(ids, elements["t"] == ids["_known"], "left_anti")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("unknown_targets"))
    )
    out = per_id_rows.join(row_stats, "id").join(unknown, "id", "left").select(
        "id",
        F.col("rows").cast("long"),
        (F.col("_versions") > 1).alias("conflicting"),
        F.col("null_lists").cast("long"),
        F.col("empty_targets").cast("long"),
        F.col("self_targets").cast("long"),
        F.coalesce("unknown_targets", F.lit(0)).cast("long").alias("unknown_targets"),
        F.col("repeated_targets").cast("long"),
    )
    return out.where(
        (F.col("rows") > 1)
        | (F.col("null_lists") > 0)
        | (F.col("empty_targets") > 0)
        | (F.col("self_targets") > 0)
        | (F.col("unknown_targets") > 0)
        | (F.col("repeated_targets") > 0)
    )


def validate_rank_state(state: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per step of either table: commit flag, rows, pages, repeats, missing pages, changed lists."""
    steps = state.select("step").union(commit_log.select("step")).distinct()
    logged = commit_log.select("step", F.lit(True).alias("_logged")).distinct()
    sizes = state.groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("pages")
    )
    distinct_rows = state.select("step", "id", "rank", "outlinks").distinct()
    uniq = distinct_rows.groupBy("step").agg(F.count(F.lit(1)).alias("_distinct"))
    first = distinct_rows.where(F.col("step") == 0).select(F.col("id").alias("_id0"), F.col("outlinks").alias("_l0"))
    n0 = first.select("_id0").distinct().count()
    ids = distinct_rows.select("step", "id", "outlinks").distinct()
    against = ids.join(first, ids["id"] == first["_id0"])
    common = against.groupBy("step").agg(
        F.count_distinct("id").alias("_common"),
        F.count_distinct(F.when(F.col("outlinks") != F.col("_l0"), F.col("id"))).alias("changed_outlinks"),
    )
    return (
        steps.join(logged, "step", "left")
        .join(sizes, "step", "left")
        .join(uniq, "step", "left")
        .join(common, "step", "left")
        .select(
            F.col("step").cast("int"),
            F.coalesce("_logged", F.lit(False)).alias("committed"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
            (F.coalesce("rows", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("long").alias("repeated_rows"),
            F.when(F.col("rows").isNull(), F.lit(0))
            .otherwise(F.lit(n0) - F.coalesce("_common", F.lit(0)))
            .cast("long")
            .alias("missing_pages"),
            F.coalesce("changed_outlinks", F.lit(0)).cast("long").alias("changed_outlinks"),
        )
    )


def check_records(records: DataFrame) -> DataFrame:
    """``(file, start_line, reason, src, targets)``: what is wrong with each complete record, and its narrow page form.

    ``reason`` is ``no_title``, or else ``no_body``, or NULL for a sound record.
    """
    xml = F.col("xml")
    reason = F.when(first_title(xml).isNull(), "no_title").when(first_body(xml).isNull(), "no_body")
    return record_targets(records.withColumn("reason", reason), ("file", "start_line", "reason")).drop("raw_title")


def quarantined(checked: DataFrame, unclosed: DataFrame) -> DataFrame:
    """``(file, start_line, reason)`` for dump pieces that cannot become pages: ``unclosed`` starts and faulty records."""
    flagged = checked.where("reason IS NOT NULL").select("file", "start_line", "reason")
    return unclosed.select("file", "start_line", F.lit("unclosed").alias("reason")).unionByName(flagged)
