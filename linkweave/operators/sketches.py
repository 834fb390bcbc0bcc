"""Approximate answers in one pass: distinct targets, degree quantiles, heavy hitters.

* distinct targets: HyperLogLog++ (``approx_count_distinct``), mergeable
  partial sketches, no exact distinct;
* in-degree quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna
  summaries per task, merged), rank error at most ``1 / accuracy``;
* heavy hitters: ``approx_top_k``, a mergeable sketch of frequent items of
  fixed size per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(df: DataFrame, column: str, relative_error: float = 0.01) -> DataFrame:
    """One row ``n_<column>s`` estimate of distinct non-NULL values (HLL++)."""
    return df.agg(F.approx_count_distinct(column, rsd=relative_error).cast("double").alias("n_targets"))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``(q, <column>)`` per requested quantile, each a value present in the column."""
    arr = df.agg(F.percentile_approx(column, list(qs), accuracy).alias("_v"))
    return arr.select(
        F.posexplode("_v").alias("_i", column)
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), F.col(column).cast("long"))


def heavy_hitters(links: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """``(dst, link_rows)`` for targets holding at least ``share`` of the rows.

    Spark's sketch of frequent items follows up to ``tracked`` targets in each
    task. Its estimates are never low, and high by at most about
    ``3 / tracked`` of all rows, so every target at or above ``share`` is
    reported and none that is further below it than this error.
    """
    most = int(1 / share) * 2  # no more targets can reach half the share
    found = links.where(F.col("dst").isNotNull()).agg(
        F.expr(f"approx_top_k(dst, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("m")
    )
    items = found.select(F.explode("top").alias("t"), "m").where(F.col("t.count") >= F.lit(share) * F.col("m"))
    return items.select(F.col("t.item").alias("dst"), F.col("t.count").alias("link_rows"))
