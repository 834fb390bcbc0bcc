"""Connected components of links between documents, and tables saved between job steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.workdir import new_run_dir


class SavedSteps:
    """Writes intermediate tables below a fresh folder of the shared checkpoint folder.

    A saved table cuts the plan there: if an executor is lost, later steps read
    the files again instead of repeating all earlier work.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, steps: SavedSteps, name: str) -> DataFrame:
    """The smallest id that each linked id reaches, as ``(id, component)``.

    ``links`` has two columns of ids, in either order. Ids that are the smallest
    of their component have no row. Each round links the neighbours of every id
    to the smallest of them, first the larger and then the smaller neighbours,
    until only stars are left; the number of rounds grows with the logarithm of
    the longest chain.
    """
    one, two = links.columns
    stars = links.select(F.greatest(one, two).alias("id"), F.least(one, two).alias("to")).where("id <> to").distinct()
    before = None
    for step in range(100):
        stars = steps.save(stars, f"{name}-{step}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("id", F.col("to").alias("component"))
        before = now
        both = stars.unionByName(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        larger = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "id").where("to <> least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        stars = smaller.unionByName(least.withColumnRenamed("least", "to")).distinct()
    raise RuntimeError("the components did not settle")
