"""Connected components of a graph of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginline.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: ``node``, ``root``.

    ``links`` has long columns ``a`` and ``b``. In each round every node passes its neighbours on to the smallest
    of them, first its larger neighbours, then its smaller ones, until only stars are left. Each round's links are
    written to the shared folder, so that a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def stored(step: int, found: DataFrame) -> DataFrame:
        found.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def smallest(found: DataFrame) -> DataFrame:
        return found.groupBy("a").agg(F.min("b").alias("least"))

    larger_first = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = stored(0, links.where("a <> b").select(*larger_first).distinct())
    before, step = None, 0
    while True:
        both = current.union(current.select("b", "a"))
        near = smallest(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = smallest(large)
        small = (
            large.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        step += 1
        current = stored(step, small)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
