"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import Scratch, stored


def _stars(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Point every neighbour of a node to the smallest id among them: first the larger ones, then the smaller ones."""
    both = links.union(links.select(F.col("low"), F.col("high")).toDF("high", "low")).toDF("node", "other")
    least = scratch.stored(both.groupBy("node").agg(F.min("other").alias("other")).select(
        "node", F.least("node", "other").alias("least")))
    large = scratch.stored(both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct())
    least = scratch.stored(large.groupBy("high").agg(F.min("low").alias("least")))
    return large.join(least, "high").select(
        F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    `links` has two columns of ids; direction, repeats and links of an id to itself don't matter.  Returns `node`
    and `component`, one row per id that is the larger end of a link after contraction: ids that are their own
    component's smallest, and ids without links, are left out.  No row holds more than two ids, and a node's
    neighbours are never gathered.
    """
    a, b = links.columns
    spark = links.sparkSession
    with Scratch(spark) as scratch:
        now = scratch.stored(links.where(F.col(a) != F.col(b)).select(
            F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
        state = None
        while True:
            # A contraction has ended when every node has one link and no link's target has one itself.
            sums = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
            if sums == state or not sums[0]:
                return stored(now.toDF("node", "component"))
            state = sums
            now = scratch.stored(_stars(scratch, now))
