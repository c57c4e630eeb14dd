"""Groups of customers for measuring what a campaign changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import written

#: `monotonically_increasing_id` counts rows in its lower bits and partitions above them.
ROW_BITS = 33


def matched_groups(segments: DataFrame, seed: int = 42) -> DataFrame:
    """Divide customers at random into a promotion and a control group that are alike in every segment.

    Within a segment, customers are ranked by spending and taken two by two; a draw by their ids and `seed` decides which
    of the two gets the promotion.  So the groups never differ by more than one customer among a segment's biggest
    spenders, however many of them one looks at.  Ranks follow from each sorted partition's size, because one
    segment may hold most customers and wouldn't fit a task.
    """
    ordered = written(segments.select("customer_id", "cluster", "monetary").orderBy("cluster", F.desc("monetary"), "customer_id")
                      .withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", ROW_BITS))
    parts = ordered.groupBy("cluster", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("cluster").orderBy("part")) - F.col("n")
    starts = parts.select("cluster", "part", (earlier - F.col("first")).alias("shift"))
    pairs = ordered.join(starts, ["cluster", "part"]).withColumn("pair", F.floor((F.col("at") + F.col("shift")) / 2))
    pair = Window.partitionBy("cluster", "pair")
    draw = F.xxhash64("customer_id", F.lit(seed))
    first = F.row_number().over(pair.orderBy(draw, "customer_id")) == 1
    alone = F.count("customer_id").over(pair) == 1
    promoted = F.when(alone, draw < 0).otherwise(first)
    return pairs.select("customer_id", "cluster", "monetary", F.when(promoted, "promotion").otherwise("control").alias("test_group"))
