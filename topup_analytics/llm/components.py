"""Connected components of a graph in a table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.scratch import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the component's smallest node) for every node of ``links`` (``a``, ``b``) but the smallest.

    Every node is in the end linked to its group alone. Nodes and links stay in
    tables; each step is written, so a lost executor repeats little.
    """

    def downward(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    now, before = written(downward(links), "links"), None
    while True:
        after = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("group"))
        before = after
        now = written(downward(_star(downward(_star(now, True)), False)), "links")
