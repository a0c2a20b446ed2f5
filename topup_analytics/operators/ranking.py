"""Rankings with distinct numbers: by a count descending, ties by a text key ascending, NULL last.

A full ranking avoids Spark's unpartitioned window (which moves every row into
one task).  Rows are first numbered inside their group of equal counts, which
are ordinary partitioned windows, and each group is then shifted by the number
of rows of all greater counts.  That shift is a running sum over the distinct
count values only, a table far smaller than the rows themselves (a set of
distinct positive counts summing to N has fewer than sqrt(2N) members).

A top-k keeps to Spark's ``TakeOrderedAndProject``: each task keeps its own k
best and only those meet in the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(value_col: str, key_col: str) -> list[Column]:
    """Sort order: ``value_col`` descending, then ``key_col`` ascending as text, NULL last."""
    return [F.col(value_col).desc(), F.col(key_col).asc_nulls_last()]


def rank_all(df: DataFrame, value_col: str, key_col: str, rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col`` numbering every row 1, 2, 3 ... in :func:`rank_order`."""
    within = Window.partitionBy(value_col).orderBy(F.col(key_col).asc_nulls_last())
    numbered = df.withColumn("_within", F.row_number().over(within))
    sizes = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_size"))
    ahead = Window.orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        value_col, F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_offset")
    )
    return (
        numbered.join(offsets, on=value_col, how="inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_within")).cast("int"))
        .drop("_within", "_offset")
    )


def top_k(df: DataFrame, value_col: str, key_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in :func:`rank_order`, numbered 1..k."""
    order = rank_order(value_col, key_col)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group_cols: list[str], value_col: str, key_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k (Spark applies a group limit before the sort)."""
    window = Window.partitionBy(*group_cols).orderBy(*rank_order(value_col, key_col))
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(
        F.col(rank_col) <= k
    )
