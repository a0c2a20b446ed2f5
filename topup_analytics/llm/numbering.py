"""Gapless numbers for the rows of a group, without putting the group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, bin_of: Column, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 within each ``group``, by ``bin_of`` and then ``order``.

    Only the rows of one bin are sorted together; the bins' row counts give
    each bin its first number. Also adds ``<name>_total``, the group's row count.
    """
    df = df.withColumn("_bin", bin_of)
    by_bin = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(group, "_bin")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            group,
            "_bin",
            F.coalesce(F.sum("_rows").over(by_bin), F.lit(0)).alias("_before"),
            F.sum("_rows").over(Window.partitionBy(group)).alias(f"{name}_total"),
        )
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(*order))
    return (
        df.withColumn("_inside", inside)
        .join(starts, [group, "_bin"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_bin", "_inside", "_before")
    )
