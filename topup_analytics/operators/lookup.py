"""Province lookups: naming facts before grouping, or groups after grouping.

Which one a report uses changes its result.  Naming *before* grouping merges
all unknown codes into one ``unknown province`` group; naming *after* keeps
each unknown code as its own row that merely shares the label.

The dimension is broadcast only after its row count has been checked against
a limit; a larger one falls back to a shuffle join.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.config import MonitorConfig


_SMALL: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so the check costs little even
    when the answer is no; its answer is remembered for the same DataFrame, so
    a dimension reused by every report of a micro-batch is counted once.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (remembered per DataFrame)."""
    known = _SMALL.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def name_provinces(df: DataFrame, dim: DataFrame, cfg: MonitorConfig | None = None) -> DataFrame:
    """Adds ``province``: the dimension's name for ``province_code``, else the unknown label.

    Codes match exactly as text; a NULL code is unknown.  ``dim`` holds one row
    per code, so the row count never changes.
    """
    cfg = cfg or MonitorConfig()
    names = dim.select("province_code", F.col("province").alias("_name"))
    if is_small(dim, cfg.broadcast_row_limit):
        names = F.broadcast(names)
    joined = df.join(names, on="province_code", how="left")
    return joined.withColumn(
        "province", F.coalesce(F.col("_name"), F.lit(cfg.unknown_province))
    ).drop("_name")
