"""Consumer positions: the next offset to read per topic and partition.

Written last in every batch, after all reports, so a crash before it makes the
batch run again rather than skip.  Topic and partition stay separate columns,
so hyphens in topic names are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.sinks.store import BatchTableStore
from topup_analytics.sources.positions import latest_positions

POSITIONS_TABLE = "positions"


def batch_positions(batch: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition of a batch: its greatest offset plus one."""
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset"
    )


def write_positions(store: BatchTableStore, batch: DataFrame, batch_id: int, group_id: str) -> None:
    store.write(POSITIONS_TABLE, batch_positions(batch, group_id), batch_id)


def merged_positions(written: DataFrame | None, commits: DataFrame, group_id: str) -> DataFrame:
    """The group's positions: written ones win; other partitions keep their stored commit."""
    stored = latest_positions(commits, group_id).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset"
    )
    if written is None:
        return stored
    mine = (
        written.where(F.col("group_id") == group_id)
        .groupBy("group_id", "topic", "partition")
        .agg(F.max("next_offset").alias("next_offset"))
    )
    untouched = stored.join(mine.select("topic", "partition"), on=["topic", "partition"], how="left_anti")
    return mine.unionByName(untouched)


def read_positions(store: BatchTableStore, commits: DataFrame, group_id: str) -> DataFrame:
    written = store.read(POSITIONS_TABLE) if store.exists(POSITIONS_TABLE) else None
    return merged_positions(written, commits, group_id)
