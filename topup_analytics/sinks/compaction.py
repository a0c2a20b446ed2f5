"""Compaction of tables that hold one partial result per batch and are summed when read.

A compaction sums the partial rows of all batches so far into one row per key. It
writes these sums first, then a record of the last batch they hold, and only then
empties the partial rows. A reader takes the newest recorded sums and the partial
rows of later batches. So the result is right at any moment a compaction may stop,
and a batch that is replayed after its compaction counts once. Batches are numbered
in their order, as a stream numbers them; compact between batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.sinks.counters import DELTA_TABLE
from topup_analytics.sinks.store import BATCH_COLUMN, BatchTableStore, run_all

#: The writes of a compaction are small and many; so many run at once.
PARALLEL_WRITES = 4


@dataclass(frozen=True)
class AdditiveTable:
    """A table whose ``measures`` are summed over batches by ``keys``."""

    name: str
    keys: Sequence[str]
    measures: Sequence[str]

    @property
    def merged(self) -> str:
        """Table of the compacted sums, under the last batch that they hold."""
        return f"{self.name}_merged"

    @property
    def record(self) -> str:
        """Table with a row for each finished compaction."""
        return f"{self.name}_compactions"


#: The monitor's report and counter tables that can be summed. Top lists can't: a batch's list lacks the others.
ADDITIVE_TABLES = {
    table.name: table
    for table in (
        AdditiveTable("api_general_province", ["req_date", "province", "req_hour"], ["fail_count"]),
        AdditiveTable("api_realtime_hour", ["req_date", "req_hour"], ["success_count", "success_amount"]),
        AdditiveTable("api_minuteCount", ["province_code", "province", "period"], ["success_count", "success_amount"]),
        AdditiveTable("api_hourCount", ["province_code", "province", "period"], ["success_count", "success_amount"]),
        AdditiveTable(DELTA_TABLE, ["hash_key", "field"], ["delta"]),
    )
}


def merged_through(store: BatchTableStore, table: AdditiveTable) -> int:
    """The last batch that the compacted sums hold, or -1."""
    if not store.exists(table.record):
        return -1
    return store.read(table.record).agg(F.coalesce(F.max("merged_through"), F.lit(-1))).first()[0]


def _parts(store: BatchTableStore, table: AdditiveTable, through: int) -> DataFrame:
    """The newest sums and the partial rows of later batches."""
    later = store.read(table.name).where(F.col(BATCH_COLUMN) > through)
    if through < 0:
        return later
    return store.read(table.merged).where(F.col(BATCH_COLUMN) == through).unionByName(later)


def read_summed(store: BatchTableStore, table: AdditiveTable) -> DataFrame:
    """One row per key with the measures of all batches, compacted or not."""
    parts = _parts(store, table, merged_through(store, table))
    sums = [F.sum(m).cast(parts.schema[m].dataType).alias(m) for m in table.measures]
    return parts.groupBy(*table.keys).agg(*sums)


def compact(store: BatchTableStore, table: AdditiveTable) -> int:
    """Merge the partial rows of all batches into one row per key; return the last batch merged.

    Doing it again without new batches changes nothing. Of replayed batches, only
    the second copy of their partial rows is emptied.
    """
    through = merged_through(store, table)
    batches = [row[0] for row in store.read(table.name).select(BATCH_COLUMN).distinct().collect()]
    newest = max(batches, default=through)
    if newest > through:
        sums = read_summed(store, table)
        store.write(table.merged, sums, newest)
        record = store.spark.range(newest, newest + 1, numPartitions=1).toDF("merged_through")
        store.write(table.record, record, newest)
        if through >= 0:
            _empty(store, table.merged, [through])
    _empty(store, table.name, batches)
    return max(newest, through)


def compact_all(store: BatchTableStore) -> None:
    """Compact every additive table, several at a time."""
    run_all([partial(compact, store, table) for table in ADDITIVE_TABLES.values()], PARALLEL_WRITES)


def compacted_reports(store: BatchTableStore) -> DataFrame:
    """The additive report tables in one form: ``table_name``, its key, ``measure`` and ``amount``."""

    def column(df: DataFrame, name: str, kind: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

    parts = []
    for name, table in ADDITIVE_TABLES.items():
        if name == DELTA_TABLE:
            continue
        sums = read_summed(store, table)
        if "period" not in sums.columns:
            sums = sums.withColumn("period", F.concat_ws("-", "req_date", "req_hour"))
        parts.append(
            sums.select(
                F.lit(name).alias("table_name"),
                column(sums, "province_code", "string"),
                column(sums, "province", "string"),
                "period",
                F.col(table.measures[0]).alias("measure"),
                column(sums, "success_amount", "decimal(28,2)").alias("amount"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _empty(store: BatchTableStore, name: str, batches: Sequence[int]) -> None:
    if batches:
        nothing = store.read(name).drop(BATCH_COLUMN).limit(0)  # planned as an empty table, which one task writes
        run_all([partial(store.write, name, nothing, batch) for batch in batches], PARALLEL_WRITES)
