"""Archive of normalised facts for later reruns.

Notices and requests are written to one table partitioned by ``kind`` and
``req_date`` (then ``batch_id``), so a rerun over a date range reads only its
partitions.  A write overwrites only the partitions it touches, and a batch
written again replaces its own rows; reading back keeps one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.sinks.store import BatchTableStore
from topup_analytics.sources.log import RECORD_KEY

ARCHIVE_TABLE = "fact_archive"

ARCHIVE_COLUMNS = [
    "kind",
    "topic",
    "partition",
    "offset",
    "req_date",
    "req_hour",
    "req_minute",
    "province_code",
    "order_id",
    "ok",
    "amount",
    "latency_ms",
]

ARCHIVE_SCHEMA = (
    "topic string, partition int, offset bigint, req_hour string, req_minute string, "
    "province_code string, order_id string, ok int, amount decimal(18,2), latency_ms bigint, "
    "kind string, req_date string, batch_id bigint"
)


def write_archive(store: BatchTableStore, facts: DataFrame, batch_id: int) -> None:
    store.write(
        ARCHIVE_TABLE,
        facts.select(*ARCHIVE_COLUMNS),
        batch_id,
        extra_partitions=["kind", "req_date"],
    )


def read_archive_batch(store: BatchTableStore, batch_id: int) -> DataFrame:
    """The facts one batch wrote, with the columns of accepted messages that reports use."""
    table = store.read(ARCHIVE_TABLE, ARCHIVE_SCHEMA).where(F.col("batch_id") == int(batch_id))
    return table.select(*ARCHIVE_COLUMNS)


def read_archive(store: BatchTableStore) -> DataFrame:
    """Archived facts, one row per record."""
    return store.read(ARCHIVE_TABLE, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS).dropDuplicates(RECORD_KEY)
