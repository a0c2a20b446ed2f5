"""Structured Streaming jobs over the top-up log.

Every job reads the log as a stream (Kafka in production, or files with the
log's columns for replays), declares its schema, checkpoints its progress and
writes through ``foreachBatch`` into replay-safe tables keyed by ``batch_id``,
so a batch delivered twice replaces its own rows.  Stateful jobs keep Spark-
managed state (running totals, per-code totals, event-time windows) in the
checkpoint; re-ranking, which Spark refuses on a stream, happens per batch on
the accumulated totals.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"processingTime":
"3 seconds"}`` for the live monitor, ``{"availableNow": True}`` to drain what
is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topup_analytics.config import MonitorConfig
from topup_analytics.operators import reports
from topup_analytics.operators.lookup import checked_broadcast
from topup_analytics.operators.messages import NOTICE, accepted_messages
from topup_analytics.plans.monitor import MonitorOutputs, process_batch
from topup_analytics.sinks.store import BatchTableStore
from topup_analytics.sources.log import RECORD_KEY
from topup_analytics.streaming.seen import unseen_records

LIVE_TRIGGER = {"processingTime": "3 seconds"}


ADAPTIVE = "spark.sql.adaptive.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    """Start a query that gives each batch to ``handler``.

    Batches are capped and their state is small (a row per topic partition, date,
    province or recent record), while each shuffle partition costs every step of
    every batch a task, and state a commit.  So a new checkpoint gets at most one
    partition per core.  Spark also turns adaptive execution off for a stream; the
    writes of a batch have no state and follow the session's own setting, so small
    reports don't end up in many files.
    """
    spark = df.sparkSession
    adaptive = {ADAPTIVE: spark.conf.get(ADAPTIVE)}

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _settings(batch.sparkSession, adaptive):
            handler(batch, batch_id)

    writer = (
        df.writeStream.foreachBatch(handle)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _few_partitions(spark):
        return writer.start()


def _few_partitions(spark: SparkSession):
    """Inside the block, what is planned has at most one shuffle partition per core."""
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    return _settings(spark, {PARTITIONS: str(partitions)})


def _cached(dim: DataFrame) -> DataFrame:
    """The province dimension, kept for all batches; each report of each batch reads all its partitions."""
    with _few_partitions(dim.sparkSession):
        return dim.cache()


def resume_from_positions(stream: DataFrame, positions: DataFrame, max_partitions: int = 100_000) -> DataFrame:
    """Records at or after each partition's stored position; partitions without one yield nothing.

    For Kafka, pass :func:`topup_analytics.sources.positions.starting_offsets_json`
    as ``startingOffsets`` instead; this filter serves file replays of the log.
    The positions table has one row per topic partition and is broadcast after
    a size check.
    """
    pos = checked_broadcast(positions.select("topic", "partition", F.col("next_offset").alias("_from")), max_partitions)
    return stream.join(pos, on=["topic", "partition"], how="inner").where(
        F.col("offset") >= F.col("_from")
    ).drop("_from")


# ---- the monitor -------------------------------------------------------------------


def start_monitor(
    stream: DataFrame,
    dim: DataFrame,
    outputs: MonitorOutputs,
    checkpoint: str,
    cfg: MonitorConfig | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Every report, counter and position of the monitor, per micro-batch.

    The province dimension is loaded once and cached, as it does not grow.
    """
    cfg = cfg or MonitorConfig()
    dim = _cached(dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, dim, outputs, cfg, distinct=True)

    return _start(unseen_records(stream), handle, checkpoint, trigger or LIVE_TRIGGER)


def replay_batch(
    batch: DataFrame, batch_id: int, dim: DataFrame, outputs: MonitorOutputs, cfg: MonitorConfig | None = None
) -> None:
    """Write the outputs of a delivered batch again, as after a failure before its commit."""
    with _few_partitions(batch.sparkSession):
        process_batch(batch, batch_id, _cached(dim), outputs, cfg)


# ---- raw records ------------------------------------------------------------------

INGEST_TABLE = "ingested"


def start_ingest(stream: DataFrame, store: BatchTableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land each record with its position, arrival time and raw value, byte for byte."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(INGEST_TABLE, batch.dropDuplicates(RECORD_KEY), batch_id)

    return _start(stream, handle, checkpoint, trigger or LIVE_TRIGGER)


def read_ingested(store: BatchTableStore) -> DataFrame:
    """Landed records, one row per position."""
    return store.read(INGEST_TABLE).drop("batch_id").dropDuplicates(RECORD_KEY)


# ---- per-batch partial reports ----------------------------------------------------


def start_delta_report(
    stream: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    store: BatchTableStore,
    name: str,
    checkpoint: str,
    cfg: MonitorConfig | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write ``report(facts of the batch)`` per batch as partial results under its ``batch_id``.

    Summing the partial results over batches by the report's keys gives the
    report over the whole stream, because every report here is a sum.
    """
    cfg = cfg or MonitorConfig()

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = accepted_messages(batch, cfg, dedup=False)
        store.write(name, report(facts), batch_id)

    return _start(unseen_records(stream), handle, checkpoint, trigger or LIVE_TRIGGER)


def summed_deltas(store: BatchTableStore, name: str, keys: list[str], measures: list[str]) -> DataFrame:
    """A delta table summed over batches."""
    table = store.read(name)
    return table.groupBy(*keys).agg(*[F.sum(m).cast(table.schema[m].dataType).alias(m) for m in measures])


# ---- running state ------------------------------------------------------------------

RUNNING_TOTALS_TABLE = "daily_totals_updates"


def start_running_totals(
    stream: DataFrame,
    store: BatchTableStore,
    checkpoint: str,
    cfg: MonitorConfig | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily notice totals as Spark-managed state, with the updated dates emitted each batch.

    No event-time watermark bounds the totals: a late notice still adds to its
    date.  The state is one row per date.
    """
    cfg = cfg or MonitorConfig()
    facts = accepted_messages(unseen_records(stream), cfg, dedup=False)
    totals = reports.notice_daily_totals(facts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(RUNNING_TOTALS_TABLE, batch, batch_id)

    return _start(totals, handle, checkpoint, trigger or LIVE_TRIGGER, mode="update")


def latest_by_key(store: BatchTableStore, name: str, keys: list[str]) -> DataFrame:
    """The newest emitted row per key of an update-mode table (the current state)."""
    table = store.read(name)
    values = [c for c in table.columns if c not in keys and c != "batch_id"]
    latest = table.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_row")
    )
    return latest.select(*keys, "_row.*")


PROVINCE_TOTALS_TABLE = "province_totals_updates"
TOP10_TABLE = "all_time_top10"


def start_all_time_top10(
    stream: DataFrame,
    dim: DataFrame,
    store: BatchTableStore,
    checkpoint: str,
    cfg: MonitorConfig | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-code notice totals as state; after each batch, rank the accumulated totals.

    Per-batch top lists cannot be merged, so the ranking is recomputed from the
    current totals of every code (one row per code, a small table).
    """
    cfg = cfg or MonitorConfig()
    dim = _cached(dim)
    facts = accepted_messages(unseen_records(stream), cfg, dedup=False)
    totals = reports.notice_province_totals(facts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(PROVINCE_TOTALS_TABLE, batch, batch_id)
        current = latest_by_key(store, PROVINCE_TOTALS_TABLE, ["province_code"])
        store.write(TOP10_TABLE, reports.rank_with_rates(current, dim, cfg.top_provinces, cfg), batch_id)

    return _start(totals, handle, checkpoint, trigger or LIVE_TRIGGER, mode="update")


def read_latest_ranking(store: BatchTableStore, name: str = TOP10_TABLE) -> DataFrame:
    """The ranking written by the newest batch."""
    table = store.read(name)
    newest = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == newest).drop("batch_id")


MINUTE_WINDOWS_TABLE = "minute_window_updates"


def start_watermarked_minute_counts(
    stream: DataFrame,
    store: BatchTableStore,
    checkpoint: str,
    lateness: str = "10 minutes",
    cfg: MonitorConfig | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-minute notice counts by start time; notices later than ``lateness`` are dropped.

    The watermark trails the greatest start time seen by ``lateness``, so the
    state holds only the windows that can still change, and the ranges of offsets
    by which re-read copies of a record are known.
    """
    cfg = cfg or MonitorConfig()
    facts = accepted_messages(unseen_records(stream), cfg, dedup=False)
    notices = facts.where(F.col("kind") == NOTICE).withWatermark("start_ts", lateness)
    counts = notices.groupBy(F.window("start_ts", "1 minute").alias("w")).agg(
        reports.order_count(), reports.success_count()
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_count",
        "success_count",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(MINUTE_WINDOWS_TABLE, batch, batch_id)

    return _start(counts, handle, checkpoint, trigger or LIVE_TRIGGER, mode="update")


# ---- batch audit ----------------------------------------------------------------------


def batch_sizes(store: BatchTableStore, table: str) -> DataFrame:
    """Records per batch and partition, as written by the monitor or the ingest job."""
    return store.read(table).select("batch_id", "topic", "partition", "records")


