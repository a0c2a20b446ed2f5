"""The monitor's work for one batch of log records, shared by backfills and streams.

One read of the batch feeds every output: the records are decoded and
classified once and kept in memory, as narrow facts, while the quarantine, the six report
tables, the counter increments, the optional fact archive and the batch audit
are written; positions are written last, so a failure before them makes the
batch run again (and every output replaces that batch's rows) instead of
skipping it.

Report tables keep the monitor's table names:

==================== =============================================
api_general_province notice failures per date, province name, hour
api_general_top      top provinces by notice orders
api_realtime_hour    successful notices and amount per date and hour
api_failProvince     provinces with most failed requests
api_minuteCount      successful requests and amount per code and minute
api_hourCount        successful requests and amount per code and hour
==================== =============================================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.config import MonitorConfig
from topup_analytics.operators import reports
from topup_analytics.operators.messages import accepted_facts, outcomes
from topup_analytics.sinks import archive, counters, positions
from topup_analytics.sinks.store import BatchTableStore, run_all
from topup_analytics.sources.log import RECORD_KEY

QUARANTINE_TABLE = "quarantine"
AUDIT_TABLE = "batch_audit"

ReportFn = Callable[[DataFrame, DataFrame, MonitorConfig], DataFrame]

NOTICE_REPORTS: dict[str, ReportFn] = {
    "api_general_province": lambda f, d, c: reports.notice_province_hour_failures(f, d, c),
    "api_general_top": lambda f, d, c: reports.notice_province_top10(f, d, c),
    "api_realtime_hour": lambda f, d, c: reports.notice_hourly_volume(f),
}

REQUEST_REPORTS: dict[str, ReportFn] = {
    "api_failProvince": lambda f, d, c: reports.request_fail_top3(f, d, c),
    "api_minuteCount": lambda f, d, c: reports.request_province_minute(f, d, c),
    "api_hourCount": lambda f, d, c: reports.request_province_hour(f, d, c),
}

ALL_REPORTS: dict[str, ReportFn] = {**NOTICE_REPORTS, **REQUEST_REPORTS}


@dataclass
class MonitorOutputs:
    """Where a monitor run writes, and which outputs it produces."""

    store: BatchTableStore
    reports: dict[str, ReportFn] = field(default_factory=lambda: dict(ALL_REPORTS))
    counters: bool = True
    quarantine: bool = True
    archive: bool = False
    audit: bool = True
    positions: bool = True
    # Keep the decoded batch in memory for all outputs (micro-batches).  A
    # backfill turns this off: it writes the fact archive first and computes
    # the reports from that written table, which also cuts the lineage.
    persist_batch: bool = True
    # Report, counter and audit writes of a batch are independent Spark jobs;
    # this many run at once so small micro-batches keep every core busy.
    parallel_writes: int = 4


def process_batch(
    batch: DataFrame,
    batch_id: int,
    dim: DataFrame,
    outputs: MonitorOutputs,
    cfg: MonitorConfig | None = None,
    distinct: bool = False,
) -> None:
    """Write every output of one batch of raw log records, positions last.

    Copies of a record count once; ``distinct`` says that the batch has none.
    """
    cfg = cfg or MonitorConfig()
    store = outputs.store
    # The records of a topic partition may come in one task; decoding is spread evenly.
    records = batch.repartition(*RECORD_KEY) if distinct else batch.dropDuplicates(RECORD_KEY)
    decoded = outcomes(records, cfg)
    if outputs.persist_batch:
        # Also the source of audit and positions: reading the batch again would repeat a stream's stateful steps.
        records = decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    facts = accepted_facts(decoded)
    try:
        if outputs.quarantine:
            rejected = decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "value")
            store.write(QUARANTINE_TABLE, rejected, batch_id)
        if outputs.archive:
            archive.write_archive(store, facts, batch_id)
            if not outputs.persist_batch:
                facts = archive.read_archive_batch(store, batch_id)
        if outputs.persist_batch and not outputs.quarantine:
            decoded.count()  # so that writes that run at once don't decode the same records
        writes: list[Callable[[], None]] = []
        for name, report in outputs.reports.items():
            writes.append(lambda name=name, report=report: store.write(name, report(facts, dim, cfg), batch_id))
        if outputs.counters:
            writes.append(lambda: counters.write_counter_deltas(store, facts, batch_id))
        if outputs.audit:
            audit = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
            writes.append(lambda: store.write(AUDIT_TABLE, audit, batch_id))
        run_all(writes, outputs.parallel_writes)
        if outputs.positions:
            positions.write_positions(store, records, batch_id, cfg.group_id)
    finally:
        if outputs.persist_batch:
            decoded.unpersist()


# ---- reading the outputs back ---------------------------------------------------

# Measure summed per report table, and whether it carries an amount.
REPORT_MEASURES: dict[str, tuple[str, bool]] = {
    "api_general_province": ("fail_count", False),
    "api_general_top": ("order_count", False),
    "api_realtime_hour": ("success_count", True),
    "api_failProvince": ("fail_count", False),
    "api_minuteCount": ("success_count", True),
    "api_hourCount": ("success_count", True),
}


def report_summary(store: BatchTableStore, name: str) -> DataFrame:
    """``(name, row_count, measure_total, amount_total)`` of one report table."""
    measure, has_amount = REPORT_MEASURES[name]
    amount = (
        F.sum("success_amount").cast("decimal(38,2)") if has_amount else F.lit(None).cast("decimal(38,2)")
    )
    return store.read(name).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("measure_total"),
        amount.alias("amount_total"),
    ).select(F.lit(name).alias("output"), "*")


def counter_summary(merged: DataFrame, name: str, measure_prefix: str) -> DataFrame:
    """Rows of merged counters and the sum of the fields named ``measure_prefix``."""
    is_total = (F.col("field") == measure_prefix) | F.col("field").startswith(measure_prefix + "-")
    return merged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.when(is_total, F.col("value"))), F.lit(0)).cast("bigint").alias("measure_total"),
    ).select(F.lit(name).alias("output"), "row_count", "measure_total", F.lit(None).cast("decimal(38,2)").alias("amount_total"))


def monitor_summary(
    store: BatchTableStore, snapshot: DataFrame, commits: DataFrame, cfg: MonitorConfig | None = None
) -> DataFrame:
    """One row per output of a monitor run: reports, counters, quarantine and positions."""
    cfg = cfg or MonitorConfig()
    parts = [report_summary(store, name) for name in ALL_REPORTS if store.exists(name)]
    daily = counters.read_merged_counters(store, snapshot, "A-")
    minute = counters.read_merged_counters(store, snapshot, "B-")
    parts.append(counter_summary(daily, "daily_counters", "total"))
    parts.append(counter_summary(minute, "minute_counters", "total"))
    if store.exists(QUARANTINE_TABLE):
        quarantined = store.read(QUARANTINE_TABLE).dropDuplicates(RECORD_KEY)
        parts.append(
            quarantined.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(QUARANTINE_TABLE).alias("output"),
                "row_count",
                F.col("row_count").alias("measure_total"),
                F.lit(None).cast("decimal(38,2)").alias("amount_total"),
            )
        )
    ledger = positions.read_positions(store, commits, cfg.group_id)
    parts.append(
        ledger.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("next_offset"), F.lit(0)).cast("bigint").alias("measure_total"),
        ).select(
            F.lit("positions").alias("output"),
            "row_count",
            "measure_total",
            F.lit(None).cast("decimal(38,2)").alias("amount_total"),
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_backfill(
    log: DataFrame,
    dim: DataFrame,
    outputs: MonitorOutputs,
    cfg: MonitorConfig | None = None,
    batch_id: int = 0,
) -> None:
    """The whole archived log as one batch; rerunning replaces that batch's rows.

    Facts go to the archive first and the reports are computed from it, so
    the log is decoded twice (facts, quarantine) rather than held in memory.
    """
    outputs = MonitorOutputs(
        store=outputs.store,
        reports=outputs.reports,
        counters=outputs.counters,
        quarantine=outputs.quarantine,
        archive=True,
        audit=outputs.audit,
        positions=outputs.positions,
        persist_batch=False,
    )
    process_batch(log, batch_id, dim, outputs, cfg)
