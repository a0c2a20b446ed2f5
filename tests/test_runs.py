"""Writers and whole-run jobs: what they write and read back equals the plain-SQL statement,
and writing the same batch again changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from topup_analytics.operators.messages import accepted_messages
from topup_analytics.plans import monitor
from topup_analytics.plans.tables import MonitorTables
from topup_analytics.sinks import archive, counters
from topup_analytics.sinks.store import BatchTableStore


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def test_backfill_rerun_replaces_batch(spark, sf0001, scratch_dir):
    tables = MonitorTables(sf0001)
    store = BatchTableStore(spark, scratch_dir)
    outputs = monitor.MonitorOutputs(store=store)
    dim = tables.dim(spark)
    monitor.run_backfill(tables.log(spark), dim, outputs)
    first = spark_rows(monitor.monitor_summary(store, tables.counters(spark), tables.commits(spark)))
    monitor.run_backfill(tables.log(spark), dim, outputs)
    second = spark_rows(monitor.monitor_summary(store, tables.counters(spark), tables.commits(spark)))
    assert first == second


def test_archive_write_twice_is_unchanged(spark, sf0001, scratch_dir):
    store = BatchTableStore(spark, scratch_dir)
    facts = accepted_messages(MonitorTables(sf0001).log(spark))
    archive.write_archive(store, facts, 0)
    once = store.read(archive.ARCHIVE_TABLE, archive.ARCHIVE_SCHEMA).count()
    archive.write_archive(store, facts, 0)
    assert store.read(archive.ARCHIVE_TABLE, archive.ARCHIVE_SCHEMA).count() == once
    kinds = {r[0] for r in store.read(archive.ARCHIVE_TABLE, archive.ARCHIVE_SCHEMA).select("kind").distinct().collect()}
    assert kinds == {"notice", "request"}


def test_money_truncated_once_after_summing(spark, scratch_dir):
    # Made-up increments: 0.60 + 0.50 in two batches must give 1, not 0 + 0.
    deltas = spark.createDataFrame(
        [("A-20250601", "money", "0.60", 0), ("A-20250601", "money", "0.50", 1), ("A-20250601", "money", "-2.50", 2)],
        "hash_key string, field string, delta string, batch_id long",
    ).withColumn("delta", F.col("delta").cast(counters.DELTA_TYPE))
    snapshot = spark.createDataFrame([("A-20250601", "money", 10)], "hash_key string, field string, value long")
    merged = counters.merge_counters(snapshot, deltas).collect()
    assert [(r.hash_key, r.field, r.value) for r in merged] == [("A-20250601", "money", 9)]


def test_a_smaller_replay_leaves_no_old_rows(spark, sf0001, scratch_dir):
    store = BatchTableStore(spark, scratch_dir)
    facts = accepted_messages(MonitorTables(sf0001).log(spark)).cache()
    archive.write_archive(store, facts, 0)
    archive.write_archive(store, facts.where("req_date = '20250603'"), 1)
    fewer = facts.where("req_date = '20250602'")
    archive.write_archive(store, fewer, 0)
    assert archive.read_archive_batch(store, 0).count() == fewer.count() > 0
    assert {r.req_date for r in archive.read_archive_batch(store, 1).select("req_date").distinct().collect()} == {"20250603"}
