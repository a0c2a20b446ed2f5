"""A stream's state has few partitions, and the writes of its batches follow the session's settings."""

from __future__ import annotations

from topup_analytics.plans.tables import MonitorTables
from topup_analytics.sinks.store import BatchTableStore
from topup_analytics.sources.log import read_log_stream
from topup_analytics.streaming.jobs import (
    ADAPTIVE,
    MINUTE_WINDOWS_TABLE,
    PARTITIONS,
    _cached,
    _start,
    latest_by_key,
    start_watermarked_minute_counts,
)
from topup_analytics.streaming.seen import unseen_records


def test_state_has_at_most_one_partition_per_core(spark, scratch_dir):
    spark.range(5).selectExpr("'log' topic", "0 partition", "id offset", "timestamp_seconds(id) ingest_ts",
                              "string(id) value").write.parquet(f"{scratch_dir}/in")
    before, adaptive, seen = spark.conf.get(PARTITIONS), spark.conf.get(ADAPTIVE), []
    spark.conf.set(PARTITIONS, "40")
    try:
        stream = unseen_records(read_log_stream(spark, f"{scratch_dir}/in"))
        query = _start(stream, lambda batch, _: seen.append((batch.count(), batch.sparkSession.conf.get(ADAPTIVE))),
                       f"{scratch_dir}/state", {"availableNow": True})
        query.awaitTermination()
        assert spark.conf.get(PARTITIONS) == "40"
    finally:
        spark.conf.set(PARTITIONS, before)
    assert seen == [(5, adaptive)]
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numShufflePartitions"] <= spark.sparkContext.defaultParallelism < 40


def test_minute_counts_keep_no_state_per_record(spark, sf0001, scratch_dir):
    store = BatchTableStore(spark, f"{scratch_dir}/out")
    stream = read_log_stream(spark, f"{sf0001}/topup_log*")
    query = start_watermarked_minute_counts(stream, store, f"{scratch_dir}/state", trigger={"availableNow": True})
    query.awaitTermination()
    windows = latest_by_key(store, MINUTE_WINDOWS_TABLE, ["window_start"])
    orders, n_windows = windows.selectExpr("sum(order_count)", "count(1)").first()
    partitions = MonitorTables(sf0001).log(spark).select("topic", "partition").distinct().count()
    held = [sum(op["numRowsUpdated"] for op in batch["stateOperators"]) for batch in query.recentProgress]
    assert orders > partitions and max(held) <= n_windows + partitions


def test_the_cached_dimension_has_at_most_one_partition_per_core(spark, sf0001):
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, "40")
    try:
        dim = _cached(MonitorTables(sf0001).dim(spark))
        assert dim.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism < 40
    finally:
        spark.conf.set(PARTITIONS, before)
        dim.unpersist()
