"""Compaction keeps every sum, whatever comes before, between and after it."""

from __future__ import annotations

import glob

import pytest

from topup_analytics.sinks.compaction import AdditiveTable, compact, merged_through, read_summed
from topup_analytics.sinks.store import BatchTableStore

TABLE = AdditiveTable("hourly", ["province", "hour"], ["n", "amount"])


def batch(spark, *rows):
    return spark.createDataFrame(rows, "province string, hour string, n bigint, amount double").selectExpr(
        "province", "hour", "n", "CAST(amount AS decimal(28,2)) amount"
    )


@pytest.fixture()
def store(spark, scratch_dir):
    store = BatchTableStore(spark, scratch_dir)
    store.write("hourly", batch(spark, ("a", "01", 3, 1.25), (None, "01", 1, 0.5)), 0)
    store.write("hourly", batch(spark, ("a", "01", 2, 0.05), ("a", "02", 7, 9.0)), 1)
    return store


def sums(store) -> dict:
    return {(r.province, r.hour): (r.n, float(r.amount)) for r in read_summed(store, TABLE).collect()}


BOTH = {("a", "01"): (5, 1.3), (None, "01"): (1, 0.5), ("a", "02"): (7, 9.0)}


def test_compacting_once_and_again_changes_no_sum(store):
    assert sums(store) == BOTH
    assert compact(store, TABLE) == 1
    assert sums(store) == BOTH
    assert store.read("hourly").count() == 0 and store.read("hourly_merged").count() == 3
    assert compact(store, TABLE) == 1
    assert sums(store) == BOTH and store.read("hourly_merged").count() == 3


def test_replayed_and_later_batches(spark, store):
    compact(store, TABLE)
    store.write("hourly", batch(spark, ("a", "01", 2, 0.05), ("a", "02", 7, 9.0)), 1)
    assert sums(store) == BOTH
    store.write("hourly", batch(spark, ("a", "02", 1, 1.0)), 2)
    after = BOTH | {("a", "02"): (8, 10.0)}
    assert sums(store) == after
    assert compact(store, TABLE) == merged_through(store, TABLE) == 2
    assert sums(store) == after and store.read("hourly").count() == 0 and store.read("hourly_merged").count() == 3


def test_a_compaction_that_stops_half_way_loses_nothing(store, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped before the partial rows were emptied")

    with monkeypatch.context() as patch:
        patch.setattr("topup_analytics.sinks.compaction._empty", stop)
        with pytest.raises(RuntimeError):
            compact(store, TABLE)
    assert store.read("hourly").count() == 4 and sums(store) == BOTH
    compact(store, TABLE)
    assert store.read("hourly").count() == 0 and sums(store) == BOTH


def test_emptying_a_batch_writes_one_file(store):
    compact(store, TABLE)
    assert len(glob.glob(f"{store.path('hourly')}/batch_id=0/*.parquet")) == 1
