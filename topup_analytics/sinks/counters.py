"""Running counters kept as increments.

The counter store is a stored snapshot (``hash_key``, ``field``, ``value``)
plus one increment table written per batch.  Increments are never applied in
place: a batch writes its own partition (replaying it replaces it), and the
merged contents are the snapshot plus the sum of all increments.

Daily hashes ``A-yyyyMMdd`` hold ``total``, ``success``, ``money`` and
``time``; minute-of-hour hashes ``B-yyyyMMdd`` hold ``total-mm`` and
``success-mm``.  Money increments are kept as exact decimals and truncated to
a whole number once per date when merged, so batch boundaries cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.functions import labels
from topup_analytics.operators import reports
from topup_analytics.sinks.store import BatchTableStore

DELTA_TABLE = "counter_deltas"
DELTA_TYPE = "decimal(38,2)"


def daily_counter_deltas(facts: DataFrame) -> DataFrame:
    """``(hash_key, field, delta)`` rows of the daily hashes for these facts."""
    daily = reports.notice_daily_totals(facts)
    key = labels.daily_key(F.col("req_date"))
    measures = {
        "total": "order_count",
        "success": "success_count",
        "money": "success_amount",
        "time": "success_latency_ms",
    }
    stacked = F.stack(
        F.lit(len(measures)),
        *[x for field, column in measures.items() for x in (F.lit(field), F.col(column).cast(DELTA_TYPE))],
    ).alias("field", "delta")
    return daily.select(key.alias("hash_key"), stacked)


def minute_counter_deltas(facts: DataFrame) -> DataFrame:
    """``(hash_key, field, delta)`` rows of the minute-of-hour hashes for these facts."""
    minutes = reports.notice_minute_of_hour(facts)
    key = labels.minute_key(F.col("req_date"))
    minute = F.col("req_minute")
    stacked = F.stack(
        F.lit(2),
        labels.minute_field("total", minute),
        F.col("order_count").cast(DELTA_TYPE),
        labels.minute_field("success", minute),
        F.col("success_count").cast(DELTA_TYPE),
    ).alias("field", "delta")
    return minutes.select(key.alias("hash_key"), stacked)


def counter_deltas(facts: DataFrame) -> DataFrame:
    """Increments of both hash families."""
    return daily_counter_deltas(facts).unionByName(minute_counter_deltas(facts))


def write_counter_deltas(store: BatchTableStore, facts: DataFrame, batch_id: int) -> None:
    """Record this batch's increments (replaces an earlier write of the same batch)."""
    store.write(DELTA_TABLE, counter_deltas(facts), batch_id)


def merge_counters(snapshot: DataFrame, deltas: DataFrame, prefix: str | None = None) -> DataFrame:
    """Snapshot plus summed increments, one row per (hash_key, field).

    ``prefix`` keeps only hashes whose key starts with it.  A pair missing on
    one side counts as 0 there.  Summed increments are truncated toward zero
    once, which only matters for money.
    """
    base = snapshot.dropDuplicates(["hash_key", "field"]).select(
        "hash_key", "field", F.col("value").cast("bigint").alias("_stored")
    )
    added = deltas.groupBy("hash_key", "field").agg(
        F.sum("delta").cast("bigint").alias("_added")
    )
    if prefix is not None:
        base = base.where(F.col("hash_key").startswith(prefix))
        added = added.where(F.col("hash_key").startswith(prefix))
    merged = base.join(added, on=["hash_key", "field"], how="full")
    return merged.select(
        "hash_key",
        "field",
        (F.coalesce("_stored", F.lit(0)) + F.coalesce("_added", F.lit(0))).cast("bigint").alias("value"),
    )


def read_merged_counters(store: BatchTableStore, snapshot: DataFrame, prefix: str | None = None) -> DataFrame:
    """Current counter contents: the snapshot plus every batch's increments."""
    if store.exists(DELTA_TABLE):
        deltas = store.read(DELTA_TABLE)
    else:
        deltas = snapshot.sparkSession.createDataFrame(
            [], f"hash_key string, field string, delta {DELTA_TYPE}"
        )
    return merge_counters(snapshot, deltas, prefix)


def reconcile_counters(snapshot: DataFrame, facts: DataFrame) -> DataFrame:
    """Each stored daily and minute-of-hour counter beside its value recomputed from ``facts``.

    ``difference`` is above 0 where the store counted too much, for example a batch
    twice, and below 0 where it lost some. A counter that one side lacks is null there.
    """
    stored = snapshot.where(F.col("hash_key").rlike("^[AB]-")).select("hash_key", "field", F.col("value").alias("stored_value"))
    recomputed = counter_deltas(facts).select("hash_key", "field", F.col("delta").cast("bigint").alias("log_value"))
    return stored.join(recomputed, ["hash_key", "field"], "full").withColumn(
        "difference", F.col("stored_value") - F.col("log_value")
    )
