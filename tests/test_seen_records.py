"""Re-read records are dropped in any later batch and after a restart; the state grows with gaps only."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from topup_analytics.sources.log import read_log_stream
from topup_analytics.streaming.seen import add_offsets, unseen_records


def test_ranges_equal_a_set_of_offsets():
    draw = random.Random(3)
    seen: set[int] = set()
    starts = ends = np.zeros(0, np.int64)
    for _ in range(300):
        offsets = np.array([draw.randint(0, 400) for _ in range(draw.randint(0, 6))], np.int64)
        places, starts, ends = add_offsets(offsets, starts, ends)
        first = [i for i, o in enumerate(offsets.tolist()) if o not in seen and o not in offsets[:i]]
        assert places.tolist() == first
        seen.update(offsets.tolist())
        assert [o for a, b in zip(starts, ends, strict=True) for o in range(a, b)] == sorted(seen)
        assert len(starts) == sum(o - 1 not in seen for o in seen)


def test_copies_count_once_across_batches_and_restarts(spark, scratch_dir):
    def add(name: str, rows: list[tuple[int, int]]) -> None:
        made = [("log", partition, offset, f"{partition}-{offset}") for partition, offset in rows]
        df = spark.createDataFrame(made, "topic string, partition int, offset bigint, value string")
        df = df.withColumn("ingest_ts", F.timestamp_micros(F.col("offset") * 1_000_003))
        df = df.select("topic", "partition", "offset", "ingest_ts", "value")
        df.coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")

    def drain() -> None:
        stream = unseen_records(read_log_stream(spark, f"{scratch_dir}/in/*", max_files_per_trigger=1))
        query = stream.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
        query.option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start().awaitTermination()

    add("a", [(0, o) for o in range(50)] + [(0, 7), (1, 900)])
    add("b", [(0, o) for o in range(40, 60)] + [(1, 3)])  # partition 1 lags behind
    drain()
    add("c", [(0, o) for o in range(70)] + [(1, 900), (1, 4), (1, 3)])
    drain()
    found = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.partition, r.offset) for r in found) == [(0, o) for o in range(70)] + [(1, 3), (1, 4), (1, 900)]
    assert all(r.value == f"{r.partition}-{r.offset}" for r in found)
    assert all(round(r.ingest_ts.timestamp() * 1e6) == r.offset * 1_000_003 for r in found)
