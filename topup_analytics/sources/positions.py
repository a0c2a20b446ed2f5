"""Stored consumer positions: history of next-offset commits per group and partition.

The stored position of a partition is the group's *latest* commit (greatest
``committed_at``, ties to the greater offset), even when a stale instance wrote
a lower offset after an earlier, higher one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Commit history with the declared schema."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def latest_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """``(topic, partition, next_offset)``: the group's stored position per partition."""
    return (
        commits.where(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(
            F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias(
                "next_offset"
            )
        )
    )


#: Kafka's mark for the end of a partition.
LATEST = -1


def starting_offsets_json(positions: DataFrame, partitions: dict[str, int] | None = None) -> str:
    """Kafka ``startingOffsets`` JSON for the stored positions.

    Kafka wants every partition of a topic named.  ``partitions`` gives each
    topic's number of partitions; those without a stored position start at
    their end.
    """
    spec: dict[str, dict[str, int]] = {
        topic: {str(p): LATEST for p in range(n)} for topic, n in (partitions or {}).items()
    }
    for row in positions.toLocalIterator():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["next_offset"])
    return json.dumps(spec)
