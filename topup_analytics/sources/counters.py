"""Stored running counters: key-value hashes flattened to ``(hash_key, field, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("hash_key", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
    ]
)


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """Counter snapshot with the declared schema."""
    return spark.read.schema(COUNTER_SCHEMA).parquet(path)
