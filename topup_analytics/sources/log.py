"""The top-up log: one row per record read from the log topic.

Batch jobs read an archived copy (Parquet); streaming jobs read Kafka or a file
stream with the same columns.  The schema is always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Archived log as a batch DataFrame, with the declared schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Log files arriving under ``path`` (a directory or glob) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    skip_lost_records: bool = False,
) -> DataFrame:
    """The log topic read from Kafka, reshaped to the log's columns.

    ``starting_offsets`` is ``latest``, ``earliest`` or the JSON built by
    :func:`topup_analytics.sources.positions.starting_offsets_json`.  It only
    applies to a new checkpoint; a restart continues from the checkpoint.
    ``max_offsets_per_trigger`` caps a batch's records over all partitions
    together, so it must grow with their number.  Records that the broker no
    longer holds stop the stream unless ``skip_lost_records`` is set.  Needs the
    Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(not skip_lost_records).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows equal in these three columns are copies of one record (a batch read
    twice), so any one of them stands for the record.  The dedup is a hash
    aggregate: copies in one task collapse before the shuffle.
    """
    return log.dropDuplicates(RECORD_KEY)
