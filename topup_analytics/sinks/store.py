"""Replay-safe tables written once per micro-batch.

Each table is a Parquet directory partitioned by ``batch_id`` first.  Writing a
batch replaces that batch's whole folder, so a batch delivered again after a
failure replaces all of its earlier rows, even if it now has fewer dates, while
other batches stay untouched.

For relational targets, :func:`write_jdbc` appends with Spark's JDBC writer
after the caller's ``delete_batch`` statement removed that batch's rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def run_all(writes: Sequence[Callable[[], object]], parallelism: int) -> None:
    """Run independent writes, several at a time; any failure fails them all."""
    if parallelism <= 1 or len(writes) <= 1:
        for write in writes:
            write()
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        inherit = inheritable_thread_target(SparkSession.active())  # so that stopping the stream stops the writes
        for future in [pool.submit(inherit(w)) for w in writes]:
            future.result()


class BatchTableStore:
    """Tables under ``root``, one sub-directory per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, name: str, df: DataFrame, batch_id: int, extra_partitions: list[str] | None = None) -> None:
        """Replace batch ``batch_id`` of table ``name`` with ``df``, which may be empty."""
        writer = df.write.mode("overwrite")
        if extra_partitions:
            writer = writer.partitionBy(*extra_partitions)
        writer.parquet(f"{self.path(name)}/{BATCH_COLUMN}={int(batch_id)}")

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been written (works on any file system Spark reads)."""
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """All batches of table ``name``, with its ``batch_id`` column.

        Give ``schema`` (including the partition columns) when a partition
        column is text, so that values such as ``20250601`` stay strings.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_id: int,
    properties: dict[str, str],
    delete_batch: Callable[[str, int], None] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append a batch's rows to a relational table, tagged with ``batch_id``.

    Spark's JDBC writer cannot delete, so replay safety needs ``delete_batch``:
    a callable that runs ``DELETE FROM <table> WHERE batch_id = ?`` on the
    target before the append.  Rows are sent in batches of ``batch_size``.
    """
    if delete_batch is not None:
        delete_batch(table, int(batch_id))
    tagged = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
    tagged.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)
