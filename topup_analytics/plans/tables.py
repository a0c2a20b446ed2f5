"""Where a monitor's input tables live and how they are read.

A data folder holds one Parquet table per input: ``topup_log`` (the archived
log), ``province_lines`` (the province file's lines), ``offset_commits`` (stored
consumer positions) and ``counter_snapshot`` (stored counters).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topup_analytics.sources.counters import read_counters
from topup_analytics.sources.log import read_log
from topup_analytics.sources.positions import read_commits
from topup_analytics.sources.provinces import province_dim

LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), True), T.StructField("line", T.StringType(), True)]
)


@dataclass(frozen=True)
class MonitorTables:
    """Paths of the four input tables under one data folder."""

    base: str

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def log(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.path("topup_log"))

    def province_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LINES_SCHEMA).parquet(self.path("province_lines"))

    def dim(self, spark: SparkSession) -> DataFrame:
        """One name per province code, from the stored lines (last line wins)."""
        return province_dim(self.province_lines(spark), order_col="line_no")

    def commits(self, spark: SparkSession) -> DataFrame:
        return read_commits(spark, self.path("offset_commits"))

    def counters(self, spark: SparkSession) -> DataFrame:
        return read_counters(spark, self.path("counter_snapshot"))
