"""From raw documents to training sequences: the corpus operators as one pipeline.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm import decision_list
from topup_analytics.llm.decontamination import benchmark_overlap
from topup_analytics.llm.line_dedup import without_frequent_lines
from topup_analytics.llm.near_duplicates import near_duplicate_groups
from topup_analytics.llm.packing import packed_sequences
from topup_analytics.llm.tables import read
from topup_analytics.scratch import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from the labels reject."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = decision_list.fit(docs, labels)
    return decision_list.with_verdict(docs, rules).where("kept").select(*docs.columns)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents share; a document that loses all its text goes."""
    left = without_frequent_lines(docs)
    left = left.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    lengths = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(lengths).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest doc_id, and one of its rows if it repeats."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    named = groups.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = named.groupBy("group_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = benchmark_overlap(docs, read(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' token ids into training sequences."""
    return packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_frequent_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
