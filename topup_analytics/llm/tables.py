"""Reading corpus tables and joining per-document findings back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Columns that identify a document row: hashes of its id and text, never null.
ROW_KEY = ["_row_a", "_row_b"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW_KEY``. Rows equal in id and text share a key, and so any finding."""
    return docs.withColumns(
        {
            ROW_KEY[0]: F.xxhash64("doc_id", "text"),
            ROW_KEY[1]: F.xxhash64(F.length("text"), F.col("doc_id").cast("string")),
        }
    )


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Keyed documents with the findings of their key, or nulls.

    ``findings`` has at most one row per key. It is hashed, not sorted, within
    each partition, so the texts are shuffled once and never sorted.
    """
    return docs.join(findings.hint("shuffle_hash"), ROW_KEY, "left")


def filled(text: str | Column = "text") -> Column:
    """A text, with a null one read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it.

    A plain expression that a lambda function mentions is computed again for
    every array element; one that is itself a lambda's argument is not.
    """
    return F.transform(F.array(value), use)[0]


def blocks(df: DataFrame, n_bytes: int, text: str = "text") -> Iterator[list[Row]]:
    """The rows in blocks of about ``n_bytes`` of text, read one partition after another as they are asked for."""
    block, size = [], 0
    for row in df.toLocalIterator():
        block.append(row)
        size += len(row[text] or "")
        if size >= n_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
