"""The province dimension: a headerless text file of ``code name`` lines.

A code may appear on several lines; the later line corrects the earlier one.
The file holds one line per province and does not grow with the log, which is
what allows the lookups to broadcast it (after checking its size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the province file as ``(line_pos, line)``.

    ``line_pos`` orders the lines as in the file: it is the split's start byte
    followed by the position within the split, so it holds however the file
    is split between tasks.
    """
    raw = spark.read.schema(LINE_SCHEMA).text(path)
    return raw.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_pos"),
        "line",
    )


def province_dim(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One ``(province_code, province)`` row per code.

    ``code`` is the text before the first space and ``province`` the rest with
    trailing white space removed; lines with no space, an empty code or an
    empty name are skipped.  Of repeated codes, the line that comes last wins.
    Codes stay text: ``007`` and ``7`` differ.
    """
    parsed = lines.select(
        F.col(order_col).alias("_order"),
        F.regexp_extract("line", r"^([^ ]*) ", 1).alias("province_code"),
        F.regexp_replace(F.regexp_extract("line", r"^[^ ]* (.*)$", 1), r"\s+$", "").alias(
            "province"
        ),
    ).where((F.col("province_code") != "") & (F.col("province") != ""))
    return parsed.groupBy("province_code").agg(
        F.max_by("province", "_order").alias("province")
    )
