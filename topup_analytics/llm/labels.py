"""Bounded samples of labelled documents, for models that are fitted on one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, where: Column | None = None) -> DataFrame:
    """``docs`` with ``label`` 0 or 1: at most ``per_class`` labelled ids of each, picked by a hash.

    ``labels`` has ``doc_id`` and ``label``; other and null labels are ignored.
    The picked ids are few enough to send to every task, so no text is shuffled.
    """
    labels = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    labels = labels if where is None else labels.where(where)
    picked = [
        labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    chosen = reduce(DataFrame.unionByName, picked).groupBy("doc_id").agg(F.min("label").alias("label"))
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")


def class_weights(labels: DataFrame, per_class: int) -> dict[int, float]:
    """How many labelled documents each one in ``labelled_sample`` stands for, by label."""
    counts = labels.where("doc_id IS NOT NULL").groupBy(F.col("label").cast("int").alias("label")).count().collect()
    return {r["label"]: max(1.0, r["count"] / per_class) for r in counts}
