"""Text quality from compression: which of two dictionaries fits a text better.

One zstandard dictionary is built from good texts and one from bad texts. A text
that resembles the good ones compresses better with theirs. The difference of
the two compressed sizes, as a share of their sum, is turned into a probability
by logistic regression on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.labels import labelled_sample
from topup_analytics.llm.tables import filled

#: Labelled documents of each class that a model is fitted on, at most.
PER_CLASS = 3000
#: Passages of each class that its dictionary is built from, at most.
PASSAGES = 6000
#: Length of the passages that are compressed one by one, so that a long text can't serve as its own dictionary.
PASSAGE = 1024
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text and the calibration of their difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(data) if data else None
            if known:
                known.precompute_compress(level=LEVEL)
            out.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
            )
        return out

    def difference(self, text: str | None) -> float:
        """From -1 (only the bad dictionary helps) to 1 (only the good one does); 0 for an empty text."""
        data = (text or "").encode()
        good, bad = (
            sum(len(c.compress(data[i : i + PASSAGE])) for i in range(0, len(data), PASSAGE)) for c in self.compressors
        )
        return (bad - good) / max(bad + good, 1)

    def scores(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * differences + self.intercept)))


def _dictionary(passages: list[bytes]) -> bytes:
    """A dictionary of typical strings; too few passages to train one serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the most likely logistic curve, with both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-3 * beta
        curvature = (design.T * (weight * p * (1 - p))) @ design + 1e-3 * np.eye(2)
        beta += np.linalg.solve(curvature, gradient)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> CompressionModel:
    """A model from at most ``PER_CLASS`` labelled documents of each class (``labels``: ``doc_id``, ``label``).

    Half of them give the dictionaries, the other half the calibration. Without
    labels of both classes, every score is the share of good ones, or one half.
    """
    sample = labelled_sample(docs.select("doc_id", filled().alias("text")), labels, PER_CLASS, where)
    half = F.pmod(F.xxhash64(F.lit("half"), F.col("doc_id")), F.lit(2))
    passage = F.explode(F.sequence(F.lit(0), F.expr(f"(length(text) - 1) div {PASSAGE}"))).alias("k")
    passages = (
        sample.where((half == 0) & (F.length("text") > 0))
        .select("doc_id", "label", "text", passage)
        .select("doc_id", "label", "k", F.expr(f"substring(text, k * {PASSAGE} + 1, {PASSAGE})").alias("passage"))
    )
    dictionaries = []
    for label in (1, 0):
        some = passages.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", "k"), "doc_id", "k").limit(PASSAGES)
        dictionaries.append(_dictionary([r.passage.encode() for r in some.select("passage").collect()]))
    model = CompressionModel(*dictionaries)
    rows = _differences(sample.where(half == 1).select("label", "text"), model).select("label", "_difference").collect()
    x, y = np.array([r[1] for r in rows], float), np.array([r[0] for r in rows], float)
    if len(set(y)) == 2:
        model.slope, model.intercept = _logistic(x, y)
    return model


def _differences(docs: DataFrame, model: CompressionModel) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def difference(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([sent.value.difference(text) for text in batch], dtype=float)

    return docs.withColumn("_difference", difference("text"))


def scored(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with ``score``: how likely the whole text is good, from 0 to 1.

    Null and empty texts get the score of a text that neither dictionary fits.
    """
    logit = F.col("_difference") * model.slope + model.intercept
    return _differences(docs, model).withColumn("score", 1 / (1 + F.exp(-logit))).drop("_difference")
