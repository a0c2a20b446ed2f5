"""Learned decision lists: short threshold rules that pick out low-quality text.

Sequential covering on labelled statistics: a rule is grown by adding the
threshold that gains most, pruned on rows it was not grown on, and accepted if
it is precise there; the rows it covers are then set aside and the next rule is
grown. Rows are weighted by how many documents they stand for, so that a rule is
as precise in the corpus as in the sample. The ordered rules become one
conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.labels import class_weights, labelled_sample
from topup_analytics.llm.text_statistics import with_statistics

#: Labelled documents of each class that rules are learned from, at most.
PER_CLASS = 4000
#: Thresholds that a rule may combine.
MAX_CONDITIONS = 3
#: Share of the covered rows' weight that must be bad, on growing and on pruning rows.
PRECISION = 0.97
#: Bad rows that a rule must cover among the growing rows.
MIN_COVERED = 4
#: Candidate thresholds of one measure.
CUTS = 64

#: What rules look at, from the counts of ``text_statistics``.
MEASURES = {
    "words": "n_words",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capital_pairs / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``measure`` lies above (or at most at) a threshold."""

    measure: int
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(list(MEASURES.values())[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule]) if rule else np.ones(len(x), bool)


def _bad_share(bad: np.ndarray, weight: np.ndarray, held: np.ndarray) -> float:
    """Share of the held rows' weight that is bad; 0 if none is held."""
    return weight[held & bad].sum() / max(weight[held].sum(), 1)


def _gain(bad: np.ndarray, weight: np.ndarray, before: float, held: np.ndarray) -> float:
    """Information gained about the bad rows that stay covered when a condition is added."""
    after = _bad_share(bad, weight, held)
    return weight[held & bad].sum() * (np.log2(after) - np.log2(before)) if after > 0 else 0.0


def grow(x: np.ndarray, bad: np.ndarray, weight: np.ndarray) -> Rule:
    """Add the best threshold until only bad rows are covered or nothing is gained."""
    rule: Rule = ()
    covered = np.ones(len(x), bool)
    while len(rule) < MAX_CONDITIONS and bad[covered].mean() < 1:
        best, best_gain = None, 1e-9
        before = _bad_share(bad, weight, covered)
        for measure in range(x.shape[1]):
            values = np.unique(np.quantile(x[covered, measure], np.linspace(0, 1, CUTS)))
            for threshold in (values[:-1] + values[1:]) / 2:
                for above in (True, False):
                    condition = Condition(measure, above, float(threshold))
                    gain = _gain(bad, weight, before, covered & condition.holds(x))
                    if gain > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(x)
    return rule


def prune(rule: Rule, x: np.ndarray, bad: np.ndarray, weight: np.ndarray) -> Rule:
    """Drop final conditions while that does not worsen the rule on rows it was not grown on."""

    def worth(r: Rule) -> float:
        held = covers(r, x)
        return 2 * _bad_share(bad, weight, held) - 1 if held.any() else 0.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def learn(x: np.ndarray, bad: np.ndarray, weight: np.ndarray | None = None) -> list[Rule]:
    """Ordered rules that cover bad rows; none if the rows don't support any.

    ``weight`` is the number of documents, at least 1, that each row stands for; 1 if left out.
    """
    weight = np.ones(len(x)) if weight is None else weight
    growing = np.arange(len(x)) % 3 != 2
    left = np.ones(len(x), bool)
    rules: list[Rule] = []
    while bad[left & growing].sum() >= MIN_COVERED:
        rule = grow(x[left & growing], bad[left & growing], weight[left & growing])
        rest = left & ~growing
        rule = prune(rule, x[rest], bad[rest], weight[rest]) if rule else rule
        held = covers(rule, x) & left
        parts = [held & part for part in (growing, ~growing) if (held & part).any()]
        precise = all(_bad_share(bad, weight, part) >= PRECISION for part in parts)
        if not rule or bad[held & growing].sum() < MIN_COVERED or not precise:
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from a bounded sample of labelled documents (``labels``: ``doc_id``, ``label``, 0 is bad)."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, PER_CLASS)
    measured = with_statistics(sample).orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = measured.select("label", *(F.expr(e).cast("double") for e in MEASURES.values())).collect()
    data = np.array([tuple(r) for r in rows], float).reshape(-1, len(MEASURES) + 1)
    weights = class_weights(labels, PER_CLASS)
    return learn(data[:, 1:], data[:, 0] == 0, np.array([weights[label] for label in data[:, 0]], float))


def verdict(rules: list[Rule]) -> Column:
    """False for a row that the first matching rule rejects, true for one that none matches."""
    out = F.lit(True)
    for rule in reversed(rules):
        held = rule[0].column()
        for condition in rule[1:]:
            held &= condition.column()
        out = F.when(held, F.lit(False)).otherwise(out)
    return out


def with_verdict(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of
    its words in repeated windows; the learned rules judge the others. Null and
    empty texts fail. Repeated rows and extra columns pass through.
    """
    measured = with_statistics(docs)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
