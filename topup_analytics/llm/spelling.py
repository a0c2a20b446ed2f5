"""Spelling variants: frequent words that differ by one character, found by pivotal grams.

A single edit leaves one of two disjoint bigrams of a word untouched. Each word
picks two such pivots among its rarest bigrams, and lists all of those rarest ones
as its gram prefix. Of two words one edit apart, the one whose prefix ends first
has a pivot in the other's prefix. The edit lies on one side of that bigram, so on
its other side both words are equal up to their end: that part is the key by which
pivots and prefixes are joined, and each pair met is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.words import chunks
from topup_analytics.scratch import written

#: A word: letters of Latin alphabets. With 90 lower-case letters there are 8,100 bigrams at most.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Least characters and occurrences of a word that is compared.
LENGTH, OCCURRENCES = 6, 5
#: How many times more frequent a word's usual form is, at least.
RATIO = 5
#: Bigrams in a gram prefix: one edit changes two at most.
PREFIX = 3
#: Distinct words that a task counts before it hands them on.
COUNTED = 300_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in all whole texts; only A-Z are lower-cased. A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for chunk in chunks(batches):
            texts = " ".join(chunk.column(0).fill_null("").to_pylist())
            counts.update(WORD.findall(texts.encode().lower().decode()))
            if len(counts) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])
                counts.clear()
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two cheapest of ascending ``places`` that are at least two apart.

    Place by place, the best single choice so far gives the best pair that ends here.
    """
    best: tuple[float, tuple[int, int]] = (math.inf, (-1, -1))
    single: list[tuple[int, int]] = []  # cheapest cost and its place among the first i + 1 places
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        before = i - 1
        while before >= 0 and places[before] > place - 2:
            before -= 1
        if before >= 0:
            best = min(best, (single[before][0] + cost, (single[before][1], place)))
        single.append(min((cost, place), single[-1]) if single else (cost, place))
    return best[1]


def _halves(fixed: str, rest: str) -> Iterator[str]:
    """Keys that a word shares with those that have an equal ``fixed`` part and one edit in the ``rest``.

    Whichever half of the shorter rest the edit spares is part of the key, so keys stay rare however many words there are.
    """
    for shorter in (len(rest) - 1, len(rest)):
        half = max(shorter, 0) // 2
        yield f"{fixed} {shorter} {rest[:half]}-"
        yield f"{fixed} {shorter} -{rest[len(rest) - half :]}"


def _grams(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """The gram prefix of every word by its keys: the part up to and with a bigram, or from it on, is equal."""

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, str, bool]] = []
            for word in batch.column(0).to_pylist():
                grams = [word[i : i + 2] for i in range(len(word) - 1)]
                ranks = [(frequency[g], g) for g in grams]
                last = sorted(ranks)[PREFIX - 1]
                places = [i for i, rank in enumerate(ranks) if rank <= last]
                chosen = pivots(places, [ranks[i][0] for i in places])
                for i in places:
                    keys = *_halves(f"{word[: i + 2]}>", word[i + 2 :]), *_halves(f"<{word[i:]}", word[:i])
                    rows += [(word, key, i in chosen) for key in keys]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            types = (pa.string(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "part", "pivot"]
            )

    return words.select("word").mapInArrow(list_grams, "word string, part string, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``other`` that one inserted, deleted or replaced character turns into each other.

    ``words`` lists distinct words of at least four characters from ``WORD``'s letters. Both orders of a pair are given.
    """
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2))))
    frequency = {r[0]: r[1] for r in words.select(gram.alias("gram")).groupBy("gram").count().collect()}
    grams = written(_grams(words, frequency), "word-grams")
    met = grams.where("pivot").select("part", "word").join(grams.select("part", F.col("word").alias("other")), "part")
    one_apart = (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    pairs = met.where(one_apart).select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")).distinct()
    return pairs.select(F.inline(F.expr("array(struct(a AS word, b AS other), struct(b AS word, a AS other))")))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    A form is ``RATIO`` times as frequent, which bounds the chain's length; each step doubles the part followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(max(most, 2), RATIO), 1))) + 1):
        roots = written(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, length: int = LENGTH, occurrences: int = OCCURRENCES) -> DataFrame:
    """Words of the corpus, each with the frequent word that it is probably a variant of.

    Takes ``text`` and returns ``word``, ``n`` (occurrences), ``n_near`` (words one
    edit away), ``form``, ``form_n`` and ``root`` for every word of at least
    ``length`` characters and ``occurrences``. The form is the most frequent near word, the first
    in code-point order of equals, if it is ``RATIO`` times as frequent; else null. The root ends the chain of
    forms; it is the word itself where there is none. Null and empty texts have no
    words, repeated rows count each, other columns are ignored.
    """
    if length < 4:
        raise ValueError("words need at least four characters for two disjoint bigrams in a prefix of three")
    words = written(word_counts(docs).where((F.length("word") >= length) & (F.col("n") >= occurrences)), "words")
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    most_frequent: Column = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most_frequent.alias("_best"))
    usual = -F.col("_best.order") >= RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("_best.form")).alias("form"),
        F.when(usual, -F.col("_best.order")).alias("form_n"),
    )
    found = written(found, "word-forms")
    most = found.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    roots = _roots(found.where("form IS NOT NULL"), most)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
