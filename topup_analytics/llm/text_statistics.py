"""Counts that tell prose from junk, computed with Spark's own functions over whole texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.tables import bound, filled

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition is counted.
WINDOW = 8


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def words(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda word: word != "")


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """How many of a text's words lie in a window of ``window`` words that occurs twice or more in it.

    Windows are compared by hash. Sorting them brings equal ones together; only
    texts with a repetition are sorted.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        equal = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"])
            | ((i > 0) & (x["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])),
        )
        return F.sort_array(F.transform(equal, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, bound(bound(F.sort_array(placed), repeated_starts), covered)).otherwise(0)

    def windows(ws: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(ws) - (window - 1))
        return F.when(F.size(ws) > window, bound(F.transform(starts, lambda i: F.xxhash64(F.slice(ws, i, window))), count))

    return F.coalesce(bound(found, windows), F.lit(0))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text; a null text has none of anything.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` and ``n_capital_pairs``.
    """
    text = filled()
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != "")
    counts = bound(
        words(text), lambda ws: F.struct(F.size(ws).alias("n_words"), repeated_words(ws).alias("n_repeat_words"))
    )
    kept_apart = docs.withColumn("_counts", counts)
    return kept_apart.withColumns(
        {
            "n_words": F.col("_counts.n_words").cast("long"),
            "word_chars": F.length(_without(text, SPACES)).cast("long"),
            "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
            "n_dup_lines": bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
            "n_repeat_words": F.col("_counts.n_repeat_words").cast("long"),
            "n_capital_pairs": F.regexp_count(text, F.lit("[A-Z]{2}")).cast("long"),
        }
    ).drop("_counts")
