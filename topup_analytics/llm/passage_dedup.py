"""Removal of repeated passages by compacting a De Bruijn graph of word windows.

Every window of ``size`` consecutive words is an edge of the graph, from its
first ``size - 1`` words to its last. A graph of single edges would be as large
as the corpus, so consecutive edges travel together, as assemblers of genomes do
it: the smallest hashed word group of a window is its *node*, and the run of
windows that share one occurrence of it is a *stretch*. Equal windows have equal
nodes, so only stretches whose node occurs twice can repeat.

1. Stretches are counted by node; those with a unique node are dropped.
2. A stretch that occurs twice as a whole is a nonbranching piece of the graph:
   all its edges repeat. Joined back to their documents, neighbouring pieces that
   always follow each other are compacted into one path.
3. Where the contexts of a node branch, its stretches are taken apart and their
   windows compared one by one.
4. Paths and windows lie at word coordinates of their documents; the words there
   are removed.

Windows are told apart by 128 bits of two independent hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.llm.tables import ROW_KEY, keyed, with_findings
from topup_analytics.llm.words import Words, chunks, signed, words_of
from topup_analytics.scratch import written

#: Words in a window.
SIZE = 35
#: Words in the group whose hash orders a window's positions.
NODE_WORDS = 8
#: Low bits of ``at`` that hold a stretch's number of windows; it is below the words in a window.
COUNT_BITS = 20
COUNT_MASK = (1 << COUNT_BITS) - 1


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every run of ``width`` values."""
    at = np.arange(len(values))
    done = 1

    def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[left] <= values[right], left, right)

    while done * 2 <= width:
        at = merged(at[:-done], at[done:])
        done *= 2
    rest = width - done
    return merged(at[: len(at) - rest], at[rest:]) if rest else at


def _stretches(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Text, first word, number of windows, node and content hash of every stretch."""
    count = np.maximum(np.diff(words.first) - size + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    if not len(text):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    group = min(NODE_WORDS, size)
    groups = words.spans(np.arange(len(words.hashes) - group + 1), group)
    least = _leftmost_least(groups, size - group + 1)[start]
    new = np.ones(len(text), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    n = np.diff(np.append(begin, len(text)))
    first = start[begin]
    return text[begin], first - words.first[text[begin]], n, groups[least[begin]], words.spans(first, n + size - 1, 1)


def _cut(docs: DataFrame, size: int, only_nodes: bool) -> DataFrame:
    """The stretches of all documents; ``at`` holds the first word and the number of windows."""
    names = ["node"] if only_nodes else [*ROW_KEY, "at", "node", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            text, first, n, node, content = _stretches(words_of(chunk.column(0)), size)
            columns = [signed(node)]
            if not only_nodes:
                key = [chunk.column(i).take(pa.array(text)) for i in (1, 2)]
                columns = [*key, pa.array((first << COUNT_BITS) + n), *columns, signed(content)]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select("text") if only_nodes else docs.select("text", *ROW_KEY)
    return source.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


#: Parts of ``at``: a stretch's first word, and the first word after its last window's start.
FIRST, BEHIND = f"shiftright(at, {COUNT_BITS})", f"shiftright(at, {COUNT_BITS}) + (at & {COUNT_MASK})"


def _shared_stretches(docs: DataFrame, size: int) -> DataFrame:
    """Stretches whose node occurs more than once, with the content before and after each in its document."""
    nodes = _cut(docs, size, True).groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
    shared = _cut(docs, size, False).join(written(nodes, "shared-nodes"), "node")
    in_text = Window.partitionBy(*ROW_KEY).orderBy("at")
    after = F.lead(F.struct(F.expr(FIRST).alias("first"), "content")).over(in_text)
    before = F.lag(F.struct(F.expr(BEHIND).alias("end"), "content")).over(in_text)
    return shared.withColumns({"_after": after, "_before": before}).select(
        *ROW_KEY,
        "at",
        "node",
        "content",
        F.when(F.col("_after.first") == F.expr(BEHIND), F.col("_after.content")).otherwise(F.lit(0)).alias("next"),
        F.when(F.col("_before.end") == F.expr(FIRST), F.col("_before.content")).otherwise(F.lit(0)).alias("previous"),
    )


def repeated_paths(shared: DataFrame, pieces: DataFrame, size: int) -> DataFrame:
    """Compacted paths at their coordinates: ``path``, ``copies``, first word ``start`` and ``end`` in each document.

    A piece continues the path before it if every copy of either has the other
    as its neighbour.
    """
    found = shared.join(pieces.where("copies > 1").drop("at", *ROW_KEY), ["node", "content"])
    in_text = Window.partitionBy(*ROW_KEY).orderBy("at")
    linked = (F.col("previous") != 0) & (F.lag("only_next").over(in_text) == F.col("content")) & (
        F.col("only_previous") == F.col("previous")
    )
    numbered = found.withColumn("_begins", F.when(linked, 0).otherwise(1)).withColumn(
        "_path", F.sum("_begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*ROW_KEY, "_path").agg(
        F.max(F.when(F.col("_begins") == 1, F.col("content"))).alias("path"),
        F.max("copies").alias("copies"),
        F.min(F.expr(FIRST)).alias("start"),
        (F.max(F.expr(BEHIND)) + (size - 1)).alias("end"),
    ).drop("_path")


def _branch_windows(docs: DataFrame, pieces: DataFrame, size: int) -> DataFrame:
    """Every window of one copy of each piece whose node has several contexts.

    ``single`` says that the piece itself has no second copy.
    """
    branching = (
        pieces.groupBy("node")
        .agg(F.count(F.lit(1)).alias("contexts"), F.min("copies").alias("least"))
        .where("contexts > 1 AND least = 1")
        .select("node")
    )
    asked = (
        pieces.join(branching, "node")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.when(F.col("copies") == 1, F.col("at")).otherwise(-F.col("at"))).alias("_asked"))
    )

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = words_of(chunk.column(0))
            asked = chunk.column(3)
            at = asked.flatten().to_numpy()
            text = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            single, at = at > 0, np.abs(at)
            n = at & COUNT_MASK
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text, first = np.repeat(text, n), np.repeat(at >> COUNT_BITS, n) + step
            start = words.first[text] + first
            columns = [*(chunk.column(i).take(pa.array(text)) for i in (1, 2)), pa.array(first)]
            columns += [signed(words.spans(start, size, family)) for family in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.repeat(single, n))], names)

    names = [*ROW_KEY, "start", "window_a", "window_b", "single"]
    fields = ", ".join(f"{name} long" for name in names[:-1]) + ", single boolean"
    asking = docs.join(asked.hint("shuffle_hash"), ROW_KEY).select("text", *ROW_KEY, "_asked")
    return asking.mapInArrow(take_apart, fields)


def repeated_spans(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Word spans (``start``, ``end``) of keyed documents that are covered by windows found elsewhere too."""
    shared = written(_shared_stretches(docs, size), "shared-stretches")
    neighbours = {
        f"only_{side}": F.when(F.min(side) == F.max(side), F.min(side)) for side in ("next", "previous")
    }
    pieces = shared.groupBy("node", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        *(F.first(c).alias(c) for c in (*ROW_KEY, "at")),
        *(value.alias(name) for name, value in neighbours.items()),
    )
    # Read from a table, the pieces impose no partitioning, so the join with a very common passage can be split.
    pieces = written(pieces, "pieces")
    windows = written(_branch_windows(docs, pieces, size), "branch-windows")
    twice = windows.groupBy("window_a", "window_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    alone = windows.where("single").join(twice, ["window_a", "window_b"])
    return repeated_paths(shared, pieces, size).select(*ROW_KEY, "start", "end").unionByName(
        alone.select(*ROW_KEY, "start", (F.col("start") + size).alias("end"))
    )


def without_repeated_passages(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` without words that lie in a window of ``size`` words found elsewhere in the corpus.

    ``text`` becomes the kept words joined by one space; ``n_words`` and
    ``n_removed`` count words. Windows are judged on the input, so of two equal
    passages neither stays. A null text has no words and becomes empty. Repeated
    rows count as documents each; extra columns pass through.
    """
    docs = keyed(docs.drop("n_words", "n_removed"))
    spans = repeated_spans(docs, size).groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            names = chunk.schema.names
            texts, n_words, n_removed = [], [], []
            found = chunk.column(names.index("_spans")).to_pylist()
            for text, spans in zip(chunk.column(names.index("text")).to_pylist(), found, strict=True):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if spans:
                    keep = np.ones(len(words), bool)
                    for span in spans:
                        keep[span["start"] : span["end"]] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = {name: chunk.column(k) for k, name in enumerate(names)} | {
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([columns[c] for c in fields.fieldNames()], fields.fieldNames())

    found = with_findings(docs, spans).drop(*ROW_KEY)
    zero = F.lit(0).cast("long")
    fields = found.drop("_spans").withColumns({"n_words": zero, "n_removed": zero}).schema
    return found.mapInArrow(rewrite, fields)
