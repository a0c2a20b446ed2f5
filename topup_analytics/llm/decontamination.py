"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join.

A window is a run of consecutive words of a benchmark item. A document can only
hold a window if it holds the window's rarest word, so that word alone is joined
with the documents' words. Each match fixes where the window would start; those
that fit into the document are compared word by word.

The benchmark is the query set. It is read in blocks of bounded size. Each is sent
to the tasks that scan the documents, and its findings are written, before the next
is read. Only documents that hold a window have findings; these are joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.tables import ROW_KEY, keyed
from topup_analytics.llm.words import LETTERS_DIGITS, Words, chunks, words_of
from topup_analytics.scratch import written

#: Words in a window; an item with fewer is one window.
WINDOW = 10
#: Bytes of benchmark text in one block.
BLOCK_BYTES = 8 << 20
#: A word, in any case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Block:
    """Different windows of some benchmark items, each filed under its rarest word.

    A window that occurs several times, in one item or in many, is filed once;
    ``owners[owner_first[w]:owner_first[w + 1]]`` are the items that hold window ``w``.
    """

    def __init__(self, items: list[str], texts: list[str | None], window: int = WINDOW):
        words = words_of(pa.array(texts, pa.string()), LETTERS_DIGITS)
        sizes = np.diff(words.first)
        length = np.minimum(sizes, window)
        count = np.where(sizes > 0, sizes - length + 1, 0)
        item = np.repeat(np.arange(len(items)), count)
        step = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        self.items = items
        self.words = words.hashes
        self.vocabulary = np.unique(words.hashes)
        start, length = words.first[:-1][item] + step, length[item]
        hashes = words.spans(start, length)
        order = np.lexsort((item, length, hashes))
        item, start, length, hashes = item[order], start[order], length[order], hashes[order]
        other = np.ones(len(order), bool)
        other[1:] = (hashes[1:] != hashes[:-1]) | (length[1:] != length[:-1])
        owner = other.copy()
        owner[1:] |= item[1:] != item[:-1]
        self.start, self.length, self.hash = start[other], length[other], hashes[other]
        self.owners = item[owner]
        self.owner_first = np.append(np.flatnonzero(other[owner]), len(self.owners))
        self.window = np.arange(len(self.start))

    def file_by_rarest(self, frequency: np.ndarray) -> None:
        """Order the windows by their rarest word, given each vocabulary word's count in the corpus."""
        rarity = frequency[np.searchsorted(self.vocabulary, self.words)]
        self.offset = np.zeros(len(self.start), np.int64)
        least = np.full(len(self.start), np.iinfo(np.int64).max)
        for offset in range(int(self.length.max(initial=0))):
            inside = np.flatnonzero(self.length > offset)
            better = inside[rarity[self.start[inside] + offset] < least[inside]]
            least[better] = rarity[self.start[better] + offset]
            self.offset[better] = offset
        key = self.words[self.start + self.offset]
        order = np.argsort(key, kind="stable")
        for name in ("window", "start", "length", "hash", "offset"):
            setattr(self, name, getattr(self, name)[order])
        self.keys, self.key_first = np.unique(key[order], return_index=True)
        self.key_first = np.append(self.key_first, len(order))

    def holders(self, filed: int) -> list[str]:
        """The items that hold the window filed at a place."""
        window = self.window[filed]
        return [self.items[i] for i in self.owners[self.owner_first[window] : self.owner_first[window + 1]]]

    def occurrences(self, doc: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start word and filed place of every window that occurs in a batch of texts."""
        none = np.zeros(0, np.int64)
        if not len(self.keys) or not len(doc.hashes):
            return none, none
        found = np.minimum(np.searchsorted(self.keys, doc.hashes), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[found] == doc.hashes)
        key = found[at]
        many = self.key_first[key + 1] - self.key_first[key]
        window = np.repeat(self.key_first[key] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        at = np.repeat(at, many)
        text = np.searchsorted(doc.first, at, side="right") - 1
        start = at - self.offset[window]
        fits = (start >= doc.first[text]) & (start + self.length[window] <= doc.first[text + 1])
        start, window = start[fits], window[fits]
        same = doc.spans(start, self.length[window]) == self.hash[window]
        start, window = start[same], window[same]
        equal = np.ones(len(start), bool)
        for offset in range(int(self.length[window].max(initial=0))):
            inside = np.flatnonzero(self.length[window] > offset)
            equal[inside] &= doc.hashes[start[inside] + offset] == self.words[self.start[window[inside]] + offset]
        return start[equal], window[equal]


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Block]:
    """The benchmark's items in blocks of about ``block_bytes`` of text, one after another."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = -(-size // block_bytes)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()
        yield Block([r[0] for r in rows], [r[1] for r in rows], window)


def _frequency(docs: DataFrame, block: Broadcast) -> np.ndarray:
    """How often the documents hold each vocabulary word of a block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = block.value.vocabulary
        total = np.zeros(len(known), np.int64)
        for chunk in chunks(batches):
            hashes = words_of(chunk.column(0), LETTERS_DIGITS).hashes
            if len(known) and len(hashes):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    out = np.zeros(len(block.value.vocabulary), np.int64)
    counts = docs.select("text").mapInArrow(count, "word long, n long")
    for row in counts.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.word] = row.n
    return out


def _findings(docs: DataFrame, block: Broadcast) -> DataFrame:
    """The covered word spans (``starts``, ``ends``) and ``items`` of each keyed document that holds a window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = words_of(chunk.column(0), LETTERS_DIGITS)
            start, filed = block.value.occurrences(words)
            text = np.searchsorted(words.first, start, side="right") - 1
            items: dict[int, set[str]] = {}
            for t, w in np.unique(np.stack([text, filed]), axis=1).T.tolist():
                items.setdefault(t, set()).update(block.value.holders(w))
            starts, ends = [], []
            for t in items:
                mine = text == t
                change = np.zeros(words.first[t + 1] - words.first[t] + 1, np.int64)
                np.add.at(change, start[mine] - words.first[t], 1)
                np.add.at(change, start[mine] - words.first[t] + block.value.length[filed[mine]], -1)
                edge = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
                starts.append(np.flatnonzero(edge == 1))
                ends.append(np.flatnonzero(edge == -1))
            keys = [chunk.column(i).take(pa.array(list(items), pa.int64())) for i in (1, 2)]
            spans = [pa.array(edges, pa.list_(pa.int64())) for edges in (starts, ends)]
            names = pa.array([sorted(i) for i in items.values()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*keys, *spans, names], [*ROW_KEY, "starts", "ends", "items"])

    fields = f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, starts array<long>, ends array<long>, items array<string>"
    found = docs.select("text", *ROW_KEY).mapInArrow(find, fields)
    # Repeated rows have equal findings.
    return found.groupBy(*ROW_KEY).agg(*(F.first(c).alias(c) for c in ("starts", "ends", "items")))


def _covered(spans: Column) -> Column:
    """Words inside at least one of the spans, an array of structs of ``start`` and ``end``."""
    zero = F.lit(0).cast("long")

    def add(sum_: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(sum_["end"], span["start"]), zero)
        return F.struct(F.greatest(sum_["end"], span["end"]).alias("end"), (sum_["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("end"), zero.alias("n")), add, lambda sum_: sum_["n"])


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items`` (their ids as text).

    Texts are compared in lower case by their letters and digits. A null text
    has no words; an item without words is found nowhere. Repeated rows and
    extra columns pass through, but columns with the names of the new ones are
    replaced. An empty benchmark leaves every document clean.
    """
    context = docs.sparkSession.sparkContext
    docs = keyed(docs.drop("n_words", "n_hit", "items"))
    found = []
    for block in _blocks(benchmark, window, block_bytes):
        sent = context.broadcast(block)
        block.file_by_rarest(_frequency(docs, sent))
        sent.unpersist()
        sent = context.broadcast(block)
        found.append(written(_findings(docs, sent), "benchmark-findings"))
        sent.unpersist()
    counted = docs.withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    none = F.array().cast("array<string>")
    if not found:
        return counted.drop(*ROW_KEY).withColumns({"n_hit": F.lit(0).cast("long"), "items": none})
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    together = reduce(DataFrame.unionByName, found).groupBy(*ROW_KEY).agg(
        _covered(F.flatten(F.collect_list(spans))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # No hint: Spark sends the findings to all tasks only if their table is small.
    joined = counted.join(written(together, "benchmark-overlap"), ROW_KEY, "left").drop(*ROW_KEY)
    return joined.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", none)})
