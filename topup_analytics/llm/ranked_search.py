"""Ranked search of all documents for each item of a query table, by MaxScore with bounds on pairs of terms.

A document's score is the sum of its impacts for the item's terms. The terms of an
item are paired by weight, and for every pair the largest joint impact that any
document reaches is computed beforehand. Rare and common words seldom peak in the
same document, so these bounds are tighter than two separate maxima. A search
adds up the posting lists pair by pair, the weightiest first, and stops where the
pairs that are left can't lift any document into the item's best.

The queries are read in blocks of bounded size. Documents are indexed for one
block's terms at a time and are never shuffled; only each batch's best rows are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.llm.tables import blocks
from topup_analytics.llm.words import LETTERS_DIGITS, chunks, words_of
from topup_analytics.scratch import written

#: Bytes of query text in one block.
BLOCK_BYTES = 1 << 20
#: Documents searched at once.
BATCH = 4096
#: Groups in which an item's candidates are ranked before its final ranking.
GROUPS = 64


class Queries:
    """The distinct terms of a block of items, and the pairs of terms of each item."""

    def __init__(self, texts: list[str | None]):
        words = words_of(pa.array(texts, pa.string()), LETTERS_DIGITS)
        self.vocabulary, number = np.unique(words.hashes, return_inverse=True)
        self.terms = [np.unique(number[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]

    def weigh(self, n_docs: int, n_terms: int, frequency: np.ndarray) -> None:
        """Set the terms' weights and pair the terms of each item, the heaviest first."""
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        paired = []
        for terms in self.terms:
            terms = terms[np.lexsort((terms, -self.weight[terms]))]
            paired.append(np.stack([terms[::2], np.append(terms[1::2], terms[-1:] if len(terms) % 2 else [])], axis=1))
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *paired]).astype(np.int64)
        self.pairs, number = np.unique(pairs, axis=0, return_inverse=True)
        self.pairs_of = np.split(number.ravel(), np.cumsum([len(p) for p in paired])[:-1]) if paired else []


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n``, and the block's terms in each document with their occurrences."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = words_of(chunk.column(0), LETTERS_DIGITS)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words.hashes) if len(vocabulary) else at[:0]
            found, times = np.unique(words.text_of()[known] * len(vocabulary) + at[known], return_counts=True)
            text, term = np.divmod(found, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(text, np.arange(chunk.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (term, times)]
            yield pa.RecordBatch.from_arrays(
                [chunk.column(1), pa.array(np.diff(words.first)), *lists], ["doc_id", "n", "terms", "times"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("text", "doc_id").mapInArrow(index, f"doc_id {kind}, n long, terms array<long>, times array<long>")


class Postings:
    """Posting lists of a batch of indexed documents: for every term its documents and impacts."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        n, terms, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3).flatten().to_numpy()
        doc = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
        term = terms.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        doc, term, times = doc[order], term[order], times[order]
        length = 10 + 90 * n[doc] * queries.n_docs // max(queries.n_terms, 1)
        self.doc = doc
        self.impact = queries.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length))
        self.first = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))
        self.size = len(n)

    def add(self, pair: np.ndarray, scores: np.ndarray) -> None:
        """Add the impacts of a pair of terms to the documents' scores; a single term is paired with itself."""
        for term in pair[: 1 + int(pair[0] != pair[1])]:
            here = slice(self.first[term], self.first[term + 1])
            scores[self.doc[here]] += self.impact[here]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([c.slice(start, BATCH)]) for c in batch.columns], batch.schema.names
            )


def _joint_maxima(index: DataFrame, queries: Queries) -> np.ndarray:
    """The largest joint impact of every pair of terms in any document."""

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(queries.pairs), np.int64)
        for batch in _slices(batches):
            postings = Postings(batch, queries)
            for i, pair in enumerate(queries.pairs):
                scores = np.zeros(postings.size, np.int64)
                postings.add(pair, scores)
                most[i] = max(most[i], scores.max(initial=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(most))), pa.array(most)], ["pair", "most"])

    out = np.zeros(len(queries.pairs), np.int64)
    for row in index.mapInArrow(largest, "pair long, most long").groupBy("pair").agg(F.max("most")).toLocalIterator():
        out[row[0]] = row[1]
    return out


def _candidates(index: DataFrame, queries: Queries, joint: np.ndarray, top: int) -> DataFrame:
    """The best documents of every batch for each item, without those that earlier batches of the task rule out."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * len(queries.terms)
        for batch in _slices(batches):
            postings = Postings(batch, queries)
            place = pc.rank(batch.column(0), sort_keys="ascending", null_placement="at_start", tiebreaker="first").to_numpy()
            items, rows, found = [], [], []
            for item, pairs in enumerate(queries.pairs_of):
                least = max(int(best[item][-1]), 1) if len(best[item]) == top else 1
                left = np.cumsum(joint[pairs][::-1])[::-1]
                scores = np.zeros(postings.size, np.int64)
                for pair, behind in zip(pairs, left, strict=True):
                    if behind < least and scores.max(initial=0) + behind < least:
                        break
                    postings.add(queries.pairs[pair], scores)
                good = np.flatnonzero(scores >= least)
                good = good[np.lexsort((place[good], -scores[good]))][:top]
                best[item] = -np.sort(-np.append(best[item], scores[good]))[:top]
                items += [item] * len(good)
                rows += good.tolist()
                found += scores[good].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int64())],
                ["_item", "doc_id", "score"],
            )

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(search, f"_item long, doc_id {kind}, score long")


def _best(found: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy("_item", *group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters and digits, with A-Z in lower case;
    rare terms weigh more, and long documents count less for each occurrence. Equal
    scores rank by ``doc_id``, a null one first. Null and empty texts have no terms:
    such items get no row, such documents no rank. Repeated documents are ranked each;
    repeated rows of an item count once, and texts that share an ``item_id`` are ranked apart.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], docs.select("doc_id").schema).selectExpr(f"CAST(NULL AS {kind}) item_id", "0 rank", "doc_id", "0L score")]
    for block in blocks(items.select("item_id", "text").distinct(), block_bytes):
        queries = Queries([row.text for row in block])
        index = written(_index(docs, queries.vocabulary), "term-index")
        size = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = np.zeros(len(queries.vocabulary), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            frequency[row[0]] = row[1]
        queries.weigh(size[0], size[1], frequency)
        rows = _candidates(index, queries, _joint_maxima(index, queries), top)
        rows = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
        ranked = _best(_best(rows, top, "_group"), top)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"_item long, item_id {kind}")
        ranked = ranked.join(F.broadcast(names), "_item").select("item_id", "rank", "doc_id", "score")
        found.append(written(ranked, "ranked-documents"))
    return reduce(DataFrame.unionByName, found)
