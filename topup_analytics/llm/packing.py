"""Packing of documents into training sequences by cutting-stock patterns.

A document's ids are cut at every ``CAPACITY``; these pieces fill sequences of
their own. The remainders are counted by length class, a table as short as the
capacity, from which column generation finds the patterns that fill sequences
best. Ranking the remainders of each class tells each one its sequence. What the
rounded patterns leave over is less than one sequence per class; it is laid end
to end and cut where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.llm.cutting_stock import solve
from topup_analytics.llm.numbering import numbered
from topup_analytics.llm.tables import ROW_KEY, keyed
from topup_analytics.llm.tokens import token_ids
from topup_analytics.llm.words import chunks
from topup_analytics.scratch import written

#: Ids in a full sequence.
CAPACITY = 1024
#: Remainders whose lengths differ by less than this share a class.
GRAIN = 4
#: Bins in which the pieces of one class are ranked apart.
BINS = 256

PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Every document's ids, closed by id 0, cut at multiples of the capacity."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows, found = [], []
            for i, text in enumerate(chunk.column(0).to_pylist()):
                ids = np.append(token_ids(text, tokenizer_dir), np.uint32(0))
                for start in range(0, len(ids), CAPACITY):
                    piece = ids[start : start + CAPACITY]
                    rows.append(i)
                    found.append((start, len(piece), zlib.crc32(piece), len(ids)))
            yield _with_rows(chunk, rows, found, names)

    names = ["start", "length", "ids_crc32", "doc_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("text", "doc_id", *ROW_KEY)
    return source.mapInArrow(cut, f"doc_id {kind}, _row_a long, _row_b long, {PIECE}")


def _with_rows(chunk: pa.RecordBatch, rows: list[int], found: list[tuple], names: list[str]) -> pa.RecordBatch:
    """The chunk's id and key columns, taken for each of ``rows``, beside the numbers found there."""
    keys = chunk.select(["doc_id", *ROW_KEY]).take(pa.array(rows, pa.int64()))
    numbers = np.array(found, np.int64).reshape(-1, len(names))
    columns = [pa.array(np.ascontiguousarray(c)) for c in numbers.T]
    return pa.RecordBatch.from_arrays([*keys.columns, *columns], [*keys.schema.names, *names])


def _stream_sequence(position: int, total: int) -> tuple[int, int, int]:
    """Number, start and end of the sequence at a position of the left-over stream.

    What follows the last full sequence is cut into powers of two, which need no padding.
    """
    full = total // CAPACITY
    if position < full * CAPACITY:
        number = position // CAPACITY
        return number, number * CAPACITY, (number + 1) * CAPACITY
    number, start, size = full, full * CAPACITY, CAPACITY
    while True:
        size //= 2
        if (total - full * CAPACITY) & size:
            if position < start + size:
                return number, start, start + size
            number, start = number + 1, start + size


def _cut_leftovers(docs: DataFrame, leftovers: DataFrame, first_sequence: int, tokenizer_dir: str) -> DataFrame:
    """The left-over remainders laid end to end and cut into sequences.

    There are fewer of them than ids in ``CAPACITY / GRAIN`` sequences, whatever
    the corpus, so they can be sent to every task.
    """
    end_to_end = Window.orderBy("length", *ROW_KEY, "start").rowsBetween(Window.unboundedPreceding, -1)
    laid = leftovers.withColumns(
        {
            "begin": F.coalesce(F.sum("length").over(end_to_end), F.lit(0)),
            "total": F.sum("length").over(Window.partitionBy()),
        }
    )
    asked = laid.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "length", "begin", "total")).alias("_asked"))
    source = docs.join(F.broadcast(asked), ROW_KEY).dropDuplicates(ROW_KEY).select("text", "doc_id", *ROW_KEY, "_asked")
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows, found = [], []
            for i, (text, asked) in enumerate(zip(chunk.column(0).to_pylist(), chunk.column(4).to_pylist(), strict=True)):
                ids = np.append(token_ids(text, tokenizer_dir), np.uint32(0))
                for a in asked:
                    at, end = a["begin"], a["begin"] + a["length"]
                    while at < end:
                        number, start, stop = _stream_sequence(at, a["total"])
                        first = a["start"] + at - a["begin"]
                        length = min(stop, end) - at
                        crc = zlib.crc32(ids[first : first + length])
                        rows.append(i)
                        found.append((first, length, crc, len(ids), first_sequence + number, at - start))
                        at += length
            yield _with_rows(chunk, rows, found, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, _row_a long, _row_b long, {PIECE}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Where every token id of every document lies: one row per piece, with its sequence and offset.

    Sequences hold up to ``CAPACITY`` ids. Each document ends with id 0, so an
    empty or null text is one id. Every id lies in exactly one piece. Repeated
    rows are packed each. Columns other than ``doc_id`` and ``text`` are left out.
    """
    spark = docs.sparkSession
    docs = keyed(docs.select("doc_id", "text"))
    pieces = written(_pieces(docs, tokenizer_dir), "token-pieces").withColumn(
        "_class", F.when(F.col("length") < CAPACITY, F.expr(f"(length + {GRAIN - 1}) div {GRAIN}")).otherwise(F.lit(0))
    )
    draw = F.xxhash64(*ROW_KEY, "start")
    ranked = numbered(pieces, "_class", F.pmod(draw, F.lit(BINS)), [draw, F.col("start")], "_rank").drop("_rank_total")

    counts = {r["_class"]: r["count"] for r in pieces.groupBy("_class").count().collect()}
    n_classes = CAPACITY // GRAIN
    demand = np.array([counts.get(i + 1, 0) for i in range(n_classes)])
    base, taken = counts.get(0, 0), np.zeros(n_classes + 1, np.int64)
    slots = [(0, 0, base, 1, 0)]
    for pattern in solve(demand, n_classes):
        for length, count in zip(pattern.lengths.tolist(), pattern.counts.tolist(), strict=True):
            first = int(taken[length])
            taken[length] += count * pattern.uses
            slots.append((length, first, int(taken[length]), count, base))
        base += pattern.uses
    slots = spark.createDataFrame(slots, "_class long, _from long, _to long, _each long, _base long")

    fits = (ranked["_class"] == slots["_class"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    in_sequence = Window.partitionBy("sequence_id").orderBy("_rank", "length", *ROW_KEY, "start")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    placed = (
        ranked.join(F.broadcast(slots), fits)
        .withColumn("sequence_id", F.expr("_base + (_rank - _from) div _each"))
        .withColumn(
            "offset",
            F.coalesce(F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    over = spark.createDataFrame([(i, int(taken[i])) for i in range(1, n_classes + 1)], "_class long, _taken long")
    leftovers = ranked.join(F.broadcast(over), "_class").where("_rank >= _taken").select(*ROW_KEY, "start", "length")
    return placed.select(*columns).unionByName(_cut_leftovers(docs, leftovers, base, tokenizer_dir).select(*columns))
