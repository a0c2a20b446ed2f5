"""Reversible line dedup: exact reference counts behind sharded cuckoo filters.

Every document refers to the keys of its lines. The table of references is the
exact record: counting it tells which keys are frequent, and taking a document's
references away undoes its part. The frequent keys are also held in cuckoo
filters, one for each shard of the key space, which tell most lines apart from
frequent ones without looking at the table. Filters take insertions and
deletions, so a change of the corpus updates them shard by shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.cuckoo import CuckooFilter
from topup_analytics.llm.tables import ROW_KEY, keyed, with_findings
from topup_analytics.llm.words import chunks
from topup_analytics.scratch import written

SPACES = " \t\n\v\f\r"
#: Code points from which a line is worth removing.
MIN_CHARS = 40
#: Documents that share a line before it counts as boilerplate.
MIN_DOCS = 5
#: Keys in the filter of one shard.
SHARD_KEYS = 50_000
#: Filters are sent to the tasks up to this size; beyond it lines go to the exact table unfiltered.
FILTER_BYTES = 32 << 20

KEY = ["key_a", "key_b"]


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None if it is short."""
    line = line.strip(SPACES)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each document and distinct line key in it: the exact record to count and to undo."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows, digests = [], []
            for i, text in enumerate(chunk.column(0).to_pylist()):
                keys = {k for line in (text or "").split("\n") if (k := line_key(line, min_chars))}
                rows += [i] * len(keys)
                digests += keys
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            taken = chunk.select(chunk.schema.names[1:]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.ascontiguousarray(h)) for h in halves.T), *taken.columns], [*KEY, *taken.schema.names]
            )

    source = keyed(docs).select("text", "doc_id", *ROW_KEY)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(refer, f"key_a long, key_b long, doc_id {kind}, _row_a long, _row_b long")


def without_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The references after the documents of ``doc_ids`` are deleted."""
    return references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def frequent_keys(references: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Keys that at least ``min_docs`` documents hold, and the largest doc_id among them."""
    counts = references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counts.where(F.col("n_docs") >= min_docs)


def build_filters(keys: DataFrame, n_shards: int) -> DataFrame:
    """A cuckoo filter (``shard``, ``filter``) for each shard of the key space."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(2 * len(part))
        made.insert(part["key_a"].to_numpy())
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "filter": [made.to_bytes()]})

    return _sharded(keys, n_shards).groupBy("shard").applyInPandas(build, "shard int, filter binary")


def update_filters(filters: DataFrame, added: DataFrame, removed: DataFrame, n_shards: int) -> DataFrame:
    """The filters after keys became frequent (``added``) or stopped being so (``removed``)."""

    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter(2 * len(changes))
        made.delete(changes.loc[changes["sign"] < 0, "key_a"].to_numpy())
        made.insert(changes.loc[changes["sign"] > 0, "key_a"].to_numpy())
        shard = old["shard"].iloc[0] if len(old) else changes["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [made.to_bytes()]})

    changes = added.select("key_a", "key_b", F.lit(1).alias("sign")).unionByName(
        removed.select("key_a", "key_b", F.lit(-1).alias("sign"))
    )
    changes = _sharded(changes, n_shards, "sign")
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, filter binary")


def _sharded(keys: DataFrame, n_shards: int, *more: str) -> DataFrame:
    return keys.select(F.pmod("key_b", F.lit(n_shards)).cast("int").alias("shard"), "key_a", *more)


def possibly_frequent(references: DataFrame, filters: DataFrame, n_shards: int) -> DataFrame:
    """References whose key the filters hold: all frequent ones and few others."""
    rows = {r.shard: r.filter for r in filters.collect()}
    sent = references.sparkSession.sparkContext.broadcast(rows)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = {shard: CuckooFilter.from_bytes(data) for shard, data in sent.value.items()}
        for batch in batches:
            a, b = (batch.column(batch.schema.get_field_index(k)).to_numpy() for k in KEY)
            shards, keep = b % n_shards, np.zeros(len(a), bool)
            for shard in np.unique(shards).tolist():
                if shard in opened:
                    at = np.flatnonzero(shards == shard)
                    keep[at] = opened[shard].contains(a[at])
            yield batch.filter(pa.array(keep))

    return references.mapInArrow(probe, references.schema)


def without_frequent_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """``docs`` with frequent lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    A line goes if at least ``min_docs`` documents hold its key, unless its
    document has the largest doc_id that does. Lines that differ only in outer
    white space or in the case of A-Z share a key. A null text counts as one
    empty line and stays null; a text that loses all lines becomes empty.
    Repeated rows count as documents each. Extra columns pass through.
    """
    references = written(line_references(docs, min_chars), "line-references")
    frequent = written(frequent_keys(references, min_docs), "frequent-lines")
    n = frequent.count()
    n_shards = -(-n // SHARD_KEYS) or 1
    if n * 12 <= filter_bytes:  # a key takes up to 10 bytes of filter
        references = possibly_frequent(references, build_filters(frequent, n_shards), n_shards)
    drops = (
        references.join(frequent, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct(*KEY)).alias("_drops"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            names = chunk.schema.names
            texts, n_lines, n_dropped = [], [], []
            column = chunk.column(names.index("_drops")).to_pylist()
            for text, drop in zip(chunk.column(names.index("text")).to_pylist(), column, strict=True):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if drop:
                    keys = {np.int64([k["key_a"], k["key_b"]]).tobytes() for k in drop}
                    lines = [line for line in lines if line_key(line, min_chars) not in keys]
                    text = "\n".join(lines)
                texts.append(text)
                n_dropped.append(n_lines[-1] - len(lines))
            columns = {name: chunk.column(k) for k, name in enumerate(names)} | {
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([columns[c] for c in kept.fieldNames()], kept.fieldNames())

    found = with_findings(keyed(docs.drop("n_lines", "n_dropped")), drops)
    fields = found.drop(*ROW_KEY)
    kept = fields.drop("_drops").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return fields.mapInArrow(rewrite, kept)
