"""Proportional stratified interleaving: shards that each hold the corpus's mixture of sources.

The rows of every source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source's size says how far down its source it lies; sorted
by that fraction, every stretch of the corpus holds each source in proportion.
The sorted order is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.numbering import numbered

#: Bins in which rows are sorted apart, so that no source or shard meets in one task.
BINS = 1024


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17, bins: int = BINS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Rows without a source form a source
    of their own. Equal rows are told apart arbitrarily but counted each. An
    empty table gives an empty result. Only ``doc_id`` and ``source`` are used;
    other columns pass through.
    """
    shuffled = docs.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
            "_draw": F.xxhash64(F.lit(seed), F.col("doc_id")),
            "_all": F.lit(0),
        }
    )
    ranked = numbered(
        shuffled, "_source", F.pmod("_draw", F.lit(bins)), [F.col("_draw"), F.col("doc_id")], "_rank"
    )
    depth = F.expr(f"((2 * _rank + 1) * {bins}) div (2 * _rank_total)")
    fraction = (F.col("_rank") + 0.5) / F.col("_rank_total")
    placed = numbered(ranked, "_all", depth, [fraction, F.xxhash64("_source"), F.col("_rank")], "_place")
    return (
        placed.withColumn("_shard", F.expr(f"(_place * {shards}) div _place_total"))
        .withColumns(
            {
                "shard": F.col("_shard").cast("int"),
                "slot": F.expr(f"_place - (_shard * _place_total + {shards - 1}) div {shards}"),
            }
        )
        .drop("_source", "_draw", "_all", "_rank", "_rank_total", "_place", "_place_total", "_shard")
    )
