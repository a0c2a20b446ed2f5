"""Near-duplicate documents by BagMinHash, banding and exact verification.

Texts are multisets of five-word shingles. Equal texts count as one. Signatures
are cut into bands, and texts that agree in a band share a bucket. In a bucket
every text is first compared with one hub, the text that most others resemble;
the similarity is computed exactly from the shingles. That settles most buckets.

Texts of buckets that still hold several groups are joined by their rarest shingles:
two texts can only be similar if they share one of them, at a place early enough to
leave room for the overlap they need. Texts built from the same sentences share such
shingles too, so the join also compares sketches, single bits of a longer signature.
Only pairs whose sketches agree nearly as much as similar texts' are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.llm.bag_minhash import signatures
from topup_analytics.llm.components import components
from topup_analytics.llm.tables import filled
from topup_analytics.llm.words import Words, chunks, mixed, signed, words_of
from topup_analytics.scratch import written

#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: Least weighted Jaccard similarity of near-duplicates.
SIMILARITY = 0.8
#: Bands and signature positions in each: a pair at the least similarity shares a band but for 2 cases in a million.
BANDS, ROWS = 25, 4
#: Columns of a text's sketch; each holds one bit of 64 signature positions.
SKETCH = [f"sketch_{i}" for i in range(7)]
#: Standard deviations by which a sketch may agree less than expected at the least similarity:
#: 3 in 100,000 pairs of that similarity agree less.
DEVIATIONS = 4
#: Allowance for rounding when whole numbers of shingles meet a share of them.
ROUNDING = 1e-6
#: Texts whose sketches are made together.
SLICE = 512

TEXT = ["_text_a", "_text_b"]


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``TEXT``, 128 bits that stand for the text."""
    return docs.withColumns({TEXT[0]: F.xxhash64(filled()), TEXT[1]: F.xxhash64(F.lit("second"), filled())})


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of a batch, in page order."""
    sizes = np.diff(words.first)
    length = np.minimum(sizes, SHINGLE)
    count = np.where(sizes > 0, sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), count)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return text, words.spans(start, length[text])


def _position_hashes(made: np.ndarray) -> np.ndarray:
    """A hash of every position of some signatures."""
    return mixed(made.view(np.uint32).astype(np.uint64))


def _band_hashes(values: np.ndarray, bands: np.ndarray) -> pa.ListArray:
    """A hash of each band of each signature; a row of ``bands`` lists a band's positions."""
    hashes = np.tile(np.arange(len(bands), dtype=np.uint64), (len(values), 1))
    for position in bands.T:
        hashes = mixed(hashes + values[:, position])
    offsets = np.arange(len(values) + 1, dtype=np.int32) * len(bands)
    return pa.ListArray.from_arrays(pa.array(offsets), signed(np.ascontiguousarray(hashes).ravel()))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The band hashes of each text that has words."""
    for chunk in chunks(batches):
        text, shingle = shingles(words_of(chunk.column(0)))
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        at = np.flatnonzero(new)
        weight = np.diff(np.append(at, len(text)))
        made = signatures(text[at], shingle[at], weight, chunk.num_rows, BANDS * ROWS)
        some = np.flatnonzero(np.isfinite(made[:, 0]))
        bands = _band_hashes(_position_hashes(made[some]), np.arange(BANDS * ROWS).reshape(BANDS, ROWS))
        keys = [chunk.column(i).take(pa.array(some)) for i in (1, 2)]
        yield pa.RecordBatch.from_arrays([*keys, bands], [*TEXT, "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of each text; a shingle's second, third, ... occurrence has a hash of its own."""
    for chunk in chunks(batches):
        text, shingle = shingles(words_of(chunk.column(0)))
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        at = np.flatnonzero(new)
        earlier = np.arange(len(text)) - np.repeat(at, np.diff(np.append(at, len(text))))
        shingle = mixed(shingle + earlier.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        order = np.lexsort((shingle, text))
        offsets = np.searchsorted(text, np.arange(chunk.num_rows + 1)).astype(np.int32)
        bags = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle[order]))
        yield pa.RecordBatch.from_arrays([chunk.column(1), bags], ["node", "bag"])


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags, each without repeats."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def _verified(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are at least that similar."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            same = [
                bag_similarity(left[i].values.to_numpy(), right[i].values.to_numpy()) >= similarity
                for i in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    sides = pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a").join(
        bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b"
    )
    return sides.select("a", "b", "bag_a", "bag_b").mapInArrow(keep, "a long, b long")


def _ordered(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's hub: the text that most others resemble."""
    hubs = written(members.groupBy("bucket").agg(F.max_by("node", "company").alias("hub")), "hubs")
    return members.join(hubs, "bucket").where("node != hub").select(*_ordered("node", "hub")).distinct()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sketch of each text, from its bag of shingles."""
    for batch in batches:
        for part in (batch.slice(first, SLICE) for first in range(0, batch.num_rows, SLICE)):
            bag = part.column(part.schema.get_field_index("bag"))
            text = np.repeat(np.arange(len(bag)), bag.value_lengths().to_numpy())
            shingle = bag.flatten().to_numpy().view(np.uint64)
            made = signatures(text, shingle, np.ones(len(text), np.int64), len(bag), 64 * len(SKETCH))
            bits = (_position_hashes(made) & np.uint64(1)).astype(bool)
            words = np.packbits(bits, axis=1).view(np.int64).T
            node = part.column(part.schema.get_field_index("node"))
            yield pa.RecordBatch.from_arrays([node, *(pa.array(np.ascontiguousarray(w)) for w in words)], ["node", *SKETCH])


def _alike(similarity: float) -> Column:
    """Whether a text's sketch and the other's agree as far as those of texts with that similarity."""
    bits = 64 * len(SKETCH)
    agreeing = (1 + similarity) / 2  # positions that differ still have equal bits half the time
    least = agreeing - DEVIATIONS * (agreeing * (1 - agreeing) / bits) ** 0.5
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH)
    return differing <= (1 - least) * bits


def _pairs_between_groups(texts: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``texts`` (``node``, ``label``) with different labels that can be similar enough.

    Every text lists its shingles from the rarest on. Two texts of x and y shingles need
    ``s / (1 + s) * (x + y)`` in common, so the first common one comes early in both lists.
    """
    held = texts.join(bags, "node").select("node", "label", F.size("bag").alias("size"), F.explode("bag").alias("shingle"))
    shared = held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("texts"), F.min("label").alias("least"), F.max("label").alias("most")
    )
    shared = written(shared.where("least != most").select("shingle", "texts"), "shared-shingles")
    text = Window.partitionBy("node")
    # Shingles of one group only come first in the list; they need no place of their own.
    place = F.col("size") - F.count(F.lit(1)).over(text) + F.row_number().over(text.orderBy("texts", "shingle")) - 1
    early = held.join(shared, "shingle").withColumn("place", place)
    early = early.where(F.col("place") <= (1 - similarity) * F.col("size") + ROUNDING)
    early = early.select("shingle", "node", "label", "size", (F.col("size") - F.col("place")).alias("left"))
    sketches = texts.join(bags, "node").mapInArrow(_sketches, f"node long, {', '.join(f'{c} long' for c in SKETCH)}")
    early = written(early.join(written(sketches, "sketches"), "node"), "early-shingles")
    earliest = early.where(F.col("size") - F.col("left") <= (1 - similarity) / (1 + similarity) * F.col("size") + ROUNDING)
    shorter = earliest.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "label", "size", "left", *SKETCH)))
    needed = similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - ROUNDING
    met = early.join(shorter, "shingle").where(
        (F.col("label") != F.col("other_label"))
        & (F.struct("size", "node") > F.struct("other_size", "other_node"))
        & (F.least("left", "other_left") >= needed)
        & _alike(similarity)
    )
    return met.select(*_ordered("node", "other_node")).distinct()


def _sized(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one text, with the number of texts as ``size``."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(written(sizes, "bucket-sizes"), "bucket")


def _linked(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The group of every distinct text that has a near-duplicate, but for each group's first text."""
    members = written(_sized(texts.select("node", F.explode("bands").alias("bucket"))), "bucket-members")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    company = written(company, "resembled-texts")

    wanted = company.join(texts, "node").select("node", *TEXT)
    copies = _named(docs.select("text")).join(wanted.hint("shuffle_hash"), TEXT)
    one = copies.groupBy("node").agg(F.first("text").alias("text")).select("text", "node")
    bags = written(one.mapInArrow(_bags, "node long, bag array<long>"), "bags")

    links = written(_verified(_hub_pairs(members.join(company, "node")), bags, similarity), "hub-links")
    groups = components(links)
    labels = company.join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("label"))
    labelled = written(members.select("bucket", "node").join(labels, "node"), "labelled-members")
    several = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    unsettled = labelled.join(written(several.select("bucket"), "unsettled"), "bucket").select("node", "label").distinct()
    pairs = _pairs_between_groups(written(unsettled, "unsettled-texts"), bags, similarity)
    return components(links.unionByName(written(_verified(written(pairs, "later-pairs"), bags, similarity), "later-links")))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest doc_id of its group) and ``group_size`` for every document.

    Documents are linked if their shingles' weighted Jaccard similarity is at
    least ``similarity``; a group holds all that links connect. Equal texts
    always share a group; texts without words are equal to each other only if
    they are the same text, and a null text counts as empty. Repeated rows are
    listed each. Other columns are left out.
    """
    source = _named(docs.select("doc_id", "text"))
    signed_texts = source.select("text", *TEXT).mapInArrow(_bands, "_text_a long, _text_b long, bands array<long>")
    distinct = signed_texts.groupBy(*TEXT).agg(F.first("bands").alias("bands"))
    texts = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    groups = _linked(docs, texts, similarity)
    named = texts.select("node", *TEXT).join(groups, "node", "left")
    named = named.select(*TEXT, F.coalesce("group", "node").alias("_node"))
    members = source.select("doc_id", *TEXT).join(named, TEXT, "left")
    # A text without words has no signature; its own hashes stand for its group.
    members = members.select(
        "doc_id",
        F.when(F.col("_node").isNull(), F.col(TEXT[0])).otherwise(F.col("_node")).alias("_group"),
        F.when(F.col("_node").isNull(), F.col(TEXT[1])).otherwise(F.lit(0)).alias("_other"),
    )
    # Both sides are read from tables, so that the join can split the documents of a huge group.
    members = written(members, "group-members")
    sizes = members.groupBy("_group", "_other").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(written(sizes, "group-sizes"), ["_group", "_other"]).select("doc_id", "group_id", "group_size")
