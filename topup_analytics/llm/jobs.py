"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns one row per document.

The operators return texts, spans and numbers; the jobs add digests, so that
results can be compared without carrying the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm import compression_quality, decision_list
from topup_analytics.llm.byte_pairs import decoded_text, token_ids
from topup_analytics.llm.decontamination import benchmark_overlap
from topup_analytics.llm.licences import licence_notices
from topup_analytics.llm.line_dedup import without_frequent_lines
from topup_analytics.llm.main_text import with_main_text
from topup_analytics.llm.near_duplicates import near_duplicate_groups
from topup_analytics.llm.packing import packed_sequences
from topup_analytics.llm.passage_dedup import without_repeated_passages
from topup_analytics.llm.ranked_search import ranked_documents
from topup_analytics.llm.sharding import interleaved_shards
from topup_analytics.llm.tables import filled, read

#: Byte-level BPE vocabulary within the folder of tokenizers.
TOKENIZER_FILE = "byte_bpe_50k.json"


def _sha256(text: str) -> Column:
    return F.sha2(filled(text), 256).alias("kept_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages that repeat in the corpus, and what stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", _sha256("text"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards that each hold the corpus's mixture of sources."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(filled()) + 1).cast("long").alias("size"),
        F.crc32(filled().cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(docs, 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words of them and from which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and what stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return without_frequent_lines(docs).select("doc_id", "n_lines", "n_dropped", _sha256("text"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids laid into training sequences, piece by piece.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    return packed_sequences(read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is of good quality, learned from two thirds of the labelled documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = compression_quality.fit(docs, labels, where=~held_out)
    return compression_quality.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base rules and the learned rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = decision_list.with_verdict(docs, decision_list.fit(docs, labels))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents, with their similarity to the customary wording."""
    return licence_notices(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return ranked_documents(docs, read(spark, data_dir, "benchmark"), top=10)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text that they decode to, as digests.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read(spark, data_dir, "documents").select("doc_id", token_ids("text", vocabulary).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded_text("ids", vocabulary), 256).alias("decoded_sha256"),
    )
