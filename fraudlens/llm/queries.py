"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (
    class_model,
    fm_index,
    main_text,
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
    suffix_buckets,
    top_products,
    warc,
)
from fraudlens.llm.common import read_table


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in the deduplicated archives."""
    return warc.deduplicated_archives(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from each document, in the order in which the mix first reaches it."""
    queue = mixing.fair_queue(read_table(spark, folder, "documents"))
    return queue.select(
        "doc_id", "size", "source_size", "target", "taken", F.get("entries.finish", F.lit(0)).alias("finish")
    ).orderBy("finish", "doc_id")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict on every document."""
    return quality.judge(read_table(spark, folder, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice."""
    return suffix_buckets.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def remove_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that appeared earlier."""
    return fm_index.remove_earlier_passages(read_table(spark, folder, "documents")).drop("kept")


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = top_products.scaled_vectors(read_table(spark, folder, "embeddings"))
    return top_products.top_products(vectors, F.col("vec_id") % 100 == 0)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under single words and under the class model."""
    return class_model.score_documents(read_table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    encoded = pieces.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.decode_documents(encoded).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )
