"""Turn raw documents into a tokenised training corpus, stage by stage.

Each stage takes the documents its predecessor kept and is written as Parquet
under the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import mixing, pieces, quality, simhash, suffix_buckets
from fraudlens.llm.common import read_table, saved

# Fifty words of common length are fewer bytes than the strings that are cut first.
PASSAGE_WORDS = 50


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents whose texts were cut, with ``n_chars`` brought up to date if they have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut failing lines and drop rejected documents."""
    return _recounted(quality.clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that occur more than once, then passages of ``PASSAGE_WORDS`` words that still do."""
    strings_cut = saved(suffix_buckets.without_repeats(docs), "long-strings-cut")
    return _recounted(suffix_buckets.without_repeats(strings_cut, PASSAGE_WORDS, word=True))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
