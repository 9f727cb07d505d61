"""Near-duplicate groups by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints at most ``2r`` bits apart have a value within ``r`` bits of
both. Every distinct fingerprint therefore emits all values within ``r = 1``
bit of itself; fingerprints that meet on a value are at most two bits apart.
A value can be reached from 65 fingerprints at most, so no group is large,
however many documents share a fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import forget, saved

BITS = 64
SEED = 42
# Hashes whose bits are counted at a time; bounds memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a long."""

    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        forget()
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype=np.int64)

    return run(text)


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) at most two bits apart.

    All fingerprints that meet on a value are linked to the smallest of them,
    which keeps the groups they form.
    """
    ball = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(BITS)])
    met = (
        prints.select("print", F.explode(ball).alias("value"))
        .groupBy("value")
        .agg(F.collect_set("print").alias("members"))
        .where(F.size("members") > 1)
    )
    pairs = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of undirected links ``a, b``: ``node, label``, the label its smallest node.

    Each round takes the smallest label among a node's neighbours and then
    follows the label to that node's own label, so long chains shrink quickly.
    """
    both = saved(pairs.union(pairs.select("b", "a")).toDF("node", "other"), "links")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.toDF("label", "next")
        step = lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label"))
        step = saved(step, "labels")
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """Per distinct ``print``: its group's ``label`` and ``component_id``, the smallest ``doc_id`` of the group."""
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    labels = components(near_pairs(distinct))
    linked = distinct.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print")
    )
    grouped = linked.groupBy("label").agg(F.min("first").alias("component_id"))
    return linked.join(grouped, "label").select("print", "label", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0 and form one group. Repeated rows
    are returned as often as they come. An empty table gives an empty result.
    """
    prints = saved(docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("print")), "fingerprints")
    return prints.join(group_fingerprints(prints), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Of each group the document with the smallest ``doc_id``; all columns as they were."""
    # Saved with the documents, so that every text is read and hashed once.
    printed = saved(docs.select(F.struct("*").alias("doc"), fingerprint_of(F.col("text"), shingle).alias("print")), "printed-documents")
    printed = printed.select("doc", F.col("doc.doc_id").alias("doc_id"), "print")
    first = printed.join(group_fingerprints(printed.select("doc_id", "print")), "print").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["label"]).select("doc.*")
