"""Batch-by-batch upsert of raw transactions into a persistent store keyed by ``trans_num``.

The store is append-only and lives in three folders under its root:

* ``records/batch=<k>``: transactions first seen in batch ``k``, each with its
  lowest-``row_id`` record of that batch;
* ``counts/batch=<k>``: rows received per ``trans_num`` in batch ``k``;
* ``manifest/batch=<k>``: a one-row marker written last.

Only batches listed in the manifest are visible, so a batch interrupted before
its marker is invisible and is simply written again on resume (its folders
are overwritten). Merging a batch already in the manifest is a no-op. Batches
arrive in ``row_id`` order, so a transaction's first record is in the first
batch that contains it, and the store always holds its lowest-``row_id``
record. The store view joins the records with the summed counts.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.clean import dedup_keep_first
from fraudlens.session import join_path

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["trans_num", "row_id", "trans_date_trans_time", "cc_num", "category", "amt", "is_fraud"]


def assign_batches(raw: DataFrame, batches: int) -> DataFrame:
    """Add ``batch``: ``batches`` consecutive ``row_id`` ranges of equal width, 0-based."""
    b = raw.agg(F.struct(F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).alias("b")).scalar()
    span = (b["hi"] - b["lo"] + 1).cast("double")
    idx = F.floor((F.col("row_id") - b["lo"]).cast("double") * F.lit(float(batches)) / span).cast("int")
    return raw.withColumn("batch", F.least(idx, F.lit(batches - 1)))


def merged_batches(spark: SparkSession, root: str) -> set[int]:
    """Batch numbers recorded in the manifest (a small metadata table)."""
    try:
        rows = spark.read.parquet(join_path(root, "manifest")).select("batch").distinct().collect()
    except AnalysisException:
        return set()
    return {r["batch"] for r in rows}


def _visible(spark: SparkSession, root: str, folder: str, done: set[int]) -> DataFrame | None:
    if not done:
        return None
    df = spark.read.parquet(join_path(root, folder))
    return df.filter(F.col("batch").isin(sorted(done)))


def last_merged_row(spark: SparkSession, root: str) -> int | None:
    """The largest ``row_id`` that merged batches cover."""
    if not merged_batches(spark, root):
        return None
    return spark.read.parquet(join_path(root, "manifest")).agg(F.max("last_row_id")).first()[0]


def merge_batch(spark: SparkSession, root: str, batch_rows: DataFrame, batch: int, last_row_id: int | None = None) -> bool:
    """Merge one batch into the store; returns False when it was merged before.

    ``last_row_id`` is the end of the ``row_id`` range that the batch covers (default: its largest one).
    """
    done = merged_batches(spark, root)
    if batch in done:
        log.info("batch %d already merged; nothing to do", batch)
        return False
    firsts = dedup_keep_first(batch_rows.select(*RECORD_COLUMNS))
    known = _visible(spark, root, "records", done)
    if known is not None:
        firsts = firsts.join(known.select("trans_num"), "trans_num", "left_anti")
    counts = batch_rows.groupBy("trans_num").agg(F.count(F.lit(1)).alias("n"))
    for folder, df in (("records", firsts), ("counts", counts)):
        (
            df.withColumn("batch", F.lit(batch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(join_path(root, folder))
        )
    if last_row_id is None:
        last_row_id = batch_rows.agg(F.max("row_id")).first()[0]
    marker = spark.createDataFrame([(batch, last_row_id)], "batch int, last_row_id bigint")
    marker.write.mode("append").parquet(join_path(root, "manifest"))
    return True


def store_view(spark: SparkSession, root: str) -> DataFrame:
    """The store: one row per ``trans_num`` with its first record and ``received_count``."""
    done = merged_batches(spark, root)
    records = _visible(spark, root, "records", done)
    counts = _visible(spark, root, "counts", done)
    if records is None:
        return spark.createDataFrame(
            [], "trans_num string, row_id bigint, trans_date_trans_time timestamp_ntz, cc_num bigint, category string, amt double, is_fraud int, received_count bigint"
        )
    totals = counts.groupBy("trans_num").agg(F.sum("n").cast("bigint").alias("received_count"))
    return records.select(*RECORD_COLUMNS).join(totals, "trans_num", "inner")


def merge_all(spark: SparkSession, root: str, raw: DataFrame, batches: int = 10, stop_after: int | None = None) -> DataFrame:
    """Merge ``raw`` in ``batches`` consecutive ``row_id`` ranges, going on behind the last merged row.

    The number of batches may differ from that of an earlier, stopped merge.
    ``stop_after`` merges at most that many new batches (to model a stop).
    """
    lo, hi = raw.agg(F.min("row_id"), F.max("row_id")).first()
    if lo is None:
        return store_view(spark, root)
    done = last_merged_row(spark, root)
    done = lo - 1 if done is None else done
    number = max(merged_batches(spark, root), default=-1) + 1
    ends = [lo + (hi - lo + 1) * (k + 1) // batches - 1 for k in range(batches)]
    for end in [e for e in ends if e > done][:stop_after]:
        # Literal bounds reach the scan, so each batch reads its own part of the feed.
        merge_batch(spark, root, raw.where(F.col("row_id").between(done + 1, end)), number, end)
        number, done = number + 1, end
    return store_view(spark, root)
