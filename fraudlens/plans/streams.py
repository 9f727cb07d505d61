"""Streaming jobs run to completion over the raw feed, returning their final sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.session import configure, join_path, new_work_dir
from fraudlens.sources import tables
from fraudlens.streaming import daily, ingest


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest sink after streaming the whole raw feed: one row per transaction."""
    configure(spark)
    root = new_work_dir(spark, "stream-ingest")
    sink = join_path(root, "sink")
    source, options = tables.stream_source(data_dir, "card_txns")
    ingest.run_ingest(spark, source, sink, join_path(root, "checkpoint"), tables.merchant_pool(spark, data_dir), options=options)
    return ingest.read_sink(spark, sink)


def stream_daily_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals after streaming the whole raw feed, late rows counted on their event day."""
    configure(spark)
    root = new_work_dir(spark, "stream-daily")
    state = join_path(root, "state")
    source, options = tables.stream_source(data_dir, "card_txns")
    daily.run_daily(spark, source, state, join_path(root, "checkpoint"), options=options)
    return daily.read_totals(spark, state).orderBy("event_date")


# DuckDB statement of the daily totals over kept rows.
STREAM_DAILY_FRAUD_COUNTS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
)
SELECT CAST(trans_date_trans_time AS DATE) AS event_date, count(*)::BIGINT AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count,
       coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round_even(amt * CAST(1.37 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS DECIMAL(10,2)) END), 0)::DECIMAL(38,2) AS fraud_loss_cad
FROM ranked WHERE rn_ = 1
GROUP BY 1 ORDER BY 1
"""
