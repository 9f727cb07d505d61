"""Streaming ingest and daily totals: batch sizes, restarts and replays give the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fraudlens.plans import streams
from fraudlens.plans.pipeline import prepare_transactions
from fraudlens.sources import tables
from fraudlens.streaming import daily
from tests.oracle import assert_matches, duck


def stage_files(spark, data_dir: str, parts: int) -> list[str]:
    """Split the raw feed into ``parts`` files by row_id range, in row_id order."""
    raw = tables.card_txns(spark, data_dir)
    lo, hi = raw.agg(F.min("row_id"), F.max("row_id")).collect()[0]
    width = (hi - lo) // parts + 1
    out = tempfile.mkdtemp(prefix="stage-")
    paths = []
    for k in range(parts):
        p = os.path.join(out, f"part{k:03d}")
        raw.filter((F.col("row_id") >= lo + k * width) & (F.col("row_id") < lo + (k + 1) * width)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def feed(paths, upto, target):
    for p in paths[:upto]:
        name = os.path.join(target, os.path.basename(p) + ".parquet")
        if not os.path.exists(name):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), name)


def test_daily_counts_with_restarts_match_sql(spark, sf001):
    paths = stage_files(spark, sf001, 5)
    src = tempfile.mkdtemp(prefix="src-")
    root = tempfile.mkdtemp(prefix="day-")
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    feed(paths, 3, src)
    daily.run_daily(spark, src, state, ckpt, max_files_per_trigger=1)
    feed(paths, 5, src)
    daily.run_daily(spark, src, state, ckpt, max_files_per_trigger=1)
    assert_matches(daily.read_totals(spark, state).orderBy("event_date"), duck(sf001, streams.STREAM_DAILY_FRAUD_COUNTS_SQL), ordered=True)


def test_stream_queries_run_on_the_raw_file(spark, sf0001):
    out = streams.stream_ingest_transactions(spark, sf0001)
    assert out.count() == tables.card_txns(spark, sf0001).select("trans_num").distinct().count()
    assert_matches(streams.stream_daily_fraud_counts(spark, sf0001), duck(sf0001, streams.STREAM_DAILY_FRAUD_COUNTS_SQL), ordered=True)
