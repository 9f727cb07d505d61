"""Results do not depend on how the input is split into files or partitions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fraudlens.plans import pipeline, reports
from fraudlens.sources import tables


def reshuffled_copy(spark, data_dir: str) -> str:
    """The same four tables with the raw feed rewritten in random order over many files."""
    out = tempfile.mkdtemp(prefix="reshuffled-")
    raw = tables.card_txns(spark, data_dir)
    raw.orderBy(F.rand(11)).repartition(13).write.parquet(os.path.join(out, "card_txns.parquet"))
    for name in ("model_scores", "merchant_pool", "city_pool"):
        tables.read_table(spark, data_dir, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_prepare_and_report_ignore_layout(spark, odd):
    other = reshuffled_copy(spark, odd)
    a = pipeline.prepare_transactions(spark, odd)
    b = pipeline.prepare_transactions(spark, other)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    ra = reports.fraud_by_province(spark, odd).collect()
    rb = reports.fraud_by_province(spark, other).collect()
    assert ra == rb
