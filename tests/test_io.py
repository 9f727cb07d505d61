"""CSV round trip, warehouse load and batch merges."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from fraudlens.sources import batches, tables


def _same_rows(a, b):
    cols = a.columns
    assert a.count() == b.count()
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_merge_is_independent_of_batches_reruns_and_resumes(spark, odd):
    raw = tables.card_txns(spark, odd)
    one = batches.merge_all(spark, tempfile.mkdtemp(prefix="m1-"), raw, 1)
    root = tempfile.mkdtemp(prefix="m7-")
    batches.merge_all(spark, root, raw, 7, stop_after=3)
    staged = batches.assign_batches(raw, 7)
    assert not batches.merge_batch(spark, root, staged.filter("batch = 1").drop("batch"), 1)
    resumed = batches.merge_all(spark, root, raw, 7)
    _same_rows(one, resumed)
    assert resumed.agg(F.sum("received_count")).collect()[0][0] == raw.count()


def test_merge_resumes_with_another_number_of_batches(spark, odd):
    raw = tables.card_txns(spark, odd)
    root = tempfile.mkdtemp(prefix="m4-")
    batches.merge_all(spark, root, raw, 10, stop_after=4)
    _same_rows(batches.merge_all(spark, tempfile.mkdtemp(prefix="m1-"), raw, 1), batches.merge_all(spark, root, raw, 5))
