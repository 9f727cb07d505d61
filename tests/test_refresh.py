"""Batch-wise loads of the star give the same keys however the feed is cut."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from fraudlens.sources import refresh, tables


FIXED = ["trans_num", "transaction_key", "customer_key", "date_key", "alert_key", "amount_cad", "is_fraud"]


def test_missing_ledger_is_an_error(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.last_mark(spark, tempfile.mkdtemp(prefix="refresh-") + "/none")
