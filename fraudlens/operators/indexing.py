"""Gap-free row numbering without a single-partition sort.

``dense_index`` numbers rows 0, 1, 2, ... in a total order. Rows are grouped
into order-preserving buckets (for example ``row_id div 2^20`` or the minute of
an event time); the per-bucket counts form a small table (one row per bucket)
whose running sum gives each bucket's offset, and rows are numbered within
their bucket only. No task ever sorts more than one bucket, and the offsets
table grows with the key range, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.expr import col_of

_BUCKET = "__bucket"
_OFFSET = "__offset"


def dense_index(
    df: DataFrame,
    order: Sequence[str | Column],
    bucket: Column,
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add ``name``: the 0-based (plus ``start``) rank of each row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` and ``order`` must be a
    total order (end it with a unique column).
    """
    b = df.withColumn(_BUCKET, bucket)
    counts = b.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_BUCKET).orderBy(*[col_of(c) for c in order])
    return (
        b.join(offsets, _BUCKET, "inner")
        .withColumn(name, (F.col(_OFFSET) + F.row_number().over(within) - 1 + F.lit(start)).cast("bigint"))
        .drop(_BUCKET, _OFFSET)
    )


TARGET_BUCKETS = 65_536


def row_id_bucket(c: str | Column = "row_id", bits: int = 20) -> Column:
    """Order-preserving bucket of a dense integer id: at most ``2^bits`` rows each."""
    return F.shiftright(col_of(c), bits)


def span_bucket(c: str | Column, bounds: DataFrame, target: int = TARGET_BUCKETS) -> Column:
    """Order-preserving bucket of an integer column over its value range, about ``target`` buckets.

    ``bounds`` is a one-row frame with ``lo`` and ``hi`` (for example min and
    max of the column over the input). The width grows with the range, so the
    offsets table stays near ``target`` rows on any input while each bucket
    (one window partition) holds at most ``width`` rows of a dense id.
    """
    b = bounds.select(F.struct("lo", "hi").alias("b")).scalar()
    width = F.greatest(F.lit(1), F.ceil((b["hi"] - b["lo"] + 1) / F.lit(float(target)))).cast("bigint")
    return F.floor((col_of(c) - b["lo"]) / width).cast("bigint")


def minute_bucket(ts: str | Column) -> Column:
    """Order-preserving bucket of an event time: its minute."""
    t = col_of(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)).cast("bigint")
