"""Cleaning of the raw feed: keep-first de-duplication, text normalisation, column drops."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.operators.indexing import dense_index, span_bucket


def require_columns(df: DataFrame, required: Iterable[str], where: str) -> None:
    """Fail with the list of missing columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise KeyError(f"{where}: missing required columns {missing}")


def dedup_keep_first(df: DataFrame, key: str = "trans_num", order: str = "row_id") -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value.

    A ``row_number() == 1`` filter lets Spark insert a partial per-key limit
    before the shuffle, so re-delivered blocks are thinned on the map side.
    Rows tied on ``order`` are identical copies, so which one survives does not
    matter.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def add_transaction_id(df: DataFrame, order: str = "row_id", name: str = "transaction_id", ids: DataFrame | None = None) -> DataFrame:
    """0-based rank of ``order`` among the rows, with no gaps.

    ``ids`` (default ``df``) supplies the id range for bucketing; a plain scan
    of the id column is enough and avoids recomputing ``df``.
    """
    src = ids if ids is not None else df
    bounds = src.agg(F.min(order).alias("lo"), F.max(order).alias("hi"))
    return dense_index(df, [order], span_bucket(order, bounds), name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Clean category (trimmed, lower case), gender (trimmed, upper case) and merchant (trimmed)."""
    out = df
    if "category" in df.columns:
        out = out.withColumn("category", C.clean_text_lower("category"))
    if "gender" in df.columns:
        out = out.withColumn("gender", C.clean_gender("gender"))
    if "merchant" in df.columns:
        out = out.withColumn("merchant", C.strip_ws("merchant"))
    return out


# Raw columns removed before localisation: names, address, identifiers and raw coordinates.
SENSITIVE_COLUMNS = [
    "row_id", "merchant", "first", "last", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "unix_time", "merch_lat", "merch_long",
]
# Removed once the card is masked and the amount converted.
REPLACED_COLUMNS = ["cc_num", "amt"]


def drop_sensitive_columns(df: DataFrame, columns: Iterable[str] = SENSITIVE_COLUMNS) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])
