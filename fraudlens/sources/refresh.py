"""Load new transactions into a star that already holds earlier ones, keeping every key.

The warehouse folder holds the tables ``dim_customer``, ``dim_merchant`` and
``fact_transaction``, each partitioned by ``load_id``, and a ledger with one row
per finished load: the last ``row_id`` it covers and the highest key it gave in
each table. A load numbers its new rows from there on. Until the ledger names
it, a load does not exist: readers skip its rows and the next load, which gets
the same number, overwrites them. So a load may stop anywhere and be repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import star
from fraudlens.operators.clean import dedup_keep_first
from fraudlens.operators.indexing import dense_index, span_bucket
from fraudlens.session import join_path
from fraudlens.sources import schemas

log = logging.getLogger(__name__)

LEDGER = "load_id int, last_row_id bigint, transaction_key bigint, customer_key bigint, merchant_key bigint"
# Columns of the fact that need a card's whole history; they are empty until the next full build.
LATER = ["fraud_score", "amount_zscore", "risk_tier"]
FACT = [f for f in schemas.STAR_SCHEMAS["fact_transaction"].fields]


class Mark(NamedTuple):
    """Where the finished loads end."""

    load_id: int
    last_row_id: int | None
    transaction_key: int
    customer_key: int
    merchant_key: int


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The finished loads. The folder is made by ``create``, so a missing one is an error."""
    return spark.read.schema(LEDGER).parquet(join_path(root, "ledger"))


def create(spark: SparkSession, root: str) -> None:
    """Start a warehouse in an empty folder."""
    spark.createDataFrame([], LEDGER).write.parquet(join_path(root, "ledger"))


def last_mark(spark: SparkSession, root: str) -> Mark:
    last = ledger(spark, root).orderBy(F.desc("load_id")).first()
    return Mark(*last) if last else Mark(-1, None, 0, 0, 0)


def finished(spark: SparkSession, root: str, table: str, mark: Mark) -> DataFrame | None:
    """A table's rows from finished loads; None before the first."""
    if mark.load_id < 0:
        return None
    return spark.read.parquet(join_path(root, table)).filter(F.col("load_id") <= mark.load_id)


def _append(spark: SparkSession, root: str, table: str, rows: DataFrame, key: str, mark: Mark) -> int:
    """Write a load's rows of one table and return its highest key; keys must go on without a gap."""
    path, load_id = join_path(root, table), mark.load_id + 1
    (
        rows.withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(path)
    )
    if mark.load_id < 0 and not spark.read.schema(f"{key} bigint, load_id int").parquet(path).count():
        rows.limit(0).write.mode("overwrite").parquet(join_path(path, f"load_id={load_id}"))
    written = spark.read.schema(f"{key} bigint, load_id int").parquet(path).filter(F.col("load_id") == load_id)
    start = getattr(mark, key)
    n, top, keys = written.agg(F.count(F.lit(1)), F.max(key), F.count_distinct(key)).first()
    if (keys, start + n) != (n, top or start):
        raise RuntimeError(f"{table}, load {load_id}: {n} rows after key {start}, but {keys} keys up to {top}")
    log.info("load %d: %d new rows in %s", load_id, n, table)
    return start + n


def _numbered(rows: DataFrame, order: str, key: str, start: int) -> DataFrame:
    bounds = rows.agg(F.min(order).alias("lo"), F.max(order).alias("hi"))
    return dense_index(rows, [order], span_bucket(order, bounds), key, start=start + 1)


def load_batch(spark: SparkSession, root: str, batch: DataFrame, last_row_id: int, featured: Callable[[DataFrame], DataFrame]) -> bool:
    """Load raw records whose ``row_id`` follows all loaded ones, up to ``last_row_id``.

    ``featured`` turns kept raw records into rows with the columns of the fact
    and the dimensions. Returns False if the batch was loaded before.
    """
    mark = last_mark(spark, root)
    if mark.last_row_id is not None and last_row_id <= mark.last_row_id:
        log.info("rows up to %d are loaded already", last_row_id)
        return False
    if mark.last_row_id is not None:
        batch = batch.filter(F.col("row_id") > mark.last_row_id)
    kept = dedup_keep_first(batch)
    facts = finished(spark, root, "fact_transaction", mark)
    if facts is not None:
        kept = kept.join(facts.select("trans_num"), "trans_num", "left_anti")
    staged = join_path(root, "staged", f"load_{mark.load_id + 1}")
    featured(kept).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)

    tops, dims = {}, {}
    for table, name, key, attributes in (
        ("dim_customer", "cc_num_masked", "customer_key", ["age_group", "gender", "province_code", "city_ca", "postal_code"]),
        ("dim_merchant", "merchant_ca", "merchant_key", ["category", "province_code", "city_ca"]),
    ):
        new = star.first_rows(rows, name, "row_id", attributes)
        known = finished(spark, root, table, mark)
        if known is not None:
            new = new.join(known.select(name), name, "left_anti")
        new = _numbered(new, "__first", key, getattr(mark, key)).select(key, name, *attributes)
        tops[key] = _append(spark, root, table, new, key, mark)
        dims[table] = spark.read.parquet(join_path(root, table)).filter(F.col("load_id") <= mark.load_id + 1).select(name, key)

    numbered = _numbered(rows, "row_id", "transaction_key", mark.transaction_key)
    fact = numbered.join(dims["dim_customer"], "cc_num_masked").join(dims["dim_merchant"], "merchant_ca")
    columns = [(F.lit(None) if f.name in LATER else F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in FACT]
    tops["transaction_key"] = _append(spark, root, "fact_transaction", fact.select(*columns), "transaction_key", mark)
    if tops["transaction_key"] - mark.transaction_key != rows.count():
        raise RuntimeError(f"load {mark.load_id + 1}: facts without a dimension row")
    entry = Mark(mark.load_id + 1, last_row_id, **tops)
    spark.createDataFrame([tuple(entry)], LEDGER).coalesce(1).write.mode("append").parquet(join_path(root, "ledger"))
    return True


def load_all(
    spark: SparkSession, root: str, raw: DataFrame, featured: Callable[[DataFrame], DataFrame], batches: int = 10, stop_after: int | None = None
) -> DataFrame:
    """Load what follows the last loaded row in consecutive ``row_id`` ranges and return the fact.

    The number of batches may differ from that of an earlier, stopped run.
    ``stop_after`` loads at most that many (to model a stop).
    """
    lo, hi = raw.agg(F.min("row_id"), F.max("row_id")).first()
    if lo is not None:
        done = last_mark(spark, root).last_row_id
        ends = [lo + (hi - lo + 1) * (k + 1) // batches - 1 for k in range(batches)]
        for end in [e for e in ends if done is None or e > done][:stop_after]:
            # The bounds reach the scan, so each batch reads its own part of the feed.
            after = last_mark(spark, root).last_row_id
            load_batch(spark, root, raw.filter(F.col("row_id").between(lo if after is None else after + 1, end)), end, featured)
    facts = finished(spark, root, "fact_transaction", last_mark(spark, root))
    if facts is None:
        return spark.createDataFrame([], schemas.STAR_SCHEMAS["fact_transaction"])
    return facts.drop("load_id")
