"""Daily transaction, fraud and loss totals maintained from the transaction stream.

Each micro-batch brings its new kept rows (first record per ``trans_num``, not
seen by an earlier batch, as in the ingest). Their per-day counts are added to
the previous totals, and a new totals snapshot is written under
``batch_id=<id>``. A late row simply adds to its event day's totals. Snapshots
are keyed by batch id, so a replayed batch rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import lookups as L
from fraudlens.functions.expr import np_round
from fraudlens.session import join_path
from fraudlens.streaming.ingest import first_records, raw_stream, write_batch

TOTAL_COLUMNS = ["event_date", "total_transactions", "fraud_count", "fraud_loss_cad"]


def _latest_snapshot(spark: SparkSession, totals: str, batch_id: int) -> DataFrame | None:
    try:
        snaps = spark.read.parquet(totals).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None
    last = snaps.agg(F.max("batch_id").alias("m")).select("m").scalar()
    return snaps.filter(F.col("batch_id") == last).select(*TOTAL_COLUMNS)


def daily_deltas(rows: DataFrame) -> DataFrame:
    amount = np_round(F.col("amt") * F.lit(L.USD_TO_CAD), 2).cast("decimal(10,2)")
    return rows.groupBy(F.to_date("trans_date_trans_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, amount)), F.lit(0)).cast("decimal(38,2)").alias("fraud_loss_cad"),
    )


def add_totals(prev: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Per-day sum of the previous snapshot and the deltas (one row per day: a small table)."""
    if prev is None:
        return deltas.select(*TOTAL_COLUMNS)
    both = prev.unionByName(deltas.select(*TOTAL_COLUMNS))
    return both.groupBy("event_date").agg(
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
        F.sum("fraud_count").cast("bigint").alias("fraud_count"),
        F.sum("fraud_loss_cad").cast("decimal(38,2)").alias("fraud_loss_cad"),
    )


def daily_batch_fn(spark: SparkSession, state: str):
    totals = join_path(state, "totals")

    def process(batch: DataFrame, batch_id: int) -> None:
        snapshot = add_totals(_latest_snapshot(spark, totals, batch_id), daily_deltas(batch))
        write_batch(snapshot, totals, batch_id)

    return process


def run_daily(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Process everything available under ``source`` now, then stop (restartable)."""
    q = (
        first_records(raw_stream(spark, source, max_files_per_trigger, options), ["trans_date_trans_time", "is_fraud", "amt"])
        .writeStream.outputMode("update")
        .foreachBatch(daily_batch_fn(spark, state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_totals(spark: SparkSession, state: str) -> DataFrame:
    """The latest totals snapshot."""
    totals = spark.read.parquet(join_path(state, "totals"))
    last = totals.agg(F.max("batch_id").alias("m")).select("m").scalar()
    return totals.filter(F.col("batch_id") == last).select(*TOTAL_COLUMNS)
