"""Contiguous shards of near-equal size, with equal texts kept together.

Groups of equal texts stand in hash order. The smallest capacity with which
``shards`` contiguous runs of whole groups can hold everything is searched by
bisection: a capacity is checked greedily, each shard reaching for the last
group end that still fits. The groups are then cut where the greedy check of
the smallest feasible capacity cut them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import running_total, saved

# Capacities checked by one pass over the group ends; the interval shrinks by this factor each time.
PROBES = 64
# Rows of a shard are numbered within this many slices of it.
SLICES = 512


def _reach(ends: DataFrame, starts: list[int], capacities: list[int]) -> list[int]:
    """For each capacity, the last group end within reach of its start. Both lists ascend, and so do the limits."""
    limits = [s + c for s, c in zip(starts, capacities)]
    near = ends.where(F.col("end").between(starts[0], limits[-1]))
    # An end is within every limit but the first ``below``; one row per value of it comes back.
    below = F.size(F.filter(F.lit(limits), lambda x: x < F.col("end")))
    last = {r["below"]: r["end"] for r in near.groupBy(below.alias("below")).agg(F.max("end").alias("end")).collect()}
    reached, found = [], 0
    for i, start in enumerate(starts):
        found = max(found, last.get(i, 0))
        reached.append(max(start, found))
    return reached


def _cuts(ends: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """Greedy cuts of every capacity: the end of each shard but the last."""
    at = [0] * len(capacities)
    steps = []
    for _ in range(shards - 1):
        at = _reach(ends, at, capacities)
        steps.append(at)
    return [list(c) for c in zip(*steps)] if steps else [[] for _ in capacities]


def minimax_cuts(ends: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Cut points of the smallest feasible capacity.

    ``ends`` has one row per group with ``end``, the running size including it.
    A capacity of the mean plus the largest group is always feasible.
    """
    low = max(-(-total // shards), largest)
    high = max(low, total // shards + largest)
    while low < high:
        step = max(1, -(-(high - low) // PROBES))
        tried = list(range(low, high, step))
        fits = [total - (cuts[-1] if cuts else 0) <= c for c, cuts in zip(tried, _cuts(ends, tried, shards))]
        first = fits.index(True) if True in fits else len(tried)
        high = tried[first] if first < len(tried) else high
        low = tried[first - 1] + 1 if first else high
    return _cuts(ends, [high], shards)[0]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into a shard; sizes are UTF-8 bytes plus one.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``slot`` numbers the
    rows of a shard from 0 without gaps. A null text counts as empty and goes
    with the empty texts. Repeated rows stay separate rows of one shard. A
    group larger than the mean shard fills a shard of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-sizes",
    )
    groups = sized.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    ends = saved(
        running_total(groups, [], "text_hash", [], "bytes", "start").select(
            "text_hash", "bytes", (F.col("start") + F.col("bytes")).alias("end")
        ),
        "shard-ends",
    )
    total, largest = ends.agg(F.coalesce(F.max("end"), F.lit(0)), F.coalesce(F.max("bytes"), F.lit(0))).first()
    shard = F.lit(0)
    cuts = minimax_cuts(ends, total, largest, shards) if total else []
    if cuts:
        last = ends.agg(*[F.max(F.when(F.col("end") <= c, F.col("text_hash"))).alias(f"c{i}") for i, c in enumerate(cuts)])
        for key in last.first():
            if key is not None:
                shard = shard + (F.col("text_hash") > key).cast("int")
    placed = sized.withColumn("shard", shard.cast("int")).withColumn("spread", F.xxhash64("doc_id", "text_hash"))
    ones = placed.withColumn("one", F.lit(1).cast("bigint")).withColumn("slice", F.pmod("spread", F.lit(SLICES)))
    return _number_rows(ones).select("doc_id", "size", "text_crc32", "shard", "slot")


def _number_rows(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard: slices of a shard get offsets, rows are numbered within a slice."""
    counts = rows.groupBy("shard", "slice").agg(F.sum("one").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "slice").orderBy("spread", "doc_id", "text_hash")
    return rows.join(offsets, ["shard", "slice"]).withColumn("slot", F.col("offset") + F.row_number().over(within) - 1)
