"""Mix sources to target weights by weighted fair queueing.

Documents of a source are shuffled by a keyed hash and queued, the whole queue
again and again. Each entry's virtual finish time is the number of its
source's words up to and including it, divided by the source's target. All
sources reach their target at virtual time 1, where the words taken add up to
the total budget, so the globally sorted schedule is truncated there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import running_total, saved, words_of

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take per source: one row per source.

    Sources in code-point order, null last, get the weights in turn. Shares
    stop at ``repeats`` times the source's words; what is above is shared among
    the others by weight, until no share is above. ``sizes`` has one row per
    source (``source, source_size``), so its windows span the sources, never the documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))) + 1)
    queue = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level at which sources from this one on would be filled, if all before it are full.
    level = (F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    levels = queue.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levels.withColumn("shared", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("most"), F.coalesce(F.col("shared"), F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def fair_queue(docs: DataFrame, seed: int = 42, weights=WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document with the words the mix takes from it.

    Returns ``doc_id, source, key`` (a hash of the row), ``size, source_size, target, taken`` and
    ``entries``, an array with ``finish`` (virtual time) and ``taken`` per pass
    over the source that reaches the document before the budget ends. The entry
    that crosses the end gives only the words that still fit. Documents without
    words take none. Repeated rows are queued as separate documents.
    """
    size = F.size(words_of(F.col("text"))).cast("bigint")
    sized = saved(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("doc_id", "source", "text").alias("key"),
            size.alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("turn"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats)
    queued = running_total(sized, ["source"], "turn", ["doc_id", "key"], "size", "start")
    goals = targets.withColumnRenamed("source", "of")
    joined = queued.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def entry(i):
        start = F.col("start") + i * F.col("source_size")
        left = F.round("target").cast("bigint") - start
        return F.struct(
            F.try_divide(start + F.col("size"), F.col("target")).alias("finish"),
            F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("bigint").alias("taken"),
        )

    entries = F.filter(F.array(*[entry(i) for i in range(repeats)]), lambda e: e["taken"] > 0)
    taken = F.aggregate("entries", F.lit(0).cast("bigint"), lambda total, e: total + e["taken"])
    return joined.withColumn("entries", entries).select(
        "doc_id", "source", "key", "size", "source_size", "target", taken.alias("taken"), "entries"
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: whole documents, once per entry, sorted by virtual finish time over all sources.

    Rows repeated in full share their entries.
    """
    named = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("key"))
    queue = fair_queue(docs, **settings).groupBy("key").agg(F.max("entries.finish").alias("finish"))
    rows = named.join(queue, "key").select("doc", "key", F.explode("finish").alias("finish"))
    return rows.orderBy("finish", "key").select("doc.*")
