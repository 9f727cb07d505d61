"""Helpers shared by the text operators: words, saved intermediate tables, running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.session import new_work_dir

# Words are runs of characters other than space, tab, line feed, vertical tab, form feed and return.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no more than the tasks it ran.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# What a Python worker process remembers from one task to the next, for one operator at a time.
_remembered: dict[str, object] = {}


def remembered(name: str, make: Callable[[], object]) -> object:
    """The worker's object of this name. It takes the place of what other operators left in memory."""
    if name not in _remembered:
        forget()
        _remembered[name] = make()
    return _remembered[name]


def forget() -> None:
    """Free what earlier tasks of this worker process left in memory."""
    _remembered.clear()


# Hash order is cut into this many ranges, so the table of range totals has a fixed size.
HASH_RANGES = 4096


def hash_range(key: Column) -> Column:
    """Order-preserving range number of a 64-bit hash."""
    return F.shiftright(key, 52)


def running_total(df: DataFrame, by: Sequence[str], key: str, ties: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one, per ``by``, in order of ``key`` and ``ties``.

    ``key`` is a 64-bit hash. Totals per hash range are summed up first, and
    rows are then ordered within their range only, so a group that holds most
    rows is still worked on by many tasks.
    """
    part = df.withColumn("__range", hash_range(F.col(key)))
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = part.groupBy(*by, "__range").agg(F.sum(value).alias("__sum"))
    offsets = totals.select(
        *[F.col(c).alias(f"__{c}") for c in by],
        F.col("__range").alias("__at"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"),
    )
    same = F.col("__range") == F.col("__at")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    inside = Window.partitionBy(*by, "__range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        part.join(offsets, same)
        .withColumn(name, F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("__range", "__at", "__offset", *[f"__{c}" for c in by])
    )
