"""Data-quality checks that stand in for warehouse constraints.

Each check is one aggregate pass and returns counts, never the offending rows
themselves, so it stays cheap on any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from fraudlens.sources import schemas


def duplicate_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: ``duplicated_values`` (non-null values seen more than once), ``excess_rows``, ``null_rows``.

    ``excess_rows`` = rows - distinct non-null values - null rows.
    """
    per = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("c"))
    return per.agg(
        F.count_if(F.col("k").isNotNull() & (F.col("c") > 1)).alias("duplicated_values"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("c") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def constraint_violations(table_name: str, df: DataFrame, decimal_source: DataFrame | None = None) -> DataFrame:
    """One row per (column, rule) with the number of offending rows, from one aggregate pass.

    Rules: ``not_null`` on every column but the fact's ``alert_key``; ``max_length``
    on text columns with a declared width; ``decimal`` on the fact's measures,
    checked on ``decimal_source`` (the values before casting) when given.
    """
    checks: list[tuple[str, str, F.Column]] = []
    types = dict(df.dtypes)
    for c in df.columns:
        if not (table_name == "fact_transaction" and c == "alert_key"):
            checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
        if c in schemas.TEXT_WIDTHS and types[c] == StringType().simpleString():
            checks.append((c, "max_length", F.count_if(F.char_length(F.col(c)) > schemas.TEXT_WIDTHS[c])))
    aggs = [e.alias(f"v{i}") for i, (_, _, e) in enumerate(checks)]
    names = [(c, r) for c, r, _ in checks]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"v{i}").cast("bigint").alias("violations"))
        for i, (c, r) in enumerate(names)
    ])
    out = counts.select(F.inline(rows))
    if table_name == "fact_transaction":
        src = decimal_source if decimal_source is not None else df
        dec = []
        for c, (p, s) in schemas.DECIMAL_RULES.items():
            if c in src.columns:
                v = F.col(c)
                fits = v.try_cast(DecimalType(p, s))
                dec.append((c, F.count_if(v.isNotNull() & fits.isNull())))
        if dec:
            d = src.agg(*[e.alias(f"d{i}") for i, (_, e) in enumerate(dec)])
            d_rows = F.array(*[
                F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit("decimal").alias("rule"), F.col(f"d{i}").cast("bigint").alias("violations"))
                for i, (c, _) in enumerate(dec)
            ])
            out = out.unionByName(d.select(F.inline(d_rows)))
    return out


def foreign_key_counts(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null and orphan counts of fact foreign keys in one pass of left joins.

    ``dims`` maps a fact column to (dimension, dimension key column). Each
    dimension key must be unique, so the joins never add rows.
    """
    f = fact.select(*dims.keys())
    for col, (dim, dim_key) in dims.items():
        hit = dim.select(F.col(dim_key).alias(col), F.lit(True).alias(f"__hit_{col}")).dropDuplicates([col])
        f = f.join(hit, col, "left")
    aggs = []
    for col in dims:
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"n_{col}"))
        aggs.append(F.count_if(F.col(col).isNotNull() & F.col(f"__hit_{col}").isNull()).alias(f"o_{col}"))
    counts = f.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(f"n_{c}").cast("bigint").alias("null_count"), F.col(f"o_{c}").cast("bigint").alias("orphan_count"))
        for c in dims
    ])
    return counts.select(F.inline(rows))


def orphan_count(rows: DataFrame, key: str, target: DataFrame, target_key: str, label: str) -> DataFrame:
    """Null and orphan counts of ``rows[key]`` against ``target[target_key]`` (repeats counted)."""
    hit = target.select(F.col(target_key).alias(key), F.lit(True).alias("__hit")).dropDuplicates([key])
    j = rows.select(key).join(hit, key, "left")
    return j.agg(
        F.lit(label).alias("key_column"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("null_count"),
        F.count_if(F.col(key).isNotNull() & F.col("__hit").isNull()).cast("bigint").alias("orphan_count"),
    )


def empty_like(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)
