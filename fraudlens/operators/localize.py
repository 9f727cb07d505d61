"""Localisation to Canada and pseudonymisation of locations, merchants and amounts.

Every substitute value is a repeatable keyed draw on ``trans_num``: the same
transaction gets the same city, postal code, coordinates and merchant on any
cluster, partitioning or retry. The replacement pools are small fixed tables;
they reach each row through a scalar subquery (computed once, shipped with the
plan) so no join with the transaction table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.functions.expr import col_of, keyed_hash64, keyed_pick, keyed_uniform, np_round

# Letters used in Canadian postal codes (D, F, I, O, Q and U never occur).
POSTAL_LETTERS = "ABCEGHJKLMNPRSTVWXYZ"


def city_pool_array(city_pool: DataFrame) -> Column:
    """The city names, sorted, as one array value."""
    return city_pool.agg(F.array_sort(F.collect_set("city_name")).alias("cities")).scalar()


def merchant_pool_map(merchant_pool: DataFrame) -> Column:
    """``map<category, array<name>>`` of the pool, names sorted within each category."""
    per_cat = merchant_pool.filter(F.col("category").isNotNull() & F.col("merchant_name").isNotNull()).groupBy(
        "category"
    ).agg(F.array_sort(F.collect_set("merchant_name")).alias("names"))
    return per_cat.agg(F.map_from_entries(F.collect_list(F.struct("category", "names"))).alias("pool")).scalar()


def postal_code(key: str | Column, salt: str = "postal") -> Column:
    """``A1A1A1``: six characters alternating letter and digit, from one keyed 64-bit hash.

    Each character takes its own 8-bit field of the hash.
    """
    h = keyed_hash64(key, salt)
    letters = F.lit(POSTAL_LETTERS)
    parts = []
    for i in range(6):
        v = F.shiftright(h, 8 * i).bitwiseAND(0xFF).cast("int")
        if i % 2 == 0:
            parts.append(F.substring(letters, (v % len(POSTAL_LETTERS)) + 1, 1))
        else:
            parts.append((v % 10).cast("string"))
    return F.concat(*parts)


def jitter(base: Column, key: str | Column, salt: str, radius: float) -> Column:
    """``base + U(-radius, radius)``, rounded to 6 dp."""
    u = keyed_uniform(key, salt)
    return np_round(base + (u * 2.0 - 1.0) * F.lit(radius), 6)


def pick_from(arr: Column, key: str | Column, salt: str) -> Column:
    """One element of ``arr`` drawn repeatably; null when the array is null or empty."""
    return F.try_element_at(arr, keyed_pick(key, salt, F.size(arr)) + 1)


def localize(
    df: DataFrame,
    city_pool: DataFrame,
    merchant_pool: DataFrame,
    key: str = "trans_num",
    rate: float = L.USD_TO_CAD,
) -> DataFrame:
    """Add ``city_ca``, ``postal_code``, jittered coordinates, ``dist_km``, ``amount_cad``, ``merchant_ca``.

    Expects a clean ``category`` and a ``province_code``. The pools are
    fixed lists of names, which become values of the plan.
    """
    cities = city_pool_array(city_pool)
    pools = merchant_pool_map(merchant_pool)
    base_lat, base_long = C.province_centroid("province_code")
    names = F.try_element_at(pools, F.col("category"))
    return (
        df.withColumn("city_ca", pick_from(cities, key, "city"))
        .withColumn("postal_code", postal_code(key))
        .withColumn("lat", jitter(base_lat, key, "lat", 2.0))
        .withColumn("long", jitter(base_long, key, "long", 2.0))
        .withColumn("merch_lat", jitter(base_lat, key, "merch_lat", 3.0))
        .withColumn("merch_long", jitter(base_long, key, "merch_long", 3.0))
        .withColumn("dist_km", C.distance_km("lat", "long", "merch_lat", "merch_long"))
        .withColumn("amount_cad", np_round(F.col("amt") * F.lit(rate), 2))
        .withColumn("merchant_ca", F.coalesce(pick_from(names, key, "merchant"), F.lit(L.GENERIC_MERCHANT)))
    )


def merchant_ca(category: str | Column, key: str | Column, merchant_pool: DataFrame) -> Column:
    """The substituted merchant name alone (used by the streaming ingest)."""
    names = F.try_element_at(merchant_pool_map(merchant_pool), col_of(category))
    return F.coalesce(pick_from(names, key, "merchant"), F.lit(L.GENERIC_MERCHANT))
