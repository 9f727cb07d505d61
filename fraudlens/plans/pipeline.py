"""The batch pipeline: raw feed -> processed table -> feature table -> star schema.

``prepare_transactions`` and ``engineer_risk_features`` return lazy plans.
``build_star_schema`` materialises the feature table and the five star tables
as Parquet under the session's shared checkpoint folder and returns them read
back from there, which cuts the lineage: reports and models built afterwards
read finished files and never recompute the pipeline.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.functions.expr import np_round
from fraudlens.operators import clean, features, localize, star
from fraudlens.session import configure, join_path, new_work_dir
from fraudlens.sources import tables

log = logging.getLogger(__name__)

PROCESSED_COLUMNS = [
    "transaction_id", "trans_date_trans_time", "trans_num", "category", "gender", "is_fraud", "dob",
    "province_code", "city_tier", "city_ca", "postal_code", "merchant_ca", "lat", "long", "merch_lat",
    "merch_long", "dist_km", "amount_cad", "cc_num_masked", "transaction_hour", "transaction_day",
    "transaction_month", "is_weekend", "time_of_day", "is_amount_outlier", "amount_bin",
]

FEATURE_COLUMNS = [
    "transaction_id", "trans_num", "trans_date_trans_time", "category", "gender", "is_fraud", "province_code",
    "city_tier", "city_ca", "postal_code", "merchant_ca", "lat", "long", "merch_lat", "merch_long", "dist_km",
    "amount_cad", "cc_num_masked", "transaction_hour", "transaction_day", "transaction_month", "is_weekend",
    "time_of_day", "is_amount_outlier", "amount_bin", "age_group", "amount_zscore", "fraud_type",
    "fraud_score", "risk_tier",
]

RISK_REQUIRED = ["cc_num_masked", "amount_cad", "dob", "category", "is_fraud", "time_of_day", "dist_km", "city_tier", "is_weekend"]


def kept_transactions(raw: DataFrame, materialize: bool = False) -> DataFrame:
    """First record per ``trans_num`` (lowest ``row_id``), numbered 0.. in ``row_id`` order.

    With ``materialize`` the de-duplicated rows are written once as Parquet
    under the checkpoint folder, so the statistics computed from them later
    (id range, amount quartiles, per-card figures) read single columns of that
    copy instead of repeating the de-duplication shuffle of the raw feed.
    """
    kept = clean.dedup_keep_first(raw, "trans_num", "row_id")
    if materialize:
        path = new_work_dir(raw.sparkSession, "kept-transactions")
        kept.write.parquet(path)
        kept = raw.sparkSession.read.schema(kept.schema).parquet(path)
    return clean.add_transaction_id(kept, "row_id", ids=kept.select("row_id") if materialize else raw.select("row_id"))


def clean_transactions(kept: DataFrame) -> DataFrame:
    """Normalised text plus province and city tier, raw columns still present."""
    return (
        clean.normalize_columns(kept)
        .withColumn("province_code", C.province_code("state"))
        .withColumn("city_tier", C.city_tier("city_pop"))
    )


def prepare_frame(raw: DataFrame, city_pool: DataFrame, merchant_pool: DataFrame) -> DataFrame:
    """Raw feed to the 26-column processed table (lazy)."""
    clean.require_columns(raw, ["row_id", "trans_num", "trans_date_trans_time", "cc_num", "amt", "is_fraud"], "prepare")
    # Names, addresses and raw coordinates are dropped before the rows are shuffled and written.
    needed = clean.drop_sensitive_columns(raw, set(clean.SENSITIVE_COLUMNS) - {"row_id", "state", "city_pop"})
    kept = kept_transactions(needed, materialize=True)
    cleaned = clean.drop_sensitive_columns(clean_transactions(kept))
    localized = localize.localize(cleaned, city_pool, merchant_pool, key="trans_num")
    # The outlier quartiles only need the kept amounts, not the numbered, localised rows.
    amounts = kept.select(np_round(F.col("amt") * F.lit(L.USD_TO_CAD), 2).alias("amount_cad"))
    featured = features.base_features(localized, amounts)
    return clean.drop_sensitive_columns(featured, clean.REPLACED_COLUMNS).select(*PROCESSED_COLUMNS)


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed transactions: de-duplicated, cleaned, localised and pseudonymised."""
    configure(spark)
    return prepare_frame(tables.card_txns(spark, data_dir), tables.city_pool(spark, data_dir), tables.merchant_pool(spark, data_dir))


def risk_features(processed: DataFrame, card_stats: DataFrame | None = None) -> DataFrame:
    """Processed table to the 30-column feature table (lazy); ``card_stats`` as for ``add_amount_zscore``."""
    clean.require_columns(processed, RISK_REQUIRED, "engineer_risk_features")
    out = features.add_age_group(processed)
    out = features.add_amount_zscore(out, stats=card_stats)
    out = features.add_fraud_type(out)
    out = features.add_fraud_score(out)
    out = features.add_risk_tier(out)
    return out.select(*FEATURE_COLUMNS)


def engineer_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table: age group, per-card z-score, fraud type, rule score and tier."""
    return risk_features(prepare_transactions(spark, data_dir))


# Largest dimension (rows) that reports broadcast; the bounded dimensions
# (dates, alert types, merchants from a fixed pool) stay far below it.
BROADCAST_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class Star:
    """Finished tables of one pipeline run, read back from Parquet."""

    root: str
    processed: DataFrame
    card_stats: DataFrame
    features: DataFrame
    dim_customer: DataFrame
    dim_merchant: DataFrame
    dim_date: DataFrame
    dim_alert_type: DataFrame
    fact_transaction: DataFrame

    sizes: dict[str, int] | None = None

    def small(self, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """A star table hinted for broadcast when its recorded row count is at most ``max_rows``.

        Larger tables are returned without a hint and joined by shuffle.
        """
        df = self.tables()[name]
        n = (self.sizes or {}).get(name)
        return F.broadcast(df) if n is not None and n <= max_rows else df

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_merchant": self.dim_merchant,
            "dim_date": self.dim_date,
            "dim_alert_type": self.dim_alert_type,
            "fact_transaction": self.fact_transaction,
        }


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_star(spark: SparkSession, processed: DataFrame, root: str) -> Star:
    """Write the processed table, the feature table, the four dimensions and the fact under ``root``."""
    spark_read = spark.read.parquet
    _write(processed, join_path(root, "processed"))
    p = spark_read(join_path(root, "processed"))
    _write(features.card_amount_stats(p), join_path(root, "card_stats"))
    card_stats = spark_read(join_path(root, "card_stats"))
    _write(risk_features(p, card_stats), join_path(root, "features"))
    f = spark_read(join_path(root, "features"))
    _write(star.dim_customer(f), join_path(root, "dim_customer"))
    _write(star.dim_merchant(f), join_path(root, "dim_merchant"))
    _write(star.dim_date(spark), join_path(root, "dim_date"))
    _write(star.dim_alert_type(spark), join_path(root, "dim_alert_type"))
    cust = spark_read(join_path(root, "dim_customer"))
    merch = spark_read(join_path(root, "dim_merchant"))
    alert = spark_read(join_path(root, "dim_alert_type"))
    dupes = alert.groupBy("alert_key").count().filter("count > 1").count()
    if dupes:
        raise ValueError("dim_alert_type has duplicated alert keys")
    _write(star.fact_transaction(f, cust, merch), join_path(root, "fact_transaction"))
    dates = spark_read(join_path(root, "dim_date"))
    sizes = {"dim_customer": cust.count(), "dim_merchant": merch.count(), "dim_date": dates.count(), "dim_alert_type": alert.count()}
    return Star(
        root=root,
        processed=p,
        card_stats=card_stats,
        features=f,
        dim_customer=cust,
        dim_merchant=merch,
        dim_date=dates,
        dim_alert_type=alert,
        fact_transaction=spark_read(join_path(root, "fact_transaction")),
        sizes=sizes,
    )


_BUILT: dict[tuple[str, str], Star] = {}


def star_for(spark: SparkSession, data_dir: str, report: bool = True) -> Star:
    """The star built from ``data_dir`` in this application, building it on first use.

    The build is written once per application and input folder; every later
    report in the same application reads the finished tables.
    """
    configure(spark)
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _BUILT:
        tag = hashlib.md5(data_dir.encode()).hexdigest()[:10]
        root = new_work_dir(spark, f"star-{tag}")
        _BUILT[key] = write_star(spark, prepare_transactions(spark, data_dir), root)
        log.info("star schema for %s written to %s", data_dir, root)
        if report:
            report_build(spark, data_dir)
    return _BUILT[key]


def report_build(spark: SparkSession, data_dir: str) -> dict[str, list]:
    """Log the checks of a pipeline run: input profile, duplicates removed, feature checks, key checks.

    Each is a small aggregate; the results are returned as well as logged.
    """
    from fraudlens.plans import checks, profile  # these modules build on this one

    star = _BUILT[(spark.sparkContext.applicationId, data_dir)]
    raw_rows = tables.card_txns(spark, data_dir).count()
    kept_rows = star.processed.count()
    results = {
        "input_profile": profile.dataset_profile(spark, data_dir).collect(),
        "duplicates_removed": [raw_rows - kept_rows],
        "unmapped_categories": checks.unmapped_categories(spark, data_dir).collect(),
        "label_consistency": checks.label_consistency(spark, data_dir).collect(),
        "range_checks": checks.range_checks(spark, data_dir).collect(),
        "foreign_keys": checks.foreign_key_check(spark, data_dir).collect(),
    }
    for name, rows in results.items():
        log.info("%s: %s", name, [r.asDict() if hasattr(r, "asDict") else r for r in rows])
    return results


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of a freshly built star schema (dimensions written beside it)."""
    return star_for(spark, data_dir).fact_transaction


# DuckDB statement prefix over the raw table ``card_txns``: the kept rows with
# their clean category, province, converted amount and the card's first-row
# province. Reports that do not depend on the pseudonymised draws are checked
# against SQL that starts with these common table expressions.
KEPT_ROWS_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_
    FROM card_txns
),
kept AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS transaction_id, * EXCLUDE (rn_)
    FROM ranked WHERE rn_ = 1
),
txn AS (
    SELECT
        transaction_id, row_id, trans_num, cc_num, is_fraud, dob, city_pop, amt,
        trans_date_trans_time AS ts,
        CAST(trans_date_trans_time AS DATE) AS event_date,
        hour(trans_date_trans_time) AS transaction_hour,
        lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category,
        upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender,
        CASE
            WHEN state IN ('AL','AZ','CO','ID','MT','NM','OK','TX','UT','WY') THEN 'AB'
            WHEN state IN ('AK','CA','HI','NV','OR','WA') THEN 'BC'
            WHEN state IN ('AR','IA','MN','WI') THEN 'MB'
            WHEN state IN ('DE','ME','VT') THEN 'NB'
            WHEN state IN ('NH','RI','SC') THEN 'NS'
            WHEN state IN ('LA','MS') THEN 'QC'
            WHEN state IN ('KS','ND','NE','SD') THEN 'SK'
            ELSE 'ON'
        END AS province_code,
        round_even(amt * CAST(1.37 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS amount_cad
    FROM kept
),
card_first AS (
    SELECT cc_num, arg_min(province_code, transaction_id) AS card_province
    FROM txn GROUP BY cc_num
)
"""


def dim_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per pseudonymised card, attributes of its first transaction."""
    return star_for(spark, data_dir).dim_customer


def dim_merchant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant dimension: one row per substituted merchant name with a high-risk flag."""
    return star_for(spark, data_dir).dim_merchant
