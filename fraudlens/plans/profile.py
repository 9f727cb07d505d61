"""Profiling and diagnostic aggregations of the raw feed and the feature table.

Each result is one or a few aggregate passes; fixed bin and tier lists are
small literal tables left-joined to the counts so empty bins still appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.functions.expr import bucketize, np_round, safe_div
from fraudlens.operators import features as FE
from fraudlens.plans.pipeline import KEPT_ROWS_SQL, star_for
from fraudlens.session import configure
from fraudlens.sources import tables


def _fraud() -> Column:
    return F.col("is_fraud") == 1


def _labels_in_order(spark: SparkSession, labels: list[str], name: str) -> DataFrame:
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], f"{name} string, __o int")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, frauds, fraud rate, null cells and event-time range of the raw feed."""
    configure(spark)
    raw = tables.card_txns(spark, data_dir)
    nulls = sum((F.count_if(F.col(c).isNull()) for c in raw.columns), F.lit(0))
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.count_if(_fraud()).alias("fraud_count"),
        nulls.cast("bigint").alias("null_cells"),
        F.min("trans_date_trans_time").alias("first_time"),
        F.max("trans_date_trans_time").alias("last_time"),
    ).select("rows", "columns", "fraud_count", safe_div("fraud_count", "rows", None).alias("fraud_rate"), "null_cells", "first_time", "last_time")


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column, in table order: type, null count and the value on the lowest ``row_id``."""
    configure(spark)
    raw = tables.card_txns(spark, data_dir)
    types = dict(raw.dtypes)
    first = F.min_by(F.struct(*[F.col(c).cast("string").alias(c) for c in raw.columns]), F.col("row_id"))
    agg = raw.agg(first.alias("__first"), *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(raw.columns)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"), F.col("__first")[c].alias("first_value"),
        )
        for i, c in enumerate(raw.columns)
    ])
    return agg.select(F.inline(rows))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each amount bin over kept rows, in bin order with nan last."""
    feats = star_for(spark, data_dir).processed
    total = feats.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    per = feats.groupBy("amount_bin").agg(F.count(F.lit(1)).alias("rows"))
    order = _labels_in_order(spark, L.AMOUNT_LABELS + ["nan"], "amount_bin")
    return (
        per.join(order, "amount_bin", "left")
        .select("amount_bin", "rows", (F.col("rows") / total).alias("share"), F.coalesce("__o", F.lit(99)).alias("__o"))
        .orderBy("__o", "amount_bin")
        .drop("__o")
    )


DESCRIBE_COLUMNS = ["amount_cad", "amount_zscore", "transaction_hour"]


def describe_numeric(spark: SparkSession, data_dir: str, columns: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, overall and by label.

    The columns are stacked into one long value column so all statistics come
    from one grouped aggregate; the exact quartiles hold one count per distinct
    value, which these two-decimal and small-domain columns keep bounded.
    """
    feats = star_for(spark, data_dir).features
    stacked = feats.select(
        F.col("is_fraud"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])),
    )
    grouped = stacked.select(
        "column_name", "v",
        F.explode(F.array(F.lit("all"), F.when(_fraud(), F.lit("fraud")).otherwise(F.lit("legit")))).alias("label_group"),
    )
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = grouped.groupBy("column_name", "label_group").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), q.alias("__q"), F.max("v").alias("max"),
    )
    col_order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    grp_order = F.array_position(F.array(F.lit("all"), F.lit("fraud"), F.lit("legit")), F.col("label_group"))
    return out.select(
        "column_name", "label_group", "count", "mean", "std", "min",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"), "max",
    ).orderBy(col_order, grp_order)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cards and distinct trimmed merchant names of the raw feed."""
    configure(spark)
    raw = tables.card_txns(spark, data_dir)
    return raw.agg(
        F.count_distinct("cc_num").alias("cards"),
        F.count_distinct(C.strip_ws("merchant")).alias("merchants"),
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct cards and merchants (relative error ``rsd``)."""
    configure(spark)
    raw = tables.card_txns(spark, data_dir)
    return raw.agg(
        F.approx_count_distinct("cc_num", rsd).alias("cards"),
        F.approx_count_distinct(C.strip_ws("merchant"), rsd).alias("merchants"),
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median, q3 and p99 of converted amounts (rank error about 1 / accuracy)."""
    amounts = star_for(spark, data_dir).processed.select("amount_cad")
    q = F.percentile_approx("amount_cad", [0.25, 0.5, 0.75, 0.99], accuracy)
    return amounts.agg(q.alias("q")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), F.col("q")[3].alias("p99")
    )


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of age group by fraud label."""
    feats = star_for(spark, data_dir).features
    return (
        feats.groupBy("age_group")
        .agg(F.count_if(F.col("is_fraud") == 0).alias("legit"), F.count_if(_fraud()).alias("fraud"))
        .orderBy("age_group")
    )


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null category: the merchant name of its first row in transaction order."""
    rows = star_for(spark, data_dir).processed.filter(F.col("category").isNotNull() & F.col("merchant_ca").isNotNull())
    return rows.groupBy("category").agg(F.min_by("merchant_ca", "transaction_id").alias("merchant_ca")).orderBy("category")


def outlier_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier bounds of converted amounts and the frauds they capture."""
    rows = star_for(spark, data_dir).processed.select("amount_cad", "is_fraud")
    bounds = FE.outlier_bounds(FE.amount_quartiles(rows))
    lower, upper = bounds.select("lower_bound").scalar(), bounds.select("upper_bound").scalar()
    flag = FE.outlier_flag(F.col("amount_cad"), lower, upper) == 1
    counts = rows.agg(
        F.count_if(flag).alias("outliers"), F.count_if(_fraud()).alias("frauds"), F.count_if(flag & _fraud()).alias("fraud_outliers")
    )
    return bounds.select(
        "q1", "q3", "iqr", "lower_bound", "upper_bound",
        *[counts.select(c).scalar().alias(c) for c in ("outliers", "frauds", "fraud_outliers")],
    ).select(
        "*", safe_div(F.col("fraud_outliers") * 100.0, F.col("frauds")).alias("fraud_capture_pct")
    )


def fraud_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds, transactions and percent fraud rate (3 dp) per age group."""
    feats = star_for(spark, data_dir).features
    return (
        feats.groupBy("age_group")
        .agg(F.count_if(_fraud()).alias("frauds"), F.count(F.lit(1)).alias("total"))
        .select("age_group", "frauds", "total", np_round(F.col("frauds") * 100.0 / F.col("total"), 3).alias("fraud_rate_pct"))
        .orderBy("age_group")
    )


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median z-score of frauds and legitimate rows, and the gap in means."""
    feats = star_for(spark, data_dir).features
    z = F.col("amount_zscore")
    return feats.agg(
        F.avg(F.when(F.col("is_fraud") == 0, z)).alias("legit_mean"),
        F.avg(F.when(_fraud(), z)).alias("fraud_mean"),
        F.median(F.when(F.col("is_fraud") == 0, z)).alias("legit_median"),
        F.median(F.when(_fraud(), z)).alias("fraud_median"),
    ).select("*", (F.col("fraud_mean") - F.col("legit_mean")).alias("mean_gap"))


def _histogram(df: DataFrame, value: Column, edges: list[float], labels: list[str], with_frauds: bool) -> DataFrame:
    spark = df.sparkSession
    binned = df.select(bucketize(value, edges, labels, include_lowest=True, default=None).alias("bin"), "is_fraud")
    aggs = [F.count(F.lit(1)).alias("rows")] + ([F.count_if(_fraud()).alias("frauds")] if with_frauds else [])
    per = binned.groupBy("bin").agg(*aggs)
    total = df.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    order = _labels_in_order(spark, labels, "bin")
    cols = [
        "bin", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        safe_div(F.coalesce("rows", F.lit(0)) * 100.0, total).alias("share_pct"),
    ]
    if with_frauds:
        cols.append(F.coalesce("frauds", F.lit(0)).cast("bigint").alias("frauds"))
    return order.join(per, "bin", "left").select(*cols, "__o").orderBy("__o").drop("__o")


def zscore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of the per-card amount z-score in five fixed bins, empty bins kept."""
    feats = star_for(spark, data_dir).features
    return _histogram(feats, F.col("amount_zscore"), L.ZSCORE_EDGES, L.ZSCORE_LABELS, with_frauds=False)


SCORE_BIN_EDGES = [float(10 * i) for i in range(11)]
SCORE_BIN_LABELS = [f"{10 * i}-{10 * (i + 1)}" for i in range(10)]


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and frauds of the rule score in ten bins of width 10, empty bins kept."""
    feats = star_for(spark, data_dir).features
    return _histogram(feats, F.col("fraud_score"), SCORE_BIN_EDGES, SCORE_BIN_LABELS, with_frauds=True)


def score_label_correlation(spark: SparkSession, data_dir: str, bar: float = 0.1) -> DataFrame:
    """Pearson r between the rule score and the label (null if either is constant), and r > bar."""
    feats = star_for(spark, data_dir).features
    x, y = F.col("fraud_score").cast("double"), F.col("is_fraud").cast("double")
    agg = feats.agg(F.covar_samp(x, y).alias("cov"), F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return agg.select(r.alias("r")).select("r", F.coalesce(F.col("r") > bar, F.lit(False)).alias("passes"))


def tier_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule tier (LOW, MEDIUM, HIGH always; UNKNOWN if present): rows, shares, frauds, rate."""
    feats = star_for(spark, data_dir).features
    per = feats.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("rows"), F.count_if(_fraud()).alias("frauds"))
    tot = feats.agg(F.count(F.lit(1)).alias("n"), F.count_if(_fraud()).alias("f"))
    n, f = tot.select("n").scalar(), tot.select("f").scalar()
    order = _labels_in_order(spark, L.RISK_TIER_LABELS + ["UNKNOWN"], "risk_tier")
    rows, frauds = F.coalesce("rows", F.lit(0)), F.coalesce("frauds", F.lit(0))
    return (
        order.join(per, "risk_tier", "left")
        .filter((F.col("risk_tier") != "UNKNOWN") | F.col("rows").isNotNull())
        .select(
            "risk_tier", rows.cast("bigint").alias("rows"), safe_div(rows * 100.0, n).alias("share_pct"),
            frauds.cast("bigint").alias("frauds"), safe_div(frauds * 100.0, f).alias("fraud_share_pct"),
            safe_div(frauds * 100.0, rows).alias("fraud_rate_pct"), "__o",
        )
        .orderBy("__o")
        .drop("__o")
    )


def high_tier_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the HIGH rule tier and HIGH alerts read per fraud found."""
    feats = star_for(spark, data_dir).features
    high = F.col("risk_tier") == "HIGH"
    agg = feats.agg(F.count_if(high).alias("high_rows"), F.count_if(high & _fraud()).alias("high_frauds"))
    return agg.select(
        "high_rows", "high_frauds",
        safe_div(F.col("high_frauds") * 100.0, F.col("high_rows")).alias("precision_pct"),
        F.when(F.col("high_frauds") > 0, F.floor(F.col("high_rows") / F.col("high_frauds"))).cast("bigint").alias("review_ratio"),
    )


def tier_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, mean, max (2 dp) and count of the rule score per tier present."""
    feats = star_for(spark, data_dir).features
    order = F.array_position(F.array(*[F.lit(t) for t in L.RISK_TIER_LABELS + ["UNKNOWN"]]), F.col("risk_tier"))
    return (
        feats.groupBy("risk_tier")
        .agg(
            np_round(F.min("fraud_score"), 2).alias("min_score"), np_round(F.avg("fraud_score"), 2).alias("mean_score"),
            np_round(F.max("fraud_score"), 2).alias("max_score"), F.count(F.lit(1)).alias("rows"),
        )
        .orderBy(order)
    )


def score_component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean of the five score components and of age, distance and amount."""
    star = star_for(spark, data_dir)
    p = star.processed
    p99 = FE.distance_p99(p)
    feats = star.features.select("trans_num", "amount_zscore", "time_of_day", "dist_km", "city_tier", "is_weekend", "amount_cad")
    comps = FE.score_components(feats, p99).join(p.select("trans_num", C.age_years("dob").alias("age")), "trans_num", "inner")
    measures = [
        ("amount", "score_amount"), ("time", "score_time"), ("distance", "score_distance"), ("city", "score_city"),
        ("weekend", "score_weekend"), ("age", "age"), ("dist_km", "dist_km"), ("amount_cad", "amount_cad"),
    ]
    long = comps.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("v")) for m, c in measures])))
    order = F.array_position(F.array(*[F.lit(m) for m, _ in measures]), F.col("measure"))
    return long.groupBy("measure").agg(F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean")).orderBy(order)


def fraud_type_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud counts per (fraud type, clean category), largest first."""
    feats = star_for(spark, data_dir).features.filter(_fraud())
    return (
        feats.groupBy("fraud_type", "category")
        .agg(F.count(F.lit(1)).alias("frauds"))
        .orderBy(F.desc("frauds"), "fraud_type", F.asc_nulls_first("category"))
    )


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, fraud rate and legitimate transactions per fraud."""
    feats = star_for(spark, data_dir).processed
    agg = feats.agg(F.count_if(F.col("is_fraud") == 0).alias("legit"), F.count_if(_fraud()).alias("fraud"))
    return agg.select(
        "legit", "fraud", safe_div(F.col("fraud") * 100.0, F.col("legit") + F.col("fraud")).alias("fraud_rate_pct"),
        F.when(F.col("fraud") > 0, F.floor(F.col("legit") / F.col("fraud"))).cast("bigint").alias("legit_per_fraud"),
    )


# DuckDB statements for the fixed profiling results.
DATASET_PROFILE_SQL = """
SELECT count(*)::BIGINT AS rows, 23 AS columns, sum(is_fraud)::BIGINT AS fraud_count, sum(is_fraud) / count(*) AS fraud_rate,
       (SELECT sum(n) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM card_txns) ON COLUMNS(*) INTO NAME c VALUE n))::BIGINT AS null_cells,
       min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time
FROM card_txns
"""

DISTINCT_COUNTS_SQL = r"""
SELECT count(DISTINCT cc_num)::BIGINT AS cards, count(DISTINCT regexp_replace(merchant, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))::BIGINT AS merchants
FROM card_txns
"""

_AMOUNT_BIN_SQL = """CASE WHEN amount_cad > 0 AND amount_cad <= 20 THEN '$0-20' WHEN amount_cad > 20 AND amount_cad <= 50 THEN '$20-50'
     WHEN amount_cad > 50 AND amount_cad <= 100 THEN '$50-100' WHEN amount_cad > 100 AND amount_cad <= 200 THEN '$100-200'
     WHEN amount_cad > 200 AND amount_cad <= 500 THEN '$200-500' WHEN amount_cad > 500 THEN '$500+' ELSE 'nan' END"""

VALUE_COUNTS_SQL = KEPT_ROWS_SQL + f"""
, b AS (SELECT {_AMOUNT_BIN_SQL} AS amount_bin FROM txn)
SELECT amount_bin, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM b) AS share
FROM b GROUP BY amount_bin
ORDER BY list_position(['$0-20','$20-50','$50-100','$100-200','$200-500','$500+','nan'], amount_bin)
"""

_AGED_SQL = KEPT_ROWS_SQL + r"""
, aged AS (
    SELECT *, trunc((DATE '2020-12-31' - CASE WHEN regexp_matches(dob, '^\d{4}-\d{2}-\d{2}$')
                                         THEN try_strptime(dob, '%Y-%m-%d')::DATE END) / 365.25) AS age
    FROM txn
),
grouped AS (
    SELECT *, CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
                   WHEN age > 35 AND age <= 50 THEN '36-50' WHEN age > 50 AND age <= 65 THEN '51-65'
                   WHEN age > 65 AND age <= 120 THEN '65+' ELSE 'nan' END AS age_group
    FROM aged
),
card AS (SELECT cc_num, avg(amount_cad) AS m, stddev_samp(amount_cad) AS sd FROM txn GROUP BY cc_num),
z AS (
    SELECT g.*, greatest(-3.0, least(3.0, round_even(coalesce(CASE WHEN card.sd > 0 THEN (amount_cad - card.m) / card.sd END, 0) * 10000.0, 0) / 10000.0)) AS amount_zscore
    FROM grouped g JOIN card USING (cc_num)
)
"""

CROSSTAB_SQL = _AGED_SQL + """
SELECT age_group, count(*) FILTER (WHERE is_fraud = 0) AS legit, count(*) FILTER (WHERE is_fraud = 1) AS fraud
FROM grouped GROUP BY age_group ORDER BY age_group
"""

FRAUD_RATE_BY_AGE_SQL = _AGED_SQL + """
SELECT age_group, sum(is_fraud)::BIGINT AS frauds, count(*)::BIGINT AS total,
       round_even(sum(is_fraud) * 100.0 / count(*) * 1000.0, 0) / 1000.0 AS fraud_rate_pct
FROM grouped GROUP BY age_group ORDER BY age_group
"""

CLASS_SEPARATION_SQL = _AGED_SQL + """
SELECT avg(amount_zscore) FILTER (WHERE is_fraud = 0) AS legit_mean, avg(amount_zscore) FILTER (WHERE is_fraud = 1) AS fraud_mean,
       median(amount_zscore) FILTER (WHERE is_fraud = 0) AS legit_median, median(amount_zscore) FILTER (WHERE is_fraud = 1) AS fraud_median,
       avg(amount_zscore) FILTER (WHERE is_fraud = 1) - avg(amount_zscore) FILTER (WHERE is_fraud = 0) AS mean_gap
FROM z
"""

ZSCORE_HISTOGRAM_SQL = _AGED_SQL + """
, bins AS (SELECT * FROM (VALUES ('< -1', -3.01, -1.0, 0), ('-1 to 0', -1.0, 0.0, 1), ('0 to 1', 0.0, 1.0, 2),
                                  ('1 to 2', 1.0, 2.0, 3), ('2 to 3', 2.0, 3.01, 4)) t(bin, lo, hi, o))
SELECT bin, count(z.amount_zscore)::BIGINT AS rows, 100.0 * count(z.amount_zscore) / (SELECT count(*) FROM z) AS share_pct
FROM bins LEFT JOIN z ON (z.amount_zscore > lo OR (o = 0 AND z.amount_zscore >= lo)) AND z.amount_zscore <= hi
GROUP BY bin, o ORDER BY o
"""

DESCRIBE_NUMERIC_SQL = _AGED_SQL + """
, long AS (
    SELECT 'amount_cad' AS column_name, 1 AS co, is_fraud, amount_cad::DOUBLE AS v FROM z
    UNION ALL SELECT 'amount_zscore', 2, is_fraud, amount_zscore::DOUBLE FROM z
    UNION ALL SELECT 'transaction_hour', 3, is_fraud, transaction_hour::DOUBLE FROM z
),
g AS (
    SELECT column_name, co, 'all' AS label_group, 1 AS go, v FROM long
    UNION ALL SELECT column_name, co, CASE WHEN is_fraud = 1 THEN 'fraud' ELSE 'legit' END,
                     CASE WHEN is_fraud = 1 THEN 2 ELSE 3 END, v FROM long
)
SELECT column_name, label_group, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM g GROUP BY column_name, co, label_group, go ORDER BY co, go
"""

OUTLIER_CAPTURE_SQL = KEPT_ROWS_SQL + """
, q AS (SELECT quantile_cont(amount_cad, 0.25) AS q1, quantile_cont(amount_cad, 0.75) AS q3 FROM txn),
b AS (SELECT q1, q3, q3 - q1 AS iqr, greatest(0.0, q1 - 1.5 * (q3 - q1)) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q),
c AS (
    SELECT count(*) FILTER (WHERE amount_cad < lower_bound OR amount_cad > upper_bound) AS outliers,
           count(*) FILTER (WHERE is_fraud = 1) AS frauds,
           count(*) FILTER (WHERE is_fraud = 1 AND (amount_cad < lower_bound OR amount_cad > upper_bound)) AS fraud_outliers
    FROM txn, b
)
SELECT b.*, c.outliers, c.frauds, c.fraud_outliers,
       CASE WHEN c.frauds > 0 THEN 100.0 * c.fraud_outliers / c.frauds ELSE 0 END AS fraud_capture_pct
FROM b, c
"""

FRAUD_TYPE_BY_CATEGORY_SQL = KEPT_ROWS_SQL + """
SELECT CASE
        WHEN category IN ('shopping_net','misc_net','grocery_net') THEN 'card_not_present'
        WHEN category IN ('grocery_pos','gas_transport','misc_pos') THEN 'atm_skimming'
        WHEN category IN ('shopping_pos','food_dining','entertainment','kids_pets') THEN 'identity_theft'
        WHEN category IN ('home','travel','health_fitness','personal_care') THEN 'account_takeover'
        ELSE 'other_fraud' END AS fraud_type,
       category, count(*)::BIGINT AS frauds
FROM txn WHERE is_fraud = 1
GROUP BY 1, 2 ORDER BY frauds DESC, fraud_type, category NULLS FIRST
"""

CLASS_IMBALANCE_SQL = KEPT_ROWS_SQL + """
SELECT count(*) FILTER (WHERE is_fraud = 0) AS legit, count(*) FILTER (WHERE is_fraud = 1) AS fraud,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) > 0
            THEN floor(count(*) FILTER (WHERE is_fraud = 0) / count(*) FILTER (WHERE is_fraud = 1)) END::BIGINT AS legit_per_fraud
FROM txn
"""
