"""Boundary cases of the row-level functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions.expr import np_round, pct_rate
from fraudlens.operators import features as FE
from fraudlens.operators.clean import dedup_keep_first, require_columns
from fraudlens.operators.indexing import dense_index
from fraudlens.operators.star import dim_date, dim_merchant


def col_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_province_mapping(spark):
    assert col_values(spark, ["CA", "ZZ", None, "ca", "TX", "LA"], "string", C.province_code) == ["BC", "ON", "ON", "ON", "AB", "QC"]


def test_city_tier_edges(spark):
    got = col_values(spark, [29999, 30000, 100000, 1000000, None], "bigint", C.city_tier)
    assert got == ["Small Town", "Mid City", "Large City", "Metro", "Small Town"]


def test_time_of_day_edges(spark):
    got = col_values(spark, [5, 6, 12, 18, 24], "int", C.time_of_day)
    assert got == ["Late Night", "Morning", "Afternoon", "Evening", "Unknown"]


def test_amount_conversion_rounds_half_even(spark):
    got = col_values(spark, [0.50, 2.50, 100.0], "double", lambda c: np_round(c * 1.37, 2))
    assert got == [0.68, 3.42, 137.0]


def test_distance(spark):
    df = spark.createDataFrame([(60.0, 0.0, 61.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(C.distance_km("a", "b", "c", "d")).collect()[0][0] == pytest.approx(124.10, abs=1e-9)


def test_amount_bin_edges(spark):
    got = col_values(spark, [0.0, 20.0, 20.01, 500.0, 500.01, None, -1.0], "double", C.amount_bin)
    assert got == ["nan", "$0-20", "$20-50", "$200-500", "$500+", "nan", "nan"]


def test_age_group_edges(spark):
    got = col_values(spark, [0, 15, 25, 26, 65, 66, 121, None], "int", C.age_group)
    assert got == ["nan", "18-25", "18-25", "26-35", "51-65", "65+", "nan", "nan"]


def test_birth_date_parsing(spark):
    # Made-up birth dates, valid and invalid.
    dobs = ["1980-01-01", "unknown", "", "1899-02-30", "0000-00-00", "03/14/1981", None]
    got = col_values(spark, dobs, "string", C.parse_dob)
    assert got == [dt.date(1980, 1, 1), None, None, None, None, None, None]


def test_outlier_bounds(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "amount_cad double")
    b = FE.outlier_bounds(FE.amount_quartiles(df)).collect()[0]
    assert (b["q1"], b["q3"], b["lower_bound"], b["upper_bound"]) == (1.75, 4.75, 0.0, 9.25)
    flags = FE.add_outlier_flag(df).orderBy("amount_cad").select("is_amount_outlier").collect()
    assert [r[0] for r in flags] == [0, 0, 0, 1]


def test_written_card_stats_spare_moving_the_transactions(spark, tmp_path):
    rows = spark.range(20_000).select((F.col("id") % 5).cast("string").alias("cc_num_masked"), (F.col("id") * 1.5).alias("amount_cad"))
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    FE.card_amount_stats(rows).coalesce(1).write.parquet(str(tmp_path / "stats"))
    stats = spark.read.parquet(str(tmp_path / "stats"))
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "20000")
    try:
        out = FE.add_amount_zscore(rows, stats=stats)
        assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        assert out.exceptAll(FE.add_amount_zscore(rows)).count() == 0
    finally:
        spark.conf.set(key, before)


def test_zscore_cases(spark):
    rows = [("a", 10.0), ("a", 20.0), ("a", 30.0), ("b", 5.0), ("c", 7.0), ("c", 7.0)]
    df = spark.createDataFrame(rows, "cc_num_masked string, amount_cad double")
    got = {(r[0], r[1]): r[2] for r in FE.add_amount_zscore(df).select("cc_num_masked", "amount_cad", "amount_zscore").collect()}
    assert got[("a", 10.0)] == -1.0 and got[("a", 20.0)] == 0.0 and got[("a", 30.0)] == 1.0
    assert got[("b", 5.0)] == 0.0 and got[("c", 7.0)] == 0.0


def test_fraud_type(spark):
    df = spark.createDataFrame([("prepaid_topup", 1), ("prepaid_topup", 0), (None, 1), ("misc_net", 1)], "category string, is_fraud int")
    assert [r[0] for r in df.select(C.fraud_type()).collect()] == ["other_fraud", "none", "other_fraud", "card_not_present"]


def _score(spark, z, tod, dist, p99, tier, weekend):
    df = spark.createDataFrame([(z, tod, dist, tier, weekend)], "amount_zscore double, time_of_day string, dist_km double, city_tier string, is_weekend int")
    comps = FE.score_components(df, F.lit(p99))
    return comps.select(C.fraud_score(*[F.col(c) for c in FE.SCORE_COMPONENTS])).collect()[0][0]


def test_fraud_score_worked_examples(spark):
    assert _score(spark, 3.0, "Late Night", 80.0, 80.0, "Metro", 1) == 100.0
    assert _score(spark, -1.0, "Afternoon", 0.0, 80.0, "Small Town", 0) == 4.5
    assert _score(spark, 0.0, "Morning", 10.0, 0.0, "Mid City", 0) == 9.0


def test_risk_tiers(spark):
    got = col_values(spark, [0.0, 33.0, 33.01, 66.0, 66.01, None], "double", C.risk_tier)
    assert got == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "UNKNOWN"]


def test_model_tiers(spark):
    got = col_values(spark, [0.0, 0.30, 0.50, 0.60, 0.61], "double", C.ml_risk_tier)
    assert got == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_dedup_keeps_lowest_row_id(spark):
    df = spark.createDataFrame([("t1", 5, 10.0), ("t1", 2, 99.0), ("t1", 2, 99.0), ("t2", 7, 1.0)], "trans_num string, row_id bigint, amt double")
    got = {r["trans_num"]: (r["row_id"], r["amt"]) for r in dedup_keep_first(df).collect()}
    assert got == {"t1": (2, 99.0), "t2": (7, 1.0)}


def test_dense_index_is_gap_free_in_order(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "k").repartition(7)
    out = dense_index(df, ["k"], F.floor(F.col("k") / 97), "i").orderBy("k").collect()
    assert [r["i"] for r in out] == list(range(len(out)))


def test_date_dimension(spark):
    d = dim_date(spark)
    assert d.count() == 538
    assert d.filter("is_weekend = 1").count() == 154
    assert d.filter("is_holiday_ca = 1").count() == 6
    r = d.filter("full_date = DATE'2019-12-30'").collect()[0]
    assert (r["year"], r["week_of_year"], r["day_of_week"], r["day_name"], r["month_name"]) == (2019, 1, 1, "Monday", "December")


def test_merchant_under_two_categories_gets_first(spark):
    rows = [(0, "Shared Name", "shopping_net", "ON", "X"), (1, "Shared Name", "misc_net", "BC", "Y"), (2, "Other", "home", "AB", "Z")]
    f = spark.createDataFrame(rows, "transaction_id bigint, merchant_ca string, category string, province_code string, city_ca string")
    got = {r["merchant_ca"]: (r["merchant_key"], r["category"], r["is_high_risk_category"]) for r in dim_merchant(f).collect()}
    assert got == {"Shared Name": (1, "shopping_net", 1), "Other": (2, "home", 0)}


def test_required_columns_are_listed(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError, match=r"\['b', 'c'\]"):
        require_columns(df, ["a", "b", "c"], "here")


def test_rates_are_rounded_once(spark):
    rows = spark.createDataFrame([(227, 40177), (1, 200), (1, 8), (0, 5), (3, 0), (7, 7)], "f int, n int")
    assert [str(r[0]) for r in rows.select(pct_rate("f", "n")).collect()] == ["0.56", "0.50", "12.50", "0.00", "None", "100.00"]
