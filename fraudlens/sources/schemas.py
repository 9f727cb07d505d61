"""Declared schemas of the inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw card-transaction feed, in file order.
CARD_TXNS = _s(
    ("row_id", LongType()),
    ("trans_date_trans_time", TimestampNTZType()),
    ("cc_num", LongType()),
    ("merchant", StringType()),
    ("category", StringType()),
    ("amt", DoubleType()),
    ("first", StringType()),
    ("last", StringType()),
    ("gender", StringType()),
    ("street", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip", StringType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("city_pop", LongType()),
    ("job", StringType()),
    ("dob", StringType()),
    ("trans_num", StringType()),
    ("unix_time", LongType()),
    ("merch_lat", DoubleType()),
    ("merch_long", DoubleType()),
    ("is_fraud", IntegerType()),
)

MODEL_SCORES = _s(
    ("trans_num", StringType()),
    ("run_id", LongType()),
    ("model_version", StringType()),
    ("fraud_prob", DoubleType()),
    ("scored_at", TimestampNTZType()),
)

MERCHANT_POOL = _s(("category", StringType()), ("merchant_name", StringType()))
CITY_POOL = _s(("city_name", StringType()))

DIM_CUSTOMER = _s(
    ("customer_key", LongType()),
    ("cc_num_masked", StringType()),
    ("age_group", StringType()),
    ("gender", StringType()),
    ("province_code", StringType()),
    ("city_ca", StringType()),
    ("postal_code", StringType()),
    ("account_type", StringType()),
)

DIM_MERCHANT = _s(
    ("merchant_key", LongType()),
    ("merchant_ca", StringType()),
    ("category", StringType()),
    ("province_code", StringType()),
    ("city_ca", StringType()),
    ("is_high_risk_category", IntegerType()),
)

DIM_DATE = _s(
    ("date_key", IntegerType()),
    ("full_date", DateType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("month_num", IntegerType()),
    ("month_name", StringType()),
    ("week_of_year", IntegerType()),
    ("day_of_week", IntegerType()),
    ("day_name", StringType()),
    ("is_weekend", IntegerType()),
    ("is_holiday_ca", IntegerType()),
)

DIM_ALERT_TYPE = _s(
    ("alert_key", LongType()),
    ("fraud_type", StringType()),
    ("fraud_label", StringType()),
    ("severity", StringType()),
    ("description", StringType()),
)

FACT_TRANSACTION = _s(
    ("transaction_key", LongType()),
    ("customer_key", LongType()),
    ("merchant_key", LongType()),
    ("date_key", IntegerType()),
    ("alert_key", LongType()),
    ("trans_num", StringType()),
    ("amount_cad", DecimalType(10, 2)),
    ("is_fraud", IntegerType()),
    ("fraud_score", DecimalType(5, 2)),
    ("transaction_type", StringType()),
    ("transaction_hour", IntegerType()),
    ("is_weekend", IntegerType()),
    ("amount_zscore", DecimalType(8, 4)),
    ("created_at", TimestampNTZType()),
    ("risk_tier", StringType()),
)

ML_PREDICTIONS = _s(
    ("prediction_id", LongType()),
    ("trans_num", StringType()),
    ("is_fraud", IntegerType()),
    ("ml_fraud_prob", DecimalType(8, 6)),
    ("ml_fraud_flag", IntegerType()),
    ("ml_risk_tier", StringType()),
    ("model_version", StringType()),
    ("scored_at", TimestampNTZType()),
)

# Score rows that were set aside, with the reason.
ML_QUARANTINE = _s(
    ("run_id", LongType()),
    ("trans_num", StringType()),
    ("fraud_prob", DoubleType()),
    ("reason", StringType()),
    ("model_version", StringType()),
)

PREDICTION_TABLES = {"ml_predictions": ML_PREDICTIONS, "ml_quarantine": ML_QUARANTINE}

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_merchant": DIM_MERCHANT,
    "dim_date": DIM_DATE,
    "dim_alert_type": DIM_ALERT_TYPE,
    "fact_transaction": FACT_TRANSACTION,
}

# Primary key of each star table.
STAR_KEYS = {
    "dim_customer": "customer_key",
    "dim_merchant": "merchant_key",
    "dim_date": "date_key",
    "dim_alert_type": "alert_key",
    "fact_transaction": "transaction_key",
}

# Maximum text width of the warehouse columns, in characters.
TEXT_WIDTHS = {
    "cc_num_masked": 64, "age_group": 10, "gender": 1, "province_code": 2, "city_ca": 60, "postal_code": 7,
    "account_type": 20, "merchant_ca": 100, "category": 40, "month_name": 10, "day_name": 10,
    "fraud_type": 30, "fraud_label": 50, "severity": 10, "description": 200, "trans_num": 50,
    "transaction_type": 20,
}

# Decimal precision rules of the fact's measures.
DECIMAL_RULES = {"amount_cad": (10, 2), "fraud_score": (5, 2), "amount_zscore": (8, 4)}

__all__ = [
    "BooleanType", "CARD_TXNS", "MODEL_SCORES", "MERCHANT_POOL", "CITY_POOL", "STAR_SCHEMAS", "STAR_KEYS",
    "TEXT_WIDTHS", "DECIMAL_RULES", "ML_PREDICTIONS", "PREDICTION_TABLES",
]
