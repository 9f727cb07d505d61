"""Row-level feature expressions: provinces, tiers, bins, types and the rule score.

Each function maps input columns to one output column with built-in Spark
expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions import lookups as L
from fraudlens.functions.expr import bucketize, clip, col_of, map_literal, np_round


# White space of any script at either end, no-break spaces included.
OUTER_SPACE = r"(?U)^\s+|\s+\z"


def strip_ws(c: str | Column) -> Column:
    """Trim surrounding white space of any kind; ``trim`` alone keeps tabs."""
    return F.regexp_replace(col_of(c), OUTER_SPACE, "")


def clean_text_lower(c: str | Column) -> Column:
    """Trim surrounding white space of any kind and lower-case."""
    return F.lower(strip_ws(c))


def clean_gender(c: str | Column = "gender") -> Column:
    return F.upper(strip_ws(c))


def province_code(state: str | Column = "state") -> Column:
    """Province from the exact state text; anything unmapped is ON."""
    return F.coalesce(F.try_element_at(map_literal(L.STATE_TO_PROVINCE), col_of(state)), F.lit(L.DEFAULT_PROVINCE))


def province_centroid(province: str | Column = "province_code") -> tuple[Column, Column]:
    lat = {p: c[0] for p, c in L.PROVINCE_CENTROIDS.items()}
    lon = {p: c[1] for p, c in L.PROVINCE_CENTROIDS.items()}
    p = col_of(province)
    return (
        F.coalesce(F.try_element_at(map_literal(lat), p), F.lit(L.DEFAULT_CENTROID[0])),
        F.coalesce(F.try_element_at(map_literal(lon), p), F.lit(L.DEFAULT_CENTROID[1])),
    )


def city_tier(pop: str | Column = "city_pop") -> Column:
    x = col_of(pop)
    expr = None
    for bound, label in L.CITY_TIERS:
        expr = F.when(x >= bound, label) if expr is None else expr.when(x >= bound, label)
    return expr.otherwise(L.SMALL_TOWN)


def time_of_day(hour: str | Column = "transaction_hour") -> Column:
    h = col_of(hour)
    return (
        F.when(h.between(0, 5), "Late Night")
        .when(h.between(6, 11), "Morning")
        .when(h.between(12, 17), "Afternoon")
        .when(h.between(18, 23), "Evening")
        .otherwise("Unknown")
    )


def day_name(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "EEEE")


def month_name(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "MMMM")


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday or Sunday (``weekday`` is 0 for Monday)."""
    return F.when(F.weekday(col_of(ts)) >= 5, 1).otherwise(0)


def day_of_week_iso(ts: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col_of(ts)) + 1).cast("int")


def amount_bin(amount: str | Column = "amount_cad") -> Column:
    return bucketize(amount, L.AMOUNT_EDGES, L.AMOUNT_LABELS, include_lowest=False, default="nan")


def parse_dob(dob: str | Column = "dob") -> Column:
    """Birth date from strict ``yyyy-MM-dd`` text; anything else is null."""
    d = col_of(dob)
    return F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(d, "yyyy-MM-dd"))


def age_years(dob: str | Column = "dob", reference_date: str = L.AGE_REFERENCE_DATE) -> Column:
    """Whole years, truncated, of days from the birth date to the reference date over 365.25."""
    days = F.datediff(F.to_date(F.lit(reference_date)), parse_dob(dob))
    return (days.cast("double") / F.lit(365.25)).cast("int")


def age_group(age: str | Column = "age") -> Column:
    return bucketize(age, L.AGE_EDGES, L.AGE_LABELS, include_lowest=False, default="nan")


def fraud_type(category: str | Column = "category", label: str | Column = "is_fraud") -> Column:
    t = F.coalesce(F.try_element_at(map_literal(L.CATEGORY_TO_FRAUD_TYPE), col_of(category)), F.lit(L.OTHER_FRAUD))
    return F.when(col_of(label) == 1, t).otherwise(F.lit(L.NO_FRAUD))


def alert_key(fraud_type_col: str | Column = "fraud_type", label: str | Column = "is_fraud") -> Column:
    keys = {t: k for k, t, *_ in L.ALERT_TYPES}
    return F.when(col_of(label) == 1, F.try_element_at(map_literal(keys), col_of(fraud_type_col)).cast("bigint"))


def transaction_type(category: str | Column = "category") -> Column:
    c = col_of(category)
    return F.when(c.isin(L.ONLINE_CATEGORIES), "online").when(c.isin(L.ATM_CATEGORIES), "atm").otherwise("in-store")


def risk_tier(score: str | Column = "fraud_score") -> Column:
    return bucketize(score, L.RISK_TIER_EDGES, L.RISK_TIER_LABELS, include_lowest=True, default="UNKNOWN")


def ml_risk_tier(prob: str | Column) -> Column:
    return bucketize(prob, L.ML_TIER_EDGES, L.ML_TIER_LABELS, include_lowest=True, default=None)


def distance_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Equirectangular distance in km, 111 km per degree, rounded to 2 dp."""
    dlat = (col_of(lat2) - col_of(lat1)) * F.lit(111.0)
    dlon = (col_of(lon2) - col_of(lon1)) * F.lit(111.0) * F.cos(F.radians(col_of(lat1)))
    return np_round(F.sqrt(dlat * dlat + dlon * dlon), 2)


def amount_component(z: str | Column = "amount_zscore") -> Column:
    return clip(z, 0.0, 3.0) / F.lit(3.0) * F.lit(L.SCORE_WEIGHTS["amount"])


def time_component(tod: str | Column = "time_of_day") -> Column:
    return F.coalesce(F.try_element_at(map_literal(L.TIME_RISK), col_of(tod)), F.lit(0.0)) * F.lit(L.SCORE_WEIGHTS["time"])


def distance_component(dist: str | Column, p99: Column) -> Column:
    """``20 * clip(dist, 0, p99) / p99``; 0 when p99 is 0 or null."""
    scaled = clip(dist, 0.0, p99) / p99
    return F.when(p99.isNull() | (p99 == 0), F.lit(0.0)).otherwise(scaled) * F.lit(L.SCORE_WEIGHTS["distance"])


def city_component(tier: str | Column = "city_tier") -> Column:
    r = F.coalesce(F.try_element_at(map_literal(L.CITY_RISK), col_of(tier)), F.lit(L.CITY_RISK_DEFAULT))
    return r * F.lit(L.SCORE_WEIGHTS["city"])


def weekend_component(flag: str | Column = "is_weekend") -> Column:
    return col_of(flag).cast("double") * F.lit(L.SCORE_WEIGHTS["weekend"])


def fraud_score(amount: Column, time: Column, distance: Column, city: Column, weekend: Column) -> Column:
    """Sum of the five components in a fixed order, clipped to [0, 100], rounded to 2 dp."""
    total = amount + time + distance + city + weekend
    return np_round(clip(total, 0.0, 100.0), 2)
