"""Fixed lookup values of the fraud model: provinces, centroids, fraud types, bins, weights.

These values define the published semantics of the reports and features and
must stay exactly as listed.
"""

from __future__ import annotations

# US state codes grouped under the Canadian province each is relabelled as.
# Any code not listed (unknown, lower case, null) becomes ON.
PROVINCE_STATES: dict[str, list[str]] = {
    "AB": ["AL", "AZ", "CO", "ID", "MT", "NM", "OK", "TX", "UT", "WY"],
    "BC": ["AK", "CA", "HI", "NV", "OR", "WA"],
    "MB": ["AR", "IA", "MN", "WI"],
    "NB": ["DE", "ME", "VT"],
    "NS": ["NH", "RI", "SC"],
    "ON": ["CT", "DC", "FL", "GA", "IL", "IN", "KY", "MA", "MD", "MI", "MO", "NC", "NJ", "NY", "OH", "PA", "TN", "VA", "WV"],
    "QC": ["LA", "MS"],
    "SK": ["KS", "ND", "NE", "SD"],
}
DEFAULT_PROVINCE = "ON"

STATE_TO_PROVINCE: dict[str, str] = {s: p for p, states in PROVINCE_STATES.items() for s in states}

# Approximate map centroid (latitude, longitude) of each province.
PROVINCE_CENTROIDS: dict[str, tuple[float, float]] = {
    "AB": (55.001251, -115.002136),
    "BC": (55.001251, -125.002441),
    "MB": (55.001251, -97.001038),
    "NB": (46.500283, -66.750183),
    "NS": (45.196040, -63.165379),
    "ON": (50.000678, -86.000977),
    "QC": (52.476089, -71.825867),
    "SK": (55.532126, -106.141224),
    "NL": (53.821733, -61.229553),
    "PE": (46.335551, -63.146668),
}
DEFAULT_CENTROID = (50.0, -95.0)

# Merchant category to fraud type; unmapped categories are other_fraud.
FRAUD_TYPE_CATEGORIES: dict[str, list[str]] = {
    "card_not_present": ["shopping_net", "misc_net", "grocery_net"],
    "atm_skimming": ["grocery_pos", "gas_transport", "misc_pos"],
    "identity_theft": ["shopping_pos", "food_dining", "entertainment", "kids_pets"],
    "account_takeover": ["home", "travel", "health_fitness", "personal_care"],
}
OTHER_FRAUD = "other_fraud"
NO_FRAUD = "none"
CATEGORY_TO_FRAUD_TYPE: dict[str, str] = {c: t for t, cats in FRAUD_TYPE_CATEGORIES.items() for c in cats}
KNOWN_CATEGORIES: list[str] = [c for cats in FRAUD_TYPE_CATEGORIES.values() for c in cats]

# Alert-type dimension: key, fraud type, label, severity, description.
ALERT_TYPES: list[tuple[int, str, str, str, str]] = [
    (1, "card_not_present", "Card Not Present", "HIGH", "Online or remote purchase made without the physical card"),
    (2, "atm_skimming", "ATM Skimming", "CRITICAL", "Card details copied at a terminal, pump or point of sale"),
    (3, "identity_theft", "Identity Theft", "HIGH", "Purchases made in person with a stolen identity"),
    (4, "account_takeover", "Account Takeover", "CRITICAL", "An existing account used by someone other than its holder"),
    (5, "other_fraud", "Other Fraud", "MEDIUM", "Fraud in a category without a specific pattern"),
]

# Transaction channel by clean category.
ONLINE_CATEGORIES = ["shopping_net", "misc_net", "grocery_net"]
ATM_CATEGORIES = ["gas_transport", "grocery_pos", "misc_pos"]
HIGH_RISK_CATEGORIES = ["shopping_net", "misc_net", "grocery_net"]
GENERIC_MERCHANT = "Generic Canadian Merchant"

USD_TO_CAD = 1.37

# City tier thresholds on city population (lower bounds, inclusive).
CITY_TIERS: list[tuple[int, str]] = [(1_000_000, "Metro"), (100_000, "Large City"), (30_000, "Mid City")]
SMALL_TOWN = "Small Town"

# Amount bins, right-closed: (0, 20], (20, 50], ... (500, inf).
AMOUNT_EDGES = [0.0, 20.0, 50.0, 100.0, 200.0, 500.0, float("inf")]
AMOUNT_LABELS = ["$0-20", "$20-50", "$50-100", "$100-200", "$200-500", "$500+"]

# Age bins, right-closed, in whole years; minors fall in the first bin.
AGE_REFERENCE_DATE = "2020-12-31"
AGE_EDGES = [0, 25, 35, 50, 65, 120]
AGE_LABELS = ["18-25", "26-35", "36-50", "51-65", "65+"]

# Rule-score weights and component risks.
SCORE_WEIGHTS = {"amount": 35.0, "time": 25.0, "distance": 20.0, "city": 10.0, "weekend": 10.0}
TIME_RISK = {"Late Night": 1.0, "Evening": 0.5, "Morning": 0.2, "Afternoon": 0.1}
CITY_RISK = {"Metro": 1.0, "Large City": 0.7, "Mid City": 0.4}
CITY_RISK_DEFAULT = 0.2

# Rule-score risk tiers, right-closed, the first including 0.
RISK_TIER_EDGES = [0.0, 33.0, 66.0, 100.0]
RISK_TIER_LABELS = ["LOW", "MEDIUM", "HIGH"]

# Model-probability risk tiers, right-closed, the first including 0.
ML_TIER_EDGES = [0.0, 0.30, 0.60, 1.0]
ML_TIER_LABELS = ["LOW", "MEDIUM", "HIGH"]

# Z-score histogram bins, right-closed, the first including its lower edge.
ZSCORE_EDGES = [-3.01, -1.0, 0.0, 1.0, 2.0, 3.01]
ZSCORE_LABELS = ["< -1", "-1 to 0", "0 to 1", "1 to 2", "2 to 3"]

# Canadian public holidays used by the date dimension (month, day).
HOLIDAYS_CA = [(1, 1), (7, 1), (11, 11), (12, 25), (12, 26)]
DATE_START = "2019-01-01"
DATE_END = "2020-06-21"

# Model features: the fifteen inputs, and the nine text ones that get integer codes.
MODEL_FEATURES = [
    "category", "gender", "province_code", "city_tier", "dist_km", "amount_cad", "transaction_hour",
    "transaction_day", "transaction_month", "is_weekend", "time_of_day", "is_amount_outlier",
    "amount_bin", "age_group", "amount_zscore",
]
TEXT_FEATURES = [
    "category", "gender", "province_code", "city_tier", "transaction_day", "transaction_month",
    "time_of_day", "amount_bin", "age_group",
]

MODEL_VERSIONS = ["logreg_2020_06", "forest_2020_06", "gbt_2020_06"]
DEFAULT_MODEL_VERSION = "gbt_2020_06"
SEED = 42
