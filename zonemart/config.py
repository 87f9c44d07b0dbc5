"""Constants of the city mobility marts, kept together so that jobs can take them as defaults."""

from __future__ import annotations

import datetime as dt

# Complaint types of the night-disturbance theme: an upper-cased complaint_type
# must contain at least one of these substrings.
COMPLAINT_KEYWORDS = ("NOISE", "DISORDERLY", "ASSAULT", "LOUD MUSIC")

# Half-open date range of the extended mart and of the complaint pulls.
MART_START = "2023-10-01"
MART_END = "2024-01-01"

# Holidays of the mart period, by date.
HOLIDAYS = {
    dt.date(2023, 10, 9): "Columbus Day / Indigenous Peoples Day",
    dt.date(2023, 11, 23): "Thanksgiving Day",
    dt.date(2023, 12, 25): "Christmas Day",
}

# Days of month counted as the payday window.
PAYDAY_DAYS = (1, 2, 3, 15, 16, 17)

# Hourly weather thresholds: average precipitation (mm) or snowfall (cm) at or
# above this value flags rain or snow.
WEATHER_THRESHOLD = 0.1

# Complaint pull cap of one ingestion run.
COMPLAINT_PULL_CAP = 300_000

# Rows inspected by the sampled quality gate.
QUALITY_SAMPLE_ROWS = 10_000

# Score thresholds: the complaint rate is capped at its 0.99 quantile, the
# 0.66 quantile of the capped rate marks high risk, and a demand score at or
# above 0.66 marks high demand.
RATE_CAP_QUANTILE = 0.99
RISK_QUANTILE = 0.66
DEMAND_CUT = 0.66

# Model feature lists, in the order the models see them.
BASIC_TRIPS_FEATURES = (
    "zone_id", "hour_of_day", "day_of_week", "is_weekend",
    "avg_trip_distance", "avg_total_amount", "revenue", "complaints_total",
)
BASIC_COMPLAINTS_FEATURES = (
    "zone_id", "hour_of_day", "day_of_week", "is_weekend",
    "avg_trip_distance", "avg_total_amount", "revenue",
)
EXTENDED_TRIPS_FEATURES = (
    "zone_id", "hour_of_day", "day_of_week", "is_weekend", "is_friday_night",
    "is_holiday", "is_nye", "is_halloween", "is_payday_window", "is_night",
    "avg_trip_distance", "avg_total_amount", "borough_complaints_total",
    "lag1_trips", "lag1_borough_complaints_total",
)
EXTENDED_COMPLAINTS_FEATURES = (
    "zone_id", "hour_of_day", "day_of_week", "is_weekend", "is_friday_night",
    "is_holiday", "is_nye", "is_halloween", "is_payday_window", "is_night",
    "avg_trip_distance", "avg_total_amount", "revenue", "trips",
    "lag1_trips", "lag1_borough_complaints_total",
)

# Gradient-boosted tree settings shared by all four regressors.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "seed": 42, "lossType": "squared"}

# Share of rows held out for testing, and the seed of the random split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
