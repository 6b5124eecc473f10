"""Settings shared by feature engineering, training and serving."""

from datetime import date

# Key columns of a series (a product in a store) and of one day in a series.
SERIES_KEYS = ("series_id",)
DAY_KEYS = (*SERIES_KEYS, "ds")

# Lag offsets and rolling window sizes, in rows. The largest is the history a forecast needs.
LAGS = (1, 7, 14)
WINDOWS = (7, 28)
MIN_HISTORY = max(*LAGS, *WINDOWS)

# Model inputs for the two feature profiles. Order matters: coefficients and trees index into it.
FULL_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "roll_mean_7",
    "roll_std_7",
    "roll_mean_28",
    "roll_std_28",
    "dayofweek",
    "month",
    "is_weekend",
)
MART_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "roll_mean_7",
    "roll_mean_28",
    "dayofweek",
    "month",
)

# Optional daily columns that may explain demand.
DEMAND_DRIVERS = ("unit_price", "promo_level", "temperature", "in_stock")

# First day of the current period in drift checks.
SPLIT_DATE = date(2024, 1, 1)

# Training: ensemble members, validation fraction per series, and the ridge penalty.
MODEL_NAMES = ("ridge", "random_forest")
VAL_FRACTION = 0.2
RIDGE_ALPHA = 1.0

# Column name prefix for each model in reports.
COLUMN_PREFIX = {"ridge": "ridge", "random_forest": "forest"}

# Forecast horizon in days for scheduled jobs, and the maximum allowed per request.
HORIZON = 14
MAX_REQUEST_HORIZON = 90

# Added to denominators to avoid division by zero.
EPSILON = 1e-9
