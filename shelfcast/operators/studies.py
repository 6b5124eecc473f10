"""Ridge regression experiments for evaluating changes to training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, weekday

from shelfcast.defaults import FULL_FEATURES, HORIZON, MART_FEATURES, SERIES_KEYS
from shelfcast.functions.errors import mae, rmse
from shelfcast.operators.features import full_features
from shelfcast.operators.history import check_horizon, forecast_states_at
from shelfcast.operators.ridge import (
    fit_ridge,
    fit_ridge_at,
    linear_prediction,
    predict_holdout,
    prefix_model_columns,
)
from shelfcast.operators.scoring import explode_forecast_days, forecast_from_states
from shelfcast.operators.splits import IS_TRAIN, IS_VALIDATION
from shelfcast.operators.training import to_linear_bundles

# Minimum number of training rows for a backtest model.
MIN_BACKTEST_ROWS = 28


def compare_extra_features(
    split_rows: DataFrame,
    features: Sequence[str],
    extra_features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' holdout RMSE with and without the extra features, plus their coefficients."""
    train_df = split_rows.filter(IS_TRAIN)
    all_features = [*features, *extra_features]
    extra_coef = F.slice("coef", len(features) + 1, len(extra_features)).alias(
        "extra_coef"
    )
    return (
        split_rows.filter(IS_VALIDATION)
        .join(
            prefix_model_columns(fit_ridge(train_df, features, keys), "base_", keys),
            list(keys),
        )
        .join(fit_ridge(train_df, all_features, keys), list(keys))
        .groupBy(*keys, "n_train", extra_coef)
        .agg(
            count("*").alias("n_val"),
            rmse("demand", linear_prediction(features, "base_")).alias("rmse_base"),
            rmse("demand", linear_prediction(all_features)).alias("rmse_extended"),
        )
    )


def measure_weekday_skew(
    split_mart: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Measure training-serving skew in `dayofweek`: Sunday = 1 in the mart, Monday = 0 in serving."""
    return (
        predict_holdout(split_mart, MART_FEATURES, keys)
        .withColumn("dayofweek", weekday("ds"))
        .withColumn("served", linear_prediction(MART_FEATURES))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_val"),
            rmse("demand", "prediction").alias("rmse_trained"),
            rmse("demand", "served").alias("rmse_served"),
            mae("prediction", "served").alias("mean_abs_shift"),
        )
    )


def backtest(
    series: DataFrame,
    origins: Sequence[date],
    horizon: int = HORIZON,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """At each origin, fit ridge on the prior history, forecast recursively, and evaluate the forecast."""
    check_horizon(horizon)
    models = fit_ridge_at(full_features(series, keys), FULL_FEATURES, origins, keys)
    bundles = to_linear_bundles(
        models.filter(col("n_train") >= MIN_BACKTEST_ROWS), FULL_FEATURES
    )
    states = forecast_states_at(series, origins, keys).withColumn(
        "horizon", lit(horizon)
    )
    forecasts = forecast_from_states(
        states, bundles, [*keys, "origin"], carry=["n_train"]
    )
    actuals = series.selectExpr(*keys, "ds", "demand AS actual").filter(
        "actual IS NOT NULL"
    )
    return (
        explode_forecast_days(forecasts)
        .join(actuals, [*keys, "ds"])
        .groupBy(*keys, "origin", "n_train")
        .agg(
            count("*").alias("n_scored"),
            mae("actual", "demand").alias("mae"),
            rmse("actual", "demand").alias("rmse"),
        )
    )
