"""Forecast reporting views: history with forecast, rollups, and errors against actual sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, map_from_arrays

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.errors import mae, rmse
from shelfcast.operators.keyed import SALT_COLUMN, salt_hot_keys
from shelfcast.operators.scoring import explode_forecast_days
from shelfcast.operators.splits import with_position
from shelfcast.operators.staging import with_labels


def combine_history_and_forecast(
    series: DataFrame, forecasts: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Union observed and forecast days, adding `position` and `is_forecast`."""
    columns = [*keys, "ds", "demand"]
    observed_df = series.select(*columns, lit(False).alias("is_forecast"))
    predicted_df = explode_forecast_days(forecasts).select(
        *columns, lit(True).alias("is_forecast")
    )
    combined_df = with_position(observed_df.unionByName(predicted_df), keys)
    return combined_df.select(*keys, "ds", "position", "demand", "is_forecast")


def roll_up_forecasts(
    forecasts: DataFrame,
    catalog: DataFrame,
    levels: Mapping[str, str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Sum daily forecast demand in total and per level. `levels` maps names to catalog columns."""
    daily_df = explode_forecast_days(
        with_labels(forecasts, catalog, list(levels.values()), keys)
    )
    labels_by_level = map_from_arrays(
        lit([*levels, "total"]), array(*levels.values(), lit("all"))
    )
    return (
        daily_df.select(explode(labels_by_level).alias("level", "name"), "ds", "demand")
        .groupBy("level", "name", "ds")
        .agg(count("*").alias("n_series"), F.sum("demand").alias("demand"))
    )


def errors_by_step(
    forecasts: DataFrame,
    requests: DataFrame,
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute bias, MAE and RMSE of the requested forecasts by horizon step (days ahead)."""
    actuals = series.select(*keys, "ds", col("demand").alias("actual"))
    forecasts, actuals = salt_hot_keys(
        forecasts, actuals, keys, "request_id", sized_by=requests
    )
    return (
        explode_forecast_days(forecasts)
        .join(actuals, [*keys, SALT_COLUMN, "ds"], "left")
        .groupBy("step")
        .agg(
            count("*").alias("n_points"),
            count("actual").alias("n_scored"),
            expr("avg(demand - actual) AS bias"),
            mae("actual", "demand").alias("mae"),
            rmse("actual", "demand").alias("rmse"),
        )
    )
