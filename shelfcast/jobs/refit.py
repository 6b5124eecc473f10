"""Refit models only for the series that drifted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelfcast.defaults import SERIES_KEYS, SPLIT_DATE
from shelfcast.functions.errors import rmse
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.features import feature_columns
from shelfcast.operators.ridge import (
    ERROR_TOLERANCE,
    fit_ridge,
    linear_prediction,
    prefix_model_columns,
)
from shelfcast.operators.splits import IS_TRAIN, IS_VALIDATION, with_holdout

# Minimum number of current-period rows a series needs to evaluate a refit.
MIN_CURRENT_ROWS = 10


def refit_drifted(
    workspace: Workspace,
    features_df: DataFrame,
    drift_df: DataFrame,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Run a champion/challenger comparison of ridge models for each drifted series.

    The `ridge_models` table is initialized with models fitted on the reference period. Challengers
    are fitted on the current period. Both are scored on a holdout of the latest current rows, and
    challengers with a lower RMSE are `promoted` and upserted. Returns every comparison's result.
    """
    features = feature_columns(features_df)
    keys = list(SERIES_KEYS)
    models = workspace.table("ridge_models", keys=keys)
    if not models.exists():
        models.replace(fit_ridge(features_df.filter(col("ds") < split_date), features))
    drifted_df = drift_df.filter(f"dataset_drift AND n_current >= {MIN_CURRENT_ROWS}")
    current_df = with_holdout(
        features_df.filter(col("ds") >= split_date).join(drifted_df, keys, "left_semi")
    )
    challengers = workspace.table("challengers").replace(
        fit_ridge(current_df.filter(IS_TRAIN), features)
    )
    comparison_df = (
        current_df.filter(IS_VALIDATION)
        .join(prefix_model_columns(models.read(), "old_"), keys)
        .join(prefix_model_columns(challengers.read(), "new_"), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_val"),
            rmse("demand", linear_prediction(features, "old_")).alias("old_rmse"),
            rmse("demand", linear_prediction(features, "new_")).alias("new_rmse"),
        )
        .withColumn("promoted", col("new_rmse") < col("old_rmse") - ERROR_TOLERANCE)
    )
    results_df = workspace.table("challenges").replace(comparison_df).read()
    models.upsert(
        challengers.read().join(results_df.filter("promoted"), keys, "left_semi")
    )
    return results_df
