"""Accuracy metrics for the logged predictions of earlier models, and for ensembles of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, inline, nullifzero

from shelfcast.functions.dates import week_start
from shelfcast.functions.errors import mae, mape, rmse
from shelfcast.operators import accuracy
from shelfcast.operators.bundles import get_latest_bundles, drop_model_params
from shelfcast.operators.sketches import compute_approx_quantiles
from shelfcast.operators.staging import observed_demand
from shelfcast.plans.common import load_published_bundles, raw_sales, with_category
from shelfcast.sources.inputs import read_input

BAND_PERCENTS = (5, 25, 50, 75, 95)


def align_predictions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join each model's latest predictions to actual demand. With `strict`, any mismatch raises."""
    alignment = accuracy.align(*_load_predictions_and_actuals(spark, data_dir))
    return accuracy.require_aligned(alignment) if strict else alignment


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per logged model and series."""
    return accuracy.compute_model_errors(align_predictions(spark, data_dir))


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily mean absolute error across all series."""
    by_day = _load_matched_pairs(spark, data_dir).groupBy("model_name", "ds")
    return by_day.agg(count("*").alias("n"), mae("actual", "prediction").alias("mae"))


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly root mean squared error across all series."""
    by_week = _load_matched_pairs(spark, data_dir).groupBy(
        "model_name", week_start("ds").alias("week_start")
    )
    return by_week.agg(
        count("*").alias("n"), rmse("actual", "prediction").alias("rmse")
    )


def metric_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean absolute percentage error per category.

    A single zero actual dominates `mape`, so compare categories by `mape_nonzero`, which excludes zeros.
    """
    by_category = with_category(_load_matched_pairs(spark, data_dir), data_dir).groupBy(
        "model_name", "category"
    )
    return by_category.agg(
        count("*").alias("n"),
        mape("actual", "prediction").alias("mape"),
        count_if(col("actual") == 0).alias("n_zero_actuals"),
        mape(nullifzero("actual"), "prediction").alias("mape_nonzero"),
    )


def inverse_error_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ensemble weights from each model's RMSE on its own matched days."""
    by_model = _load_matched_pairs(spark, data_dir).groupBy("series_id", "model_name")
    return accuracy.with_weights(
        by_model.agg(rmse("actual", "prediction").alias("rmse"))
    )


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend logged member predictions using the weights of each series' latest bundle."""
    bundles = drop_model_params(load_published_bundles(spark, data_dir))
    latest_bundles = get_latest_bundles(
        bundles.drop("bundle_type", "feature_cols", "metrics")
    )
    predictions = accuracy.get_latest_predictions(
        read_input(spark, data_dir, "prediction_log")
    )
    return accuracy.blend(
        predictions, latest_bundles.select("series_id", inline("members"))
    )


def build_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' inverse-error ensemble with its best member, on days all its models cover."""
    return accuracy.evaluate_holdout_ensembles(_load_matched_pairs(spark, data_dir))


def weekly_reweighted_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend predictions with weights recomputed every Monday from prior days, to avoid data leakage."""
    return accuracy.blend_weekly(*_load_predictions_and_actuals(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate error quantiles per model and category, for prediction intervals."""
    errors = _load_matched_pairs(spark, data_dir).withColumn(
        "error", expr("actual - prediction")
    )
    group_cols = ["model_name", "category"]
    quantiles = compute_approx_quantiles(
        with_category(errors, data_dir), ["error"], group_cols, BAND_PERCENTS
    )
    return quantiles.drop("feature")


def _load_predictions_and_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prediction_log = read_input(spark, data_dir, "prediction_log")
    sales = accuracy.filter_to_logged_dates(raw_sales(spark, data_dir), prediction_log)
    return accuracy.get_latest_predictions(prediction_log), observed_demand(sales)


def _load_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.match_predictions_to_actuals(
        *_load_predictions_and_actuals(spark, data_dir)
    )
