"""Compare logged predictions with actual demand: alignment, errors, weights and ensembles.

A log may contain any number of rows for the same day. `get_latest_predictions` deduplicates it, by
aggregation, to one row per series, model and day, and every other function here builds on that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    dense_rank,
    expr,
    isnull,
    map_from_entries,
    max_by,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.dates import week_start
from shelfcast.functions.errors import error_metrics, inverse_error, mse
from shelfcast.functions.numeric import finite
from shelfcast.operators.keyed import get_latest_records
from shelfcast.operators.quality import DataQualityError

SCORING_ORDER = ("scored_at", "prediction_id")

# Lookback window, in days, for the errors used to compute weekly weights.
REWEIGHTING_DAYS = 28


def get_latest_predictions(
    log: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest logged row per series, model and day. NaN and infinities become null."""
    dedup_keys = [*keys, "model_name", "ds"]
    cleaned_df = log.select(
        *dedup_keys, finite("prediction").alias("prediction"), *SCORING_ORDER
    )
    return get_latest_records(cleaned_df, dedup_keys, SCORING_ORDER)


def filter_to_logged_dates(sales: DataFrame, log: DataFrame) -> DataFrame:
    """Filter sales to the log's date range. The bounds are pushed down to the scan at run time."""
    min_date, max_date = (
        log.agg(agg_func("ds")).scalar() for agg_func in (F.min, F.max)
    )
    return sales.filter(col("sale_date").between(min_date, max_date))


def match_predictions_to_actuals(
    predictions: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Join predictions to actuals, keeping rows that have both a `prediction` and an `actual`."""
    predicted_df = predictions.select(*keys, "model_name", "ds", "prediction")
    return predicted_df.filter("prediction IS NOT NULL").join(
        _select_actuals(series, keys), [*keys, "ds"]
    )


def align(
    predictions: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Full-join predictions to actuals within each model's logged date range, adding a `status`.

    `aligned` is true for a series and model whose days are all `matched`.
    """
    model_keys = [*keys, "model_name"]
    date_ranges = predictions.groupBy(*model_keys).agg(
        F.min("ds").alias("_from"), F.max("ds").alias("_to")
    )
    actuals_df = (
        _select_actuals(series, keys)
        .join(date_ranges, list(keys))
        .filter("ds BETWEEN _from AND _to")
    )
    joined_df = actuals_df.join(predictions, [*model_keys, "ds"], "full").select(
        *model_keys, "ds", "actual", "prediction"
    )
    status = (
        when(isnull("prediction"), "no_prediction")
        .when(isnull("actual"), "no_actual")
        .otherwise("matched")
    )
    is_aligned = bool_and(status == "matched").over(Window.partitionBy(*model_keys))
    return joined_df.withColumns({"status": status, "aligned": is_aligned})


def require_aligned(alignment: DataFrame) -> DataFrame:
    """Return the alignment, or raise `DataQualityError` if it is empty or has an unmatched row."""
    n_rows, n_unmatched = alignment.selectExpr(
        "count(*)", "count_if(status != 'matched')"
    ).first()
    if n_rows == 0:
        raise DataQualityError("There are no predictions to compare")
    if n_unmatched:
        raise DataQualityError(
            f"{n_unmatched} of {n_rows} days lack a prediction or an actual"
        )
    return alignment


def compute_model_errors(
    alignment: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute MAE, RMSE and MAPE for each series and model over its `n` matched days."""
    return alignment.groupBy(*keys, "model_name").agg(
        expr("count_if(status = 'matched') AS n"),
        expr("count_if(status != 'matched') AS n_unmatched"),
        *error_metrics("actual", "prediction"),
    )


def with_weights(errors: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add a `weight` to each model: its inverse `rmse`, normalized to sum to 1 per series."""
    inverse_rmse = inverse_error("rmse")
    series_window = Window.partitionBy(*keys)
    return errors.withColumn(
        "weight", try_divide(inverse_rmse, F.sum(inverse_rmse).over(series_window))
    )


def blend(
    predictions: DataFrame, weights: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the weighted sum of each day's predictions, without normalizing the weights.

    If a model has no weight or a null prediction, the day gets an `error` instead of a prediction.
    Weights with no matching model are ignored.
    """
    error = when(bool_or(isnull("weight")), "missing_weight").when(
        bool_or(isnull("prediction")), "missing_prediction"
    )
    return (
        predictions.join(weights, [*keys, "model_name"], "left")
        .groupBy(*keys, "ds")
        .agg(
            count("*").alias("n_members"),
            when(error.isNull(), expr("sum(weight * prediction)")).alias("prediction"),
            error.alias("error"),
        )
    )


def evaluate_holdout_ensembles(
    matched_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Weight each series' models on the days they all cover, and evaluate the blend on those days.

    The input has one row per series, member and day, however often a prediction was logged.
    """
    series_window = Window.partitionBy(*keys)
    day_window = Window.partitionBy(*keys, "ds")
    holdout_df = (
        matched_df.withColumn(
            "_member", dense_rank().over(series_window.orderBy("model_name"))
        )
        .withColumn("_n_members", F.max("_member").over(series_window))
        .withColumn("_n_present", count("*").over(day_window))
        .filter("_n_present = _n_members")
    )
    member_window = Window.partitionBy(*keys, "model_name")
    errors_df = holdout_df.withColumn(
        "rmse", sqrt(mse("actual", "prediction").over(member_window))
    )
    blended_df = (
        with_weights(errors_df, [*keys, "ds"])
        .groupBy(*keys, "ds")
        .agg(
            F.max("actual").alias("actual"),
            expr("sum(weight * prediction) AS prediction"),
            expr("sort_array(collect_list(struct(model_name, weight))) AS weights"),
            F.min("rmse").alias("best_member_rmse"),
        )
    )
    return blended_df.groupBy(*keys).agg(
        count("*").alias("n_days"),
        map_from_entries(max_by("weights", "ds")).alias("weights"),
        *error_metrics("actual", "prediction"),
        F.min("best_member_rmse").alias("best_member_rmse"),
    )


def blend_weekly(
    predictions: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Blend each day's predictions, weighted by inverse RMSE over the four weeks before its week.

    Falls back to equal weights for the day if any member has no error history in that window.
    """
    joined_df = (
        predictions.filter("prediction IS NOT NULL")
        .join(_select_actuals(series, keys), [*keys, "ds"], "left")
        .withColumn("week_start", week_start("ds"))
    )
    lookback_window = (
        Window.partitionBy(*keys, "model_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-REWEIGHTING_DAYS, -1)
    )
    past_rmse = sqrt(mse("actual", "prediction").over(lookback_window))
    use_equal_weights = bool_or(isnull("_say"))
    weighted_mean = expr("try_divide(sum(_say * prediction), sum(_say))")
    return (
        joined_df.withColumn("_say", inverse_error(past_rmse))
        .groupBy(*keys, "ds", "week_start")
        .agg(
            count("*").alias("n_members"),
            use_equal_weights.alias("equal_weights"),
            when(use_equal_weights, avg("prediction"))
            .otherwise(weighted_mean)
            .alias("prediction"),
            F.max("actual").alias("actual"),
        )
    )


def _select_actuals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    actual = col("demand").cast("double").alias("actual")
    return series.filter("demand IS NOT NULL").select(*keys, "ds", actual)
