"""Batch scoring, forecasting and request serving queries that use published model bundles."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import HORIZON
from shelfcast.jobs.replay import merge_run_forecasts
from shelfcast.jobs.serving import run_batch_scoring, run_forecast_job, run_request_job
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import bundles, outlook, scoring, versions
from shelfcast.operators.history import forecast_states, tail
from shelfcast.operators.requests import parse_pastes, parse_requests, tail_requests
from shelfcast.plans.common import (
    load_daily_demand,
    load_full_features,
    load_observed_demand,
    load_published_bundles,
    raw_sales,
    load_forecast_requests,
    load_latest_bundles,
)
from shelfcast.sources.inputs import read_input
from shelfcast.sources.scratch import materialize

# Number of most recent feature rows used to compare a series' bundles.
COMPARISON_ROWS = 28

# History length and forecast horizon, in days, for requests generated from a series.
REQUEST_DAYS = 60
REQUEST_HORIZON = 7


def bundle_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, features, metrics and member weights of each series' latest bundle."""
    latest_bundles = bundles.get_latest_bundles(
        bundles.drop_model_params(load_published_bundles(spark, data_dir))
    )
    return bundles.describe_bundles(latest_bundles, ["series_id", "bundle_id"])


def bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every bundle to a table, then reload, validate and smoke test it on a probe input."""
    bundle_table = Workspace.scratch(spark, "bundles").table("bundles")
    return versions.smoke_test_bundles(
        bundle_table.replace(load_published_bundles(spark, data_dir)).read()
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with its series' latest bundle, if that bundle is valid."""
    workspace = Workspace.scratch(spark, "scoring")
    sales = raw_sales(spark, data_dir)
    features = load_full_features(spark, data_dir)
    published_bundles = load_published_bundles(spark, data_dir)
    return run_batch_scoring(workspace, features, published_bundles, series=sales)


def bundle_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of each series' valid bundles on its latest 28 feature rows."""
    recent_features = tail(load_full_features(spark, data_dir), COMPARISON_ROWS)
    published_bundles = load_published_bundles(spark, data_dir)
    error_metrics = materialize(
        versions.bundle_errors(recent_features, published_bundles), "bundle-errors"
    )
    return versions.rank_bundles(error_metrics, published_bundles)


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast every series recursively, using each prediction as history for the next step."""
    workspace = Workspace.scratch(spark, "forecast")
    history = load_daily_demand(spark, data_dir)
    latest_bundles = load_latest_bundles(spark, data_dir)
    forecasts = run_forecast_job(workspace, history, latest_bundles, horizon)
    return forecasts.select("series_id", "step", "ds", "demand")


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series that cannot be forecast, with the reason, for manual planning."""
    states = forecast_states(load_daily_demand(spark, data_dir))
    published_bundles = load_published_bundles(spark, data_dir)
    validated_states = bundles.with_bundle_error(
        states, published_bundles, bundles.serving_error()
    )
    series_errors = validated_states.selectExpr(
        "series_id", "last_ds", "coalesce(error, bundle_error) AS error"
    )
    return series_errors.filter("error IS NOT NULL")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' history followed by its two-week forecast, indexed in date order."""
    history = load_daily_demand(spark, data_dir)
    return outlook.combine_history_and_forecast(
        history, _forecast_with_latest_bundles(history, data_dir)
    )


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily forecast demand by store, by category and in total."""
    forecasts = _forecast_with_latest_bundles(
        load_daily_demand(spark, data_dir), data_dir
    )
    catalog = read_input(spark, data_dir, "series_catalog")
    return outlook.roll_up_forecasts(
        forecasts, catalog, {"store": "store_id", "category": "category"}
    )


def forecast_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecasts of all scheduled runs and return the latest per series and day."""
    merged_forecasts = merge_run_forecasts(
        Workspace.scratch(spark, "forecast-table"),
        raw_sales(spark, data_dir),
        load_published_bundles(spark, data_dir),
        read_input(spark, data_dir, "job_runs"),
    )
    return merged_forecasts.select("series_id", "ds", "run_id", "step", "demand")


def series_tail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON request for a 7-day forecast from each series' latest 60 observed days."""
    return tail_requests(
        load_observed_demand(spark, data_dir), REQUEST_DAYS, REQUEST_HORIZON
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation error or, if valid, its horizon and history summary."""
    return _load_parsed_requests(spark, data_dir).select(
        "request_id", "series_id", "error", "horizon", "n_points", "last_ds"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forecast from the series' latest bundle, or an error, for every JSON request."""
    requests = load_forecast_requests(spark, data_dir)
    workspace = Workspace.scratch(spark, "requests")
    return run_request_job(workspace, requests, load_latest_bundles(spark, data_dir))


def score_pasted_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forecast or an error for each history pasted as `ds,demand` lines."""
    states = parse_pastes(read_input(spark, data_dir, "pasted_histories"))
    forecasts = scoring.forecast_requests(
        states, load_latest_bundles(spark, data_dir), "paste_id"
    )
    forecast_col = scoring.forecast_points().alias("forecast")
    return forecasts.select("paste_id", "series_id", "error", forecast_col)


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by horizon step for the forecasts served to requests."""
    requests = load_forecast_requests(spark, data_dir)
    latest_bundles = load_latest_bundles(spark, data_dir)
    forecasts = scoring.forecast_requests(
        parse_requests(requests), latest_bundles, "request_id"
    )
    return outlook.errors_by_step(
        forecasts, requests, load_observed_demand(spark, data_dir)
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid request's forecast total under the request-time and latest bundles."""
    valid_requests = materialize(
        _load_parsed_requests(spark, data_dir).filter("error IS NULL"), "requests"
    )
    return versions.compare_original_and_latest_forecasts(
        valid_requests, load_published_bundles(spark, data_dir)
    )


def _load_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(load_forecast_requests(spark, data_dir))


def _forecast_with_latest_bundles(history: DataFrame, data_dir: str) -> DataFrame:
    return scoring.forecast_series(
        history, load_latest_bundles(history.sparkSession, data_dir)
    )
