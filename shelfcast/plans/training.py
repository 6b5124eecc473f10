"""Model training and evaluation. By default each series trains on its earliest 80% of rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, arrays_zip, col, count, inline, lit

from shelfcast.defaults import (
    DAY_KEYS,
    DEMAND_DRIVERS,
    FULL_FEATURES,
    HORIZON,
    SERIES_KEYS,
)
from shelfcast.jobs.data import run_feature_job
from shelfcast.jobs.refit import refit_drifted
from shelfcast.jobs.refresh import run_end_to_end, run_refresh
from shelfcast.jobs.replay import log_training_runs
from shelfcast.jobs.serving import load_bundles, run_forecast_job
from shelfcast.jobs.training import run_pooled_forest_job, run_training_job
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import studies
from shelfcast.operators.bundles import get_member_value
from shelfcast.operators.features import feature_columns, full_features
from shelfcast.operators.forest import fit_forests
from shelfcast.operators.history import check_horizon
from shelfcast.operators.keyed import semi_join_on_keys
from shelfcast.operators.packing import with_packed_forests
from shelfcast.operators.ridge import fit_ridge, search_alpha
from shelfcast.operators.scoring import (
    explode_forecast_days,
    forecast_series,
    member_columns,
    score_rows,
)
from shelfcast.operators.splits import IS_TRAIN, with_holdout
from shelfcast.operators.staging import daily_demand, get_latest_daily_readings
from shelfcast.operators.training import fit_member, prepare_training_rows
from shelfcast.plans.common import (
    load_daily_demand,
    load_partitioned_full_features,
    load_partitioned_mart_features,
    raw_sales,
)
from shelfcast.plans.features import features_with_drivers
from shelfcast.sources.inputs import input_path, read_input
from shelfcast.sources.scratch import materialize

SEARCHED_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)
BACKTEST_ORIGINS = tuple(date(2024, month, 1) for month in range(7, 13))
EVALUATION_COLUMNS = (
    "series_id",
    "model_name",
    "n_train",
    "n_val",
    "mae",
    "rmse",
    "mape",
)
TRAINING_SUMMARY_COLUMNS = (
    *(
        f"{model}_{metric}"
        for model in ("ridge", "forest")
        for metric in ("rmse", "mae")
    ),
    "ridge_weight",
    "forest_weight",
    *(f"ensemble_{metric}" for metric in ("rmse", "mae", "mape")),
)


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge regression of demand on the ten features for each series."""
    return fit_ridge(
        _load_holdout_split(spark, data_dir).filter(IS_TRAIN), FULL_FEATURES
    ).drop("alpha")


def ridge_fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single ridge model on all series' training rows and return one row per term."""
    model = fit_ridge(
        _load_holdout_split(spark, data_dir).filter(IS_TRAIN), FULL_FEATURES, keys=()
    )
    terms = arrays_zip(
        lit(["intercept", *FULL_FEATURES]).alias("term"),
        array_prepend("coef", col("intercept")).alias("value"),
    )
    return model.select(inline(terms), "n_train")


def ridge_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for each series' ridge model trained on the full feature set."""
    return fit_member(
        "ridge", _load_holdout_split(spark, data_dir), FULL_FEATURES
    ).select(*EVALUATION_COLUMNS)


def train_evaluate(
    spark: SparkSession, data_dir: str, model_name: str = "ridge"
) -> DataFrame:
    """Train one ensemble member on the feature mart and return holdout metrics without publishing."""
    training_rows = prepare_training_rows(
        load_partitioned_mart_features(spark, data_dir)
    )
    return fit_member(model_name, training_rows, feature_columns(training_rows)).select(
        *EVALUATION_COLUMNS
    )


def ridge_alpha_search(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = SEARCHED_ALPHAS
) -> DataFrame:
    """Return holdout RMSE per series for each ridge penalty, flagging the best one."""
    return search_alpha(_load_holdout_split(spark, data_dir), FULL_FEATURES, alphas)


def ridge_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' ridge model with and without price, promotion, temperature and stock."""
    features = with_holdout(features_with_drivers(spark, data_dir))
    return studies.compare_extra_features(
        features, FULL_FEATURES, DEMAND_DRIVERS
    ).selectExpr(
        "series_id",
        "n_train",
        "n_val",
        "rmse_base",
        "rmse_extended AS rmse_drivers",
        "extra_coef AS driver_coef",
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from serving a mart-trained model with the full profile's weekday encoding."""
    return studies.measure_weekday_skew(
        with_holdout(load_partitioned_mart_features(spark, data_dir))
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Backtest two-week recursive ridge forecasts, refitting at each origin date."""
    return studies.backtest(load_daily_demand(spark, data_dir), origins)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for each series' random forest trained on the feature mart."""
    return train_evaluate(spark, data_dir, "random_forest")


def forest_fit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest per series and return its training and validation predictions."""
    features = _load_holdout_split(spark, data_dir)
    forests = fit_forests(features, FULL_FEATURES, predict=("train", "validation"))
    return forests.select("series_id", inline("predictions"))


def forest_fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one random forest on all series, save and reload it, and score every validation row."""
    workspace = Workspace.scratch(spark, "pooled-forest")
    _, predictions = run_pooled_forest_job(
        workspace, load_partitioned_full_features(spark, data_dir)
    )
    return predictions.select("series_id", "ds", "demand", "prediction")


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled training job on the mart and return each series' metrics and weights."""
    workspace = Workspace.scratch(spark, "training")
    outputs = run_training_job(
        workspace, load_partitioned_mart_features(spark, data_dir)
    )
    return outputs.summary().select(
        "series_id", "n_train", "n_val", *TRAINING_SUMMARY_COLUMNS
    )


def end_to_end_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature engineering, drift detection and training, and return a summary per series."""
    summary = run_end_to_end(
        Workspace.scratch(spark, "end-to-end"), raw_sales(spark, data_dir)
    )
    metrics = ("mae", "rmse", "mape")
    return summary.select(
        "series_id",
        "dataset_drift",
        "n_drifted_features",
        *(f"{model}_{metric}" for model in ("ridge", "forest") for metric in metrics),
        "ridge_weight",
        "forest_weight",
        *(f"ensemble_{metric}" for metric in metrics),
        "model_path",
    )


def end_to_end_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline with price, promotion, temperature and stock as extra features."""
    readings = get_latest_daily_readings(
        read_input(spark, data_dir, "daily_drivers")
    ).drop("reading_id")
    driver_keys = read_input(spark, data_dir, "daily_drivers").select(*SERIES_KEYS)
    source = semi_join_on_keys(load_daily_demand(spark, data_dir), driver_keys).join(
        readings, list(DAY_KEYS), "left"
    )
    workspace = Workspace.scratch(spark, "end-to-end")
    summary = run_end_to_end(workspace, source)
    drift_report = workspace.table("drift_report").read().drop("dataset_drift")
    feature_lists = (
        workspace.table("ensemble").read().select(*SERIES_KEYS, "feature_cols")
    )
    return (
        summary.join(drift_report, list(SERIES_KEYS))
        .join(feature_lists, list(SERIES_KEYS), "left")
        .selectExpr(
            "series_id",
            "n_reference + n_current AS n_rows",
            "n_columns",
            "drifted_columns",
            "dataset_drift",
            "feature_cols",
            *TRAINING_SUMMARY_COLUMNS,
        )
    )


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish ensembles, then reload them and forecast two weeks ahead."""
    workspace = Workspace.scratch(spark, "train-and-forecast")
    outputs = run_training_job(
        workspace, load_partitioned_full_features(spark, data_dir)
    )
    ridge_index, forest_index = (
        list(outputs.members).index(name) for name in ("ridge", "random_forest")
    )
    bundles = outputs.bundles.read()
    weights = bundles.selectExpr(
        "series_id", f"members.weight[{ridge_index}] AS ridge_weight"
    )
    forecasts = run_forecast_job(
        workspace, load_daily_demand(spark, data_dir), with_packed_forests(bundles)
    )
    return forecasts.join(weights, "series_id").selectExpr(
        "series_id",
        "step",
        "ds",
        "ridge_weight",
        f"member_forecasts[{ridge_index}][step - 1] AS ridge_prediction",
        f"member_forecasts[{forest_index}][step - 1] AS forest_prediction",
        "demand",
    )


def forecast_total_series(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Train, publish, score and forecast total demand as a single series with no grouping key."""
    check_horizon(horizon)
    workspace = Workspace.scratch(spark, "total-series")
    history = materialize(
        daily_demand(raw_sales(spark, data_dir), keys=()), "total-demand"
    )
    features = full_features(history, keys=())
    bundle = load_bundles(spark, run_training_job(workspace, features).bundles.path)
    names = col("members.model_name")
    weights = col("members.weight")
    passthrough_exprs = {
        "member_names": names,
        "ridge_weight": get_member_value("ridge", names, weights),
    }
    bundle = bundle.withColumns(passthrough_exprs)
    passthrough_cols = list(passthrough_exprs)

    scored = score_rows(
        with_holdout(features, keys=()),
        bundle,
        keys=(),
        carry=passthrough_cols,
        by_member=True,
    )
    forecast = forecast_series(
        history, bundle, horizon, keys=(), carry=passthrough_cols
    )
    forecast_rows = explode_forecast_days(forecast).selectExpr(
        "ds",
        "'forecast' AS split",
        *passthrough_cols,
        "transform(member_forecasts, days -> days[step - 1]) AS member_predictions",
        "demand AS prediction",
    )
    member_cols = member_columns(col("member_names"), col("member_predictions"))
    timeline = scored.unionByName(forecast_rows, allowMissingColumns=True)
    return timeline.select(
        "ds", "split", "demand", "ridge_weight", *member_cols, "prediction"
    )


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the weekly refresh after the drift report, resume it, and report which outputs were reused."""
    source_path = input_path(data_dir, "raw_sales")
    output_dir = Workspace.scratch(spark, "refresh").folder
    run_refresh(spark, source_path, output_dir, stop_after="data")
    workspace = run_refresh(spark, source_path, output_dir)
    row_counts = (
        workspace.table(name)
        .read()
        .select(
            lit(name).alias("output"),
            count("*").alias("n"),
            lit(reused).alias("reused"),
        )
        for name, reused in workspace.reused.items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def drift_triggered_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit series with a mean shift and promote each new model that outperforms the current one."""
    workspace = Workspace.scratch(spark, "refit")
    outputs = run_feature_job(workspace, raw_sales(spark, data_dir))
    return refit_drifted(
        workspace, outputs.features.read(), outputs.drift_report.read()
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each submitted training run on the sales available at the time and return the metric log."""
    sales = raw_sales(spark, data_dir)
    job_runs = read_input(spark, data_dir, "job_runs")
    metric_log = log_training_runs(
        Workspace.scratch(spark, "run-metrics"), sales, job_runs
    )
    return metric_log.withColumn("run_id", col("run_id").cast("long"))


def _load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(load_partitioned_full_features(spark, data_dir))
