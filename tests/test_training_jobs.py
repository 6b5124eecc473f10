import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from shelfcast.defaults import DEMAND_DRIVERS, FULL_FEATURES
from shelfcast.functions.errors import error_metrics
from shelfcast.jobs.refit import refit_drifted
from shelfcast.operators.features import full_features, mart_features
from shelfcast.operators.quality import DataQualityError
from shelfcast.operators.ridge import fit_ridge
from shelfcast.operators.scoring import forecast_series, score_rows
from shelfcast.operators.training import prepare_training_rows
from shelfcast.operators.versions import smoke_test_bundles
from shelfcast.plans import training
from shelfcast.plans.common import load_daily_demand
from shelfcast.plans.features_sql import SPLIT_HOLDOUT
from shelfcast.plans.training_sql import RIDGE_FIT, RIDGE_WITH_DRIVERS, TRAIN_EVALUATE
from tests import by_hand
from tests.builders import (
    collect_by_key,
    date_at,
    make_df,
    seasonal,
    series,
    collect_sorted_tuples,
)
from tests.compare import assert_tables_equal, run_sql

DEMANDS = {
    1: seasonal(150),
    2: seasonal(90, 1),
    3: [5.0] * 60,
    4: seasonal(15),
    5: seasonal(29),
}
DATA_OUTPUTS = ["mart", "reference", "current", "drift_report"]


def test_incomplete_rows_are_dropped_before_split(spark):
    price_col = expr("if(demand < 5, 'n/a', string(demand))")
    training_df = prepare_training_rows(
        series(spark, {1: [*range(10), None]}).withColumn("price", price_col)
    )
    assert collect_sorted_tuples(training_df, "price", "split") == [
        *[(v, "train") for v in range(5, 9)],
        (9, "validation"),
    ]


def test_training_job_satisfies_invariants(spark, data_root):
    data_dir = data_root / "sf0.01"
    summary_df = training.training_job(spark, str(data_dir))
    ridge_metrics_df = summary_df.selectExpr(
        "series_id", "n_train", "n_val", "ridge_mae mae", "ridge_rmse rmse"
    )
    assert_tables_equal(
        ridge_metrics_df,
        run_sql(TRAIN_EVALUATE, data_dir).drop_columns(["model_name", "mape"]),
    )
    summary_pdf = summary_df.toPandas()
    assert summary_pdf.notna().all(axis=None)
    inverse_rmse = 1 / (summary_pdf[["ridge_rmse", "forest_rmse"]].to_numpy() + 1e-9)
    assert summary_pdf[["ridge_weight", "forest_weight"]].to_numpy() == pytest.approx(
        inverse_rmse / inverse_rmse.sum(axis=1, keepdims=True)
    )
    for metric in ("mae", "rmse"):
        upper_bound = sum(
            summary_pdf[f"{m}_weight"] * summary_pdf[f"{m}_{metric}"]
            for m in ("ridge", "forest")
        )
        assert (summary_pdf[f"ensemble_{metric}"] <= upper_bound + 1e-9).all()
    split_pdf = run_sql(SPLIT_HOLDOUT, data_dir).to_pandas()
    train_pdf = split_pdf[split_pdf.split == "train"]
    holdout_pdf = split_pdf[split_pdf.split == "validation"]
    baseline_errors = holdout_pdf.demand - holdout_pdf.series_id.map(
        train_pdf.groupby("series_id").demand.mean()
    )
    baseline_rmse = summary_pdf.series_id.map(
        (baseline_errors**2).groupby(holdout_pdf.series_id).mean() ** 0.5
    )
    beats_baseline = (summary_pdf.forest_rmse < baseline_rmse)[
        summary_pdf.n_train >= 100
    ]
    assert len(beats_baseline) >= 50
    assert beats_baseline.mean() > 0.5
    forest_metrics_df = summary_df.selectExpr(
        "series_id", "forest_mae AS mae", "forest_rmse AS rmse"
    )
    assert_tables_equal(
        training.forest_fit(spark, str(data_dir)).select(*forest_metrics_df.columns),
        forest_metrics_df,
    )


def test_forecast_applies_trained_members_recursively_to_ensemble_predictions(
    spark, data_root
):
    data_dir = data_root / "sf0.001"
    models = {row["series_id"]: row for row in run_sql(RIDGE_FIT, data_dir).to_pylist()}
    daily_rows = collect_sorted_tuples(load_daily_demand(spark, str(data_dir)))
    forecasts = collect_by_key(
        training.train_and_forecast(spark, str(data_dir)), "series_id", "step"
    )
    assert sorted(forecasts) == [
        (key, step) for key in sorted(models) for step in range(1, 15)
    ]
    for key, model in models.items():
        history = [demand for series_id, _, demand in daily_rows if series_id == key]
        observed = [demand for demand in history if demand is not None]
        fill_value = observed[-1]
        for row in (forecasts[key, step] for step in range(1, 15)):
            features = by_hand.features(
                [fill_value if v is None else v for v in history], row.ds
            ).values()
            assert row.ridge_prediction == pytest.approx(
                by_hand.predict_member(model, list(features))
            )
            assert min(observed) <= row.forest_prediction <= max(observed)
            weights = [row.ridge_weight, 1 - row.ridge_weight]
            ensemble_prediction = np.dot(
                weights, [row.ridge_prediction, row.forest_prediction]
            )
            assert row.demand == pytest.approx(ensemble_prediction)
            history.append(fill_value := row.demand)


def test_refit_promotes_only_improved_models_for_drifted_series(spark, workspace):
    new_seasonality = [*seasonal(90), *[100.0, 200.0, 150.0] * 30]
    same_seasonality = [*seasonal(90), *(300 - 3 * v for v in seasonal(90, 1))]
    demands = {
        1: new_seasonality,
        2: new_seasonality,
        3: [5.0] * 180,
        4: new_seasonality[:99],
        5: same_seasonality,
    }
    features_df = spark.createDataFrame(
        full_features(series(spark, demands, start=-90)).toArrow()
    )
    drift_results = [
        (1, True, 90),
        (2, False, 90),
        (3, True, 90),
        (4, True, 9),
        (5, True, 90),
    ]
    drift_results = make_df(
        spark, "series_id BIGINT, dataset_drift BOOLEAN, n_current INT", drift_results
    )
    assert collect_sorted_tuples(
        refit_drifted(workspace, features_df, drift_results)
    ) == [
        pytest.approx((1, 18, 59.983907, 7.312445, True)),
        (3, 18, 0, 0, False),
        pytest.approx((5, 18, 7.811917, 8.685362, False)),
    ]
    train_filter = when(
        col("series_id") == 1, col("ds").between(date_at(0), date_at(71))
    )
    expected = fit_ridge(
        features_df.where(train_filter.otherwise(col("ds") < date_at(0))), FULL_FEATURES
    ).toArrow()
    assert_tables_equal(workspace.table("ridge_models").read(), expected)
    refit_drifted(workspace, features_df, drift_results)
    assert_tables_equal(workspace.table("ridge_models").read(), expected)


def test_total_series_has_ensemble_prediction_per_row_and_14_day_forecast(
    spark, data_root
):
    result_pdf = training.forecast_total_series(
        spark, str(data_root / "sf0.001")
    ).toPandas()
    train_pdf = result_pdf[result_pdf.split == "train"]
    forecast_pdf = result_pdf[result_pdf.split == "forecast"]
    assert (
        result_pdf.ds.is_unique
        and len(forecast_pdf) == 14
        and forecast_pdf.demand.isna().all()
    )
    assert len(train_pdf) == int(0.8 * (len(result_pdf) - 14))
    ridge_weight = result_pdf.ridge_weight
    expected = (
        ridge_weight * result_pdf.ridge_prediction
        + (1 - ridge_weight) * result_pdf.forest_prediction
    )
    assert result_pdf.prediction.tolist() == pytest.approx(expected.tolist())
    assert result_pdf.forest_prediction.between(
        train_pdf.demand.min(), train_pdf.demand.max()
    ).all()
    assert (
        np.sqrt(np.mean((train_pdf.demand - train_pdf.forest_prediction) ** 2))
        < train_pdf.demand.std() / 2
    )


def test_ridge_rmse_with_demand_drivers_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    summary_df = training.end_to_end_with_drivers(spark, str(data_dir)).dropna(
        subset="ridge_rmse"
    )
    assert summary_df.first().feature_cols == [*DEMAND_DRIVERS, *FULL_FEATURES]
    expected_sql = (
        f"SELECT series_id, rmse_drivers AS ridge_rmse FROM ({RIDGE_WITH_DRIVERS})"
    )
    assert_tables_equal(
        summary_df.select("series_id", "ridge_rmse"), run_sql(expected_sql, data_dir)
    )
