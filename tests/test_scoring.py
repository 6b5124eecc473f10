import pytest
from pyspark.sql.functions import col, expr
from shelfcast.operators import bundles, scoring, versions
from shelfcast.operators.features import full_features, mart_features
from tests import by_hand
from tests.builders import (
    make_bundle,
    collect_by_key,
    date_at,
    forest,
    make_df,
    make_linear_member,
    seasonal,
    series,
    make_stump,
    collect_sorted_tuples,
)

MIXED_MEMBERS = [
    make_linear_member([0.5, -1.0, 0.4, 0.1], intercept=3, weight=0.7),
    forest(
        make_stump(1, 4.0, 40, 70),
        make_stump(0, 52.0, 45, 60),
        [{"leaf_value": 50}],
        weight=0.5,
    ),
]
MIXED_FEATURE_COLUMNS = ["roll_mean_7", "dayofweek", "lag_14", "roll_std_28"]
BUNDLES = [
    make_bundle(1, 1, MIXED_MEMBERS, MIXED_FEATURE_COLUMNS, metrics={"rmse": 2.0}),
    make_bundle(2, 2, [make_linear_member([0.1] * 10)]),
    make_bundle(3, 3, [make_linear_member([1.0])], ["lag_1"], at=1),
    make_bundle(4, 3, [], at=1),
    make_bundle(5, 4, [make_linear_member([1.0, 1.0])], ["demand", "Lag_1"]),
    make_bundle(6, 5, None),
    make_bundle(7, 6, [make_linear_member([], intercept=9)], None),
    make_bundle(8, 7, [make_linear_member([], intercept=9)], []),
]
DEMAND_WITH_NULLS = [*seasonal(20), None, *seasonal(9, seed=1), None, None]
EXPECTED_FAILURE_REASONS = [
    (3, "bad_bundle"),
    (4, "missing_feature"),
    (5, "bad_bundle"),
    (6, "bad_bundle"),
]


@pytest.fixture(scope="module")
def published(spark):
    return make_df(spark, "model_bundles", BUNDLES)


@pytest.fixture(scope="module")
def served(published):
    return bundles.get_latest_bundles(published)


def test_prediction_is_null_only_when_required_feature_is_null(spark):
    y_bundle = make_bundle(1, 1, [forest(make_stump(0, 5.0, 1, 2))], ["y"])
    xy_bundle = make_bundle(2, 2, [make_linear_member([1.0, 1.0])], ["x", "y"])
    rows = [(1, date_at(0), None, 5), (1, date_at(1), 5, None), (2, date_at(0), 1, 2)]
    features_df = make_df(spark, "series_id BIGINT, ds DATE, x DOUBLE, y DOUBLE", rows)
    scored_df = scoring.score_rows(
        features_df, make_df(spark, "model_bundles", [y_bundle, xy_bundle])
    )
    assert [row[-1] for row in collect_sorted_tuples(scored_df)] == [1, None, 3]


def test_recursive_forecast_uses_ensemble_output_and_imputes_nulls_at_each_step(
    spark, served
):
    history_df = series(spark, {1: DEMAND_WITH_NULLS, 2: DEMAND_WITH_NULLS})
    forecasts = collect_by_key(
        scoring.forecast_series(history_df, served, horizon=120), "series_id"
    )
    for series_id in (1, 2):
        expected = by_hand.forecast(
            BUNDLES[series_id - 1], DEMAND_WITH_NULLS, date_at(31), 120
        )
        assert forecasts[series_id].forecast == pytest.approx(expected)
    ridge_forecast, forest_forecast = forecasts[1].member_forecasts
    assert forecasts[1].forecast == pytest.approx(
        [0.7 * a + 0.5 * b for a, b in zip(ridge_forecast, forest_forecast)]
    )


def test_scoring_uses_weekday_encoding_of_training_profile(spark):
    identity_bundles_df = make_df(
        spark,
        "model_bundles",
        [make_bundle(k, k, [make_linear_member([1.0])], ["dayofweek"]) for k in (1, 2)],
    )
    bundles_df = identity_bundles_df.withColumn(
        "profile", expr("if(series_id = 1, 'mart', 'full')")
    )
    forecasts_df = scoring.forecast_series(
        series(spark, {1: [1] * 28, 2: [1] * 28}), bundles_df, horizon=7
    )
    assert collect_sorted_tuples(forecasts_df, "series_id", "forecast") == [
        (1, [2, 3, 4, 5, 6, 7, 1]),
        (2, [0, 1, 2, 3, 4, 5, 6]),
    ]
    for build_features in (full_features, mart_features):
        monday_df = build_features(series(spark, {1: [1] * 29, 2: [1] * 29})).filter(
            col("ds") == date_at(28)
        )
        assert collect_sorted_tuples(
            scoring.score_rows(monday_df, bundles_df), "series_id", "prediction"
        ) == [(1, 2), (2, 0)]


def test_forecast_rejects_invalid_horizon_and_missing_columns(spark, served):
    history_df = series(spark, {1: DEMAND_WITH_NULLS})
    with pytest.raises(ValueError, match="horizon"):
        scoring.forecast_series(history_df, served, horizon=0)
    with pytest.raises(ValueError, match="demand"):
        scoring.forecast_series(history_df.withColumnRenamed("demand", "units"), served)


def test_ranking_includes_every_version_of_model_with_many_versions(spark):
    constant_bundles = [
        make_bundle(i, 1, [make_linear_member([], i)], [], at=-i) for i in range(1200)
    ]
    bundles_df = make_df(spark, "model_bundles", constant_bundles)
    errors_df = versions.bundle_errors(
        full_features(series(spark, {1: [-1.0] * 30})), bundles_df
    )
    ranked = collect_sorted_tuples(versions.rank_bundles(errors_df, bundles_df))
    assert ranked == [(i, 1, i == 0, 2, i + 1, i + 1, i) for i in range(1200)]


def test_metadata_never_falls_back_to_older_bundle(served):
    metadata = collect_by_key(
        bundles.describe_bundles(served, ["series_id", "bundle_id"]), "series_id"
    )
    members = [("ridge", 0.7), ("random_forest", 0.5)]
    assert metadata[1][2:] == (
        None,
        "weighted_ensemble",
        MIXED_FEATURE_COLUMNS,
        {"rmse": 2},
        members,
    )
    assert metadata[2].metrics == {}
    assert metadata[3][1:] == (4, "no_members", None, None, None, None)
    assert (metadata[5].error, metadata[6].error) == (
        "missing_members",
        "missing_feature_cols",
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_bundles_round_trip_through_storage(workspace, published, file_format):
    loaded_df = workspace.table("bundles", file_format).replace(published).read()
    assert collect_by_key(loaded_df, "bundle_id") == collect_by_key(
        published, "bundle_id"
    )
    smoke_results = collect_by_key(versions.smoke_test_bundles(loaded_df), "bundle_id")
    expected = by_hand.prediction(
        BUNDLES[0], dict(zip(MIXED_FEATURE_COLUMNS, [10, 20, 30, 40]))
    )
    assert smoke_results[1][4:] == pytest.approx((2, 3, 7, expected))
    assert smoke_results[4][2:] == ("no_members", None, None, None, None, None)
    assert smoke_results[5][4:] == (1, 0, 0, 30)
