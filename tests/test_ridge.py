import pytest
from pyspark.sql.functions import col

from shelfcast.defaults import FULL_FEATURES
from shelfcast.operators import studies
from shelfcast.operators.features import full_features
from shelfcast.operators.ridge import (
    fit_ridge,
    fit_ridge_at,
    predict_holdout,
    predict_ridge,
    search_alpha,
)
from shelfcast.operators.splits import IS_TRAIN, IS_VALIDATION, with_holdout
from tests import by_hand
from tests.builders import (
    collect_by_key,
    date_at,
    seasonal,
    series,
    collect_sorted_tuples,
)
from tests.compare import assert_tables_equal

DEMANDS = {
    1: seasonal(200),
    2: seasonal(120, seed=1, level=5e6),
    3: seasonal(32, seed=2),
    4: seasonal(29, seed=3),
    5: [1234.56] * 80,
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(full_features(series(spark, DEMANDS)).toArrow())


def fit_reference_model(pdf, alpha=1.0):
    return by_hand.ridge(
        pdf[list(FULL_FEATURES)].to_numpy(float), pdf.demand.to_numpy(), alpha
    )


def test_fit_matches_reference_for_each_series_and_alpha(rows):
    pdf_by_series = dict(iter(rows.toPandas().groupby("series_id")))
    models = collect_by_key(
        fit_ridge(rows, FULL_FEATURES, alphas=[0.1, 1, 1000]), "series_id", "alpha"
    )
    assert len(models) == 15
    for (series_id, alpha), model in models.items():
        assert model.n_train == len(pdf_by_series[series_id])
        expected = fit_reference_model(pdf_by_series[series_id], alpha)
        assert [model.intercept, *model.coef] == pytest.approx(
            expected, rel=1e-6, abs=1e-8
        )


def test_single_row_or_constant_series_has_zero_coefficients(rows):
    models = collect_by_key(fit_ridge(rows, FULL_FEATURES), "series_id")
    assert (models[4].intercept, models[4].coef) == (DEMANDS[4][-1], [0] * 10)
    assert (models[5].intercept, models[5].coef) == (1234.56, [0] * 10)


def test_pooled_model_matches_reference(rows):
    (model,) = fit_ridge(rows, FULL_FEATURES, keys=()).collect()
    assert [model.intercept, *model.coef] == pytest.approx(
        fit_reference_model(rows.toPandas())
    )
    assert fit_ridge(rows.limit(0), FULL_FEATURES, keys=()).isEmpty()


@pytest.mark.parametrize("level", [1e2, 5e6, 1e9])
def test_pooled_fit_of_single_series_matches_per_series_fit_at_any_scale(spark, level):
    features_df = spark.createDataFrame(
        full_features(series(spark, {1: seasonal(300, 4, level)})).toArrow()
    )
    pooled_df = fit_ridge(features_df.repartition(3), FULL_FEATURES, keys=())
    assert_tables_equal(
        pooled_df, fit_ridge(features_df, FULL_FEATURES).drop("series_id")
    )


def test_predict_holdout_matches_separate_fit_and_predict(rows):
    split_df = with_holdout(rows)
    columns = ("series_id", "ds", "n_train", "prediction")
    models_df = fit_ridge(split_df.where(IS_TRAIN), FULL_FEATURES)
    expected_df = predict_ridge(split_df.where(IS_VALIDATION), models_df, FULL_FEATURES)
    assert_tables_equal(
        predict_holdout(split_df, FULL_FEATURES).select(*columns),
        expected_df.select(*columns),
    )


def test_fit_at_origin_matches_fit_on_earlier_rows(rows):
    origins = [date_at(30), date_at(100)]
    models_df = fit_ridge_at(rows, FULL_FEATURES, origins)
    for origin in origins:
        expected_df = fit_ridge(rows.where(col("ds") < origin), FULL_FEATURES)
        assert_tables_equal(
            models_df.where(col("origin") == origin).drop("origin"), expected_df
        )


def test_alpha_search_breaks_ties_by_largest_alpha(rows):
    search_df = search_alpha(with_holdout(rows), FULL_FEATURES, [0.1, 1, 10])
    best_alphas = dict(
        collect_sorted_tuples(search_df.where("is_best"), "series_id", "alpha")
    )
    assert sorted(best_alphas) == [1, 2, 3, 5]
    assert best_alphas[5] == 10


def test_rejects_non_positive_alpha(rows):
    with pytest.raises(ValueError, match="positive"):
        fit_ridge(rows, FULL_FEATURES, alphas=[0])


def test_backtest_does_not_leak_future_data(spark):
    demands = {1: [10.0] * 60 + [13.0] * 5 + [None] + [13.0] * 20, 2: [10.0] * 55}
    assert collect_sorted_tuples(
        studies.backtest(series(spark, demands), [date_at(60)])
    ) == [(1, date_at(60), 32, 13, 3, 3)]
