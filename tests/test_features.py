import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfcast.defaults import FULL_FEATURES, MART_FEATURES
from shelfcast.operators import splits
from shelfcast.operators.features import (
    feature_columns,
    full_features,
    mart_features,
    with_rolling_stats,
)
from tests import by_hand
from tests.builders import (
    SERIES_SCHEMA,
    collect_by_key,
    date_at,
    make_df,
    seasonal,
    series,
    collect_sorted_tuples,
)

RAMP = list(range(1, 31))


def test_full_features_on_linear_series(spark):
    features_df = full_features(series(spark, {1: RAMP}))
    assert tuple(feature_columns(features_df)) == FULL_FEATURES
    first_row, _ = collect_sorted_tuples(features_df)
    assert first_row[1] == date_at(28)
    assert first_row[2:] == pytest.approx(
        (29, 28, 22, 15, 25, 2.160247, 14.5, 8.225975, 0, 1, 0)
    )


def test_mart_features_on_linear_series_without_keys(spark):
    features_df = mart_features(series(spark, {1: RAMP}), keys=())
    assert tuple(feature_columns(features_df, ())) == MART_FEATURES
    rows = collect_sorted_tuples(features_df)
    assert len(rows) == 16
    assert rows[0] == (date_at(14), 15, 14, 8, 1, 11, 7.5, 2, 1)


def test_null_demand_drops_29_full_feature_rows_and_one_mart_row(spark):
    df = series(spark, {1: [None if i == 49 else i for i in range(100)]})
    assert (full_features(df).count(), mart_features(df).count()) == (43, 85)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 400), st.floats(-1e4, 1e4), min_size=30, max_size=45)
)
def test_features_use_row_based_windows_across_date_gaps(spark, demand_by_offset):
    df = make_df(
        spark, SERIES_SCHEMA, [(1, date_at(o), v) for o, v in demand_by_offset.items()]
    )
    rows_by_date = collect_by_key(full_features(df), "ds")
    offsets, values = zip(*sorted(demand_by_offset.items()))
    assert sorted(rows_by_date) == [date_at(offset) for offset in offsets[28:]]
    for i, offset in enumerate(offsets[28:], 28):
        expected = by_hand.features(values[:i], date_at(offset))
        assert {
            name: rows_by_date[date_at(offset)][name] for name in expected
        } == pytest.approx(expected, abs=1e-9)


def test_rolling_std_is_numerically_stable_for_large_values(spark):
    deviations = [0.25 * (i % 3) for i in range(29)]
    df = series(
        spark, {1: deviations, 2: [1e9 + v for v in deviations], 3: [1e6 + 0.1] * 29}
    )
    rows_by_series = collect_by_key(full_features(df), "series_id")
    assert rows_by_series[2].roll_std_28 == pytest.approx(
        rows_by_series[1].roll_std_28, abs=1e-7
    )
    assert rows_by_series[3].roll_std_28 < 1e-8


def test_rolling_stats_support_custom_window_sizes(spark):
    last_row = collect_sorted_tuples(
        with_rolling_stats(series(spark, {1: RAMP}), windows=(2, 3))
    )[-1]
    assert last_row[3:] == pytest.approx((28.5, 0.5**0.5, 28, 1))


def test_features_have_no_target_or_cross_series_leakage(spark):
    values = seasonal(60)
    perturbed_values = [*values[:40], 999.0, *values[41:]]
    features_df = full_features(
        series(spark, {1: values, 2: perturbed_values}).repartition(5)
    )
    rows_by_key = collect_by_key(features_df, "series_id", "ds")
    unchanged_offsets = [
        offset
        for offset in range(28, 60)
        if rows_by_key[1, date_at(offset)][3:] == rows_by_key[2, date_at(offset)][3:]
    ]
    assert unchanged_offsets == list(range(28, 41))


def test_extra_columns_are_included_only_in_full_features(spark):
    df = series(spark, {1: RAMP}).withColumn("price", when(col("demand") != 29, 2.5))
    assert collect_sorted_tuples(full_features(df), "demand", "price", "lag_1") == [
        (30, 2.5, 29)
    ]
    assert "price" not in mart_features(df).columns


def test_period_is_current_on_split_date_and_null_for_null_dates(spark):
    df = make_df(spark, "ds DATE", [(date_at(-1),), (date_at(0),), (None,)])
    assert [row[1] for row in collect_sorted_tuples(splits.with_period(df))] == [
        None,
        "reference",
        "current",
    ]


def test_holdout_cutoff_is_computed_per_series_in_double_precision(spark):
    df = splits.with_holdout(
        series(spark, {1: [1] * 90, 2: [1], 3: [1] * 2}), val_fraction=0.3
    )
    train_stats_df = (
        df.filter(splits.IS_TRAIN)
        .groupBy("series_id")
        .agg(count("*"), F.max("position"))
    )
    assert collect_sorted_tuples(train_stats_df) == [(1, 62, 61), (3, 1, 0)]


@pytest.mark.parametrize("fraction", [0, 1, 20])
def test_holdout_rejects_fractions_out_of_range(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        splits.with_holdout(series(spark, {1: RAMP}), val_fraction=fraction)
