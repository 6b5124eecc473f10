import math

import pytest

from shelfcast.operators import accuracy
from shelfcast.operators.quality import DataQualityError
from tests.builders import (
    collect_by_key,
    date_at,
    make_df,
    timestamp_at,
    series,
    collect_sorted_tuples,
)


def make_predictions_df(spark, entries):
    """Build the latest predictions for series 1 from (model, day offset, value, scoring time) tuples."""
    rows = [
        (i, 1, date_at(offset), model, v, timestamp_at(scored_at))
        for i, (model, offset, v, scored_at) in enumerate(entries)
    ]
    return accuracy.get_latest_predictions(
        make_df(spark, "prediction_log", rows + rows)
    )


def test_alignment_covers_each_models_logged_date_range(spark):
    entries = [
        ("a", 1, 9, 2),
        ("a", 1, 8, 1),
        ("a", 4, 7, 1),
        ("a", 4, math.nan, 1),
        ("a", 5, 6, 1),
    ]
    alignment_df = accuracy.align(
        make_predictions_df(spark, entries),
        series(spark, {1: [1, 2, 3, None, 5, None, 7]}),
    )
    assert collect_sorted_tuples(
        alignment_df, "ds", "actual", "prediction", "status", "aligned"
    ) == [
        (date_at(1), 2, 9, "matched", False),
        (date_at(2), 3, None, "no_prediction", False),
        (date_at(4), 5, None, "no_prediction", False),
        (date_at(5), None, 6, "no_actual", False),
    ]
    with pytest.raises(DataQualityError, match="3 of 4"):
        accuracy.require_aligned(alignment_df)


def test_require_aligned_accepts_full_match_and_rejects_empty_input(spark):
    alignment_df = accuracy.align(
        make_predictions_df(spark, [("a", 0, 1, 0)]), series(spark, {1: [1]})
    )
    assert collect_sorted_tuples(
        accuracy.compute_model_errors(accuracy.require_aligned(alignment_df))
    ) == [(1, "a", 1, 0, 0, 0, 0)]
    with pytest.raises(DataQualityError, match="no predictions"):
        accuracy.require_aligned(alignment_df.limit(0))


def test_weights_favour_lower_error_and_handle_zero_rmse(spark):
    errors_df = make_df(
        spark, "series_id INT, rmse DOUBLE", [(1, 1), (1, 3), (2, 5), (3, 0), (3, 1)]
    )
    weights = [
        row[2] for row in collect_sorted_tuples(accuracy.with_weights(errors_df))
    ]
    assert weights == pytest.approx([0.75, 0.25, 1, 1, 0], abs=1e-8)


def test_blend_does_not_normalize_weights_and_flags_missing_inputs(spark):
    entries = [
        ("a", 0, 8, 0),
        ("b", 0, 2, 0),
        ("a", 1, 8, 0),
        ("c", 2, None, 0),
        ("b", 3, math.inf, 0),
    ]
    weights_df = make_df(
        spark,
        "series_id INT, model_name STRING, weight DOUBLE",
        [(1, "a", 0.5), (1, "b", 2)],
    )
    assert collect_sorted_tuples(
        accuracy.blend(make_predictions_df(spark, entries), weights_df).drop(
            "series_id"
        )
    ) == [
        (date_at(0), 2, 8, None),
        (date_at(1), 1, 4, None),
        (date_at(2), 1, None, "missing_weight"),
        (date_at(3), 1, None, "missing_prediction"),
    ]


def test_ensemble_is_evaluated_on_days_covered_by_all_members(spark):
    predictions_df = make_predictions_df(
        spark, [("a", 0, 11, 0), ("b", 0, 7, 0), ("a", 1, 500, 0), ("c", 9, 1, 0)]
    )
    matched_df = accuracy.match_predictions_to_actuals(
        predictions_df, series(spark, {1: [10, 10]})
    )
    (result,) = accuracy.evaluate_holdout_ensembles(matched_df).collect()
    assert result.weights == pytest.approx({"a": 0.75, "b": 0.25})
    assert (result.n_days, result.rmse, result.best_member_rmse) == pytest.approx(
        (1, 0, 1), abs=1e-8
    )


def test_weekly_weights_use_four_weeks_before_monday(spark):
    offsets = [0, 6, 7, 41, 70]
    predictions_df = make_predictions_df(
        spark, [(m, o, v, 0) for o in offsets for m, v in (("a", 11), ("b", 7))]
    )
    rows_by_date = collect_by_key(
        accuracy.blend_weekly(predictions_df, series(spark, {1: [10] * 80})), "ds"
    )
    assert [rows_by_date[date_at(o)].equal_weights for o in offsets] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert [rows_by_date[date_at(o)].prediction for o in offsets] == pytest.approx(
        [9, 9, 10, 10, 9]
    )
