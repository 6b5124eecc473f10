"""Tests for physical query plans with automatic broadcast joins disabled."""

import re

import pytest

from shelfcast.plans import accuracy, drift, features, serving, training

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

# One shuffle aggregates sales by day and one partitions by series. Later steps need no further shuffle.
TWO_SHUFFLE_QUERIES = [
    features.features_full,
    features.ordered_extract,
    features.next_step_features,
    drift.drift_zscore_summary,
    drift.drift_by_column,
    drift.drift_distributions,
    drift.drift_correlations,
    drift.drift_run_history,
    training.ridge_fit,
]
JOIN_QUERIES = [
    features.feature_matrix,
    features.features_by_category_channel,
    accuracy.align_predictions,
    accuracy.ensemble_predict,
    training.rolling_origin_backtest,
    serving.forecast_rollup,
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    spark.conf.set(BROADCAST_THRESHOLD, "-1")
    yield explain
    spark.conf.unset(BROADCAST_THRESHOLD)


@pytest.mark.parametrize("query", TWO_SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_per_series_queries_use_one_scan_two_shuffles_and_no_python_udfs(
    plan_of, query
):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search("Arrow|Pandas|Python", plan)


def test_column_pruning_filter_pushdown_and_partial_aggregation_precede_shuffle(
    plan_of,
):
    pre_shuffle_plan = plan_of(features.features_total_series).rpartition("Exchange")[2]
    assert "partial_sum" in pre_shuffle_plan
    assert (
        "PushedFilters: [IsNotNull(units_sold), IsNotNull(sale_date)]"
        in pre_shuffle_plan
    )
    assert (
        "ReadSchema: struct<sale_date:date,units_sold:decimal(12,2)>"
        in pre_shuffle_plan
    )


@pytest.mark.parametrize("query", JOIN_QUERIES, ids=lambda query: query.__name__)
def test_large_table_joins_avoid_forced_broadcasts_and_cartesian_products(
    plan_of, query
):
    assert not re.search("Broadcast|Cartesian", plan_of(query))


def test_request_shuffle_salts_series_key(plan_of):
    plan = plan_of(serving.score_pasted_histories)
    request_side = plan[: plan.index("pasted_text#", plan.index("FileScan"))]
    assert re.findall(r"hashpartitioning\(series_id#\w+, (_lane)?", request_side) == [
        "_lane"
    ]


def test_bundle_metadata_prunes_trees_from_read_schema(spark, plan_of):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    read_schema = plan_of(serving.bundle_metadata).partition("ReadSchema")[2]
    assert "members:array<struct<model_name:string,weight:double>>" in read_schema


@pytest.mark.parametrize(
    "query",
    [training.ridge_evaluate, training.ridge_alpha_search, training.train_serve_skew],
)
def test_training_and_validation_share_one_feature_scan(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_forecast_gaps_avoids_python_udfs_and_shuffling_models(plan_of):
    plan = plan_of(serving.forecast_gaps)
    assert not re.search("Arrow|Pandas|Python", plan)
    assert not re.search("Aggregate.*members", plan)
