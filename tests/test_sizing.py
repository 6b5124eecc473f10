"""Test that per-series queries scale by adding tasks rather than increasing partition size."""

import re

import pytest

from shelfcast.operators import sizing
from shelfcast.plans import drift, training, training_sql
from tests.compare import assert_tables_equal, run_sql
from tests.large_inputs import configure_task_waves, write_input_tables
from tests.test_incremental import logging_events

PER_SERIES_QUERIES = [
    training.ridge_fit,
    drift.drift_distributions,
    training.forest_fit_per_series,
    drift.drift_by_column,
    drift.drift_wasserstein,
    training.ridge_alpha_search,
    drift.drift_chi_square,
    drift.drift_jensen_shannon,
    drift.drift_proportion_z,
    drift.drift_ks,
    training.forest_fit,
    training.ridge_evaluate,
    training.train_evaluate,
    training.train_serve_skew,
]

# Queries that materialize their result, mapped to the number of copies they make of each daily row.
MATERIALIZING_QUERIES = {
    training.run_metrics: 2,
    drift.drift_dataset_summary: 1,
    drift.json_report_roundtrip: 1,
}


@pytest.mark.parametrize("query", PER_SERIES_QUERIES, ids=lambda query: query.__name__)
def test_partition_count_scales_with_input_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys, query
):
    data_dir = write_input_tables(tmp_path)
    n_tasks = configure_task_waves(spark, monkeypatch, data_dir, 50)
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert re.search(
        rf"hashpartitioning\(series_id#\w+, {n_tasks}\), REPARTITION_BY_NUM", plan
    )


@pytest.mark.parametrize(
    "query", MATERIALIZING_QUERIES, ids=lambda query: query.__name__
)
def test_materializing_queries_use_expected_task_count(
    spark, tmp_path, monkeypatch, query
):
    data_dir = write_input_tables(tmp_path)
    n_tasks = MATERIALIZING_QUERIES[query] * configure_task_waves(
        spark, monkeypatch, data_dir, 2
    )
    with logging_events(spark, tmp_path / "events"):
        query(spark, data_dir)
    event_log = "".join(
        path.read_text() for path in (tmp_path / "events").rglob("events_*")
    )
    assert f'"Number of Tasks":{n_tasks},' in event_log


def test_run_metrics_match_sql_with_small_partitions(spark, tmp_path, monkeypatch):
    data_dir = write_input_tables(tmp_path)
    configure_task_waves(spark, monkeypatch, data_dir, 1)
    assert_tables_equal(
        training.run_metrics(spark, data_dir),
        run_sql(training_sql.RUN_METRICS, tmp_path),
    )


def test_small_or_unknown_size_inputs_use_default_partitioning(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "series_id BIGINT"
    )
    assert sizing.estimate_num_partitions(unknown_size_df) is None
    assert sizing.estimate_num_partitions(spark.range(100)) is None
    assert (
        sizing.MAX_TASKS
        <= sizing.estimate_num_partitions(spark.range(10**15))
        < 2 * sizing.MAX_TASKS
    )
