"""Test that each streaming job matches the batch result across restarts and micro-batch replays."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfcast.operators.features import mart_features
from shelfcast.operators.scoring import forecast_series
from shelfcast.operators.staging import daily_demand
from shelfcast.plans import features_sql, streams_sql
from shelfcast.plans.common import load_latest_bundles
from shelfcast.sources.inputs import read_input, stream_input
from shelfcast.streaming import monitors, sales
from tests.builders import (
    make_arrow_table,
    make_bundle,
    date_at,
    make_linear_member,
    timestamp_at,
    make_sale,
    make_sales_rows,
    seasonal,
)
from tests.compare import assert_tables_equal, run_sql

ON_TIME_SALES = make_sales_rows(
    {1: seasonal(80), 2: seasonal(80, 1), 3: seasonal(27, 2)}, start=-20
)
SALES_BATCHES = [
    [row for row in ON_TIME_SALES if row[1] != date_at(15)] + [make_sale(1, None, 5)],
    [
        make_sale(1, 15, None, 90),
        make_sale(2, 15, None, 90),
        make_sale(2, 59, 1.11, 90),
        make_sale(2, 59, 1.11, 90),
    ],
    [
        make_sale(1, 15, 44, 95),
        make_sale(3, 7, 60, 95),
        make_sale(1, -19, -3, 95),
        make_sale(1, 61, None, 95),
    ],
]


class FileStreamSource:
    """File-based test source that appends to input tables one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def deliver(self, table_name: str, rows) -> None:
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def stream(self, table_name: str):
        return stream_input(self.spark, str(self.folder), table_name, files_per_batch=1)

    def table(self, table_name: str):
        return read_input(self.spark, str(self.folder), table_name)

    def bundles(self):
        return load_latest_bundles(self.spark, str(self.folder))


@pytest.fixture
def feed(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in")
    source.deliver(
        "model_bundles",
        [make_bundle(k, k, [make_linear_member([0.1] * 10)]) for k in (1, 2, 3)],
    )
    return source


@pytest.fixture
def check(feed):
    """Restart a job for each input batch, compare it with SQL, and replay the second batch."""

    def run_and_verify(start_job, sql: str, **batches_by_table):
        for batch_id, table_batches in enumerate(
            zip(*batches_by_table.values(), strict=True)
        ):
            for table_name, rows in zip(batches_by_table, table_batches):
                feed.deliver(table_name, rows)
            job = start_job()
            assert_tables_equal(job.result(), run_sql(sql, feed.folder))
            if batch_id == 1:
                # Simulate a crash after writing the batch but before committing it to the checkpoint.
                for commit_file in ("1", ".1.crc"):
                    Path(
                        job.workspace.folder, "offsets", "commits", commit_file
                    ).unlink()
        return job.workspace

    return run_and_verify


def test_daily_series(check, feed, workspace):
    check(
        lambda: sales.keep_daily_series(workspace, feed.stream("raw_sales")),
        streams_sql.DAILY_TOTALS_WITH_DELAY,
        raw_sales=[*SALES_BATCHES, []],
    )


def test_features_are_updated_deleted_and_reinserted(check, feed, workspace):
    check(
        lambda: sales.keep_full_features(workspace, feed.stream("raw_sales")),
        features_sql.FEATURES_FULL,
        raw_sales=SALES_BATCHES,
    )


def test_next_day_forecasts(check, feed, workspace):
    check(
        lambda: sales.keep_next_day_forecasts(
            workspace, feed.stream("raw_sales"), feed.bundles()
        ),
        streams_sql.NEXT_DAY_FORECASTS,
        raw_sales=SALES_BATCHES,
    )


def test_drift_monitor(check, feed, workspace):
    check(
        lambda: monitors.monitor_drift(
            workspace, feed.stream("raw_sales"), feed.table("raw_sales")
        ),
        streams_sql.MONTHLY_MEAN_SHIFTS,
        raw_sales=[
            *SALES_BATCHES[:2],
            [make_sale(1, 15, 4000, 95), make_sale(4, 3, 1, 95)],
        ],
    )


def test_accuracy_monitor_inserts_updates_and_retracts_matched_pairs(
    check, feed, workspace
):
    def make_prediction(
        prediction_id, series_id, day_offset, prediction, logged_at_offset
    ):
        return (
            prediction_id,
            series_id,
            date_at(day_offset),
            "ridge",
            prediction,
            timestamp_at(logged_at_offset),
        )

    check(
        lambda: monitors.monitor_accuracy(
            workspace, feed.stream("prediction_log"), feed.stream("raw_sales")
        ),
        streams_sql.WEEKLY_ERRORS,
        raw_sales=SALES_BATCHES,
        prediction_log=[
            [
                make_prediction(1, 1, 15, 40, 1),
                make_prediction(2, 2, 59, 50, 5),
                make_prediction(3, 1, 30, 50, 1),
            ],
            [
                make_prediction(4, 1, 30, math.nan, 2),
                make_prediction(5, 2, 59, 999, 4),
                make_prediction(6, 2, 58, 51, 1),
            ],
            [make_prediction(3, 1, 30, 50, 1)],
        ],
    )
