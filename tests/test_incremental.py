"""Test that incremental runs in one workspace match a full rebuild and process only changed data."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from shelfcast.jobs.corrections import CorrectedSeries
from shelfcast.operators.features import mart_features
from shelfcast.operators.staging import observed_demand
from tests.builders import (
    date_at,
    make_df,
    timestamp_at,
    make_sale,
    make_sales_rows,
    collect_sorted_tuples,
)

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def logging_events(spark, folder: Path):
    """Write Spark's event log to the folder, with automatic broadcast joins disabled."""
    folder.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    attempt_id_and_log_dir = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", *attempt_id_and_log_dir, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    spark.conf.set(BROADCAST_THRESHOLD, "-1")
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD)
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def count_shuffle_records(folder: Path) -> int:
    lines = (
        line
        for path in folder.rglob("events_*")
        for line in path.read_text().splitlines()
    )
    tasks = (json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line)
    return sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks
    )


def test_corrections_take_precedence_over_later_sales_loads(spark, workspace):
    corrections = [
        (1, 1, date_at(1), 20, False, timestamp_at(9)),
        (2, 1, date_at(3), 40, False, timestamp_at(9)),
    ]
    series = CorrectedSeries(workspace)
    series.take_sales(
        make_df(spark, "raw_sales", make_sales_rows({1: [1, 2, 3], 2: [8]}))
    )
    series.merge(
        make_df(
            spark,
            "sales_corrections",
            [*corrections, (3, 1, date_at(5), 0, True, timestamp_at(9))],
        )
    )
    series.take_sales(
        make_df(spark, "raw_sales", make_sales_rows({1: [1, 7, 9, 4, 5, 6]}))
    )
    assert collect_sorted_tuples(series.days()) == [
        (1, date_at(0), 1, "raw", None),
        (1, date_at(1), 20, "updated", 1),
        (1, date_at(2), 9, "raw", None),
        (1, date_at(3), 40, "updated", 2),
        (1, date_at(4), 5, "raw", None),
    ]


def test_daily_demand_reflects_inserted_updated_and_deleted_sales(spark, workspace):
    series = CorrectedSeries(workspace)

    def load_and_collect(sales: list, started_at: int) -> list:
        series.take_sales(
            make_df(spark, "raw_sales", sales), loaded_before=timestamp_at(started_at)
        )
        return collect_sorted_tuples(series.days(), "ds", "demand")

    initial_sales = [
        make_sale(1, 0, 0.1, 5),
        make_sale(1, 1, None, 5),
        make_sale(1, 2, 3, 5),
        make_sale(1, 3, 4, 5),
    ]
    late_sales = [
        make_sale(1, 0, 0.2, 15),
        make_sale(1, 1, 2, 15),
        make_sale(1, 2, None, 15),
        make_sale(1, 3, 4, 15),
    ]
    assert load_and_collect(initial_sales + late_sales, 10) == [
        (date_at(0), 0.1),
        (date_at(1), None),
        (date_at(2), 3),
        (date_at(3), 4),
    ]
    series.merge(
        make_df(
            spark, "sales_corrections", [(1, 1, date_at(3), 0, True, timestamp_at(9))]
        )
    )
    assert load_and_collect(initial_sales + late_sales, 20) == [
        (date_at(0), 0.3),
        (date_at(1), 2),
        (date_at(2), 3),
    ]
    initial_sales[2] = make_sale(1, 2, 7, 5)
    assert load_and_collect(initial_sales + late_sales, 30) == [
        (date_at(0), 0.3),
        (date_at(1), 2),
        (date_at(2), 7),
    ]
    assert load_and_collect(initial_sales[1:] + late_sales, 10) == [
        (date_at(1), None),
        (date_at(2), 7),
    ]
    assert load_and_collect(initial_sales[1:] + late_sales, 20) == [
        (date_at(0), 0.2),
        (date_at(1), 2),
        (date_at(2), 7),
    ]
    late_sales.append(make_sale(1, 2, 1, 25))
    series.take_sales(make_df(spark, "raw_sales", initial_sales[1:] + late_sales))
    assert load_and_collect(initial_sales[1:] + late_sales, 30) == [
        (date_at(0), 0.2),
        (date_at(1), 2),
        (date_at(2), 8),
    ]
