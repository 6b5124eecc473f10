import pytest
from shelfcast.operators.replay import daily_demand_as_of_runs, batch_runs, get_job_runs
from tests.builders import (
    date_at,
    make_df,
    timestamp_at,
    make_sale,
    make_sales_rows,
    seasonal,
    collect_sorted_tuples,
)


def make_job_runs_df(spark, *rows):
    return make_df(
        spark,
        "job_runs",
        [
            (run_id, job, timestamp_at(started_at), *rest)
            for run_id, job, started_at, *rest in rows
        ],
    )


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(spark, "raw_sales", make_sales_rows({1: seasonal(60)}))


def test_run_snapshot_includes_only_sales_loaded_before_start(spark):
    sales_rows = [
        make_sale(1, 0, None, 1),
        make_sale(1, 0, 2, 5),
        make_sale(1, 0, 3, 6),
        make_sale(1, 1, 4, 5),
    ]
    job_runs_df = make_job_runs_df(
        spark, (3, "data", 5), (2, "data", 6), (1, "data", 7), (4, "Data", 9)
    )
    batches = list(batch_runs(get_job_runs(job_runs_df, "data"), size=2))
    assert [[run.run_id for run in batch] for batch in batches] == [[3, 2], [1]]
    snapshots_df = daily_demand_as_of_runs(
        make_df(spark, "raw_sales", sales_rows), batches[0]
    )
    assert collect_sorted_tuples(snapshots_df, "run_id", "ds", "demand") == [
        (2, date_at(0), 2),
        (2, date_at(1), 4),
        (3, date_at(0), None),
    ]
