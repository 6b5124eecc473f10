from pathlib import Path

import pytest

from shelfcast import cli
from shelfcast.defaults import MART_FEATURES
from shelfcast.jobs.corrections import CorrectedSeries
from shelfcast.jobs.workspace import Workspace
from shelfcast.plans.features_sql import FEATURES_MART
from shelfcast.plans.ingest_sql import DAILY_SALES_UPSERT
from shelfcast.plans.serving_sql import SCORE_REQUESTS
from tests.builders import collect_by_key, date_at, seasonal, collect_sorted_tuples
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def run(spark, workspace, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> Workspace:
        cli.main(
            [
                *command.format(out=workspace.folder).split(),
                "--output",
                workspace.folder,
            ]
        )
        return workspace

    return run_command


def test_pipeline_forecasts_from_simulated_sales(run):
    run("generate --assume n_days=120 start_date=2023-09-03 level_scale=1.5")
    run("data --source {out}/csv/sales --strict")
    run("train --source {out}/mart --models ridge")
    run("metadata --bundles {out}/ensemble")
    run("score --source {out}/mart --bundles {out}/ensemble")
    out = run("forecast --source {out}/csv/sales --bundles {out}/ensemble --horizon 5")
    assert collect_sorted_tuples(
        out.table("drift_report").read(), "n_reference", "n_current", "dataset_drift"
    ) == [(106, 120, True)]
    assert collect_sorted_tuples(out.table("metadata").read(), "members") == [
        ([("ridge", 1.0)],)
    ]
    assert out.table("scores").read().count() == 226
    ((forecast,),) = collect_sorted_tuples(out.table("forecasts").read(), "forecast")
    assert len(forecast) == 5
    assert all(100 < demand < 260 for demand in forecast)


def test_end_to_end_detects_drift_and_stays_accurate_under_demand_growth(run):
    run(
        "generate --parquet --assume level_scale=1.4 extra_trend_per_day=0.2 noise_scale=2.5"
    )
    out = run("end-to-end --source {out}/parquet/sales --pages")
    assert collect_sorted_tuples(
        out.table("drift_report").read(), "n_reference", "n_current"
    ) == [(337, 365)]
    (summary,) = out.table("summary").read().collect()
    assert (summary.dataset_drift, summary.n_train, summary.n_val) == (True, 561, 141)
    assert summary.ridge_weight + summary.forest_weight == pytest.approx(1)
    assert summary.ensemble_mape < 20
    (page_path,) = Path(run("drift-page --series 0").folder).glob(
        "html/*/series-0.html"
    )
    assert "Drift detected" in page_path.read_text()


def test_csv_without_series_id_loads_as_single_series(run, tmp_path):
    lines = [f"{date_at(i - 40)},{units}" for i, units in enumerate(seasonal(60))]
    (tmp_path / "sales.csv").write_text("\n".join(["sale_date,units_sold", *lines]))
    out = run(f"features --source {tmp_path}/sales.csv --split-date 2024-01-11")
    assert collect_sorted_tuples(
        out.table("drift_report").read(), "series_id", "n_reference", "n_current"
    ) == [(0, 22, 10)]


def test_query_and_stream_commands_match_on_same_data_dir(run, data_root):
    run(f"query --plan ingest.daily_series --data-dir {data_root}/sf0.001")
    out = run(f"stream --name daily --data-dir {data_root}/sf0.001")
    batch_df = out.table("daily_series").read()
    streamed_df = out.table("daily_stream/daily").read()
    columns = ("series_id", "ds", "n_rows")
    assert collect_sorted_tuples(streamed_df, *columns) == collect_sorted_tuples(
        batch_df, *columns
    )


def test_maintenance_and_serving_outputs_match_reference_sql(run, data_root):
    data_dir = data_root / "sf0.001"
    sales_path, bundles_path = (
        f"{data_dir}/{name}.parquet" for name in ("raw_sales", "model_bundles")
    )
    run(f"update-mart --source {sales_path} --loaded-before 2030-01-01T06:00")
    run(
        f"correct --source {sales_path} --corrections {data_dir}/sales_corrections.parquet"
    )
    out = run(
        f"answer --source {data_dir}/forecast_requests.parquet --bundles {bundles_path}"
    )
    assert_tables_equal(out.table("mart").read(), run_sql(FEATURES_MART, data_dir))
    assert_tables_equal(
        CorrectedSeries(out).days(), run_sql(DAILY_SALES_UPSERT, data_dir)
    )
    assert_tables_equal(
        out.table("responses").read(), run_sql(SCORE_REQUESTS, data_dir)
    )


def test_request_stream_serves_bundles_trained_on_corrected_mart(run, data_root):
    data_dir = data_root / "sf0.001"
    input_args = f"--source {data_dir}/raw_sales.parquet --corrections {data_dir}/sales_corrections.parquet"
    run(f"correct-mart {input_args} --started-at 2030-01-01T06:00")
    run("train --source {out}/mart --models ridge")
    out = run(
        f"stream --name requests --data-dir {data_dir} --bundles {{out}}/ensemble"
    )
    bundles = collect_by_key(out.table("ensemble").read(), "series_id")
    responses = (
        out.table("requests_stream/responses").read().filter("error IS NULL").collect()
    )
    assert responses and all(
        bundle.feature_cols == list(MART_FEATURES) for bundle in bundles.values()
    )
    assert all(
        row.model_metrics == bundles[row.series_id].metrics.asDict()
        for row in responses
    )


def test_unknown_job_exits_with_usage_error(run):
    with pytest.raises(SystemExit):
        run("refresh --source unread --job monthly")
