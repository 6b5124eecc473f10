"""Command-line interface: run `python -m shelfcast COMMAND` or spark-submit `shelfcast/__main__.py`.

Each command is a function below. Its parameters become CLI options and its docstring the help text.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.defaults import (
    DAY_KEYS,
    HORIZON,
    MODEL_NAMES,
    SERIES_KEYS,
    SPLIT_DATE,
    VAL_FRACTION,
)
from shelfcast.jobs import data as data_jobs
from shelfcast.jobs import serving
from shelfcast.jobs.corrections import CorrectedSeries
from shelfcast.jobs.mart import carry_to_mart, refresh_mart, register_table
from shelfcast.jobs.refresh import JOBS, run_end_to_end, run_refresh
from shelfcast.jobs.training import run_training_job
from shelfcast.jobs.transfer import export_sales, load_sales_files
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import scenarios as planning
from shelfcast.operators.bundles import describe_bundles
from shelfcast.operators.forest import DEFAULT_FOREST, ForestSettings
from shelfcast.operators.staging import daily_inputs
from shelfcast.session import build_session
from shelfcast.sources.inputs import (
    ensure_series_id,
    read_input,
    read_sales,
    read_source,
    stream_input,
)
from shelfcast.sources.landing import read_landed_files
from shelfcast.streaming import intake, monitors, sales

STREAM_NAMES = (
    "daily",
    "features",
    "next-day",
    "drift",
    "accuracy",
    "files",
    "corrections",
    "requests",
)

OPTIONS = {
    "source": {
        "help": "a Parquet path, a path ending in .csv, a job's output, or table:NAME"
    },
    "bundles": {"help": "published bundles, such as OUTPUT/ensemble of a training run"},
    "corrections": {"help": "restated and withdrawn day totals"},
    "data_dir": {"help": "the folder that holds the input tables as NAME.parquet"},
    "landing": {"help": "a folder of series_id=ID/*.csv exports"},
    "split_date": {
        "type": date.fromisoformat,
        "help": "first day of the current period",
    },
    "loaded_before": {
        "type": datetime.fromisoformat,
        "help": "leave out sales loaded later",
    },
    "strict": {"action": "store_true", "help": "stop if a not-null check fails"},
    "pages": {"action": "store_true", "help": "also store an HTML report per series"},
    "series": {
        "nargs": "+",
        "type": int,
        "metavar": "SERIES_ID",
        "help": "the series wanted",
    },
    "started_at": {
        "type": datetime.fromisoformat,
        "help": "leave out what came from then on",
    },
    "register_as": {"help": "publish the mart in the catalog under this name"},
    "method": {
        "choices": data_jobs.DRIFT_METHODS,
        "help": "two-sample tests or mean shifts",
    },
    "job": {"choices": tuple(JOBS), "help": "what to run"},
    "val_fraction": {
        "type": float,
        "help": "share of each series' latest rows to hold out",
    },
    "models": {"nargs": "+", "choices": MODEL_NAMES, "help": "the ensemble's members"},
    "seed": {"type": int, "help": "seed of the random forests"},
    "horizon": {"type": int, "help": "days to forecast"},
    "scenarios": {
        "help": "a table of scenarios; without it there is one, all defaults"
    },
    "assume": {
        "nargs": "+",
        "metavar": "SETTING=VALUE",
        "help": "such as n_days=200 seed=1",
    },
    "base_only": {"action": "store_true", "help": "leave out the drifted regime"},
    "parquet": {"action": "store_true", "help": "also write Parquet copies"},
    "name": {"choices": STREAM_NAMES, "help": "the table to keep current"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "files_per_batch": {"type": int, "help": "the most input files in one micro-batch"},
    "plan": {"help": "MODULE.FUNCTION in shelfcast.plans, such as drift.drift_ks"},
}


def data(
    workspace: Workspace,
    source: str,
    split_date: date = SPLIT_DATE,
    strict: bool = False,
    pages: bool = False,
    register_as: str | None = None,
) -> DataFrame:
    """Rebuild the feature mart from raw sales and report drift."""
    outputs = data_jobs.run_data_job(workspace, source, split_date, strict, pages=pages)
    if register_as:
        register_table(outputs.features, register_as)
    return outputs.drift_report.read()


def features(
    workspace: Workspace,
    source: str,
    split_date: date = SPLIT_DATE,
    method: str = "zscore",
) -> DataFrame:
    """Write the full feature set and a drift summary for raw sales."""
    return data_jobs.run_feature_job(
        workspace, source, split_date, method
    ).drift_report.read()


def drift_page(workspace: Workspace, series: Sequence[int]) -> DataFrame:
    """Export the stored drift reports of the given series as HTML files."""
    paths = data_jobs.export_drift_pages(workspace, series)
    return workspace.spark.createDataFrame(
        list(paths.items()), "series_id BIGINT, file STRING"
    )


def train(
    workspace: Workspace,
    source: str,
    val_fraction: float = VAL_FRACTION,
    models: Sequence[str] = MODEL_NAMES,
    seed: int = DEFAULT_FOREST.seed,
) -> DataFrame:
    """Train on a feature table and publish an ensemble per series."""
    forest_settings = ForestSettings(seed=seed)
    return run_training_job(
        workspace, source, val_fraction, models, forest_settings
    ).summary()


def refresh(
    workspace: Workspace,
    source: str,
    job: str = "both",
    split_date: date = SPLIT_DATE,
    val_fraction: float = VAL_FRACTION,
    strict: bool = False,
) -> DataFrame:
    """Run the data job, the training job or both, skipping steps that are up to date."""
    spark = workspace.spark
    output_dir = workspace.folder
    return run_refresh(
        spark, source, output_dir, job, split_date, val_fraction, strict
    ).metrics.read()


def end_to_end(
    workspace: Workspace,
    source: str,
    split_date: date = SPLIT_DATE,
    val_fraction: float = VAL_FRACTION,
    pages: bool = False,
) -> DataFrame:
    """Build the full feature set, test for drift, train models and write a summary."""
    summary = run_end_to_end(workspace, source, split_date, val_fraction, pages=pages)
    return workspace.table("summary", "json").replace(summary).read()


def update_mart(
    workspace: Workspace, source: str, loaded_before: datetime | None = None
) -> DataFrame:
    """Merge newly loaded sales into the stored mart."""
    return refresh_mart(
        workspace, ensure_series_id(read_source(workspace.spark, source)), loaded_before
    )


def correct(workspace: Workspace, source: str, corrections: str) -> DataFrame:
    """Merge corrections into the daily totals of raw sales."""
    series = CorrectedSeries(workspace).take_sales(read_sales(workspace.spark, source))
    return series.merge(read_source(workspace.spark, corrections)).days()


def correct_mart(
    workspace: Workspace, source: str, corrections: str, started_at: datetime
) -> DataFrame:
    """Propagate new sales, restated totals and voided days to the stored mart."""
    inputs = (
        ensure_series_id(read_source(workspace.spark, table))
        for table in (source, corrections)
    )
    return carry_to_mart(workspace, *inputs, started_at)


def forecast(
    workspace: Workspace, source: str, bundles: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast every series in a raw sales or daily demand table."""
    daily_df = daily_inputs(
        ensure_series_id(read_source(workspace.spark, source))
    ).select(*DAY_KEYS, "demand")
    bundles_df = serving.load_bundles(workspace.spark, bundles)
    forecast_df = serving.run_forecast_job(workspace, daily_df, bundles_df, horizon)
    return forecast_df.select(*SERIES_KEYS, "step", "ds", "demand")


def score(workspace: Workspace, source: str, bundles: str) -> DataFrame:
    """Score every row of a feature table."""
    features_df = read_source(workspace.spark, source)
    bundles_df = read_source(workspace.spark, bundles)
    return serving.run_batch_scoring(
        workspace, ensure_series_id(features_df), bundles_df
    )


def answer(workspace: Workspace, source: str, bundles: str) -> DataFrame:
    """Process a table of JSON forecast requests."""
    bundles_df = serving.load_bundles(workspace.spark, bundles)
    return serving.run_request_job(
        workspace, read_source(workspace.spark, source), bundles_df
    )


def metadata(workspace: Workspace, bundles: str) -> DataFrame:
    """List the type, features, metrics and weights of the active model bundles."""
    metadata_df = describe_bundles(
        serving.load_bundles(workspace.spark, bundles), [*SERIES_KEYS, "bundle_id"]
    )
    return workspace.table("metadata", "json").replace(metadata_df).read()


def load(workspace: Workspace, landing: str) -> DataFrame:
    """Load CSV exports from the landing directory into the raw sales table."""
    return load_sales_files(
        workspace, read_landed_files(workspace.spark, landing)
    ).read()


def generate(
    workspace: Workspace,
    scenarios: str | None = None,
    assume: Sequence[str] = (),
    base_only: bool = False,
    parquet: bool = False,
) -> DataFrame:
    """Simulate and export sales with a known change point, one series per scenario."""
    spark = workspace.spark
    scenarios_df = (
        read_source(spark, scenarios)
        if scenarios
        else spark.range(1).toDF("scenario_id")
    )
    regimes_df = planning.build_regimes(
        planning.override_settings(scenarios_df, dict(a.split("=", 1) for a in assume))
    )
    is_base = col("regime") == "base"
    simulated_df = planning.simulated_sales(
        regimes_df.filter(is_base) if base_only else regimes_df
    )
    sales_df = simulated_df.withColumnRenamed("scenario_id", "series_id")
    formats = ("csv", "parquet") if parquet else ("csv",)
    return export_sales(workspace, sales_df, None if base_only else is_base, formats)[
        "sales"
    ].read()


def stream(
    workspace: Workspace,
    name: str,
    data_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    bundles: str | None = None,
) -> DataFrame:
    """Run a streaming job that updates a table as new input files arrive."""

    def read_stream(table: str) -> DataFrame:
        return stream_input(workspace.spark, data_dir, table, files_per_batch)

    def read_static(table: str) -> DataFrame:
        return read_input(workspace.spark, data_dir, table)

    def load_active_bundles() -> DataFrame:
        return serving.load_bundles(
            workspace.spark, bundles or read_static("model_bundles")
        )

    match name:
        case "daily":
            job = sales.keep_daily_series
            inputs = [read_stream("raw_sales")]
        case "features":
            job = sales.keep_full_features
            inputs = [read_stream("raw_sales")]
        case "next-day":
            job = sales.keep_next_day_forecasts
            inputs = [read_stream("raw_sales"), load_active_bundles()]
        case "drift":
            job = monitors.monitor_drift
            inputs = [read_stream("raw_sales"), read_static("raw_sales")]
        case "accuracy":
            streams = [read_stream("prediction_log"), read_stream("raw_sales")]
            job, inputs = monitors.monitor_accuracy, streams
        case "files":
            job = intake.ingest_sales_files
            inputs = [read_stream("sales_files")]
        case "corrections":
            corrections = read_stream("sales_corrections")
            job = intake.apply_corrections
            inputs = [corrections, read_static("raw_sales")]
        case _:
            requests = read_stream("forecast_requests")
            job = intake.serve_requests
            inputs = [requests, bundles or load_active_bundles()]
    return job(workspace, *inputs, every=every).result()


def query(workspace: Workspace, plan: str, data_dir: str) -> DataFrame:
    """Run a predefined query and write its result."""
    module, _, name = plan.partition(".")
    query_fn = getattr(importlib.import_module(f"shelfcast.plans.{module}"), name)
    return workspace.table(name).replace(query_fn(workspace.spark, data_dir)).read()


COMMANDS = (
    generate,
    load,
    data,
    features,
    drift_page,
    train,
    refresh,
    end_to_end,
    update_mart,
    correct,
    correct_mart,
    forecast,
    score,
    answer,
    metadata,
    stream,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", required=True, help="the folder for everything it stores"
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            arg_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(flag, **arg_kwargs, **OPTIONS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    command = options.pop("command")
    workspace = Workspace(build_session(), options.pop("output"))
    command(workspace, **options).show()
