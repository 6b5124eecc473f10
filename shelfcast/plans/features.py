"""Queries for feature tables, individual feature transforms and derived extracts."""

from datetime import datetime
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.defaults import HORIZON, MIN_HISTORY, WINDOWS
from shelfcast.jobs.data import store_periods
from shelfcast.jobs.mart import (
    MART_VALUES,
    build_mart,
    carry_to_mart,
    refresh_mart,
    register_table,
)
from shelfcast.jobs.training import store_training_data
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import bundles, features, history, splits
from shelfcast.operators.replay import batch_runs, get_job_runs
from shelfcast.operators.staging import (
    daily_demand,
    exact_daily_totals,
    observed_demand,
    coalesce_unknown,
)
from shelfcast.plans.common import (
    load_daily_demand,
    load_full_features,
    load_mart_features,
    load_observed_demand,
    load_published_bundles,
    raw_sales,
    with_category,
)
from shelfcast.plans.ingest import drop_incomplete
from shelfcast.sources.inputs import read_input

# Default timestamp of the previous mart refresh in `mart_incremental_refresh`.
LAST_REFRESH = datetime(2024, 12, 23, 6)


def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten model features for days with non-null demand and 28 non-null prior rows."""
    return load_full_features(spark, data_dir)


def features_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate, publish and read back the mart. Failed checks are only reported."""
    return build_mart(
        Workspace.scratch(spark, "mart"), raw_sales(spark, data_dir)
    ).read()


def materialize_models(
    spark: SparkSession, data_dir: str, name: str = "feature_mart"
) -> DataFrame:
    """Build the mart, register it in the session catalog and read it by table name."""
    register_table(
        build_mart(Workspace.scratch(spark, "mart"), raw_sales(spark, data_dir)), name
    )
    return spark.table(name)


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build the mart as of `last_refresh`, refresh it incrementally and return the changed rows."""
    workspace = Workspace.scratch(spark, "mart")
    sales_df = raw_sales(spark, data_dir)
    refresh_mart(workspace, sales_df, loaded_before=last_refresh)
    return refresh_mart(workspace, sales_df)


def corrections_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each data run's sales and corrections into shared tables and return the final mart.

    `run_id` is the last run that inserted or updated the row.
    """
    sales_df = raw_sales(spark, data_dir)
    corrections_df = read_input(spark, data_dir, "sales_corrections")
    runs = get_job_runs(read_input(spark, data_dir, "job_runs"), "data")
    shared_workspace = Workspace.scratch(spark, "corrected-mart")
    for run in chain.from_iterable(batch_runs(runs)):
        run_workspace = Workspace(spark, shared_workspace.folder, str(run.run_id))
        carry_to_mart(run_workspace, sales_df, corrections_df, run.started_at)
    mart_table = shared_workspace.table("mart")
    schema_df = load_mart_features(spark, data_dir).withColumn("run_id", lit(0))
    mart_df = (
        mart_table.read_in_one_pass() if mart_table.exists() else schema_df.limit(0)
    )
    return mart_df.select("series_id", "ds", col("run_id").cast("long"), *MART_VALUES)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full features to Parquet and read them back as a downstream job would."""
    table = Workspace.scratch(spark, "features").table("features")
    return table.replace(load_full_features(spark, data_dir)).read()


def features_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mart features for total demand. The unpartitioned window has only one row per day."""
    return features.mart_features(
        observed_demand(raw_sales(spark, data_dir), keys=()), keys=()
    )


def features_by_category_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full features with one series per product category and sales channel.

    Sales are pre-aggregated per series to reduce the size of large series before the join.
    """
    sales_df = raw_sales(spark, data_dir).withColumn(
        "channel", coalesce_unknown("channel")
    )
    totals_df = with_category(
        exact_daily_totals(sales_df, ["series_id", "channel"]), data_dir
    )
    keys = ["category", "channel"]
    return features.full_features(daily_demand(totals_df, keys, "ds", "demand"), keys)


def features_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join full features to same-day price, promotion, temperature and stock readings."""
    readings_df = drop_incomplete(spark, data_dir).drop("reading_id")
    driver_series_df = (
        read_input(spark, data_dir, "daily_drivers").select("series_id").distinct()
    )
    demand_df = load_daily_demand(spark, data_dir).join(
        driver_series_df, "series_id", "left_semi"
    )
    return features.full_features(demand_df).join(readings_df, ["series_id", "ds"])


def features_from_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full features from daily shipped quantity, with one series per return flag."""
    keys = ["l_returnflag"]
    line_items_df = read_input(spark, data_dir, "lineitem").dropna(subset=keys)
    return features.full_features(
        daily_demand(line_items_df, keys, "l_shipdate", "l_quantity"), keys
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add demand lagged by 1, 7 and 14 rows, or null where no such row exists."""
    return features.with_lags(load_daily_demand(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means over the previous 7 and 28 rows, null for incomplete windows."""
    stats_df = features.with_rolling_stats(load_daily_demand(spark, data_dir))
    return stats_df.drop(*(f"roll_std_{window}" for window in WINDOWS))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sample standard deviations of the previous 7 and 28 rows, null for incomplete windows."""
    stats_df = features.with_rolling_stats(load_daily_demand(spark, data_dir))
    return stats_df.drop(*(f"roll_mean_{window}" for window in WINDOWS))


def rolling_mean_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with non-null demand, with rolling means over up to 7 and 28 prior such days."""
    return features.with_partial_means(load_observed_demand(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day of week (Monday = 0), month and a weekend flag to daily demand."""
    return features.with_calendar(load_daily_demand(spark, data_dir))


def calendar_features_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day of week (Sunday = 1) and month to daily demand."""
    return features.with_mart_calendar(load_daily_demand(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors in each series' latest bundle order, or list missing columns."""
    bundle_metadata_df = load_published_bundles(spark, data_dir).drop(
        "members", "metrics", "bundle_type"
    )
    matrix_df = bundles.build_feature_matrix(
        load_full_features(spark, data_dir),
        bundles.get_latest_bundles(bundle_metadata_df),
    )
    return matrix_df.select(
        "series_id", "ds", "bundle_id", "demand", "features", "missing"
    )


def fill_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null demand with the series' latest non-null value, as forecasting does."""
    return history.fill_last_known(load_daily_demand(spark, data_dir))


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for the day after each series' last date, or a `short_history` error."""
    return history.next_step_features(load_daily_demand(spark, data_dir))


def series_tail(
    spark: SparkSession, data_dir: str, n_rows: int = MIN_HISTORY
) -> DataFrame:
    """Return the latest `n_rows` rows per series, by default the 28 used as forecast input."""
    return history.tail(load_daily_demand(spark, data_dir), n_rows)


def future_dates(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Generate the dates in each series' forecast horizon."""
    return history.future_dates(load_daily_demand(spark, data_dir), horizon)


def ordered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart sorted by series and date, with a zero-based row number per series."""
    return splits.sort_by_series_and_date(
        splits.with_position(load_mart_features(spark, data_dir))
    )


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's reference and current periods to separate tables and return their union."""
    workspace = Workspace.scratch(spark, "periods")
    mart_table = workspace.table("mart").replace(load_mart_features(spark, data_dir))
    period_dfs = (
        table.read().select(
            "series_id", "ds", lit(period).alias("period"), *MART_VALUES
        )
        for period, table in store_periods(workspace, mart_table).items()
    )
    return reduce(DataFrame.unionByName, period_dfs)


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training extract and return each row's train/validation split assignment."""
    extract_table = store_training_data(
        Workspace.scratch(spark, "extract"), load_mart_features(spark, data_dir)
    )
    return extract_table.read().select("series_id", "ds", "position", "split", "demand")
