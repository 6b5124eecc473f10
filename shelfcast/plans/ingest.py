"""Queries for loading, cleaning, validating and exporting raw data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from shelfcast.defaults import DEMAND_DRIVERS, SPLIT_DATE
from shelfcast.functions.parsing import iso_day
from shelfcast.jobs.corrections import CorrectedSeries
from shelfcast.jobs.transfer import export_sales, load_sales_files
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import quality, sales_files, staging
from shelfcast.operators.requests import pasted_lines
from shelfcast.plans.common import load_mart_features, raw_sales
from shelfcast.sources.inputs import input_path, read_input, read_sales


def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw sales, pruned to the series, date and units columns that every job uses."""
    return read_sales(spark, input_path(data_dir, "raw_sales"))


def rename_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw sales columns to `ds` and `demand`, preserving all rows and types."""
    return staging.rename_sales(raw_sales(spark, data_dir)).select(
        "series_id", "ds", "demand"
    )


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw sales names and types, dropping rows with null units but not null dates."""
    return staging.stage_sales(raw_sales(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and raw row counts per series and day, the grain other jobs assume."""
    totals_df = staging.exact_daily_totals(raw_sales(spark, data_dir))
    return totals_df.withColumn("demand", col("demand").cast("double"))


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each series' latest CSV export, quarantine malformed records and return the table."""
    files_df = read_input(spark, data_dir, "sales_files")
    return load_sales_files(Workspace.scratch(spark, "csv-load"), files_df).read()


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records by file and line number so stores can fix their exports."""
    latest_files_df = sales_files.get_latest_files(
        read_input(spark, data_dir, "sales_files")
    )
    return sales_files.rejected_lines(sales_files.validate_lines(latest_files_df))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank lines of headerless `ds,demand` CSV, with nulls for unparseable values."""
    pastes_df = read_input(spark, data_dir, "pasted_histories")
    return pasted_lines(pastes_df.select("paste_id", "series_id", "pasted_text"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all, pre-split and post-split sales as CSV and Parquet; profile the CSV per series."""
    sales_df = raw_sales(spark, data_dir).select("series_id", "sale_date", "units_sold")
    is_before_split = col("sale_date") < SPLIT_DATE
    exported_tables = export_sales(
        Workspace.scratch(spark, "export"),
        sales_df,
        is_before_split,
        ("csv", "parquet"),
    )
    dataset_dfs = (
        table.read().withColumn("dataset", lit(name))
        for name, table in exported_tables.items()
    )
    return (
        reduce(DataFrame.unionByName, dataset_dfs)
        .groupBy("dataset", "series_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("sale_date")).alias("n_null_dates"),
            count_if(isnull("units_sold")).alias("n_null_units"),
            F.sum("units_sold").alias("total_units"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's date as a date and an ISO string, or null if it is not an ISO date."""
    readings_df = read_input(spark, data_dir, "daily_drivers").withColumn(
        "ds", iso_day("ds")
    )
    return readings_df.selectExpr(
        "reading_id", "series_id", "ds", "string(ds) AS ds_iso"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each reading's string values to numbers and count those that fail to parse."""
    n_non_null = sum(isnotnull(name).cast("int") for name in DEMAND_DRIVERS)
    readings_df = read_input(spark, data_dir, "daily_drivers").withColumn(
        "n_given", n_non_null
    )
    n_unparseable = (col("n_given") - n_non_null).alias("n_unreadable")
    typed_df = staging.coerce_numeric(readings_df, DEMAND_DRIVERS)
    return typed_df.select("reading_id", "series_id", *DEMAND_DRIVERS, n_unparseable)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each day's latest reading if all its values parse, with no fallback to earlier ones."""
    readings_df = staging.get_latest_daily_readings(
        read_input(spark, data_dir, "daily_drivers")
    )
    return staging.drop_incomplete(readings_df, DEMAND_DRIVERS)


def not_null_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the five not-null checks on raw sales and the mart, raising on failure if `strict`."""
    source_checks_df = quality.check_source(raw_sales(spark, data_dir))
    report_df = source_checks_df.unionByName(
        quality.check_mart(load_mart_features(spark, data_dir))
    )
    if strict:
        quality.enforce_checks(report_df, strict)
    return report_df


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sales or catalog series for clean data and enough history to train and forecast."""
    catalog_df = read_input(spark, data_dir, "series_catalog")
    return quality.profile_series_readiness(raw_sales(spark, data_dir), catalog_df)


def daily_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily series, upsert the stores' corrections and return the resulting rows."""
    corrected_series = CorrectedSeries(Workspace.scratch(spark, "corrections"))
    corrections_df = read_input(spark, data_dir, "sales_corrections")
    return (
        corrected_series.take_sales(raw_sales(spark, data_dir))
        .merge(corrections_df)
        .days()
    )
