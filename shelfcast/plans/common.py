"""Loaders for the input DataFrames shared by many queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import FULL_FEATURES
from shelfcast.operators.bundles import get_latest_bundles
from shelfcast.operators.features import full_features, mart_features
from shelfcast.operators.requests import accept_repeated_fields
from shelfcast.operators.sizing import repartition_by_size
from shelfcast.operators.staging import daily_demand, observed_demand, with_labels
from shelfcast.sources.inputs import read_input

# Columns monitored for drift: the target and every feature.
MONITORED_COLUMNS = ("demand", *FULL_FEATURES)


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_sales")


def load_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_demand(raw_sales(spark, data_dir))


def load_observed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_demand(raw_sales(spark, data_dir))


def load_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_features(load_daily_demand(spark, data_dir))


def load_mart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_features(load_observed_demand(spark, data_dir))


def load_partitioned_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `load_full_features`, with partitions small enough to test or fit their series in memory."""
    return full_features(repartition_by_size(load_daily_demand(spark, data_dir)))


def load_partitioned_mart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `load_mart_features`, with partitions small enough to test or fit their series in memory."""
    return mart_features(repartition_by_size(load_observed_demand(spark, data_dir)))


def load_published_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_bundles")


def load_latest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bundles(load_published_bundles(spark, data_dir))


def load_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    accept_repeated_fields(spark)
    return read_input(spark, data_dir, "forecast_requests")


def with_category(df: DataFrame, data_dir: str) -> DataFrame:
    return with_labels(df, read_input(df.sparkSession, data_dir, "series_catalog"))
