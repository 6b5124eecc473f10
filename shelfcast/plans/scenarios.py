"""Queries that expand planning scenarios into daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfcast.jobs.transfer import export_sales
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.scenarios import (
    expected_sales,
    explode_regime_days,
    build_regimes,
    units,
)
from shelfcast.sources.inputs import read_input

IS_BASE_REGIME = "regime = 'base'"
IS_DRIFT_REGIME = "regime = 'drift'"


def scenario_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected daily demand for each base regime, with and without a promotion."""
    return explode_regime_days(
        _load_regimes(spark, data_dir).filter(IS_BASE_REGIME)
    ).select(
        "scenario_id",
        "ds",
        "seasonal",
        units(col("level"), lit(False)).alias("units"),
        units(col("level"), lit(True)).alias("promo_units"),
    )


def scenario_drift_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters of the drift regime that follows each scenario's base regime."""
    return _load_regimes(spark, data_dir).filter(IS_DRIFT_REGIME).drop("regime", "seed")


def scenario_union_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export expected sales to CSV, combined and per regime, and return the combined dataset."""
    sales = expected_sales(_load_regimes(spark, data_dir))
    return export_sales(
        Workspace.scratch(spark, "scenarios"), sales, expr(IS_BASE_REGIME)
    )["sales"].read()


def seasonal_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined weekly and yearly seasonality for each day of both regimes."""
    return explode_regime_days(_load_regimes(spark, data_dir)).select(
        "scenario_id", "regime", "ds", "seasonal"
    )


def uplift_clip_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's raw level and promotional units after uplifts, clipping and rounding."""
    promo_units = units(col("level"), lit(True)).alias("promo_units")
    regime_days = explode_regime_days(_load_regimes(spark, data_dir))
    return regime_days.select("scenario_id", "regime", "ds", "level", promo_units)


def _load_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_regimes(read_input(spark, data_dir, "demand_scenarios"))
