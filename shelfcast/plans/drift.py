"""Drift detection between the reference period (before 2024) and the current period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from shelfcast.defaults import DEMAND_DRIVERS, SERIES_KEYS
from shelfcast.jobs.data import run_data_job, run_feature_job
from shelfcast.jobs.refresh import run_refresh
from shelfcast.jobs.replay import drift_history
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import drift_tests, sketches
from shelfcast.operators.distributions import correlation_changes, histograms
from shelfcast.operators.drift_tests import (
    MAX_BINARY_CARDINALITY,
    MAX_CATEGORICAL_CARDINALITY,
    IN_BOTH_PERIODS,
)
from shelfcast.operators.keyed import salted_left_join
from shelfcast.operators.mean_shift import (
    demand_baseline,
    mean_shift_verdict,
    mean_shifts,
    with_zscore,
)
from shelfcast.operators.requests import parse_requests
from shelfcast.operators.sizing import repartition_by_size
from shelfcast.operators.splits import with_period
from shelfcast.operators.staging import get_latest_daily_readings
from shelfcast.plans.common import (
    MONITORED_COLUMNS,
    load_partitioned_full_features,
    load_full_features,
    load_observed_demand,
    raw_sales,
    load_forecast_requests,
    with_category,
)
from shelfcast.sources.inputs import input_path, read_input
from shelfcast.sources.scratch import materialize

PROFILE_PERCENTS = (1, 25, 50, 75, 99)


def data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled data job and return each series' drift status from the stored report."""
    outputs = run_data_job(
        Workspace.scratch(spark, "data-job"), raw_sales(spark, data_dir)
    )
    return outputs.drift_report.read().drop("share_drifted", "columns")


def data_job_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lightweight feature job and return the stored mean-shift summary per series."""
    outputs = run_feature_job(
        Workspace.scratch(spark, "feature-job"), raw_sales(spark, data_dir)
    )
    return outputs.drift_report.read()


def drift_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's mean shift in reference standard deviations, flagging z above 2."""
    return mean_shifts(_load_periods(spark, data_dir), MONITORED_COLUMNS).drop(
        "n_reference", "n_current"
    )


def drift_zscore_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' z-score map and whether any column drifted, without writing a report."""
    return mean_shift_verdict(
        mean_shifts(_load_periods(spark, data_dir), MONITORED_COLUMNS)
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on every column of every series."""
    results_df = _compute_drift_statistics(spark, data_dir).select(
        "series_id",
        "feature",
        col("ks_statistic").alias("statistic"),
        drift_tests.ks_p_value().alias("p_value"),
    )
    return results_df.withColumn("drifted", _drift_flag("ks", "p_value"))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square goodness-of-fit test on columns with three to five distinct values."""
    is_categorical = col("n_distinct").between(
        MAX_BINARY_CARDINALITY + 1, MAX_CATEGORICAL_CARDINALITY
    )
    stats_df = _compute_drift_statistics(spark, data_dir).filter(is_categorical)
    results_df = stats_df.select(
        "series_id",
        "feature",
        "n_distinct",
        col("chi_square").alias("statistic"),
        drift_tests.chi_square_p_value().alias("p_value"),
    )
    return results_df.withColumn("drifted", _drift_flag("chi_square", "p_value"))


def drift_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pooled two-proportion z-test on the larger value of each binary column."""
    stats_df = _compute_drift_statistics(spark, data_dir).filter(
        col("n_distinct") <= MAX_BINARY_CARDINALITY
    )
    results_df = stats_df.select(
        "series_id",
        "feature",
        "ref_share",
        "cur_share",
        col("proportion_z").alias("z"),
        drift_tests.proportion_p_value().alias("p_value"),
    )
    return results_df.withColumn("drifted", _drift_flag("proportion_z", "p_value"))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance, raw and normalized by the reference standard deviation."""
    distances_df = _compute_drift_statistics(spark, data_dir).selectExpr(
        "series_id",
        "feature",
        "wasserstein_distance AS distance",
        "wasserstein_score AS score",
    )
    return distances_df.withColumn("drifted", _drift_flag("wasserstein", "score"))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for columns with at most five distinct values."""
    stats_df = _compute_drift_statistics(spark, data_dir).filter(
        col("n_distinct") <= MAX_CATEGORICAL_CARDINALITY
    )
    distances_df = stats_df.selectExpr(
        "series_id", "feature", "n_distinct", "jensen_shannon AS score"
    )
    return distances_df.withColumn("drifted", _drift_flag("jensen_shannon", "score"))


def drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one drift test per series and column, selected by sample size and cardinality."""
    results_df = drift_tests.choose_tests(_compute_drift_statistics(spark, data_dir))
    return results_df.select(
        "series_id", "feature", "n_distinct", "test", "score", "threshold", "drifted"
    )


def drift_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored JSON report, flagging series where at least half the columns drifted."""
    return _write_and_read_report(spark, data_dir).select(
        "series_id",
        "n_columns",
        "number_of_drifted_columns",
        "share_drifted",
        "dataset_drift",
    )


def json_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the JSON drift report and explode its nested column tests into rows."""
    return _write_and_read_report(spark, data_dir).select(
        "series_id", inline("columns")
    )


def drift_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reference and current histograms for every column, using ten shared bins."""
    return histograms(_load_partitioned_periods(spark, data_dir), MONITORED_COLUMNS)


def drift_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in pairwise column correlations between the periods."""
    return correlation_changes(_load_periods(spark, data_dir), MONITORED_COLUMNS)


def drift_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an HTML page per series with its drift status, column tests and histograms."""
    workspace = Workspace.scratch(spark, "drift-pages")
    run_feature_job(workspace, raw_sales(spark, data_dir), method="tests", pages=True)
    return workspace.table("drift_pages").read()


def weekly_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled data refresh and join its JSON drift report to its HTML pages."""
    output_dir = Workspace.scratch(spark, "weekly-report").folder
    run = run_refresh(spark, input_path(data_dir, "raw_sales"), output_dir, job="data")
    pages_df = spark.read.parquet(run.html_report).select(*SERIES_KEYS, "html")
    return (
        run.table("drift_report")
        .read()
        .join(pages_df, list(SERIES_KEYS))
        .selectExpr(
            *SERIES_KEYS,
            "dataset_drift",
            "number_of_drifted_columns",
            "transform(columns, c -> struct(c.feature, c.test, c.score, c.drifted)) AS tests",
            "html AS page",
        )
    )


def drift_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time drift results per scheduled run, flagging changes in drift status."""
    history_df = drift_history(
        raw_sales(spark, data_dir), read_input(spark, data_dir, "job_runs")
    )
    return history_df.selectExpr(
        "run_id",
        "series_id",
        "n_reference",
        "n_current",
        "number_of_drifted_columns AS n_drifted_features",
        "dataset_drift",
        "flipped",
    )


def drift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact drift distances per category, pooling the rows of all its series."""
    keys = ["category"]
    features_df = with_category(_load_periods(spark, data_dir), data_dir)
    counts_df = materialize(
        drift_tests.value_counts(features_df, MONITORED_COLUMNS, keys), "value-counts"
    )
    stats_df = drift_tests.compare_pooled_periods(counts_df, keys).filter(
        IN_BOTH_PERIODS
    )
    distances_df = stats_df.select(
        *keys,
        "feature",
        "n_reference",
        "n_current",
        "ks_statistic",
        "wasserstein_score",
    )
    return distances_df.withColumn(
        "drifted", _drift_flag("wasserstein", "wasserstein_score")
    )


def drift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run drift tests on price, promotion, temperature and stock, skipping unparseable values."""
    readings_df = with_period(
        get_latest_daily_readings(read_input(spark, data_dir, "daily_drivers"))
    )
    partitioned_df = repartition_by_size(readings_df.repartition("series_id"))
    results_df = drift_tests.run_column_tests(partitioned_df, DEMAND_DRIVERS)
    return results_df.filter(IN_BOTH_PERIODS).select(
        "series_id", "feature", "n_reference", "n_current", "test", "score", "drifted"
    )


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid requests whose history deviates from the series baseline (e.g. wrong units)."""
    requests_df = parse_requests(load_forecast_requests(spark, data_dir))
    baseline_df = demand_baseline(load_observed_demand(spark, data_dir))
    joined_df = salted_left_join(
        requests_df, baseline_df, SERIES_KEYS, "request_id"
    ).filter("error IS NULL")
    return with_zscore(joined_df, "history_mean").select(
        "request_id",
        "series_id",
        "history_mean",
        "ref_mean",
        "ref_std",
        "zscore",
        "drifted",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of every column, per category and period."""
    features_df = with_category(_load_periods(spark, data_dir), data_dir)
    return sketches.compute_approx_quantiles(
        features_df, MONITORED_COLUMNS, ["category", "period"], PROFILE_PERCENTS
    )


def approx_pooled_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current-period month's distance from the reference, pooling all series."""
    return sketches.monthly_drift(
        load_full_features(spark, data_dir), MONITORED_COLUMNS
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality per category, which determines its drift test."""
    features_df = with_category(load_full_features(spark, data_dir), data_dir)
    return sketches.estimate_distinct_counts(
        features_df, MONITORED_COLUMNS, ["category"]
    )


def _load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_period(load_full_features(spark, data_dir))


def _load_partitioned_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_period(load_partitioned_full_features(spark, data_dir))


def _compute_drift_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    counts_df = drift_tests.value_counts(
        _load_partitioned_periods(spark, data_dir), MONITORED_COLUMNS
    )
    return drift_tests.compare_periods(counts_df).filter(IN_BOTH_PERIODS)


def _drift_flag(test_name: str, score_col: str) -> Column:
    return drift_tests.is_drifted(lit(test_name), col(score_col))


def _write_and_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    results_df = drift_tests.run_column_tests(
        _load_partitioned_periods(spark, data_dir), MONITORED_COLUMNS
    )
    report_table = Workspace.scratch(spark, "drift").table("drift_report", "json")
    return report_table.replace(drift_tests.summarize_dataset_drift(results_df)).read()
