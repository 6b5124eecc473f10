"""Approximate profiling of large datasets using sketches.

Each task summarises its rows in a sketch of bounded size, and only the sketches are shuffled,
so skew between groups does not affect performance.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, expr, inline, lit, when

from shelfcast.defaults import SPLIT_DATE
from shelfcast.functions.dates import month_start
from shelfcast.functions.numeric import round_millionths
from shelfcast.functions.sql import sql_array, quoted, sql_string_literal
from shelfcast.operators.drift_tests import (
    MAX_BINARY_CARDINALITY,
    MAX_CATEGORICAL_CARDINALITY,
    compare_periods,
    period_counts,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Number of evenly spaced quantiles used to approximate a distribution.
GRID_SIZE = 250

# Distinct counts are exact up to 2 ** 14 values, with a standard error of 0.8% beyond.
LOG_SKETCH_ENTRIES = 14


def compute_approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the approximate `value` and exact count `n` per group, `feature` and `percent`."""
    quantiles_df = _approx_quantile_arrays(
        df, features, group_cols, [percentile / 100 for percentile in percentiles]
    )
    percentile_pairs = arrays_zip(
        lit(list(percentiles)).alias("percent"), col("summary").alias("value")
    )
    return quantiles_df.select(
        *group_cols, "feature", "n", inline(percentile_pairs)
    ).select(*group_cols, "feature", "percent", "n", "value")


def estimate_distinct_counts(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Estimate `n_distinct` per group and feature. Small counts, and hence `kind`, are exact."""
    agg_template = (
        f"theta_sketch_estimate(theta_sketch_agg({{}}, {LOG_SKETCH_ENTRIES}))"
    )
    n_distinct = col("summary")
    kind = (
        when(n_distinct <= MAX_BINARY_CARDINALITY, "binary")
        .when(n_distinct <= MAX_CATEGORICAL_CARDINALITY, "few")
        .otherwise("continuous")
    )
    return _aggregate_features(df, features, group_cols, agg_template).select(
        *group_cols, "feature", "n", n_distinct.alias("n_distinct"), kind.alias("kind")
    )


def monthly_drift(
    df: DataFrame, features: Sequence[str], split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic of each post-split month against pre-split rows.

    The statistic compares two quantile grids. Each grid's CDF is within 0.003 of the true CDF
    (half a grid step plus the rank error), so the statistic is accurate to within 0.006.
    """
    ds = col("ds")
    with_month_df = df.withColumn(
        "month_start", when(ds >= split_date, month_start(ds))
    )
    probabilities = [(step + 0.5) / GRID_SIZE for step in range(GRID_SIZE)]
    grids_df = _approx_quantile_arrays(
        with_month_df, features, ["month_start"], probabilities
    )

    def get_reference_value(name: str) -> Column:
        return expr(
            f"max(if(month_start IS NULL, {name}, NULL)) OVER (PARTITION BY feature)"
        )

    paired_df = grids_df.withColumns(
        {
            "ref_n": get_reference_value("n"),
            "ref_summary": get_reference_value("summary"),
        }
    ).filter("month_start IS NOT NULL AND ref_n > 0")
    keys = ["month_start", "ref_n", "n"]
    samples = explode(expr("map(true, ref_summary, false, summary)"))
    counts_df = (
        paired_df.select(*keys, "feature", samples.alias("is_reference", "grid"))
        .withColumn("value", explode("grid"))
        .groupBy(*keys, "feature", "value")
        .agg(*period_counts())
    )
    return compare_periods(counts_df, keys).selectExpr(
        "month_start",
        "feature",
        "ref_n AS n_reference",
        "n AS n_current",
        "ks_statistic",
    )


def _approx_quantile_arrays(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    probabilities_sql = sql_array(f"{probability}D" for probability in probabilities)
    return _aggregate_features(
        df,
        features,
        group_cols,
        f"approx_percentile({{}}, {probabilities_sql}, {QUANTILE_ACCURACY})",
    )


def _aggregate_features(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str], agg_template: str
) -> DataFrame:
    """Apply a SQL aggregate to each rounded feature, returning `feature`, `n` and `summary`."""
    summaries_sql = sql_array(
        f"struct({sql_string_literal(name)} AS feature, count({quoted(name)}) AS n,"
        f" {agg_template.format(quoted(name))} AS summary)"
        for name in features
    )
    return (
        df.withColumns({name: round_millionths(name) for name in features})
        .groupBy(*group_cols)
        .agg(expr(summaries_sql).alias("summaries"))
        .select(*group_cols, inline("summaries"))
    )
