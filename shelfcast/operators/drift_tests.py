"""Two-sample drift tests between the reference and the current period of each feature.

All five tests are aggregations over the same table of value counts:

    period-tagged rows -> value_counts -> compare_periods -> choose_tests -> summarize_dataset_drift

Spark prunes the statistics that a caller does not select. If the input is already partitioned by a
window over the same keys, none of these steps needs a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    posexplode,
    size,
    try_divide,
    when,
)

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.numeric import round_millionths
from shelfcast.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from shelfcast.operators.keyed import cumulative_window, whole
from shelfcast.operators.splits import IS_REFERENCE
from shelfcast.sources.scratch import materialize

# Maximum number of distinct values for a feature to be treated as binary or categorical.
MAX_BINARY_CARDINALITY = 2
MAX_CATEGORICAL_CARDINALITY = 5

# Lower bound on the reference standard deviation used to normalize the Wasserstein distance.
MIN_SPREAD = 0.001

IN_BOTH_PERIODS = "n_reference > 0 AND n_current > 0"


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for flagging drift in a feature and in a whole series.

    Above `small_sample` reference values, p-values flag shifts too small to matter, so distance
    metrics are used instead.
    """

    small_sample: int = 1000
    significance: float = 0.05
    distance: float = 0.1
    drifted_share: float = 0.5


DEFAULT_RULES = DriftRules()


def value_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count each `value` of each `feature` in the reference (`ref`) and current (`cur`) periods.

    Values are rounded to six decimals, and a missing value is excluded for its own feature only.
    Columns are unpivoted by exploding an array, because Spark does not preserve partitioning across
    an `unpivot`.
    """
    values = posexplode(array(*features).cast("array<double>")).alias("place", "value")
    feature = get(lit(list(features)), "place").alias("feature")
    return (
        df.filter("period IS NOT NULL")
        .select(*keys, expr(IS_REFERENCE).alias("is_reference"), values)
        .filter("abs(value) < double('inf')")
        .withColumn("value", round_millionths("value"))
        .groupBy(*keys, "place", "value")
        .agg(*period_counts())
        .select(*keys, feature, "value", "ref", "cur")
    )


def period_counts() -> list[Column]:
    """Return aggregates that count rows where `is_reference` is true (`ref`) or false (`cur`)."""
    return [
        expr("count_if(is_reference) AS ref"),
        expr("count_if(NOT is_reference) AS cur"),
    ]


def compare_periods(counts: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute all test statistics per series and feature. They are null if a period is empty."""
    value_window = Window.partitionBy(*keys, "feature").orderBy("value")
    cumulative_df = counts.withColumns(
        {
            "ref_so_far": F.sum("ref").over(cumulative_window(value_window)),
            "cur_so_far": F.sum("cur").over(cumulative_window(value_window)),
            "next_value": lead("value").over(value_window),
            "ref_total": F.sum("ref").over(whole(value_window)),
            "cur_total": F.sum("cur").over(whole(value_window)),
            "ref_mass": expr("sum(ref * value)").over(whole(value_window)),
        }
    )
    return _aggregate_statistics(cumulative_df, keys)


def compare_pooled_periods(
    counts: DataFrame, keys: Sequence[str], n_slices: int = 256
) -> DataFrame:
    """Compute the exact `compare_periods` statistics for pooled series too large to sort in a task.

    Each feature's values are range-partitioned at quantiles into `n_slices` slices of similar size.
    Cumulative counts are computed within each slice and then offset by the totals of the preceding
    slices. `counts` is read three times.
    """
    group_cols = [*keys, "feature"]
    sliced_df = _with_slice(counts, group_cols, n_slices)
    slice_window = Window.partitionBy(*group_cols).orderBy("slice")
    offsets_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(
            F.sum("ref").alias("ref"),
            F.sum("cur").alias("cur"),
            expr("sum(ref * value)").alias("mass"),
            F.min("value").alias("lowest"),
        )
        .select(
            *group_cols,
            "slice",
            (F.sum("ref").over(cumulative_window(slice_window)) - col("ref")).alias(
                "ref_below"
            ),
            (F.sum("cur").over(cumulative_window(slice_window)) - col("cur")).alias(
                "cur_below"
            ),
            lead("lowest").over(slice_window).alias("next_slice_start"),
            F.sum("ref").over(whole(slice_window)).alias("ref_total"),
            F.sum("cur").over(whole(slice_window)).alias("cur_total"),
            F.sum("mass").over(whole(slice_window)).alias("ref_mass"),
        )
    )
    value_window = Window.partitionBy(*group_cols, "slice").orderBy("value")
    cumulative_df = sliced_df.join(offsets_df, [*group_cols, "slice"]).withColumns(
        {
            "ref_so_far": col("ref_below")
            + F.sum("ref").over(cumulative_window(value_window)),
            "cur_so_far": col("cur_below")
            + F.sum("cur").over(cumulative_window(value_window)),
            "next_value": coalesce(
                lead("value").over(value_window), "next_slice_start"
            ),
        }
    )
    return _aggregate_statistics(cumulative_df, keys)


def ks_p_value() -> Column:
    """Return the Kolmogorov-Smirnov p-value for a row of test statistics."""
    scale = expr(
        "sqrt(try_divide(double(n_reference) * n_current, n_reference + n_current))"
    )
    return kolmogorov_tail(col("ks_statistic") * scale)


def chi_square_p_value() -> Column:
    """Return the chi-square p-value, or 0 if a value appears only in the current period."""
    p_value = chi_square_tail(col("chi_square"), col("n_distinct") - 1)
    return when(col("has_new_value"), 0.0).otherwise(p_value)


def proportion_p_value() -> Column:
    """Return the two-sided p-value of the two-proportion z-test."""
    return normal_two_sided_tail(col("proportion_z"))


def is_drifted(
    test: Column, score: Column, rules: DriftRules = DEFAULT_RULES
) -> Column:
    """Return whether a test's score indicates drift: a low p-value or a large distance."""
    return (
        when(test == "ks", score <= rules.significance)
        .when(test.isin("proportion_z", "chi_square"), score < rules.significance)
        .when(test.isin("jensen_shannon", "wasserstein"), score >= rules.distance)
    )


def choose_tests(statistics: DataFrame, rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Select a `test` by sample size and cardinality, and add `score`, `threshold` and `drifted`.

    All four are null for a feature that has no values in one of the periods.
    """
    is_small_sample = col("n_reference") <= rules.small_sample
    n_distinct = col("n_distinct")
    selected_test = (
        when(is_small_sample & (n_distinct <= MAX_BINARY_CARDINALITY), "proportion_z")
        .when(
            is_small_sample & (n_distinct <= MAX_CATEGORICAL_CARDINALITY), "chi_square"
        )
        .when(is_small_sample, "ks")
        .when(n_distinct <= MAX_CATEGORICAL_CARDINALITY, "jensen_shannon")
        .otherwise("wasserstein")
    )
    test = col("test")
    score = (
        when(test == "proportion_z", proportion_p_value())
        .when(test == "chi_square", chi_square_p_value())
        .when(test == "ks", ks_p_value())
        .when(test == "jensen_shannon", col("jensen_shannon"))
        .when(test == "wasserstein", col("wasserstein_score"))
    )
    threshold = when(is_small_sample, rules.significance).otherwise(rules.distance)
    return (
        statistics.withColumn("test", when(expr(IN_BOTH_PERIODS), selected_test))
        .withColumns({"score": score, "threshold": when(test.isNotNull(), threshold)})
        .withColumn("drifted", is_drifted(test, col("score"), rules))
    )


def run_column_tests(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Select and run a drift test for each series and feature. Rows must have a `period`."""
    return choose_tests(compare_periods(value_counts(df, features, keys), keys), rules)


def summarize_dataset_drift(
    test_results: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per series with its test results, drifted columns and `dataset_drift` flag."""
    result_sql = "struct(feature, n_distinct, test, score, threshold, drifted)"
    columns_sql = (
        f"sort_array(collect_list({result_sql}) FILTER (WHERE test IS NOT NULL))"
    )
    summary_df = test_results.groupBy(*keys).agg(
        F.max("n_reference").alias("n_reference"),
        F.max("n_current").alias("n_current"),
        expr(columns_sql).alias("columns"),
    )
    drifted_columns = expr("filter(columns, outcome -> outcome.drifted).feature")
    share_drifted = try_divide(size(drifted_columns), size("columns"))
    return summary_df.select(
        *keys,
        "n_reference",
        "n_current",
        size("columns").alias("n_columns"),
        drifted_columns.alias("drifted_columns"),
        size(drifted_columns).alias("number_of_drifted_columns"),
        share_drifted.alias("share_drifted"),
        (share_drifted >= rules.drifted_share).eqNullSafe(True).alias("dataset_drift"),
        "columns",
    )


def _with_slice(counts: DataFrame, group_cols: list[str], n_slices: int) -> DataFrame:
    """Add `slice`, the number of the group's quantiles below the value, using binary search."""
    probabilities = [(i + 1) / n_slices for i in range(n_slices)]
    edges_df = counts.groupBy(*group_cols).agg(
        percentile_approx("value", probabilities, 4 * n_slices).alias("edges")
    )
    # Approximate quantiles are nondeterministic, so materialize them before they are used.
    sliced_df = counts.join(materialize(edges_df, "edges"), group_cols).withColumn(
        "slice", lit(0)
    )
    for step in (2**bit for bit in reversed(range(n_slices.bit_length()))):
        is_above = col("value") > get("edges", col("slice") + step - 1)
        sliced_df = sliced_df.withColumn(
            "slice", col("slice") + when(is_above, step).otherwise(0)
        )
    return sliced_df.drop("edges")


def _aggregate_statistics(cumulative_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute test statistics from the empirical CDFs of the two periods."""
    proportions_df = cumulative_df.selectExpr(
        "*",
        "try_divide(ref, ref_total) AS p",
        "try_divide(cur, cur_total) AS q",
        "abs(try_divide(ref_so_far, ref_total) - try_divide(cur_so_far, cur_total)) AS gap",
        "value - try_divide(ref_mass, ref_total) AS from_ref_mean",
    )
    agg_exprs = {
        "n_reference": "sum(ref)",
        "n_current": "sum(cur)",
        "n_distinct": "count(*)",
        "ks_statistic": "max(gap)",
        "wasserstein_distance": "sum(gap * coalesce(next_value - value, 0))",
        "ref_spread": "sqrt(sum(p * from_ref_mean * from_ref_mean))",
        "has_new_value": "bool_or(ref = 0)",
        "chi_square": "sum(cur_total * try_divide((q - p) * (q - p), p))",
        "divergence": """
            sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2
        """,
        "ref_share": "max(if(next_value IS NULL, p, NULL))",
        "cur_share": "max(if(next_value IS NULL, q, NULL))",
    }
    pooled_share = (
        "(ref_share * n_reference + cur_share * n_current) / (n_reference + n_current)"
    )
    standard_error = f"sqrt({pooled_share} * (1 - {pooled_share}) * (1 / n_reference + 1 / n_current))"
    derived_exprs = {
        "wasserstein_score": f"wasserstein_distance / greatest(ref_spread, {MIN_SPREAD}D)",
        "chi_square": "if(has_new_value, NULL, chi_square)",
        "jensen_shannon": "sqrt(if(divergence < 0, 0, divergence))",
        "proportion_z": f"""
            CASE WHEN {IN_BOTH_PERIODS}
                 THEN if(n_distinct = 1, 0, (cur_share - ref_share) / {standard_error}) END
        """,
    }
    return (
        proportions_df.groupBy(*keys, "feature")
        .agg(*(expr(sql).alias(name) for name, sql in agg_exprs.items()))
        .withColumns({name: expr(sql) for name, sql in derived_exprs.items()})
        .drop("divergence")
    )
