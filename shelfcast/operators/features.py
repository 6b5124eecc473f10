"""Lag, rolling and calendar features for daily series.

Lags and windows count rows rather than days, and never include the current row's demand. There are
two profiles:

* full: ten features. Windows must be complete, null days count as rows, and Monday is 0.
* mart: seven features. Windows may be partial, null days are skipped, and Sunday is 1.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    dayofweek,
    expr,
    isnotnull,
    lag,
    lit,
    month,
    try_element_at,
    weekday,
    when,
)

from shelfcast.defaults import FULL_FEATURES, LAGS, MIN_HISTORY, SERIES_KEYS, WINDOWS
from shelfcast.functions.dates import is_weekend
from shelfcast.functions.sql import date_window_sql, quoted
from shelfcast.operators.keyed import date_window, cumulative_window

# Row metadata and target columns, which are never model inputs.
NON_FEATURE_COLUMNS = ("ds", "demand", "period", "position", "split", "run_id")


def with_lags(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add `lag_k`, the demand k rows earlier."""
    return series.selectExpr(
        "*", *(f"lag(demand, {k}) {date_window_sql(keys)} AS lag_{k}" for k in lags)
    )


def with_rolling_stats(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Add `roll_mean_w` and `roll_std_w` over the previous w rows, null unless all have a demand.

    Spark recomputes a sliding frame for every row. It takes half the time to aggregate one short
    block of rows (a week, by default) and merge lagged blocks into the longer windows
    (Chan, Golub and LeVeque, 1979). Unlike running sums of squares, this is numerically stable.
    """
    over_clause = date_window_sql(keys)
    block_size = math.gcd(*windows)
    lagged_df, lag_cols = _with_previous_days(series, keys, block_size)
    n_blocks = max(windows) // block_size

    def squared_deviations_sql(values: Sequence[str], mean: str) -> str:
        return " + ".join(
            f"({value} - {mean}) * ({value} - {mean})" for value in values
        )

    def get_block_cols(window: int, statistic: str) -> list[str]:
        return [f"_{statistic}_{block}" for block in range(window // block_size)]

    def mean_sql(window: int) -> str:
        return (
            f"({' + '.join(get_block_cols(window, 'mean'))}) / {window // block_size}"
        )

    def stddev_sql(window: int) -> str:
        within_blocks = " + ".join(get_block_cols(window, "spread"))
        between_blocks = squared_deviations_sql(
            get_block_cols(window, "mean"), f"roll_mean_{window}"
        )
        return f"sqrt(try_divide({within_blocks} + {block_size} * ({between_blocks}), {window - 1}))"

    lagged_block_exprs = [
        f"lag(_{statistic}_0, {block * block_size}) {over_clause} AS _{statistic}_{block}"
        for statistic in ("mean", "spread")
        for block in range(1, n_blocks)
    ]
    return (
        lagged_df.selectExpr("*", f"({' + '.join(lag_cols)}) / {block_size} AS _mean_0")
        .selectExpr("*", f"{squared_deviations_sql(lag_cols, '_mean_0')} AS _spread_0")
        .selectExpr("*", *lagged_block_exprs)
        .selectExpr("*", *(f"{mean_sql(w)} AS roll_mean_{w}" for w in windows))
        .selectExpr("*", *(f"{stddev_sql(w)} AS roll_std_{w}" for w in windows))
        .select(
            *series.columns,
            *(f"roll_{s}_{w}" for w in windows for s in ("mean", "std")),
        )
    )


def with_partial_means(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Add `roll_mean_w`, the mean non-null demand of up to w previous rows, computed in blocks."""
    over_clause = date_window_sql(keys)
    block_size = math.gcd(*windows)
    lagged_df, lag_cols = _with_previous_days(series, keys, block_size)
    blocks_df = lagged_df.selectExpr(
        "*",
        " + ".join(f"coalesce({lag_col}, 0)" for lag_col in lag_cols) + " AS _sum",
        " + ".join(f"int({lag_col} IS NOT NULL)" for lag_col in lag_cols)
        + " AS _count",
    )

    def sum_blocks_sql(name: str, window: int) -> str:
        lag_exprs = (
            f"lag({name}, {k}, 0) {over_clause}"
            for k in range(block_size, window, block_size)
        )
        return " + ".join([name, *lag_exprs])

    mean_exprs = (
        f"try_divide({sum_blocks_sql('_sum', w)}, {sum_blocks_sql('_count', w)}) AS roll_mean_{w}"
        for w in windows
    )
    return blocks_df.selectExpr("*", *mean_exprs).drop(*lag_cols, "_sum", "_count")


def with_calendar(series: DataFrame) -> DataFrame:
    """Add `dayofweek` (Monday 0 to Sunday 6), `month` and `is_weekend` (0 or 1)."""
    return series.withColumns(
        {
            "dayofweek": weekday("ds"),
            "month": month("ds"),
            "is_weekend": is_weekend("ds").cast("int"),
        }
    )


def with_mart_calendar(series: DataFrame) -> DataFrame:
    """Add `dayofweek` (Sunday 1 to Saturday 7) and `month`."""
    return series.withColumns({"dayofweek": dayofweek("ds"), "month": month("ds")})


def with_full_features(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the full profile's features to every row, including incomplete rows."""
    return with_calendar(with_rolling_stats(with_lags(series, keys), keys))


def is_complete() -> Column:
    """Return whether a row of `with_full_features` has non-null demand and features."""
    return expr(f"demand IS NOT NULL AND roll_mean_{MIN_HISTORY} IS NOT NULL")


def full_features(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Build the full profile's features and keep only complete rows.

    Extra input columns are kept as features, unless a generated feature has the same name.
    """
    extra_cols = [
        name
        for name in input_columns(series, keys)
        if name.lower() not in FULL_FEATURES
    ]
    renamed_df, positional_names = with_positional_names(series, extra_cols, keys)
    features_df = with_full_features(renamed_df, keys).filter(is_complete())
    complete_df = (
        features_df.dropna(subset=positional_names) if extra_cols else features_df
    )
    return complete_df.toDF(*keys, "ds", "demand", *extra_cols, *FULL_FEATURES)


def with_mart_features(
    observed_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the mart profile's features, keeping warm-up rows. Input demand must be non-null."""
    return with_mart_calendar(with_partial_means(with_lags(observed_df, keys), keys))


def is_warmed_up() -> Column:
    """Return whether a row of `with_mart_features` has every feature populated."""
    return isnotnull(f"lag_{max(LAGS)}")


def mart_features(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Build the mart profile's features, dropping warm-up rows and extra input columns."""
    observed_df = series.select(*keys, "ds", "demand").filter("demand IS NOT NULL")
    return with_mart_features(observed_df, keys).filter(is_warmed_up())


def feature_columns(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> list[str]:
    """Return the names of the model input columns, in schema order."""
    return [name for name in df.columns if name not in (*keys, *NON_FEATURE_COLUMNS)]


def input_columns(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> list[str]:
    """Return all column names except the keys, `ds` and `demand`, including reserved names."""
    return [name for name in df.columns if name not in (*keys, "ds", "demand")]


def with_positional_names(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> tuple[DataFrame, list[str]]:
    """Rename features by position to avoid clashing with internal columns, and return the names."""
    positional_names = [f"x{i}" for i in range(len(features))]
    renamed_cols = (
        col(quoted(name)).alias(alias)
        for name, alias in zip(features, positional_names)
    )
    return df.select(*keys, "ds", "demand", *renamed_cols), positional_names


def restore_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Map `with_positional_names` aliases in the `feature` column back to the original names."""
    name_map = create_map(
        *(lit(n) for i, name in enumerate(features) for n in (f"x{i}", name))
    )
    return df.withColumn(
        "feature", coalesce(try_element_at(name_map, "feature"), "feature")
    )


def with_stale_flag(
    series: DataFrame,
    is_revised: Column,
    keys: Sequence[str] = SERIES_KEYS,
    skip_unknown: bool = False,
) -> DataFrame:
    """Add `stale`: true for rows matching `is_revised` and rows whose lookback window includes one.

    With `skip_unknown`, days with null demand are dropped and do not count toward the lookback.
    If such a day was revised, rows whose lookback window spans it are still marked stale.
    """
    window = date_window(keys)
    marked_df = series.withColumn(
        "_revised", F.max(when(is_revised, col("ds"))).over(cumulative_window(window))
    )
    filtered_df = marked_df.filter("demand IS NOT NULL") if skip_unknown else marked_df
    is_stale = col("_revised") >= coalesce(
        lag("ds", MIN_HISTORY).over(window), "_revised"
    )
    return filtered_df.withColumn("stale", is_stale.eqNullSafe(True)).drop("_revised")


def detect_feature_profile(df: DataFrame) -> str:
    """Return `mart` if `dayofweek` is numbered from Sunday, else `full`. One row is sufficient."""
    if "dayofweek" not in df.columns:
        return "full"
    sample_row = df.select(col("dayofweek") == dayofweek("ds")).dropna().first()
    return "mart" if sample_row and sample_row[0] else "full"


def _with_previous_days(
    series: DataFrame, keys: Sequence[str], n_days: int
) -> tuple[DataFrame, list[str]]:
    """Add a column for each demand lag from 1 to `n_days`, and return the new column names too."""
    lag_cols = [f"_day_{k}" for k in range(1, n_days + 1)]
    lag_exprs = (
        f"lag(demand, {k}) {date_window_sql(keys)} AS {name}"
        for k, name in enumerate(lag_cols, 1)
    )
    return series.selectExpr("*", *lag_exprs), lag_cols
