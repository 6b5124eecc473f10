"""DuckDB reference SQL for the datasets and models shared by many queries."""

from collections.abc import Sequence

from shelfcast.defaults import FULL_FEATURES, MART_FEATURES

FULL_COLUMNS = ", ".join(["demand", *FULL_FEATURES])
MART_COLUMNS = ", ".join(["demand", *MART_FEATURES])
FEATURE_NAMES = str(list(FULL_FEATURES))

DAILY_DEMAND = """
    SELECT series_id, sale_date AS ds, sum(units_sold)::DOUBLE AS demand
    FROM raw_sales WHERE sale_date IS NOT NULL GROUP BY ALL
"""

OBSERVED_DEMAND = f"SELECT * FROM ({DAILY_DEMAND}) WHERE demand IS NOT NULL"

LATEST_BUNDLES = """
    SELECT * FROM model_bundles
    WHERE bundle_id IN (
        SELECT arg_max(bundle_id, (published_at, bundle_id)) FROM model_bundles GROUP BY series_id)
"""

MISSING_FEATURES = (
    f"list_filter(feature_cols, lambda f: NOT list_contains({FEATURE_NAMES}, f))"
)

BUNDLE_ERROR = f"""
    CASE WHEN bundle_id IS NULL THEN 'no_model'
         WHEN feature_cols IS NULL OR coalesce(len(members), 0) = 0 THEN 'bad_bundle'
         WHEN len({MISSING_FEATURES}) > 0 THEN 'missing_feature' END
"""


def demand_as_of_runs(job_name: str) -> str:
    """Return SQL for daily demand as of each job run, using only rows loaded before the run started."""
    return f"""
        SELECT run_id, series_id, sale_date AS ds, sum(units_sold)::DOUBLE AS demand
        FROM raw_sales JOIN job_runs ON loaded_at < started_at
        WHERE job_name = '{job_name}' AND sale_date IS NOT NULL GROUP BY ALL
    """


def window_clause(keys: str) -> str:
    partition_clause = f"PARTITION BY {keys}" if keys else ""
    return f"""
        WINDOW days AS ({partition_clause} ORDER BY ds),
               week AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
               weeks AS (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    """


LAG_COLUMNS = """
    lag(demand, 1) OVER days AS lag_1, lag(demand, 7) OVER days AS lag_7,
    lag(demand, 14) OVER days AS lag_14
"""
CALENDAR_COLUMNS = """
    (isodow(ds) - 1)::INT AS dayofweek, month(ds)::INT AS month, (isodow(ds) > 5)::INT AS is_weekend
"""
MART_CALENDAR_COLUMNS = "(dayofweek(ds) + 1)::INT AS dayofweek, month(ds)::INT AS month"


def full_features(series_sql: str, keys: str = "series_id") -> str:
    return f"""
        SELECT *, {LAG_COLUMNS},
               avg(demand) OVER week AS roll_mean_7, stddev_samp(demand) OVER week AS roll_std_7,
               avg(demand) OVER weeks AS roll_mean_28,
               stddev_samp(demand) OVER weeks AS roll_std_28, {CALENDAR_COLUMNS}
        FROM ({series_sql}) {window_clause(keys)}
        QUALIFY demand IS NOT NULL AND count(demand) OVER weeks = 28
    """


def mart_features(series_sql: str, keys: str = "series_id") -> str:
    return f"""
        SELECT *, {LAG_COLUMNS}, avg(demand) OVER week AS roll_mean_7,
               avg(demand) OVER weeks AS roll_mean_28, {MART_CALENDAR_COLUMNS}
        FROM ({series_sql}) WHERE demand IS NOT NULL {window_clause(keys)}
        QUALIFY row_number() OVER days > 14
    """


FULL_ROWS = full_features(DAILY_DEMAND)
MART_ROWS = mart_features(DAILY_DEMAND)


def with_holdout(
    source_sql: str, keys: str = "series_id", val_fraction: str = "0.2::DOUBLE"
) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ds)
                  <= floor(count(*) OVER (PARTITION BY {keys}) * (1 - {val_fraction})) AS trains
        FROM ({source_sql})
    """


def with_category(source_sql: str) -> str:
    return f"""
        SELECT listed.*, coalesce(category, 'unknown') AS category
        FROM ({source_sql}) listed LEFT JOIN series_catalog USING (series_id)
    """


MEAN_DEMAND = "if(min(demand) = max(demand), min(demand), favg(demand))"


def error_columns(actual: str, predicted: str) -> str:
    error = f"({actual} - {predicted})"
    return f"""
        avg(abs({error})) AS mae, sqrt(avg({error} ** 2)) AS rmse,
        100 * avg(abs({error}) / (abs({actual}) + 1e-9)) AS mape
    """


def ridge_models(
    train_sql: str, features: Sequence[str], keys: str = "series_id", alpha: str = "1"
) -> str:
    """Return SQL that fits ridge models by Gauss-Jordan elimination on the normal equations."""
    n_features = len(features)
    elimination_ctes = "".join(f"""
        step_{k} AS (
            SELECT * REPLACE (if(i = {k}, a,
                a - max(a) FILTER (j = {k}) OVER (PARTITION BY {keys}, i)
                  * max(a) FILTER (i = {k}) OVER (PARTITION BY {keys}, j)
                  / max(a) FILTER (i = {k} AND j = {k}) OVER (PARTITION BY {keys})) AS a)
            FROM step_{k - 1}),""" for k in range(1, n_features + 1))
    return f"""
        WITH step_0 AS (
            SELECT {keys}, i, j, count(*) AS n, avg(x[j]) AS mean,
                   covar_pop(x[i], x[j]) * count(*) + if(i = j, {alpha}, 0) AS a
            FROM (SELECT {keys}, [{", ".join(features)}, demand]::DOUBLE[] AS x FROM ({train_sql})),
                 generate_series(1, {n_features}) AS equations(i),
                 generate_series(1, {n_features + 1}) AS terms(j)
            GROUP BY {keys}, i, j), {elimination_ctes}
        solved AS (
            SELECT {keys}, i, n, max(mean) FILTER (j = i) AS mean_x, arg_max(mean, j) AS mean_y,
                   arg_max(a, j) / max(a) FILTER (j = i) AS slope
            FROM step_{n_features} GROUP BY {keys}, i, n)
        SELECT {keys}, n AS n_train, max(mean_y) - sum(slope * mean_x) AS intercept,
               list(slope ORDER BY i) AS coef
        FROM solved GROUP BY {keys}, n
    """


def linear_prediction(features: Sequence[str], prefix: str = "") -> str:
    return f"({prefix}intercept + list_dot_product({prefix}coef, [{', '.join(features)}]::DOUBLE[]))"


def holdout_predictions(
    split_sql: str, features: Sequence[str], keys: str = "series_id", alpha: str = "1"
) -> str:
    models_sql = ridge_models(
        "SELECT * FROM split_rows WHERE trains", features, keys, alpha
    )
    return f"""
        WITH split_rows AS MATERIALIZED ({split_sql})
        SELECT *, {linear_prediction(features)} AS prediction
        FROM split_rows JOIN ({models_sql}) USING ({keys}) WHERE NOT trains
    """


def bundle_inputs(feature_values: str) -> str:
    """Return SQL that reorders a list of the ten feature values to match `feature_cols`."""
    return f"list_transform(feature_cols, lambda f: {feature_values}[list_position({FEATURE_NAMES}, f)])"


# Ensemble prediction of `members` for the feature vector `x`. Traverses trees to a maximum depth of 12.
BUNDLE_PREDICTION = """
    list_sum(list_transform(members, lambda m: m.weight * CASE
        WHEN m.trees IS NULL
        THEN m.intercept + coalesce(list_sum(list_transform(m.coef, lambda c, i: c * x[i])), 0)
        ELSE list_avg(list_transform(m.trees, lambda t: t[list_reduce(
            range(12),
            lambda node, depth: coalesce(
                1 + if(x[t[node].feature + 1] <= t[node].threshold,
                       t[node].left_child, t[node].right_child),
                node),
            1::BIGINT)].leaf_value))
    END))
"""
