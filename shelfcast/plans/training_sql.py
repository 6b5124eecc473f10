"""DuckDB SQL for the ridge queries. Random forests are stochastic and tested by invariants."""

from shelfcast.defaults import DEMAND_DRIVERS, FULL_FEATURES, MART_FEATURES
from shelfcast.plans.common_sql import (
    DAILY_DEMAND,
    FEATURE_NAMES,
    FULL_ROWS,
    MART_ROWS,
    OBSERVED_DEMAND,
    demand_as_of_runs,
    error_columns,
    holdout_predictions,
    linear_prediction,
    mart_features,
    ridge_models,
    with_holdout,
)
from shelfcast.plans.drift_sql import DRIFT_ZSCORE_SUMMARY
from shelfcast.plans.features_sql import FEATURES_WITH_DRIVERS
from shelfcast.plans.serving_sql import forecast_steps, series_states

_SPLIT_ROWS = with_holdout(FULL_ROWS)
_RMSE = "sqrt(avg((demand - prediction) ** 2))"


def _evaluation(source_sql: str, features: tuple[str, ...]) -> str:
    return f"""
        SELECT series_id, 'ridge' AS model_name, n_train, count(*) AS n_val,
               {error_columns("demand", "prediction")}
        FROM ({holdout_predictions(with_holdout(source_sql), features)}) GROUP BY series_id, n_train
    """


RIDGE_FIT = ridge_models(f"FROM ({_SPLIT_ROWS}) WHERE trains", FULL_FEATURES)

_POOLED_TRAIN_ROWS = f"SELECT *, 0 AS pool FROM ({_SPLIT_ROWS}) WHERE trains"

RIDGE_FIT_POOLED = f"""
    SELECT unnest(['intercept'] || {FEATURE_NAMES}) AS term, unnest([intercept] || coef) AS value,
           n_train
    FROM ({ridge_models(_POOLED_TRAIN_ROWS, FULL_FEATURES, "pool")})
"""

RIDGE_EVALUATE = _evaluation(FULL_ROWS, FULL_FEATURES)

TRAIN_EVALUATE = _evaluation(MART_ROWS, MART_FEATURES)

_PER_ALPHA = f"""
    SELECT *, unnest([0.1, 1, 10, 100, 1000, 10000]::DOUBLE[]) AS alpha FROM ({_SPLIT_ROWS})
"""

RIDGE_ALPHA_SEARCH = f"""
    SELECT series_id, alpha, rmse,
           alpha = max(alpha) FILTER (rmse <= lowest + 1e-6) OVER (PARTITION BY series_id)
               AS is_best
    FROM (SELECT series_id, alpha, {_RMSE} AS rmse,
                 min({_RMSE}) OVER (PARTITION BY series_id) AS lowest
          FROM ({holdout_predictions(_PER_ALPHA, FULL_FEATURES, "series_id, alpha", "alpha")})
          GROUP BY series_id, alpha)
"""

_WITH_DRIVERS = with_holdout(FEATURES_WITH_DRIVERS)

RIDGE_WITH_DRIVERS = f"""
    SELECT * FROM (
        SELECT series_id, n_train, count(*) AS n_val, {_RMSE} AS rmse_base
        FROM ({holdout_predictions(_WITH_DRIVERS, FULL_FEATURES)}) GROUP BY ALL)
    JOIN (
        SELECT series_id, {_RMSE} AS rmse_drivers, coef[11:] AS driver_coef
        FROM ({holdout_predictions(_WITH_DRIVERS, FULL_FEATURES + DEMAND_DRIVERS)}) GROUP BY ALL)
    USING (series_id)
"""

_SERVING_FEATURES = [
    "isodow(ds) - 1" if name == "dayofweek" else name for name in MART_FEATURES
]

TRAIN_SERVE_SKEW = f"""
    SELECT series_id, count(*) AS n_val, {_RMSE} AS rmse_trained,
           sqrt(avg((demand - {linear_prediction(_SERVING_FEATURES)}) ** 2)) AS rmse_served,
           avg(abs(prediction - {linear_prediction(_SERVING_FEATURES)})) AS mean_abs_shift
    FROM ({holdout_predictions(with_holdout(MART_ROWS), MART_FEATURES)}) GROUP BY series_id
"""


def _before_origins(source_sql: str) -> str:
    return f"""
        FROM ({source_sql}) JOIN (SELECT make_date(2024, m, 1) AS origin FROM range(7, 13) months(m))
        ON ds < origin
    """


_NULL_TREES = """
    NULL::STRUCT(feature INT, threshold DOUBLE, left_child INT, right_child INT,
                 leaf_value DOUBLE)[][]
"""
_ORIGIN_STATES = f"""
    FROM ({series_states(_before_origins(DAILY_DEMAND), "series_id, origin")})
    JOIN models USING (series_id, origin)
"""

ROLLING_ORIGIN_BACKTEST = f"""
    WITH models AS MATERIALIZED (
        SELECT *, row_number() OVER () AS bundle_id, {FEATURE_NAMES} AS feature_cols,
               [{{'weight': 1, 'intercept': intercept, 'coef': coef, 'trees': {_NULL_TREES}}}]
                   AS members
        FROM ({ridge_models(_before_origins(FULL_ROWS), FULL_FEATURES, "series_id, origin")})
        WHERE n_train >= 28)
    SELECT series_id, origin, n_train, count(*) AS n_scored,
           avg(abs(sold.demand - forecast.demand)) AS mae,
           sqrt(avg((sold.demand - forecast.demand) ** 2)) AS rmse
    FROM ({forecast_steps(_ORIGIN_STATES, "series_id, origin, n_train", "FROM models")}) forecast
    JOIN ({OBSERVED_DEMAND}) sold USING (series_id, ds) GROUP BY ALL
"""

_DRIFTED_CURRENT_ROWS = f"""
    FROM features WHERE ds >= '2024-01-01' AND series_id IN (
        SELECT series_id FROM ({DRIFT_ZSCORE_SUMMARY}) WHERE dataset_drift AND n_current >= 10)
"""

DRIFT_TRIGGERED_REFIT = f"""
    WITH features AS MATERIALIZED ({FULL_ROWS}), recent AS MATERIALIZED ({with_holdout(_DRIFTED_CURRENT_ROWS)})
    SELECT series_id, count(*) AS n_val,
           sqrt(avg((demand - {linear_prediction(FULL_FEATURES, "standing.")}) ** 2)) AS old_rmse,
           sqrt(avg((demand - {linear_prediction(FULL_FEATURES, "refit.")}) ** 2)) AS new_rmse,
           new_rmse < old_rmse - 1e-6 AS promoted
    FROM recent
    JOIN ({ridge_models("FROM features WHERE ds < '2024-01-01'", FULL_FEATURES)}) standing
        USING (series_id)
    JOIN ({ridge_models("FROM recent WHERE trains", FULL_FEATURES)}) refit USING (series_id)
    WHERE NOT trains GROUP BY series_id
"""

_RUN_MARTS = f"""
    FROM ({mart_features(demand_as_of_runs("training"), "run_id, series_id")})
    JOIN (SELECT run_id, coalesce(val_fraction, 0.2) AS fraction FROM job_runs) USING (run_id)
    WHERE fraction > 0 AND fraction < 1
"""
_RUN_SPLITS = with_holdout(_RUN_MARTS, "run_id, series_id", "fraction")

RUN_METRICS = f"""
    SELECT run_id, series_id, 'ridge' AS step, unnest(['val_rmse', 'val_mae']) AS metric,
           unnest([{_RMSE}, avg(abs(demand - prediction))]) AS value
    FROM ({holdout_predictions(_RUN_SPLITS, MART_FEATURES, "run_id, series_id")})
    GROUP BY run_id, series_id
"""

WEEKLY_REFRESH = f"""
    WITH mart AS ({MART_ROWS}), sizes AS (SELECT count(*) AS n_rows FROM mart GROUP BY series_id)
    SELECT 'mart' AS output, count(*) AS n, true AS reused FROM mart
    UNION ALL SELECT 'reference', count(*), true FROM mart WHERE ds < '2024-01-01'
    UNION ALL SELECT 'current', count(*), true FROM mart WHERE ds >= '2024-01-01'
    UNION ALL SELECT 'drift_report', count(*), true FROM sizes
    UNION ALL SELECT 'training_data', count(*), false FROM mart
    UNION ALL SELECT unnest(['ridge', 'random_forest', 'ensemble']), count(*), false
              FROM sizes WHERE n_rows >= 2
"""
