"""DuckDB reference SQL for the queries on logged predictions."""

from shelfcast.plans.common_sql import (
    LATEST_BUNDLES,
    OBSERVED_DEMAND,
    error_columns,
    with_category,
)

_CURRENT_PREDICTIONS = """
    SELECT series_id, model_name, ds, if(isfinite(prediction), prediction, NULL) AS prediction
    FROM prediction_log
    QUALIFY row_number() OVER (
        PARTITION BY series_id, model_name, ds ORDER BY scored_at DESC, prediction_id DESC) = 1
"""
_ERRORS = error_columns("actual", "prediction")
_RMSE = "sqrt(avg((actual - prediction) ** 2))"

ALIGN_PREDICTIONS = f"""
    WITH spans AS (
        SELECT series_id, model_name, min(ds) AS first_ds, max(ds) AS last_ds
        FROM prediction_log GROUP BY ALL),
    actuals AS (
        SELECT series_id, model_name, ds, demand AS actual
        FROM spans JOIN ({OBSERVED_DEMAND}) USING (series_id) WHERE ds BETWEEN first_ds AND last_ds)
    SELECT *, bool_and(status = 'matched') OVER (PARTITION BY series_id, model_name) AS aligned
    FROM (SELECT series_id, model_name, ds, actual, prediction,
                 CASE WHEN prediction IS NULL THEN 'no_prediction'
                      WHEN actual IS NULL THEN 'no_actual' ELSE 'matched' END AS status
          FROM actuals FULL JOIN ({_CURRENT_PREDICTIONS}) USING (series_id, model_name, ds))
"""

MATCHED_PAIRS = f"""
    SELECT *, date_trunc('week', ds)::DATE AS week_start
    FROM ({ALIGN_PREDICTIONS}) WHERE status = 'matched'
"""

ERROR_METRICS = f"""
    SELECT series_id, model_name, count(*) FILTER (status = 'matched') AS n,
           count(*) FILTER (status != 'matched') AS n_unmatched, {_ERRORS}
    FROM ({ALIGN_PREDICTIONS}) GROUP BY ALL
"""


def _pooled_error(group_col: str, metric: str) -> str:
    return f"""
        SELECT model_name, {group_col}, n, {metric}
        FROM (SELECT model_name, {group_col}, count(*) AS n, {_ERRORS}
              FROM ({with_category(MATCHED_PAIRS)}) GROUP BY ALL)
    """


METRIC_MAE = _pooled_error("ds", "mae")

METRIC_RMSE = _pooled_error("week_start", "rmse")

METRIC_MAPE = f"""
    SELECT model_name, category, count(*) AS n, avg(miss) AS mape,
           count(*) FILTER (actual = 0) AS n_zero_actuals,
           avg(miss) FILTER (actual != 0) AS mape_nonzero
    FROM (SELECT *, 100 * abs(actual - prediction) / (abs(actual) + 1e-9) AS miss
          FROM ({with_category(MATCHED_PAIRS)}))
    GROUP BY ALL
"""


def _inverse_rmse_weights(pairs_sql: str) -> str:
    return f"""
        SELECT *, 1 / (rmse + 1e-9) / sum(1 / (rmse + 1e-9)) OVER (PARTITION BY series_id) AS weight
        FROM (SELECT series_id, model_name, {_RMSE} AS rmse FROM ({pairs_sql}) GROUP BY ALL)
    """


INVERSE_ERROR_WEIGHTS = _inverse_rmse_weights(MATCHED_PAIRS)

ENSEMBLE_PREDICT = f"""
    WITH weights AS (
        SELECT series_id, m.model_name, m.weight
        FROM (SELECT series_id, unnest(members) AS m FROM ({LATEST_BUNDLES})))
    SELECT series_id, ds, count(*) AS n_members,
           if(count(weight * prediction) = count(*), sum(weight * prediction), NULL) AS prediction,
           CASE WHEN count(weight) < count(*) THEN 'missing_weight'
                WHEN count(prediction) < count(*) THEN 'missing_prediction' END AS error
    FROM ({_CURRENT_PREDICTIONS}) LEFT JOIN weights USING (series_id, model_name)
    GROUP BY series_id, ds
"""

BUILD_ENSEMBLE = f"""
    WITH holdout AS (
        FROM ({MATCHED_PAIRS})
        QUALIFY count(*) OVER (PARTITION BY series_id, ds)
                = count(DISTINCT model_name) OVER (PARTITION BY series_id)),
    weighted AS ({_inverse_rmse_weights("FROM holdout")}),
    blends AS (
        SELECT series_id, ds, actual, sum(weight * prediction) AS prediction
        FROM holdout JOIN weighted USING (series_id, model_name) GROUP BY ALL)
    SELECT series_id, n_days, weights, mae, rmse, mape, best_member_rmse
    FROM (SELECT series_id, count(*) AS n_days, {_ERRORS} FROM blends GROUP BY 1)
    JOIN (SELECT series_id, min(rmse) AS best_member_rmse,
                 map_from_entries(list((model_name, weight) ORDER BY model_name)) AS weights
          FROM weighted GROUP BY 1) USING (series_id)
"""

WEEKLY_REWEIGHTED_ENSEMBLE = f"""
    WITH members AS MATERIALIZED (
        SELECT *, date_trunc('week', ds)::DATE AS week_start
        FROM ({ALIGN_PREDICTIONS}) WHERE prediction IS NOT NULL),
    judged AS (
        SELECT *, (SELECT 1 / ({_RMSE} + 1e-9) FROM members past
                   WHERE past.series_id = today.series_id AND past.model_name = today.model_name
                     AND past.ds BETWEEN today.week_start - 28 AND today.week_start - 1) AS say
        FROM members today)
    SELECT series_id, ds, week_start, count(*) AS n_members, count(say) < count(*) AS equal_weights,
           if(equal_weights, avg(prediction), sum(say * prediction) / sum(say)) AS prediction,
           actual
    FROM judged GROUP BY series_id, ds, week_start, actual
"""
