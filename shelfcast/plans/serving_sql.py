"""DuckDB SQL for the scoring and forecasting queries."""

from shelfcast.plans.common_sql import (
    BUNDLE_ERROR,
    BUNDLE_PREDICTION,
    DAILY_DEMAND,
    FULL_ROWS,
    LATEST_BUNDLES,
    bundle_inputs,
    demand_as_of_runs,
)
from shelfcast.plans.features_sql import FEATURE_VALUES, NEXT_STEP_FEATURES
from shelfcast.plans.ingest_sql import PASTED_POINTS
from shelfcast.plans.requests_sql import PARSED_REQUESTS, VALID_REQUESTS


def series_states(demand_sql: str, keys: str = "series_id") -> str:
    """Build SQL for each series' last date, demand history and last non-null demand.

    Series with too little history to forecast are excluded.
    """
    return f"""
        SELECT {keys}, max(ds) AS last_ds, list(demand ORDER BY ds) AS history,
               arg_max(demand, ds) AS known, 14 AS horizon
        FROM ({demand_sql}) GROUP BY {keys} HAVING count(*) >= 28 AND count(demand) > 0
    """


def forecast_steps(
    states_sql: str, keys: str, bundles_sql: str = "FROM model_bundles"
) -> str:
    """Build recursive forecast SQL for rows with the `series_states` columns and a `bundle_id`."""
    features = """([
        past[28], past[22], past[15], list_avg(past[22:]), list_stddev_samp(past[22:]),
        list_avg(past), list_stddev_samp(past), isodow(day) - 1, month(day), (isodow(day) > 5)::INT
    ]::DOUBLE[])"""
    return f"""
        WITH RECURSIVE usable AS MATERIALIZED (
            SELECT bundle_id, feature_cols, members FROM ({bundles_sql}) WHERE {BUNDLE_ERROR} IS NULL),
        steps AS (
            SELECT {keys}, bundle_id, horizon, 0 AS step, last_ds AS ds, known AS demand,
                   history[-28:] AS recent
            FROM ({states_sql})
            UNION ALL
            SELECT {keys}, bundle_id, horizon, step + 1, day, predicted,
                   list_append(recent[2:], predicted)
            FROM (SELECT *, {BUNDLE_PREDICTION} AS predicted
                  FROM (SELECT *, {bundle_inputs(features)} AS x
                        FROM (SELECT *, ds + 1 AS day,
                                     list_transform(recent, lambda v: coalesce(v, demand)) AS past
                              FROM steps WHERE step < horizon)
                        JOIN usable USING (bundle_id))))
        SELECT {keys}, bundle_id, step, ds, demand FROM steps WHERE step > 0
    """


def _request_states(requests_sql: str) -> str:
    return f"""
        SELECT *, points[-1].ds AS last_ds, points[-1].demand AS known,
               list_transform(points, lambda p: p.demand) AS history
        FROM ({requests_sql})
    """


_LOAD_ERROR = """
    CASE WHEN members IS NULL THEN 'missing_members'
         WHEN feature_cols IS NULL THEN 'missing_feature_cols'
         WHEN len(members) = 0 THEN 'no_members' END
"""
_METRICS = """
    map_from_entries(list_filter(
        [('rmse', metrics.rmse), ('mae', metrics.mae), ('mape', metrics.mape)],
        lambda entry: entry[2] IS NOT NULL))
"""

BUNDLE_METADATA = f"""
    SELECT * FROM (SELECT series_id, bundle_id, {_LOAD_ERROR} AS error FROM ({LATEST_BUNDLES}))
    LEFT JOIN (
        SELECT bundle_id, coalesce(bundle_type, 'weighted_ensemble') AS bundle_type, feature_cols,
               {_METRICS} AS metrics,
               list_transform(members, lambda m: {{'model_name': m.model_name, 'weight': m.weight}})
                   AS members
        FROM model_bundles WHERE {_LOAD_ERROR} IS NULL) USING (bundle_id)
"""

BUNDLE_ROUNDTRIP = f"""
    SELECT * FROM (SELECT bundle_id, series_id, {_LOAD_ERROR} AS error FROM model_bundles)
    LEFT JOIN (
        SELECT bundle_id, feature_cols, len(members)::INT AS n_members,
               len(all_trees)::INT AS n_trees, len(flatten(all_trees)) AS n_nodes,
               {BUNDLE_PREDICTION} AS probe_prediction
        FROM (SELECT *, list_transform(feature_cols, lambda f, i: 10.0::DOUBLE * i) AS x,
                     flatten(list_transform(members, lambda m: m.trees)) AS all_trees
              FROM model_bundles WHERE {_LOAD_ERROR} IS NULL)) USING (bundle_id)
"""


def _score_rows(features_sql: str, bundles_sql: str) -> str:
    return f"""
        SELECT series_id, ds, bundle_id, demand, {BUNDLE_PREDICTION} AS prediction
        FROM (SELECT *, {bundle_inputs(FEATURE_VALUES)} AS x
              FROM ({features_sql}) JOIN ({bundles_sql}) USING (series_id) WHERE {BUNDLE_ERROR} IS NULL)
    """


BATCH_SCORE = _score_rows(FULL_ROWS, LATEST_BUNDLES)

_LATEST_ROWS = f"""
    FROM ({FULL_ROWS}) QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 28
"""

BUNDLE_COMPARISON = f"""
    SELECT *, rmse - min(rmse) OVER (PARTITION BY series_id) AS excess_rmse
    FROM (SELECT bundle_id, series_id,
                 bundle_id IN (SELECT bundle_id FROM ({LATEST_BUNDLES})) AS is_newest,
                 count(*) AS n, avg(abs(demand - prediction)) AS mae,
                 sqrt(avg((demand - prediction) ** 2)) AS rmse
          FROM ({_score_rows(_LATEST_ROWS, "FROM model_bundles")}) GROUP BY bundle_id, series_id)
"""

SERIES_FORECASTS = forecast_steps(
    f"FROM ({series_states(DAILY_DEMAND)}) JOIN ({LATEST_BUNDLES}) USING (series_id)",
    "series_id",
)

RECURSIVE_FORECAST = f"SELECT series_id, step, ds, demand FROM ({SERIES_FORECASTS})"

FORECAST_GAPS = f"""
    SELECT * FROM (
        SELECT series_id, ds - 1 AS last_ds, coalesce(error, {BUNDLE_ERROR}) AS error
        FROM ({NEXT_STEP_FEATURES}) LEFT JOIN ({LATEST_BUNDLES}) USING (series_id))
    WHERE error IS NOT NULL
"""

HISTORY_WITH_FORECAST = f"""
    SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS position,
           demand, is_forecast
    FROM (SELECT *, false AS is_forecast FROM ({DAILY_DEMAND})
          UNION ALL SELECT series_id, ds, demand, true FROM ({SERIES_FORECASTS}))
"""

FORECAST_ROLLUP = f"""
    SELECT level, coalesce(name, 'unknown') AS name, ds, count(*) AS n_series, sum(demand) AS demand
    FROM (SELECT ds, demand, unnest(['store', 'category', 'total']) AS level,
                 unnest([store_id::VARCHAR, category, 'all']) AS name
          FROM ({SERIES_FORECASTS}) LEFT JOIN series_catalog USING (series_id))
    GROUP BY ALL
"""

SERIES_TAIL_REQUESTS = f"""
    SELECT *, to_json({{'history': history, 'horizon': horizon}})::VARCHAR AS body
    FROM (SELECT series_id, max(ds) AS last_ds, arg_max(demand, ds) AS last_demand,
                 list({{'ds': ds::VARCHAR, 'demand': demand}} ORDER BY ds)[-60:] AS history,
                 7 AS horizon
          FROM ({DAILY_DEMAND}) WHERE demand IS NOT NULL GROUP BY series_id)
"""

VALIDATE_REQUESTS = f"""
    SELECT request_id, series_id, error, if(error IS NULL, horizon, NULL) AS horizon,
           if(error IS NULL, len(points), NULL)::INT AS n_points,
           if(error IS NULL, points[-1].ds, NULL) AS last_ds
    FROM ({PARSED_REQUESTS})
"""

_REQUEST_FORECASTS = forecast_steps(
    f"FROM ({_request_states(VALID_REQUESTS)}) JOIN ({LATEST_BUNDLES}) USING (series_id)",
    "request_id, series_id",
)

SCORE_REQUESTS = f"""
    SELECT request_id, series_id, coalesce(error, {BUNDLE_ERROR}) AS error,
           len(forecast)::INT AS horizon, forecast,
           if(forecast IS NULL, NULL, {_METRICS}) AS model_metrics
    FROM ({PARSED_REQUESTS})
    LEFT JOIN ({LATEST_BUNDLES}) USING (series_id)
    LEFT JOIN (
        SELECT request_id, list({{'ds': ds::VARCHAR, 'demand': demand}} ORDER BY ds) AS forecast
        FROM ({_REQUEST_FORECASTS}) GROUP BY 1) USING (request_id)
"""

_PASTE_FORECASTS = forecast_steps(
    _request_states("FROM pastes WHERE error IS NULL"), "paste_id"
)

SCORE_PASTED_HISTORIES = f"""
    WITH pastes AS (
        SELECT paste_id, series_id, bundle_id, horizon, points,
               CASE WHEN has_bad_line THEN 'bad_point'
                    WHEN (horizon BETWEEN 1 AND 90) IS NOT TRUE THEN 'bad_horizon'
                    WHEN len(points) < 28 THEN 'short_history' ELSE {BUNDLE_ERROR} END AS error
        FROM (SELECT paste_id, bool_or(ds IS NULL OR demand IS NULL) AS has_bad_line,
                     list({{'ds': ds, 'demand': demand}} ORDER BY ds, line_number) AS points
              FROM ({PASTED_POINTS}) GROUP BY 1)
        JOIN pasted_histories USING (paste_id) LEFT JOIN ({LATEST_BUNDLES}) USING (series_id))
    SELECT paste_id, series_id, error, forecast
    FROM pastes LEFT JOIN (
        SELECT paste_id, list({{'ds': ds, 'demand': demand}} ORDER BY ds) AS forecast
        FROM ({_PASTE_FORECASTS}) GROUP BY 1) USING (paste_id)
"""

FORECAST_ERROR_BY_STEP = f"""
    SELECT step, count(*) AS n_points, count(miss) AS n_scored, avg(miss) AS bias,
           avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
    FROM (SELECT step, served.demand - sold.demand AS miss
          FROM ({_REQUEST_FORECASTS}) served LEFT JOIN ({DAILY_DEMAND}) sold USING (series_id, ds))
    GROUP BY step
"""

_REQUEST_BUNDLE_PAIRS = "SELECT *, unnest(list_distinct([then_bundle_id, now_bundle_id])) AS bundle_id FROM asked"

REPLAY_REQUESTS = f"""
    WITH asked AS MATERIALIZED (
        SELECT request_id, series_id, horizon, points,
               arg_max(bundle_id, (published_at, bundle_id)) FILTER (published_at <= received_at)
                   AS then_bundle_id,
               arg_max(bundle_id, (published_at, bundle_id)) AS now_bundle_id
        FROM ({VALID_REQUESTS}) LEFT JOIN model_bundles USING (series_id) GROUP BY ALL),
    totals AS MATERIALIZED (
        SELECT request_id AS id, bundle_id, sum(demand) AS total
        FROM ({forecast_steps(_request_states(_REQUEST_BUNDLE_PAIRS), "request_id")}) GROUP BY ALL)
    SELECT request_id, series_id, then_bundle_id, now_bundle_id,
           (SELECT total FROM totals WHERE id = request_id AND bundle_id = then_bundle_id)
               AS then_total,
           (SELECT total FROM totals WHERE id = request_id AND bundle_id = now_bundle_id)
               AS now_total
    FROM asked
"""

_RUN_STATES = f"""
    FROM ({series_states(demand_as_of_runs("data"), "run_id, series_id")})
    JOIN (SELECT run_id, series_id, arg_max(bundle_id, (published_at, bundle_id)) AS bundle_id
          FROM model_bundles JOIN job_runs ON published_at < started_at GROUP BY ALL)
    USING (run_id, series_id)
"""

FORECAST_TABLE_UPSERT = f"""
    SELECT series_id, ds, run_id, step, demand
    FROM ({forecast_steps(_RUN_STATES, "run_id, series_id")}) JOIN job_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY series_id, ds ORDER BY started_at DESC, run_id DESC) = 1
"""
