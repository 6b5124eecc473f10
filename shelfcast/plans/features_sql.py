"""DuckDB SQL equivalents of the feature queries."""

from shelfcast.defaults import FULL_FEATURES, MART_FEATURES
from shelfcast.plans.common_sql import (
    CALENDAR_COLUMNS,
    DAILY_DEMAND,
    FULL_ROWS,
    LAG_COLUMNS,
    MART_CALENDAR_COLUMNS,
    MART_COLUMNS,
    MART_ROWS,
    MISSING_FEATURES,
    LATEST_BUNDLES,
    OBSERVED_DEMAND,
    bundle_inputs,
    demand_as_of_runs,
    full_features,
    mart_features,
    window_clause,
    with_category,
    with_holdout,
)
from shelfcast.plans.ingest_sql import DROP_INCOMPLETE

FEATURES_FULL = FULL_ROWS

FEATURES_MART = MART_ROWS

_PREVIOUS_MART = mart_features("""
    SELECT series_id, sale_date AS ds, sum(units_sold)::DOUBLE AS demand FROM raw_sales
    WHERE sale_date IS NOT NULL AND loaded_at < '2024-12-23 06:00:00' GROUP BY ALL
""")
_ABS_DIFFS = ", ".join(
    f"abs(now.{name} - was.{name})" for name in ("demand", *MART_FEATURES)
)

MART_INCREMENTAL_REFRESH = f"""
    SELECT series_id, ds, if(was.ds IS NULL, 'insert', 'update') AS change,
           now.* EXCLUDE (series_id, ds)
    FROM ({MART_ROWS}) now LEFT JOIN ({_PREVIOUS_MART}) was USING (series_id, ds)
    WHERE was.ds IS NULL OR greatest({_ABS_DIFFS}) > 1e-6
"""

_CORRECTED_BY_RUN = f"""
    WITH winners AS (
        SELECT run_id, series_id, sale_date AS ds, units_sold, is_void
        FROM sales_corrections JOIN job_runs ON issued_at < started_at
        WHERE job_name = 'data' AND sale_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run_id, series_id, ds ORDER BY issued_at DESC, correction_id DESC) = 1)
    SELECT run_id, series_id, ds, if(is_void IS NULL, demand, units_sold::DOUBLE) AS demand
    FROM ({demand_as_of_runs("data")}) FULL JOIN winners USING (run_id, series_id, ds)
    WHERE is_void IS NOT TRUE
"""

CORRECTIONS_TO_MART = f"""
    WITH runs AS (
        SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS age
        FROM job_runs WHERE job_name = 'data'),
    marts AS (
        SELECT * FROM ({mart_features(_CORRECTED_BY_RUN, "run_id, series_id")})
        JOIN runs USING (run_id)),
    changed AS (
        SELECT now.series_id, now.ds, arg_min(now.run_id, now.age) AS run_id
        FROM marts now LEFT JOIN marts was
            ON was.series_id = now.series_id AND was.ds = now.ds AND was.age = now.age + 1
        WHERE was.ds IS NULL OR greatest({_ABS_DIFFS}) > 1e-6 GROUP BY ALL)
    SELECT changed.*, marts.* EXCLUDE (run_id, series_id, ds, age)
    FROM changed JOIN marts USING (series_id, ds) WHERE age = 1
"""

FEATURES_TOTAL_SERIES = mart_features(
    """
    SELECT sale_date AS ds, sum(units_sold)::DOUBLE AS demand
    FROM raw_sales WHERE sale_date IS NOT NULL GROUP BY ALL
    """,
    keys="",
)

FEATURES_BY_CATEGORY_CHANNEL = full_features(
    f"""
    SELECT category, coalesce(channel, 'unknown') AS channel, sale_date AS ds,
           sum(units_sold)::DOUBLE AS demand
    FROM ({with_category("FROM raw_sales")}) WHERE sale_date IS NOT NULL GROUP BY ALL
    """,
    keys="category, channel",
)

FEATURES_WITH_DRIVERS = f"""
    SELECT * EXCLUDE (reading_id) FROM ({FULL_ROWS}) JOIN ({DROP_INCOMPLETE}) USING (series_id, ds)
"""

FEATURES_FROM_SHIPMENTS = full_features(
    """
    SELECT l_returnflag, l_shipdate::DATE AS ds,
           sum(l_quantity) FILTER (isfinite(l_quantity)) AS demand
    FROM lineitem WHERE l_returnflag IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL
    """,
    keys="l_returnflag",
)

LAG_FEATURES = (
    f"SELECT *, {LAG_COLUMNS} FROM ({DAILY_DEMAND}) {window_clause('series_id')}"
)

ROLLING_MEAN = f"""
    SELECT *, if(count(demand) OVER week = 7, avg(demand) OVER week, NULL) AS roll_mean_7,
           if(count(demand) OVER weeks = 28, avg(demand) OVER weeks, NULL) AS roll_mean_28
    FROM ({DAILY_DEMAND}) {window_clause("series_id")}
"""

ROLLING_STD = f"""
    SELECT *, if(count(demand) OVER week = 7, stddev_samp(demand) OVER week, NULL) AS roll_std_7,
           if(count(demand) OVER weeks = 28, stddev_samp(demand) OVER weeks, NULL) AS roll_std_28
    FROM ({DAILY_DEMAND}) {window_clause("series_id")}
"""

ROLLING_MEAN_PARTIAL = f"""
    SELECT *, avg(demand) OVER week AS roll_mean_7, avg(demand) OVER weeks AS roll_mean_28
    FROM ({OBSERVED_DEMAND}) {window_clause("series_id")}
"""

CALENDAR_FEATURES = f"SELECT *, {CALENDAR_COLUMNS} FROM ({DAILY_DEMAND})"

CALENDAR_FEATURES_MART = f"SELECT *, {MART_CALENDAR_COLUMNS} FROM ({DAILY_DEMAND})"

FEATURE_VALUES = f"([{', '.join(FULL_FEATURES)}]::DOUBLE[])"

FEATURE_MATRIX = f"""
    SELECT series_id, ds, bundle_id, demand,
           if(len({MISSING_FEATURES}) = 0, {bundle_inputs(FEATURE_VALUES)}, NULL) AS features,
           {MISSING_FEATURES} AS missing
    FROM ({FULL_ROWS}) JOIN ({LATEST_BUNDLES}) USING (series_id) WHERE feature_cols IS NOT NULL
"""

FILL_LAST_KNOWN = f"""
    SELECT series_id, ds, coalesce(demand, known) AS demand,
           days.demand IS NULL AND known IS NOT NULL AS was_filled
    FROM ({DAILY_DEMAND}) days
    LEFT JOIN (SELECT series_id, arg_max(demand, ds) AS known FROM ({OBSERVED_DEMAND}) GROUP BY 1)
    USING (series_id)
"""

_WITH_NEXT_DAY = f"""
    SELECT series_id, ds, demand FROM ({FILL_LAST_KNOWN})
    UNION ALL SELECT series_id, ds, 0 FROM next_days
"""

NEXT_STEP_FEATURES = f"""
    WITH next_days AS (SELECT series_id, max(ds) + 1 AS ds FROM ({DAILY_DEMAND}) GROUP BY 1)
    SELECT series_id, ds, if(demand IS NULL, 'short_history', NULL) AS error,
           {", ".join(FULL_FEATURES)}
    FROM next_days LEFT JOIN ({full_features(_WITH_NEXT_DAY)}) USING (series_id, ds)
"""

SERIES_TAIL = f"""
    SELECT * FROM ({DAILY_DEMAND})
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 28
"""

FUTURE_DATES = f"""
    SELECT series_id, step, last_ds + step AS ds
    FROM (SELECT series_id, max(ds) AS last_ds, unnest(generate_series(1, 14))::INT AS step
          FROM ({DAILY_DEMAND}) GROUP BY series_id)
"""

ORDERED_EXTRACT = f"""
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS position
    FROM ({MART_ROWS})
"""

SPLIT_BY_DATE = f"""
    SELECT series_id, ds, if(ds < '2024-01-01', 'reference', 'current') AS period, {MART_COLUMNS}
    FROM ({MART_ROWS})
"""

SPLIT_HOLDOUT = f"""
    SELECT series_id, ds, position, if(trains, 'train', 'validation') AS split, demand
    FROM ({with_holdout(ORDERED_EXTRACT)})
"""
