"""DuckDB SQL equivalents of the exact drift queries."""

from shelfcast.defaults import DEMAND_DRIVERS
from shelfcast.plans.common_sql import (
    FULL_COLUMNS,
    FULL_ROWS,
    MART_COLUMNS,
    MART_ROWS,
    MEAN_DEMAND,
    OBSERVED_DEMAND,
    demand_as_of_runs,
    full_features,
    with_category,
)
from shelfcast.plans.ingest_sql import DAILY_READINGS
from shelfcast.plans.requests_sql import VALID_REQUESTS


def _unpivot_features(
    source_sql: str, columns: str = FULL_COLUMNS, split: str = "DATE '2024-01-01'"
) -> str:
    return f"""
        SELECT *, ds < {split} AS is_ref, round(unrounded, 6) AS value
        FROM ({source_sql}) UNPIVOT (unrounded FOR feature IN ({columns}))
    """


def _erfc(x: str) -> str:
    """Build SQL for the complementary error function from the power series of exp(x^2) * erf(x)."""
    term = f"exp((2 * k + 1) * ln(greatest({x}, 1e-300)) - {x} * {x} - lgamma(k + 1.5))"
    return f"if({x} > 6, 0, 1 - list_sum(list_transform(range(150), lambda k: {term})))"


def _drift_statistics(unpivoted_sql: str, keys: str = "series_id") -> str:
    return f"""
        WITH counts AS (
            SELECT {keys}, feature, value, count(*) FILTER (is_ref) AS a,
                   count(*) FILTER (NOT is_ref) AS b, any_value(spread) AS spread
            FROM (SELECT *, stddev_pop(value) FILTER (is_ref) OVER (PARTITION BY {keys}, feature)
                            AS spread
                  FROM ({unpivoted_sql}))
            GROUP BY ALL),
        steps AS (
            SELECT *, (sum(a) OVER every)::BIGINT AS n, (sum(b) OVER every)::BIGINT AS m,
                   abs(sum(a) OVER rising / sum(a) OVER every
                       - sum(b) OVER rising / sum(b) OVER every) AS gap,
                   lead(value) OVER rising - value AS width
            FROM counts
            WINDOW every AS (PARTITION BY {keys}, feature), rising AS (every ORDER BY value)),
        shares AS (SELECT *, a / n AS p, b / m AS q FROM steps WHERE n > 0 AND m > 0),
        sums AS (
            SELECT {keys}, feature, n, m, count(*) AS n_distinct, max(gap) AS ks,
                   coalesce(sum(gap * width), 0) AS distance, max(spread) AS spread,
                   if(min(a) > 0, sum((b - p * m) ** 2 / (p * m)), NULL) AS chi,
                   sqrt(greatest(0, sum(if(p > 0, p * ln(2 * p / (p + q)), 0)
                                        + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2)) AS js,
                   arg_max(p, value) AS ref_share, arg_max(q, value) AS cur_share,
                   arg_max((a + b) / (n + m), value) AS share
            FROM shares GROUP BY {keys}, feature, n, m),
        scaled AS (
            SELECT *, ks * sqrt(n * m / (n + m)) AS x, sqrt(chi / 2) AS root,
                   if(n_distinct = 1, 0, (cur_share - ref_share)
                                         / sqrt(share * (1 - share) * (1 / n + 1 / m))) AS z
            FROM sums)
        SELECT *, distance / greatest(spread, 0.001) AS wasserstein,
               if(x < 0.2, 1, 2 * list_sum(list_transform(
                   range(1, 60), lambda k: (-1) ** (k - 1) * exp(-2 * k * k * x * x)))) AS ks_p,
               {_erfc("(abs(z) / sqrt(2))")} AS z_p,
               CASE WHEN chi IS NULL THEN 0
                    WHEN n_distinct = 3 THEN exp(-chi / 2)
                    WHEN n_distinct = 4 THEN {_erfc("root")} + 2 * root * exp(-chi / 2) / sqrt(pi())
                    WHEN n_distinct = 5 THEN exp(-chi / 2) * (1 + chi / 2) END AS chi_p
        FROM scaled
    """


def _column_tests(unpivoted_sql: str) -> str:
    return f"""
        SELECT series_id, feature, n, m, n_distinct,
               CASE WHEN n > 1000 THEN if(n_distinct <= 5, 'jensen_shannon', 'wasserstein')
                    WHEN n_distinct <= 2 THEN 'proportion_z'
                    WHEN n_distinct <= 5 THEN 'chi_square' ELSE 'ks' END AS test,
               CASE test WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_p
                         WHEN 'proportion_z' THEN z_p WHEN 'jensen_shannon' THEN js
                         ELSE wasserstein END AS score,
               if(n > 1000, 0.1, 0.05)::DOUBLE AS threshold,
               CASE WHEN n > 1000 THEN score >= 0.1 WHEN test = 'ks' THEN score <= 0.05
                    ELSE score < 0.05 END AS drifted
        FROM ({_drift_statistics(unpivoted_sql)})
    """


def _drift_summary(source_sql: str, columns: str) -> str:
    return f"""
        SELECT series_id, n_reference, n_current, count(feature)::INT AS n_columns,
               coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_columns,
               len(drifted_columns)::INT AS number_of_drifted_columns,
               n_columns > 0 AND 2 * number_of_drifted_columns >= n_columns AS dataset_drift
        FROM (SELECT series_id, count(*) FILTER (ds < '2024-01-01') AS n_reference,
                     count(*) FILTER (ds >= '2024-01-01') AS n_current
              FROM ({source_sql}) GROUP BY 1)
        LEFT JOIN ({_column_tests(_unpivot_features(source_sql, columns))}) USING (series_id)
        GROUP BY series_id, n_reference, n_current
    """


def _mean_shifts(unpivoted_sql: str, keys: str = "series_id") -> str:
    return f"""
        SELECT {keys}, feature, count(*) FILTER (is_ref) AS n_reference,
               count(*) FILTER (NOT is_ref) AS n_current,
               favg(unrounded) FILTER (is_ref) AS ref_mean,
               stddev_samp(unrounded) FILTER (is_ref) AS ref_std,
               favg(unrounded) FILTER (NOT is_ref) AS cur_mean,
               abs(cur_mean - ref_mean) / (ref_std + 1e-9) AS zscore,
               coalesce(zscore > 2, false) AS drifted
        FROM ({unpivoted_sql}) GROUP BY {keys}, feature
    """


_UNPIVOTED_FEATURES = _unpivot_features(FULL_ROWS)
_STATISTICS = _drift_statistics(_UNPIVOTED_FEATURES)

DATA_JOB = _drift_summary(MART_ROWS, MART_COLUMNS)

DRIFT_ZSCORE = f"SELECT * EXCLUDE (n_reference, n_current) FROM ({_mean_shifts(_UNPIVOTED_FEATURES)})"

DRIFT_ZSCORE_SUMMARY = f"""
    SELECT series_id, n_reference, n_current, 'fallback_zscore' AS backend,
           count(*) FILTER (drifted)::INT AS number_of_drifted_columns,
           bool_or(drifted) AS dataset_drift,
           map(list(feature ORDER BY feature), list(zscore ORDER BY feature)) AS per_feature_zscore
    FROM ({_mean_shifts(_UNPIVOTED_FEATURES)}) GROUP BY series_id, n_reference, n_current
"""

DRIFT_KS = f"""
    SELECT series_id, feature, ks AS statistic, ks_p AS p_value, ks_p <= 0.05 AS drifted
    FROM ({_STATISTICS})
"""

DRIFT_CHI_SQUARE = f"""
    SELECT series_id, feature, n_distinct, chi AS statistic, chi_p AS p_value,
           chi_p < 0.05 AS drifted
    FROM ({_STATISTICS}) WHERE n_distinct BETWEEN 3 AND 5
"""

DRIFT_PROPORTION_Z = f"""
    SELECT series_id, feature, ref_share, cur_share, z, z_p AS p_value, z_p < 0.05 AS drifted
    FROM ({_STATISTICS}) WHERE n_distinct <= 2
"""

DRIFT_WASSERSTEIN = f"""
    SELECT series_id, feature, distance, wasserstein AS score, wasserstein >= 0.1 AS drifted
    FROM ({_STATISTICS})
"""

DRIFT_JENSEN_SHANNON = f"""
    SELECT series_id, feature, n_distinct, js AS score, js >= 0.1 AS drifted
    FROM ({_STATISTICS}) WHERE n_distinct <= 5
"""

DRIFT_BY_COLUMN = f"SELECT * EXCLUDE (n, m) FROM ({_column_tests(_UNPIVOTED_FEATURES)})"

DRIFT_DATASET_SUMMARY = f"""
    SELECT series_id, n_columns, number_of_drifted_columns,
           number_of_drifted_columns / nullif(n_columns, 0) AS share_drifted, dataset_drift
    FROM ({_drift_summary(FULL_ROWS, FULL_COLUMNS)})
"""

DRIFT_DISTRIBUTIONS = f"""
    WITH millionths AS (SELECT *, round(value * 1e6)::HUGEINT AS v FROM ({_UNPIVOTED_FEATURES})),
    ranged AS (
        SELECT *, min(v) OVER every AS lo, max(v) OVER every AS hi
        FROM millionths WINDOW every AS (PARTITION BY series_id, feature)),
    binned AS (
        SELECT *, if(lo = hi, 0, least(9, 10 * (v - lo) // (hi - lo)))::INT AS bin FROM ranged)
    SELECT series_id, feature, bin, (lo + bin * (hi - lo) / 10) / 1e6 AS bin_low,
           (lo + (bin + 1) * (hi - lo) / 10) / 1e6 AS bin_high,
           count(*) FILTER (is_ref) AS n_reference, count(*) FILTER (NOT is_ref) AS n_current
    FROM binned GROUP BY ALL
"""

DRIFT_CORRELATIONS = f"""
    WITH cells AS ({_UNPIVOTED_FEATURES}),
    periods AS (
        SELECT series_id, is_ref, a.feature AS feature_a, b.feature AS feature_b,
               if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
                  corr(a.value, b.value), NULL) AS r
        FROM cells a JOIN cells b USING (series_id, ds, is_ref)
        WHERE a.feature < b.feature GROUP BY 1, 2, 3, 4)
    SELECT series_id, feature_a, feature_b, max(r) FILTER (is_ref) AS ref_corr,
           max(r) FILTER (NOT is_ref) AS cur_corr, cur_corr - ref_corr AS change
    FROM periods GROUP BY 1, 2, 3
"""

_RUN_UNPIVOTED_FEATURES = _unpivot_features(
    f"FROM ({full_features(demand_as_of_runs('data'), 'run_id, series_id')}) NATURAL JOIN job_runs",
    split="coalesce(split_date, DATE '2024-01-01')",
)

DRIFT_RUN_HISTORY = f"""
    SELECT run_id, series_id, n_reference, n_current,
           count(*) FILTER (drifted)::INT AS n_drifted_features, bool_or(drifted) AS dataset_drift,
           coalesce(bool_or(drifted) != lag(bool_or(drifted)) OVER (
               PARTITION BY series_id ORDER BY started_at, run_id), false) AS flipped
    FROM ({_mean_shifts(_RUN_UNPIVOTED_FEATURES, "run_id, started_at, series_id")})
    GROUP BY run_id, started_at, series_id, n_reference, n_current
"""

DRIFT_BY_CATEGORY = f"""
    SELECT category, feature, n AS n_reference, m AS n_current, ks AS ks_statistic,
           wasserstein AS wasserstein_score, wasserstein >= 0.1 AS drifted
    FROM ({_drift_statistics(_unpivot_features(with_category(FULL_ROWS)), "category")})
"""

DRIFT_DRIVERS = f"""
    SELECT series_id, feature, n AS n_reference, m AS n_current, test, score, drifted
    FROM ({_column_tests(_unpivot_features(DAILY_READINGS, ", ".join(DEMAND_DRIVERS)))})
"""

DEMAND_BASELINE = f"""
    SELECT series_id, {MEAN_DEMAND} AS ref_mean, stddev_samp(demand) AS ref_std
    FROM ({OBSERVED_DEMAND}) WHERE ds < '2024-01-01' GROUP BY 1
"""

REQUEST_INPUT_DRIFT = f"""
    SELECT request_id, series_id, history_mean, ref_mean, ref_std,
           abs(history_mean - ref_mean) / (ref_std + 1e-9) AS zscore,
           coalesce(zscore > 2, false) AS drifted
    FROM (SELECT *, list_aggregate(list_transform(points, lambda p: p.demand), 'favg')
                    AS history_mean
          FROM ({VALID_REQUESTS}))
    LEFT JOIN ({DEMAND_BASELINE}) USING (series_id)
"""
