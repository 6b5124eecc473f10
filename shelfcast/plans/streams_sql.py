"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from shelfcast.plans.accuracy_sql import MATCHED_PAIRS
from shelfcast.plans.common_sql import MEAN_DEMAND, OBSERVED_DEMAND, error_columns
from shelfcast.plans.drift_sql import DEMAND_BASELINE
from shelfcast.plans.ingest_sql import DAILY_SALES_UPSERT, VALIDATED_LINES
from shelfcast.plans.serving_sql import SERIES_FORECASTS

FILE_SUMMARIES = f"""
    SELECT file_id, series_id, header_ok, count(*) FILTER (accepted) AS n_accepted,
           count(line) FILTER (NOT accepted) AS n_rejected,
           sum(units_sold) FILTER (accepted)::DECIMAL(22, 2) AS total_units,
           max(sale_date) FILTER (accepted) AS last_date
    FROM ({VALIDATED_LINES}) GROUP BY ALL
"""

DAILY_TOTALS_WITH_DELAY = """
    SELECT series_id, sale_date AS ds, sum(units_sold)::DOUBLE AS demand, count(*) AS n_rows,
           max(loaded_at::DATE - sale_date)::INT AS max_delay_days
    FROM raw_sales WHERE sale_date IS NOT NULL GROUP BY ALL
"""

NEXT_DAY_FORECASTS = f"""
    SELECT series_id, ds, bundle_id, demand FROM ({SERIES_FORECASTS}) WHERE step = 1
"""

CORRECTED_DAYS = f"SELECT * EXCLUDE (origin) FROM ({DAILY_SALES_UPSERT})"

MONTHLY_MEAN_SHIFTS = f"""
    SELECT series_id, month_start, n_days, cur_mean,
           abs(cur_mean - ref_mean) / (ref_std + 1e-9) AS zscore,
           coalesce(zscore > 2, false) AS drifted
    FROM (SELECT series_id, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_days,
                 {MEAN_DEMAND} AS cur_mean
          FROM ({OBSERVED_DEMAND}) WHERE ds >= '2024-01-01' GROUP BY ALL)
    LEFT JOIN ({DEMAND_BASELINE}) USING (series_id)
"""

WEEKLY_ERRORS = f"""
    SELECT series_id, model_name, week_start, count(*) AS n, {error_columns("actual", "prediction")}
    FROM ({MATCHED_PAIRS}) GROUP BY ALL
"""
